"""Landing zone readers for Parquet tables named `<table>.parquet` and saved API responses."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, convert_timezone, lit
from pyspark.sql.types import ArrayType

from tillhouse.functions.json_values import parse_json_document
from tillhouse.schemas import CART, LANDED_TABLES
from tillhouse.session import create_literal_df

# Uses the cart API's field names, in the same order as `schemas.CART`.
CART_RESPONSE_SCHEMA = """struct<carts: array<struct<
    id: bigint,
    userId: bigint,
    products: array<struct<id: bigint, productId: bigint, quantity: int>>
>>>"""

DEFAULT_BATCH_BYTES = 64 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landing table, either a file or a directory, with its declared schema."""
    return spark.read.schema(LANDED_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_or_none(reader: Callable[..., DataFrame], *args: object) -> DataFrame | None:
    """Return `reader(*args)`, or None if the path is missing, e.g. after an upstream outage."""
    try:
        return reader(*args)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_table_if_exists(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    """Like `read_table`, but return None if the table does not exist."""
    return read_or_none(read_table, spark, data_dir, name)


def read_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like `read_table`, but return an empty DataFrame if the table does not exist."""
    df = read_table_if_exists(spark, data_dir, name)
    return create_literal_df(spark, [], LANDED_TABLES[name]) if df is None else df


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order history, the source table for most reports."""
    return read_table(spark, data_dir, "order_history")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Read a landing table as a file stream, with about `batch_bytes` per micro-batch."""
    reader = spark.readStream.schema(LANDED_TABLES[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # A plain streaming path must be a directory, but a glob pattern can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read API responses stored one per file into `page_id`, `fetched_at` and `body` columns.

    `page_id` is the file path, and `fetched_at` is the file's modification time.
    """
    modified_at = col("_metadata.file_modification_time")
    return spark.read.text(path, wholetext=True).select(
        col("_metadata.file_path").alias("page_id"),
        convert_timezone(None, lit("UTC"), modified_at).alias("fetched_at"),
        col("value").alias("body"),
    )


def read_response_log(spark: SparkSession, path: str) -> DataFrame:
    """Read API responses stored as JSON Lines with `page_id`, `fetched_at` and `body` fields.

    `body` is the raw response text, or null if the JSON line itself is malformed.
    """
    return spark.read.json(path, LANDED_TABLES["product_pages"])


def decode_cart_responses(responses_df: DataFrame) -> DataFrame:
    """Parse cart responses into the `cart_pages` schema. A malformed body yields null `carts`."""
    carts = parse_json_document(col("body"), CART_RESPONSE_SCHEMA)["carts"].cast(
        ArrayType(CART)
    )
    return responses_df.select("page_id", "fetched_at", carts.alias("carts"))
