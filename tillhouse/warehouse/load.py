"""Load stage: fully refresh the star schema from staged data, then run data quality checks."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import UTC, datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, trunc

from tillhouse.functions.measures import sum_columns
from tillhouse.operators import quality
from tillhouse.operators.customers import build_customer_profiles
from tillhouse.operators.order_lines import parse_order_lines
from tillhouse.operators.orders import to_fact_layout
from tillhouse.operators.records import conform_to_schema
from tillhouse.schemas import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    ENRICHED_ORDER,
    FACT_ORDERS,
    PRODUCT,
    WarehouseTable,
)
from tillhouse.session import run_concurrently, create_literal_df
from tillhouse.sizing import fits_broadcast
from tillhouse.sources.formats import read_csv
from tillhouse.sources.landing import read_table_if_exists
from tillhouse.sources.store import MissingTableError, Release, TableStore
from tillhouse.warehouse import extract, views

REJECTED_ORDERS = "quarantine_orders"
REJECTED_PRODUCTS = "quarantine_products"

# Approximate minimum orders per file to justify splitting a month partition into multiple files.
ORDERS_WORTH_A_FILE = 20_000

log = logging.getLogger(__name__)


def rebalance_by_month(orders: DataFrame) -> DataFrame:
    """Rebalance orders by month so that each partition is written as a few large files.

    Unlike repartitioning, rebalancing splits a skewed month across tasks.
    """
    with_month_df = orders.withColumn("_month", trunc("order_date", "month"))
    return with_month_df.hint("rebalance", "_month").drop("_month")


def _needs_rebalance(orders: DataFrame) -> bool:
    """Return whether writing by month without a shuffle would produce too many small files."""
    month = trunc("order_date", "month").alias("month")
    by_file = orders.select(month, spark_partition_id().alias("task")).groupBy(
        "month", "task"
    )
    stats = (
        by_file.count()
        .groupBy("month")
        .agg(count("*").alias("files"), *sum_columns("count"))
    )
    too_many_files = F.sum(col("files") - 1) * ORDERS_WORTH_A_FILE > F.sum("count")
    return bool(stats.agg(too_many_files).first()[0])


def _overwrite_table(
    release: Release,
    table: WarehouseTable,
    df: DataFrame,
    partition_by: str | None = None,
) -> DataFrame:
    """Overwrite a table with `df`, conformed to its schema, and drop its stale change log."""
    release.withdraw(table.changes_name)
    return release.replace(
        table.name, conform_to_schema(df, table), "compact_parquet", partition_by
    )


def write_fact(release: Release, orders: DataFrame) -> DataFrame:
    """Overwrite the order fact table. The orders must already satisfy its constraints.

    Shuffle data is several times larger than the stored data, so a large table is shuffled only
    when needed to avoid small files.
    """
    if fits_broadcast(orders) or _needs_rebalance(orders):
        orders = rebalance_by_month(orders)
    # Add derived columns after any rebalance to reduce the shuffle size.
    return _overwrite_table(
        release, FACT_ORDERS, to_fact_layout(orders), partition_by="month"
    )


def write_customers(release: Release, orders: DataFrame) -> DataFrame:
    """Overwrite the customer dimension with profiles built from `orders`."""
    return _overwrite_table(release, DIM_CUSTOMERS, build_customer_profiles(orders))


def load_products(release: Release, products: DataFrame) -> None:
    """Overwrite the product dimension and quarantine products that fail validation."""
    valid_df, rejected_df = quality.validate_rows(products, DIM_PRODUCTS)
    run_concurrently(
        products.sparkSession,
        lambda: _overwrite_table(release, DIM_PRODUCTS, valid_df),
        lambda: release.replace(REJECTED_PRODUCTS, rejected_df),
    )


def load_orders(
    release: Release,
    orders: DataFrame,
    sequence_col: str | None = None,
    with_customers: bool = True,
) -> None:
    """Overwrite the fact table and, optionally, the customer dimension; quarantine invalid orders.

    Orders are deduplicated by keeping the version with the highest `sequence_col` value.
    """
    valid_df, rejected_df = quality.validate_rows(orders, FACT_ORDERS, sequence_col)
    write_jobs = [
        lambda: write_fact(release, valid_df),
        lambda: release.replace(REJECTED_ORDERS, rejected_df),
    ]
    if with_customers:
        write_jobs.append(lambda: write_customers(release, valid_df))
    run_concurrently(orders.sparkSession, *write_jobs)


def load_history(store: TableStore, history: DataFrame) -> None:
    """Overwrite the fact table and customer dimension from order history, assuming valid keys."""
    with store.release() as release:
        run_concurrently(
            store.spark,
            lambda: write_fact(release, history),
            lambda: write_customers(release, history),
        )


def record_checks(store: TableStore, checks: DataFrame) -> DataFrame:
    """Write a single row of check results to the manifest as strings and return that row."""
    row = checks.first()
    store.manifest.update(
        checks={name: str(value) for name, value in row.asDict().items()}
    )
    return create_literal_df(store.spark, [row], checks.schema)


def verify(store: TableStore) -> DataFrame:
    """Run data quality checks and record the results. Missing tables are treated as empty."""
    fact, products, customers = (
        store.read_like(table.name, create_literal_df(store.spark, [], table.schema))
        for table in (FACT_ORDERS, DIM_PRODUCTS, DIM_CUSTOMERS)
    )
    fk_counts = quality.count_foreign_key_references(
        fact, "product_id", products.select("product_id")
    )
    checks = quality.summarize_order_fact(fact).withColumns(
        {
            "product_count": products.agg(count("*")).scalar(),
            "customer_count": customers.agg(count("*")).scalar(),
            "orphan_orders": fk_counts.agg(quality.orphan_count("product_id")).scalar(),
            "view_count": lit(views.count_views(store.spark)),
        }
    )
    return record_checks(store, checks)


def run_load(
    store: TableStore,
    products: DataFrame,
    orders: DataFrame,
    sequence_col: str | None = None,
) -> DataFrame:
    """Atomically overwrite all three tables, register the views, and return the check results."""
    with store.release() as release:
        run_concurrently(
            store.spark,
            lambda: load_products(release, products),
            lambda: load_orders(release, orders, sequence_col),
        )
    store.manifest.update(loaded_at=datetime.now(UTC).isoformat(), location=store.root)
    views.register_warehouse_tables(store)
    return verify(store)


def load_staged(store: TableStore) -> DataFrame:
    """Load the warehouse from the CSV files that the extract staged in the same store."""
    if not store.has(extract.STAGED_ORDERS):
        raise MissingTableError(
            f"No orders are staged in {store.root}; run the extract first."
        )
    products = read_csv(store.spark, store.folders(extract.STAGED_PRODUCTS), PRODUCT)
    orders = read_csv(store.spark, store.folders(extract.STAGED_ORDERS), ENRICHED_ORDER)
    return run_load(store, products, orders)


def read_landed_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse externally staged orders from the raw CSV lines in the landing directory."""
    raw_lines = read_table_if_exists(spark, data_dir, "order_csv")
    if raw_lines is None:
        raise MissingTableError(
            f"There are no staged orders (order_csv) in {data_dir}."
        )
    return parse_order_lines(raw_lines)


def load_landed(store: TableStore, data_dir: str) -> DataFrame:
    """Load a landing directory's product snapshot and orders, keeping the last line per order."""
    orders = read_landed_order_lines(store.spark, data_dir)
    return run_load(
        store, extract.saved_products(store.spark, data_dir), orders, "line_id"
    )


def build_warehouse(inputs: extract.LandedData, store: TableStore) -> DataFrame:
    """Run the full pipeline: extract, then load. The job is idempotent."""
    extract.run_extract(inputs, store)
    return load_staged(store)


def build_from_responses(
    store: TableStore, data_dir: str, response_dirs: extract.ResponseFolders
) -> DataFrame:
    """Run `build_warehouse`, reading the catalogue and carts from raw API responses."""
    return build_warehouse(
        extract.LandedData.read(store.spark, data_dir, response_dirs), store
    )


def has_orders(store: TableStore) -> bool:
    """Return whether the order fact table exists, is non-empty, and all its files are readable."""
    if not store.has(FACT_ORDERS.name):
        return False
    try:
        return (
            store.is_complete(FACT_ORDERS.name)
            and not store.read(FACT_ORDERS.name).isEmpty()
        )
    except (PySparkException, Py4JJavaError) as error:
        log.warning("The order fact in %s cannot be read: %s", store.root, error)
        return False


def ensure_warehouse(store: TableStore, build: Callable[[TableStore], object]) -> bool:
    """Call `build` at startup unless the store already has orders. Return whether it was called."""
    if has_orders(store):
        return False
    build(store)
    return True
