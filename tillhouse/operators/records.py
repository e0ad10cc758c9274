"""Record deduplication and conformance to a table's schema."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, max_by, struct
from pyspark.sql.types import StructField

from tillhouse.schemas import WarehouseTable


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the highest `order_by` values.

    Uses an aggregate instead of a window to get map-side partial aggregation: a key that is
    repeated millions of times sends only one row per task through the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(df.columns)


def conform_to_schema(
    df: DataFrame, table: WarehouseTable, loaded_at: datetime | None = None
) -> DataFrame:
    """Apply the table's column order, types and defaults, and add a `loaded_at` timestamp.

    Defaults fill both null values and missing columns. Missing columns without a default are
    null, and columns that are not in the schema are dropped.
    """
    input_cols = set(df.columns)

    def conform_column(field: StructField) -> Column:
        value = col(field.name) if field.name in input_cols else lit(None)
        value = value.cast(field.dataType)
        if field.name in table.defaults:
            value = coalesce(value, lit(table.defaults[field.name]))
        return value.alias(field.name)

    load_timestamp = lit(loaded_at) if loaded_at else current_timestamp()
    return df.select(
        *map(conform_column, table.schema.fields), load_timestamp.alias("loaded_at")
    )
