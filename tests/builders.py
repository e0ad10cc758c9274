"""Helpers for building small test DataFrames. Omitted columns default to null."""

from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.schemas import LANDED_TABLES

BASE_TIMESTAMP = datetime(2025, 3, 1, 12)


def make_df(spark, schema, rows):
    """Build a DataFrame from tuples or dicts and a StructType, DDL string or landed table name."""
    if isinstance(schema, str):
        schema = LANDED_TABLES.get(schema) or StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_orders(spark, rows):
    """Build an `order_history` DataFrame, with defaults for the required ID, date and amount."""
    records = [
        {
            "order_id": f"O-{index:06d}",
            "order_date": date(2024, 6, 1),
            "amount": 100,
            **row,
        }
        for index, row in enumerate(rows)
    ]
    return make_df(spark, "order_history", records)


def make_event(event_id, visitor_id, minutes, stage, **extra_fields):
    """Build a site event whose event and received times are `minutes` after `BASE_TIMESTAMP`."""
    timestamp = BASE_TIMESTAMP + timedelta(minutes=minutes)
    ids = {"event_id": event_id, "visitor_id": visitor_id}
    return {
        **ids,
        "event_time": timestamp,
        "received_at": timestamp,
        "stage": stage,
        **extra_fields,
    }


def collect_sorted_rows(df, *columns):
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = map(tuple, df.select(*(columns or ["*"])).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_column(df, column):
    """Collect one column as a list, preserving row order."""
    return [row[column] for row in df.collect()]
