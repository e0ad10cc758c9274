"""Order status history (SCD Type 2), built from the order system's messages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from tillhouse.operators.ranking import with_previous_value, with_running_totals
from tillhouse.operators.records import latest_per_key
from tillhouse.session import materialize


def build_status_intervals(feed: DataFrame) -> DataFrame:
    """Collapse each order's consecutive messages with the same status into validity intervals.

    Intervals are numbered from 1 in `spell_no`. Each is valid from its first message until the
    next interval starts; the last one is current. Messages with the same timestamp are
    deduplicated by keeping the highest `message_id`. Null is treated as a distinct status.
    """
    key_cols = ["order_id", "valid_from"]
    messages = feed.filter(col("order_id").isNotNull()).select(
        "order_id", col("updated_at").alias("valid_from"), "message_id", "status"
    )
    states = latest_per_key(messages, key_cols, ["message_id"]).select(
        *key_cols, struct("order_id", "status").alias("state")
    )
    changes = (
        with_previous_value(states, key_cols, "state", "earlier_state")
        .filter(~col("state").eqNullSafe(col("earlier_state")))
        .select(*key_cols, "state.status", lit(1).alias("spells"))
    )
    intervals = materialize(
        with_running_totals(changes, ["valid_from"], ["spells"], ["order_id"]).select(
            "order_id",
            col("spells_running").cast("int").alias("spell_no"),
            "status",
            "valid_from",
        )
    )
    ends = intervals.selectExpr(
        "order_id", "spell_no - 1 AS spell_no", "valid_from AS valid_to"
    )
    seconds = (
        (col("valid_to") - col("valid_from")).cast("decimal(24, 6)").cast("double")
    )
    return intervals.join(ends, ["order_id", "spell_no"], "left").withColumns(
        {"hours_in_status": seconds / 3600, "is_current": col("valid_to").isNull()}
    )


def get_statuses_as_of(intervals: DataFrame, as_of: datetime) -> DataFrame:
    """Return each order's status interval, if any, at the timezone-naive timestamp `as_of`."""
    as_of_ts = lit(as_of.isoformat()).cast("timestamp_ntz")
    is_unexpired = col("is_current") | (as_of_ts < col("valid_to"))
    return intervals.filter((col("valid_from") <= as_of_ts) & is_unexpired)
