"""Sessionization and abandoned cart detection for visitor events.

Events are pre-aggregated to one row per visitor and time slot. This bounds each window partition
by the number of slots, even for a crawler. The partial aggregates can also be merged with earlier
ones, which is how the streaming jobs handle late events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lead, lit, struct

from tillhouse.functions import calendar, measures
from tillhouse.operators.funnel import filter_identified_events

SESSION_GAP_MINUTES = 30
REMINDER_DELAY_MINUTES = 120


def _merge_session_intervals(intervals: DataFrame, group_key: Column) -> DataFrame:
    return (
        intervals.groupBy("visitor_id", group_key.alias("_group"))
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("event_count").alias("event_count"),
            F.sum("product_views").alias("product_views"),
            bool_or("purchased").alias("purchased"),
        )
        .drop("_group")
    )


def build_session_fragments(
    events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Aggregate deduplicated events into one session fragment per visitor and time slot.

    Each slot is as long as the inactivity gap, so it cannot contain a session boundary.
    """
    single_events = filter_identified_events(events).select(
        "visitor_id",
        col("event_time").alias("session_start"),
        col("event_time").alias("session_end"),
        lit(1).alias("event_count"),
        col("stage").eqNullSafe("viewed").cast("int").alias("product_views"),
        col("stage").eqNullSafe("purchased").alias("purchased"),
    )
    return _merge_session_intervals(
        single_events, calendar.time_slot(col("session_start"), gap_minutes)
    )


def merge_session_fragments(
    fragments: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Merge fragments or existing sessions that overlap or are at most `gap_minutes` apart."""
    window = Window.partitionBy("visitor_id").orderBy("session_start")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    expires_at = F.max("session_end").over(preceding) + calendar.minutes_interval(
        gap_minutes
    )
    numbered = fragments.withColumn(
        "_after_break", col("session_start") > expires_at
    ).withColumn("_session_no", count_if("_after_break").over(window))
    return _merge_session_intervals(numbered, col("_session_no"))


def visitor_sessions(
    events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Deduplicate and sessionize each visitor's events, splitting on gaps over `gap_minutes`."""
    deduplicated = events.select(
        "event_id", "visitor_id", "event_time", "stage"
    ).distinct()
    return merge_session_fragments(
        build_session_fragments(deduplicated, gap_minutes), gap_minutes
    )


def monthly_traffic(sessions: DataFrame) -> DataFrame:
    """Count sessions, visitors and buyers by session start month.

    `session_growth_pct` is month over month, and null if the previous calendar month had no
    sessions.
    """
    month = col("month_no")
    session_count = col("sessions")
    prev_month_window = Window.orderBy(month).rangeBetween(-1, -1)
    prev_count = F.sum(session_count).over(prev_month_window)
    return (
        sessions.groupBy(
            "visitor_id", calendar.month_number("session_start").alias("month_no")
        )
        .agg(count("*").alias("sessions"), bool_or("purchased").alias("purchased"))
        .groupBy(month)
        .agg(
            *measures.sum_columns("sessions"),
            count("*").alias("visitors"),
            count_if("purchased").alias("buyers"),
        )
        .select(
            calendar.month_number_to_label(month).alias("month"),
            session_count,
            "visitors",
            "buyers",
            measures.percent(col("buyers"), col("visitors")).alias("conversion_pct"),
            measures.percent(session_count - prev_count, prev_count).alias(
                "session_growth_pct"
            ),
        )
    )


def combine_cart_activity(activity: DataFrame) -> DataFrame:
    """Merge `cart_activity` rows into one per visitor and slot. Duplicates have no effect."""
    return activity.groupBy("visitor_id", "slot").agg(
        F.min("first_time").alias("first_time"), F.max("last_event").alias("last_event")
    )


def cart_activity(
    events: DataFrame, delay_minutes: int = REMINDER_DELAY_MINUTES
) -> DataFrame:
    """Aggregate add-to-cart and purchase events to `first_time` and `last_event` per visitor slot.

    Each slot is as long as the delay, so only its last event can trigger a reminder: every other
    event is followed by another within the delay.
    """
    last_event = struct("event_time", "event_id", "stage", "customer_id", "product_id")
    single_events = (
        filter_identified_events(events)
        .filter(col("stage").isin("added_to_cart", "purchased"))
        .select(
            "visitor_id",
            calendar.time_slot(col("event_time"), delay_minutes).alias("slot"),
            col("event_time").alias("first_time"),
            last_event.alias("last_event"),
        )
    )
    return combine_cart_activity(single_events)


def due_at(delay_minutes: int = REMINDER_DELAY_MINUTES) -> Column:
    """Return the reminder due time for the last event of a `cart_activity` row."""
    return col("last_event.event_time") + calendar.minutes_interval(delay_minutes)


def find_due_reminders(
    activity: DataFrame, now: Column, delay_minutes: int = REMINDER_DELAY_MINUTES
) -> DataFrame:
    """Return the abandoned cart reminders that are due before `now`.

    An add-to-cart event is abandoned if no other add-to-cart or purchase follows within the delay.
    """
    due_time = due_at(delay_minutes)
    next_time = lead("first_time").over(
        Window.partitionBy("visitor_id").orderBy("slot")
    )
    return (
        activity.withColumn("followed", (next_time <= due_time).eqNullSafe(True))
        .filter(
            (col("last_event.stage") == "added_to_cart")
            & ~col("followed")
            & (due_time < now)
        )
        .select(
            "last_event.event_id",
            "visitor_id",
            "last_event.customer_id",
            "last_event.product_id",
            due_time.alias("due_at"),
            "slot",
        )
    )
