"""Live tables built from site events, which may be duplicated, late or out of order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions import calendar, measures
from tillhouse.operators import visits
from tillhouse.operators.funnel import filter_identified_events
from tillhouse.operators.joins import join_null_safe
from tillhouse.session import checkpoint, run_concurrently
from tillhouse.sources.store import Release, TableStore
from tillhouse.streaming.ranges import overlaps, get_period_ranges, widen_ranges
from tillhouse.streaming.runner import deduplicate_across_batches, start_stream

HOURLY_STAGES = "hourly_stages"
SESSIONS = "visitor_sessions"
REMINDERS = "cart_reminders"

LATENESS_THRESHOLD_MINUTES = 60

_SEEN_EVENTS = "counted_events"
_HOURLY_VISITORS = "hourly_visitors"
_SESSION_EVENTS = "session_events"
_CART_ACTIVITY = "cart_activity"
_EVENT_CLOCK = "event_clock"


def _event_day() -> Column:
    return col("event_time").cast("date").alias("day")


def _update_hourly_stages(batch: DataFrame, release: Release) -> None:
    group_cols = ("hour_start", "stage")
    metric_cols = ("event_count", "visitors", "late_events")
    batch_visitors = batch.select("day", *group_cols, "visitor_id").dropna(
        subset=["visitor_id"]
    )
    new_events, new_visitors = run_concurrently(
        batch.sparkSession,
        lambda: deduplicate_across_batches(
            release, _SEEN_EVENTS, batch.drop("visitor_id"), "day"
        ),
        lambda: deduplicate_across_batches(
            release, _HOURLY_VISITORS, batch_visitors, "day"
        ),
    )
    partial_counts = new_events.select(
        *group_cols,
        lit(1).alias("event_count"),
        col("is_late").cast("int").alias("late_events"),
    ).unionByName(
        new_visitors.select(*group_cols, lit(1).alias("visitors")),
        allowMissingColumns=True,
    )
    if release.store.has(HOURLY_STAGES):
        affected_keys = new_events.select(*group_cols).distinct()
        partial_counts = partial_counts.unionByName(
            join_null_safe(release.store.read(HOURLY_STAGES), affected_keys, group_cols)
        )
    counts = partial_counts.groupBy(*group_cols).agg(
        *measures.sum_columns(*metric_cols)
    )
    release.upsert(HOURLY_STAGES, counts.fillna(0), group_cols)


def start_hourly_stages(
    events: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain exact counts of events, visitors and late events per hour and funnel stage."""
    event_time = col("event_time")
    input_df = events.filter(event_time.isNotNull()).select(
        _event_day(),
        "event_id",
        calendar.hour_start(event_time).alias("hour_start"),
        "stage",
        "visitor_id",
        (
            col("received_at")
            > event_time + calendar.minutes_interval(LATENESS_THRESHOLD_MINUTES)
        ).alias("is_late"),
    )
    return start_stream(HOURLY_STAGES, input_df, store, _update_hourly_stages, every)


def _write_visitor_changes(
    release: Release,
    name: str,
    df: DataFrame,
    key: list[str],
    existing_df: DataFrame | None,
) -> None:
    """Replace the stored rows in `existing_df` with `df`, writing only upserts and deletes."""
    if existing_df is None:
        release.upsert(name, df, key)
        return
    df = checkpoint(df)
    deleted_df = existing_df.join(df, key, "left_anti").withColumn("gone", lit(True))
    changes = (
        df.subtract(existing_df).withColumn("gone", lit(False)).unionByName(deleted_df)
    )
    release.upsert(name, changes, key, remove_if="gone")


def _filter_by_visitors(df: DataFrame, visitors: DataFrame) -> DataFrame:
    visitor_ids = visitors.select("visitor_id").distinct()
    return checkpoint(
        df.join(visitor_ids, "visitor_id", "left_semi").select(df.columns)
    )


def _session_slot(time_col: str) -> Column:
    return calendar.time_slot(col(time_col), visits.SESSION_GAP_MINUTES)


def _update_sessions(batch: DataFrame, release: Release) -> None:
    new_events = deduplicate_across_batches(release, _SESSION_EVENTS, batch, "slot")
    fragments = visits.build_session_fragments(new_events)
    existing_df = None
    if release.store.has(SESSIONS):
        # Slot length equals the session gap, so an event can only merge with sessions in the same
        # or an adjacent slot.
        slot_ranges = widen_ranges(
            get_period_ranges(new_events, "slot"), before=1, after=1
        )
        stored = release.store.read(SESSIONS).filter(
            overlaps(slot_ranges, "first_slot", "last_slot")
        )
        existing_df = _filter_by_visitors(stored, new_events)
        fragments = fragments.unionByName(existing_df.select(fragments.columns))
    slot_cols = {
        "last_slot": _session_slot("session_end"),
        "first_slot": _session_slot("session_start"),
    }
    sessions = visits.merge_session_fragments(fragments).withColumns(slot_cols)
    _write_visitor_changes(
        release, SESSIONS, sessions, [*slot_cols, "visitor_id"], existing_df
    )


def without_slots(stored: DataFrame) -> DataFrame:
    """Drop the internal time slot columns used to look up stored sessions and reminders."""
    return stored.drop("slot", "first_slot", "last_slot")


def start_visitor_sessions(
    events: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain visitor sessions, including open ones. A late event may merge two sessions."""
    input_df = filter_identified_events(events).select(
        _session_slot("event_time").alias("slot"),
        "event_id",
        "visitor_id",
        "event_time",
        "stage",
    )
    return start_stream(SESSIONS, input_df, store, _update_sessions, every)


def _update_reminders(batch: DataFrame, release: Release) -> None:
    store = release.store
    event_times = batch.select("event_time")
    previous_clock = store.read_like(_EVENT_CLOCK, event_times)
    max_event_time = event_times.union(previous_clock).agg(
        F.max("event_time").alias("event_time")
    )
    clock, activity = run_concurrently(
        store.spark,
        lambda: release.replace(_EVENT_CLOCK, max_event_time),
        lambda: release.append(
            _CART_ACTIVITY, visits.cart_activity(batch), sorted_by="slot"
        ),
    )
    existing_df, is_stale = None, lit(True)
    if store.has(_CART_ACTIVITY):
        # The reminder delay is one slot. New activity in a slot, or the event-time clock advancing
        # past it, can therefore change reminders in that slot and the previous one. Recomputing a
        # slot also requires the next slot's activity.
        slot = calendar.time_slot(col("event_time"), visits.REMINDER_DELAY_MINUTES)
        pending_ranges = widen_ranges(
            get_period_ranges(previous_clock.withColumn("slot", slot), "slot"), before=1
        )
        stale_ranges = [
            *pending_ranges,
            *widen_ranges(get_period_ranges(activity, "slot"), before=1),
        ]
        stored_activity = store.read(_CART_ACTIVITY).filter(
            overlaps(widen_ranges(stale_ranges, after=1), "slot")
        )
        affected_df = checkpoint(
            activity.unionByName(
                stored_activity.filter(overlaps(pending_ranges, "slot"))
            )
        )
        activity = visits.combine_cart_activity(
            _filter_by_visitors(stored_activity, affected_df).unionByName(activity)
        )
        is_stale = overlaps(stale_ranges, "slot")
        existing_df = _filter_by_visitors(
            store.read(REMINDERS).filter(is_stale), affected_df
        )
    reminders = visits.find_due_reminders(activity, clock.scalar()).filter(is_stale)
    _write_visitor_changes(
        release, REMINDERS, reminders, ["slot", "visitor_id"], existing_df
    )


def start_cart_recovery(
    events: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain abandoned cart reminders for cart additions that have been inactive for two hours.

    Inactivity is measured against the latest event time seen, not processing time. A late cart
    addition or purchase retracts a reminder.
    """
    input_df = filter_identified_events(events).select(
        "event_id", "event_time", "visitor_id", "customer_id", "product_id", "stage"
    )
    return start_stream(REMINDERS, input_df, store, _update_reminders, every)
