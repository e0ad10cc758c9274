"""Attribute purchases to the traffic sources of the visits that preceded them.

Purchases are never range-joined to visits, as a crawler can have millions of visits. Instead, visits
are numbered in time order per visitor and source. Markers at the start and end of each purchase's
attribution window then give the touchpoint count and the first and last visit's sequence numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    stack,
    struct,
    trunc,
    try_divide,
)

from tillhouse.functions import calendar
from tillhouse.operators.funnel import filter_identified_events
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ranking import with_running_totals
from tillhouse.session import materialize

WINDOW_DAYS = 30

# Sort order for equal timestamps: window start, then visits, then window end.
_OPENS, _VISIT, _CLOSES = range(3)
_PURCHASE_KEYS = ("event_id", "month")


def _build_timeline(
    visits: DataFrame, purchases: DataFrame, window_minutes: int
) -> DataFrame:
    """Union visits with each purchase's window markers, one pair per source used around then."""
    event_time = col("event_time")
    period = calendar.time_slot(col("event_time"), window_minutes)
    sources = visits.select(
        "visitor_id",
        "traffic_source",
        explode(array(period, period + 1)).alias("period"),
    ).distinct()
    markers = stack(
        lit(2),
        lit(_OPENS),
        event_time - calendar.minutes_interval(window_minutes),
        lit(_CLOSES),
        event_time,
    )
    window_bounds = join_lookup(
        purchases.drop("traffic_source").withColumn("period", period),
        sources,
        ["visitor_id", "period"],
        "inner",
    ).select(
        "visitor_id",
        "traffic_source",
        *_PURCHASE_KEYS,
        markers.alias("kind", "event_time"),
    )
    return window_bounds.unionByName(visits.withColumn("kind", lit(_VISIT)))


def _aggregate_touchpoints(
    visits: DataFrame, purchases: DataFrame, window_minutes: int
) -> DataFrame:
    """Return the number of `touches` and the `first` and `last` touch per purchase and source."""
    kind = col("kind")
    visit_number = col("visits_running")
    timeline = _build_timeline(visits, purchases, window_minutes)
    numbered_timeline = with_running_totals(
        timeline.withColumn("visits", (kind == _VISIT).cast("int")),
        ["event_time", "kind", "event_id"],
        ["visits"],
        ["visitor_id", "traffic_source"],
    )
    # A struct join key is null-safe in its fields, so visits without a source join as well.
    numbered_timeline = materialize(
        numbered_timeline.withColumn("trail", struct("visitor_id", "traffic_source"))
    )
    touch_ranges = (
        numbered_timeline.filter(kind != _VISIT)
        .groupBy("trail", *_PURCHASE_KEYS)
        .agg(
            (F.min(visit_number) + 1).alias("first_no"),
            F.max(visit_number).alias("last_no"),
        )
        .withColumn("touches", col("last_no") - col("first_no") + 1)
        .filter(col("touches") > 0)
    )
    numbered_visits = numbered_timeline.filter(kind == _VISIT).select(
        "trail", visit_number, _moment()
    )
    for bound in ("first", "last"):
        join_keys = ["trail", f"{bound}_no"]
        touch_ranges = join_lookup(
            materialize(touch_ranges),
            numbered_visits.toDF(*join_keys, bound),
            join_keys,
            "inner",
        )
    return touch_ranges.select(
        *_PURCHASE_KEYS, "trail.traffic_source", "touches", "first", "last"
    )


def _moment() -> Column:
    return struct("event_time", "event_id")


def purchase_attribution(
    events: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute first-touch, last-touch, any-touch and linear attribution per month and source.

    A purchase's touchpoints are its visitor's visits in the preceding `window_days`, both bounds
    inclusive. A purchase without any is attributed to its own source. Events are deduplicated.
    """
    relevant_events = materialize(
        filter_identified_events(events)
        .filter(col("stage").isin("visited", "purchased"))
        .select("event_id", "visitor_id", "event_time", "traffic_source", "stage")
        .distinct(),
        partition_by="stage",
    ).withColumn("month", trunc(col("event_time").cast("date"), "month"))
    visits, purchases = (
        relevant_events.filter(col("stage") == stage).drop("stage")
        for stage in ("visited", "purchased")
    )
    fallback_touches = purchases.select(
        *_PURCHASE_KEYS, "traffic_source", lit(0).alias("touches")
    )
    # Each window partition has one row per source of a purchase.
    purchase_window = Window.partitionBy("event_id")
    touches = col("touches")
    # The fallback row gets a share, and is first and last, only if the purchase has no other row.
    share = coalesce(try_divide(touches, F.sum(touches).over(purchase_window)), lit(1))
    attributed = (
        _aggregate_touchpoints(visits, purchases, window_days * 24 * 60)
        .unionByName(fallback_touches, allowMissingColumns=True)
        .select(
            "month",
            "traffic_source",
            col("first")
            .eqNullSafe(F.min("first").over(purchase_window))
            .alias("is_first"),
            col("last")
            .eqNullSafe(F.max("last").over(purchase_window))
            .alias("is_last"),
            share.alias("share"),
        )
    )
    return (
        attributed.filter(col("share") > 0)
        .groupBy(calendar.month_label("month").alias("month"), "traffic_source")
        .agg(
            count_if("is_first").alias("first_touch"),
            count_if("is_last").alias("last_touch"),
            count("*").alias("touched_purchases"),
            F.sum("share").alias("linear_credit"),
        )
    )
