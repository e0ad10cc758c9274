"""Conversion funnel analysis, from visit to purchase.

A single crawler can generate a third of all events, so no operator here sorts or collects a
visitor's events. They use min and max instead, which are partially aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    date_sub,
    inline,
    lead,
    lit,
    min_by,
    struct,
    trunc,
    when,
)

from tillhouse.functions import calendar, measures
from tillhouse.functions.pricing import RUPEES_PER_DOLLAR
from tillhouse.operators.joins import HotKeys, join_lookup
from tillhouse.session import materialize

STAGES = ("visited", "viewed", "added_to_cart", "checkout", "purchased")


def filter_identified_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null `visitor_id` and `event_time`."""
    return events.filter(col("visitor_id").isNotNull() & col("event_time").isNotNull())


def stage_event_time(stage: str) -> Column:
    """Return `event_time` for events of the given stage, otherwise null."""
    return when(col("stage") == stage, col("event_time"))


def funnel_progress(
    events: DataFrame,
    entity_keys: Sequence[str],
    stages: Sequence[str] = STAGES,
    from_first_event: Sequence[str] = (),
) -> DataFrame:
    """Return one row per entity that enters the funnel, with the time it reached each stage.

    An entity reaches a stage at its earliest event of that stage strictly after it reached the
    previous one. The `from_first_event` columns are copied from its funnel entry event.
    """
    event_time = col("event_time")
    event_order = struct("event_time", "event_id")
    # The source files mix all stages, so scan them once and partition the output by stage.
    step = array_position(lit(list(stages)), col("stage")).alias("step")
    extra_cols = ["event_id", *from_first_event] if from_first_event else []
    events = materialize(
        events.select(*entity_keys, event_time, *extra_cols, step).filter("step > 0"),
        "step",
    )
    hot_keys = HotKeys(events, entity_keys)
    progress = (
        events.filter(col("step") == 1)
        .groupBy(*entity_keys)
        .agg(
            *(min_by(name, event_order).alias(name) for name in from_first_event),
            F.min(event_time).alias(stages[0]),
        )
    )
    for step_no, (prev_stage, stage) in enumerate(pairwise(stages), start=2):
        group_cols = progress.columns
        candidates = events.filter(col("step") == step_no).select(
            *entity_keys, event_time
        )
        # Salting replicates a hot entity's row to each bucket; the groupBy merges the copies.
        candidates, progress, join_keys = hot_keys.split(candidates, progress)
        progress = (
            progress.join(candidates, join_keys, "left")
            .groupBy(group_cols)
            .agg(F.min(when(event_time > col(prev_stage), event_time)).alias(stage))
        )
    return progress


def conversion_funnel(
    events: DataFrame,
    days: int = 30,
    stages: Sequence[str] = STAGES,
    cart_stage: str = "added_to_cart",
) -> DataFrame:
    """Count visitors per stage in the last `days` days, with drop-off and cart abandonment rates."""
    events = filter_identified_events(events)
    first_day = date_sub(F.max("event_time").cast("date"), days - 1)
    # Use a literal start time so that predicate pushdown can skip older files.
    start_time = lit(events.agg(first_day).first()[0]).cast("timestamp_ntz")
    recent_events = events.filter(col("event_time") >= start_time)
    stage_counts = funnel_progress(recent_events, ["visitor_id"], stages).agg(
        *(count(stage).alias(stage) for stage in stages)
    )

    def drop_off_pct(from_stage: str, to_stage: str) -> Column:
        return measures.percent(col(from_stage) - col(to_stage), col(from_stage))

    stage_rows = [
        struct(
            lit(index + 1).alias("stage_no"),
            lit(stage).alias("stage"),
            col(stage).alias("visitors"),
            measures.percent(col(stage), col(stages[0])).alias("pct_of_initial"),
            (drop_off_pct(stages[index - 1], stage) if index else lit(None)).alias(
                "drop_off_pct"
            ),
        )
        for index, stage in enumerate(stages)
    ]
    return stage_counts.select(
        inline(array(*stage_rows)),
        drop_off_pct(cart_stage, stages[-1]).alias("cart_abandonment_pct"),
    )


def funnel_by_traffic_source(events: DataFrame) -> DataFrame:
    """Return the same-day funnel per month and traffic source. A visit is one visitor-day."""
    visits = funnel_progress(
        filter_identified_events(events).withColumn(
            "day", col("event_time").cast("date")
        ),
        ["visitor_id", "day"],
        from_first_event=["traffic_source"],
    )
    return (
        visits.groupBy(trunc("day", "month").alias("month"), "traffic_source")
        .agg(
            count("*").alias("visits"),
            *(count(stage).alias(stage) for stage in STAGES[1:]),
        )
        .withColumns(
            {
                "month": calendar.month_label("month"),
                "conversion_pct": measures.percent(col("purchased"), col("visits")),
            }
        )
    )


def cart_abandonment(
    events: DataFrame, raw_products: DataFrame, exchange_rate: float = RUPEES_PER_DOLLAR
) -> DataFrame:
    """Return the daily count and value of carts not purchased within 24 hours of the last addition.

    A cart is one visitor's add-to-cart events on one calendar day; each product counts once.
    """
    cart_keys = ("visitor_id", "cart_date")
    cart_events = filter_identified_events(events).filter(
        col("stage").isin("added_to_cart", "purchased")
    )
    items = cart_events.groupBy(
        "visitor_id", col("event_time").cast("date").alias("cart_date"), "product_id"
    ).agg(
        F.max(stage_event_time("added_to_cart")).alias("last_added"),
        F.min(stage_event_time("purchased")).alias("first_bought"),
        F.max(stage_event_time("purchased")).alias("last_bought"),
    )
    prices = raw_products.select(col("id").alias("product_id"), "price")
    last_added = col("last_added")
    visitor_days = (
        join_lookup(
            items, prices, ["product_id"], hot_keys=HotKeys(cart_events, ["product_id"])
        )
        .groupBy(*cart_keys)
        .agg(
            F.max(last_added).alias("last_added"),
            F.min("first_bought").alias("first_bought"),
            F.max("last_bought").alias("last_bought"),
            measures.sum_where(
                last_added.isNotNull(), col("price") * exchange_rate
            ).alias("value"),
        )
    )
    # The 24 hours end on the next day, so only two purchases matter: the last on the cart date
    # and the first on the visitor's next active day. The window has only one row per day.
    next_purchase = lead("first_bought").over(
        Window.partitionBy("visitor_id").orderBy("cart_date")
    )
    is_purchased = (col("last_bought") > last_added) | (
        next_purchase <= last_added + calendar.minutes_interval(24 * 60)
    )
    is_abandoned = col("abandoned")
    return (
        visitor_days.withColumn("abandoned", ~is_purchased.eqNullSafe(True))
        .filter(last_added.isNotNull())
        .groupBy("cart_date")
        .agg(
            count("*").alias("carts"),
            count_if(is_abandoned).alias("abandoned_carts"),
            measures.percent(count_if(is_abandoned), count("*")).alias(
                "abandonment_pct"
            ),
            measures.sum_where(is_abandoned, col("value")).alias("lost_value"),
        )
    )
