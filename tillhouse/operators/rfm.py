"""Customer segments from quintiles of recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    percentile_approx,
    struct,
    try_divide,
    unix_date,
    when,
)

from tillhouse.functions import measures
from tillhouse.functions.rounding import round_exact, round_scaled
from tillhouse.operators.customers import exclude_guest_orders
from tillhouse.operators.quantiles import Key, bin_number, compute_quantile_boundaries
from tillhouse.schemas import LONG, STRING, build_schema
from tillhouse.session import checkpoint, run_concurrently, create_literal_df

BINS = 5
SEGMENTS = (
    "Champions",
    "Loyal",
    "Potential Loyalist",
    "At Risk",
    "Need Attention",
    "Lost",
)

QuantileBoundaries = dict[str, list[Key]]


def customer_activity(orders: DataFrame) -> DataFrame:
    """Return each customer's `last_order_date`, `frequency` (orders) and `monetary` (spend)."""
    return (
        exclude_guest_orders(orders)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            count("*").alias("frequency"),
            F.sum("amount").alias("monetary"),
        )
    )


def _measure_sort_keys() -> dict[str, list[Column]]:
    """Return each measure's sort key. Only frequency has a tie-breaker, giving it equal-size bins.

    Recency is offset by a constant here, so the latest order date does not need to be known yet.
    """
    no_tiebreaker = lit(0).cast("long")
    return {
        "recency": [-unix_date("last_order_date"), no_tiebreaker],
        "frequency": [col("frequency"), col("customer_id")],
        "monetary": [col("monetary"), no_tiebreaker],
    }


def exact_cuts(customers: DataFrame) -> QuantileBoundaries:
    """Compute each measure's minimum, four exact quintile boundaries and maximum."""
    return compute_quantile_boundaries(customers, _measure_sort_keys(), BINS)


def approximate_cuts(customers: DataFrame, accuracy: int = 2_000) -> QuantileBoundaries:
    """Approximate `exact_cuts` in one pass, with a relative rank error of at most 1 / `accuracy`.

    Frequency has no tie-breaker here, so customers with equal measures always get equal scores.
    """
    probabilities = [k / BINS for k in range(1, BINS + 1)]
    sketches = [
        array_prepend(
            percentile_approx(value, probabilities, accuracy), F.min(value)
        ).alias(name)
        for name, (value, _) in _measure_sort_keys().items()
    ]
    quantiles = customers.agg(*sketches).first().asDict()
    return {
        name: [(edge,) for edge in edges or []] for name, edges in quantiles.items()
    }


def with_scores(customers: DataFrame, boundaries: QuantileBoundaries) -> DataFrame:
    """Add `recency_days`, the R, F and M scores (1 to 5, 5 is best) and their sum. No shuffle."""
    keys = _measure_sort_keys()
    bins = {name: bin_number(key, boundaries[name][1:-1]) for name, key in keys.items()}
    most_recent = boundaries["recency"][0][0] if boundaries["recency"] else 0
    return customers.withColumns(
        {
            "recency_days": keys["recency"][0] - most_recent + 1,
            "r_score": BINS + 1 - bins["recency"],
            "f_score": bins["frequency"],
            "m_score": bins["monetary"],
        }
    ).withColumn("rfm_score", col("r_score") + col("f_score") + col("m_score"))


def with_segment(scores: DataFrame) -> DataFrame:
    """Add a `segment` column based on the first matching score rule."""
    r_score = col("r_score")
    rfm_score = col("rfm_score")
    return scores.withColumn(
        "segment",
        when(rfm_score >= 13, "Champions")
        .when(rfm_score >= 11, "Loyal")
        .when((r_score >= 4) & (rfm_score >= 9), "Potential Loyalist")
        .when((r_score <= 2) & (rfm_score >= 9), "At Risk")
        .when(rfm_score <= 6, "Lost")
        .otherwise("Need Attention"),
    )


def rfm_scores(customers: DataFrame, approximate: bool = False) -> DataFrame:
    """Score a DataFrame with the `customer_activity` schema against its own quintiles.

    Recency is measured from the day after the latest order across all of these customers.
    """
    customers = checkpoint(customers)
    compute_boundaries = approximate_cuts if approximate else exact_cuts
    return with_scores(customers, compute_boundaries(customers))


def rfm_segments(orders: DataFrame, approximate: bool = False) -> DataFrame:
    """Return each customer's RFM measures, scores and segment."""
    return rfm_segments_from_activity(customer_activity(orders), approximate)


def rfm_segments_from_activity(
    customers: DataFrame, approximate: bool = False
) -> DataFrame:
    """Compute `rfm_segments` from a DataFrame with the `customer_activity` schema."""
    scores = rfm_scores(customers, approximate)
    base_cols = ("customer_id", "recency_days", "frequency", "monetary")
    return with_segment(scores).select(
        *base_cols, "r_score", "f_score", "m_score", "rfm_score", "segment"
    )


def segment_summary(segments: DataFrame) -> DataFrame:
    """Return each segment's size, average RFM measures and revenue, highest revenue first."""
    avg_cols = {
        "avg_monetary": "monetary",
        "avg_frequency": "frequency",
        "avg_recency": "recency_days",
    }
    return (
        segments.groupBy("segment")
        .agg(
            count("*").alias("customers"),
            *(
                round_scaled(avg(column), 1).alias(name)
                for name, column in avg_cols.items()
            ),
            F.sum("monetary").alias("total_revenue"),
        )
        .orderBy(desc("total_revenue"), "segment")
    )


def segment_distribution(segments: DataFrame) -> DataFrame:
    """Return the count and percentage of customers in all six segments, including empty ones."""
    zero_counts = create_literal_df(
        segments.sparkSession,
        [(name, 0) for name in SEGMENTS],
        build_schema(segment=STRING, one=LONG),
    )
    counts = (
        zero_counts.union(segments.select("segment", lit(1)))
        .groupBy("segment")
        .agg(F.sum("one").alias("customers"))
    )
    share = try_divide("customers", F.sum("customers").over(Window.partitionBy()))
    return counts.withColumn("pct", coalesce(round_exact(share * 100, 1), lit(0.0)))


def segment_migration(orders: DataFrame, as_of: date) -> DataFrame:
    """Summarize transitions from customers' segments at the end of `as_of` to their current ones.

    Customers with no orders by that date get the `from_segment` 'New'. Both snapshots are
    aggregated in a single pass over the orders, which avoids joining the two segmentations.
    """
    is_by_cutoff = col("order_date") <= as_of

    def aggregate_activity(condition: Column) -> Column:
        return struct(
            F.max(when(condition, col("order_date"))).alias("last_order_date"),
            count_if(condition).alias("frequency"),
            measures.sum_where(condition, col("amount")).alias("monetary"),
        )

    customers = checkpoint(
        exclude_guest_orders(orders)
        .groupBy("customer_id")
        .agg(
            aggregate_activity(is_by_cutoff).alias("earlier"),
            aggregate_activity(lit(True)).alias("present"),
        )
    )
    was_customer = col("earlier.frequency") > 0
    previous_boundaries, current_boundaries = run_concurrently(
        orders.sparkSession,
        lambda: exact_cuts(
            customers.filter(was_customer).select("customer_id", "earlier.*")
        ),
        lambda: exact_cuts(customers.select("customer_id", "present.*")),
    )

    def add_segment(
        df: DataFrame, snapshot: str, boundaries: QuantileBoundaries
    ) -> DataFrame:
        segmented = with_segment(
            with_scores(df.select("*", f"{snapshot}.*"), boundaries)
        )
        return segmented.select(
            *df.columns, col("segment").alias(f"{snapshot}_segment")
        )

    return (
        customers.transform(add_segment, "earlier", previous_boundaries)
        .transform(add_segment, "present", current_boundaries)
        .groupBy(
            when(was_customer, col("earlier_segment"))
            .otherwise("New")
            .alias("from_segment"),
            col("present_segment").alias("to_segment"),
        )
        .agg(
            count("*").alias("customers"),
            F.sum(col("present.monetary") - col("earlier.monetary")).alias(
                "revenue_since"
            ),
        )
    )


def segment_category_mix(orders: DataFrame) -> DataFrame:
    """Aggregate customers, orders, revenue and returns by segment and category."""
    total_cols = ("total_orders", "total_revenue", "total_returns")
    # Pre-aggregate by customer and category so that large accounts cannot skew the join.
    purchases = (
        exclude_guest_orders(orders)
        .groupBy("customer_id", "category")
        .agg(
            measures.total_orders(), measures.total_revenue(), measures.total_returns()
        )
    )
    mix = (
        purchases.join(
            rfm_segments(orders).select("customer_id", "segment"), "customer_id"
        )
        .groupBy("segment", "category")
        .agg(count("*").alias("customers"), *measures.sum_columns(*total_cols))
    )
    segment_revenue = F.sum("total_revenue").over(Window.partitionBy("segment"))
    return mix.withColumn(
        "share_pct", measures.percent(col("total_revenue"), segment_revenue)
    )
