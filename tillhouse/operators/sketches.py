"""Approximate aggregates using fixed-size sketches, for when exact results are too expensive."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    trunc,
)

from tillhouse.functions import calendar, measures
from tillhouse.operators.customers import exclude_guest_orders

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
REGISTER_BITS = 14

# A frequent-items sketch with k counters has a count error of at most 3.5 / k of all rows.
FREQUENT_ITEMS_ERROR = 3.5


def daily_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Return non-guest order counts and a HyperLogLog sketch of `buyers` per day and category."""
    buyer_sketch = hll_sketch_agg("customer_id", REGISTER_BITS).alias("buyers")
    grouped = exclude_guest_orders(orders).groupBy("order_date", "category")
    return grouped.agg(measures.total_orders(), buyer_sketch)


def approx_unique_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers from daily sketches, cubed by month and category."""
    merge_aggs = (
        *measures.sum_columns("total_orders"),
        hll_union_agg("buyers").alias("buyers"),
    )
    grains = array(*map(lit, ("month_category", "month", "category", "total")))
    return (
        sketches.groupBy(calendar.month_label("order_date").alias("month"), "category")
        .agg(*merge_aggs)
        .cube("month", "category")
        .agg(grains[grouping_id().cast("int")].alias("grain"), *merge_aggs)
        .select(
            "grain",
            "month",
            "category",
            "total_orders",
            hll_sketch_estimate("buyers").alias("approx_customers"),
        )
    )


def approx_order_value_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 1_000
) -> DataFrame:
    """Estimate order value percentiles per month and category, within 1 / `accuracy` in rank."""
    quantiles = percentile_approx(
        "amount", [percent / 100 for percent in percentiles], accuracy
    )
    percentile_cols = (
        quantiles[i].alias(f"p{percent}_amount")
        for i, percent in enumerate(percentiles)
    )
    return (
        orders.groupBy(trunc("order_date", "month").alias("month"), "category")
        .agg(measures.total_orders(), *percentile_cols)
        .withColumn("month", calendar.month_label("month"))
    )


def approx_best_sellers(
    orders: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find products with at least `min_share` of a month's orders, using a frequent-items sketch.

    This avoids keeping a count for every product. All qualifying products are returned, and none
    with a share below `min_share - tolerance`.
    """
    # The count error is under half the tolerance, so a midpoint threshold meets both guarantees.
    num_counters = math.ceil(FREQUENT_ITEMS_ERROR / (tolerance / 2))
    threshold = min_share - tolerance / 2
    max_items = min(num_counters, math.ceil(1 / (min_share - tolerance)))
    top_products = call_function(
        "approx_top_k", col("product_id"), lit(max_items), lit(num_counters)
    )
    return (
        orders.filter(col("product_id").isNotNull())
        .groupBy(trunc("order_date", "month").alias("month"))
        .agg(count("*").alias("month_orders"), top_products.alias("heaviest"))
        .select("month", "month_orders", inline("heaviest"))
        .filter(col("count") >= threshold * col("month_orders"))
        .select(
            calendar.month_label("month").alias("month"),
            col("item").alias("product_id"),
            "month_orders",
            col("count").alias("approx_orders"),
        )
    )
