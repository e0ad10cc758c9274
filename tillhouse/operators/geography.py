"""Sales and delivery metrics by geography."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    desc,
    first,
    grouping,
    lag,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from tillhouse.functions import calendar, measures


def _revenue_desc_ordering() -> list[Column]:
    return [desc("total_revenue"), asc_nulls_last("city")]


def city_performance(orders: DataFrame) -> DataFrame:
    """Return revenue, delivery time, returns and customers per city, highest revenue first.

    Cities change tier over time, so each uses the state, zone and tier with the most orders.
    """
    geo_cols = ("state", "zone", "tier")
    is_geo_row = col("is_place")
    metric_cols = (
        "total_orders",
        "total_revenue",
        "total_returns",
        "days",
        "deliveries",
    )
    # A single scan yields one row per (city, state, zone, tier) and one per (city, customer).
    grouped = orders.groupingSets(
        [["city", *geo_cols], ["city", "customer_id"]], "city", *geo_cols, "customer_id"
    ).agg(
        (grouping("customer_id") == 1).alias("is_place"),
        measures.total_orders(),
        measures.total_revenue(),
        measures.total_returns(),
        F.sum("delivery_days").alias("days"),
        F.count("delivery_days").alias("deliveries"),
    )
    ratios = measures.ratio_metrics()
    # Strings in an aggregation buffer force a sort-based aggregate, so count customers before
    # choosing the city's state, zone and tier.
    return (
        grouped.groupBy("city", is_geo_row, struct(*geo_cols).alias("place"))
        .agg(
            *measures.sum_columns(*metric_cols),
            F.count("customer_id").alias("unique_customers"),
        )
        .groupBy("city")
        .agg(
            measures.top_name_by("place", when(is_geo_row, col("total_orders"))).alias(
                "place"
            ),
            *(
                measures.sum_where(is_geo_row, col(name)).alias(name)
                for name in metric_cols
            ),
            *measures.sum_columns("unique_customers"),
        )
        .select(
            "city",
            "place.*",
            "total_orders",
            "total_revenue",
            ratios["avg_order_value"].alias("avg_order_value"),
            F.round(try_divide("days", "deliveries"), 2).alias("avg_delivery_days"),
            ratios["return_rate_pct"].alias("return_rate_pct"),
            "unique_customers",
        )
        .orderBy(_revenue_desc_ordering())
    )


def top_cities(orders: DataFrame, count: int = 15) -> DataFrame:
    """Return the top `count` cities by revenue."""
    return city_performance(orders).limit(count)


def geo_highlights(cities: DataFrame) -> DataFrame:
    """Summarize a city report: top city by revenue, fastest city and mean delivery across cities."""
    delivery_days = col("avg_delivery_days")
    return cities.agg(
        measures.top_name_by("city", col("total_revenue")).alias("top_city"),
        F.max("total_revenue").alias("top_revenue"),
        F.count("*").alias("city_count"),
        measures.top_name_by("city", -delivery_days).alias("fastest_city"),
        F.min(delivery_days).alias("fastest_days"),
        avg(delivery_days).alias("avg_delivery_days"),
    ).filter(col("city_count") > 0)


def geo_rollup(orders: DataFrame) -> DataFrame:
    """Roll up orders, revenue, returns and exact customer counts by city, state, zone and country.

    A distinct count in a rollup would shuffle every customer once per level. Instead, sort each
    customer's few locations, flag the first row within each area, and sum the flags.
    """
    hierarchy = ("zone", "state", "city")
    levels = ("total", "zone", "state", "city")
    metric_cols = ("total_orders", "total_revenue", "total_returns")
    customer_window = Window.partitionBy("customer_id").orderBy(*hierarchy)
    is_first = [row_number().over(customer_window) == 1]
    for geo_col in hierarchy:
        is_first.append(
            is_first[-1] | ~lag(geo_col).over(customer_window).eqNullSafe(col(geo_col))
        )
    first_row_flags = {
        f"new_in_{level}": (col("customer_id").isNotNull() & condition).cast("int")
        for level, condition in zip(levels, is_first)
    }
    cities = (
        orders.groupBy("customer_id", *hierarchy)
        .agg(
            measures.total_orders(), measures.total_revenue(), measures.total_returns()
        )
        .withColumns(first_row_flags)
        .groupBy(*hierarchy)
        .agg(*measures.sum_columns(*metric_cols, *first_row_flags))
    )
    level_index = sum(1 - grouping(name) for name in hierarchy)
    return (
        cities.rollup(*hierarchy)
        .agg(
            lit(list(levels))[level_index].alias("geo_level"),
            *measures.sum_columns(*metric_cols),
            array(*map(F.sum, first_row_flags))[level_index].alias("unique_customers"),
        )
        .select("geo_level", *hierarchy, *metric_cols, "unique_customers")
    )


def top_products_per_city(orders: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` products by revenue per city and month, with their revenue share."""
    group_keys = ("city", "month_no")
    product_orders = orders.filter(col("product_id").isNotNull()).withColumn(
        "month_no", calendar.month_number("order_date")
    )
    # The row with a null product_id is the city-month subtotal, and is ranked first.
    rank_window = Window.partitionBy(*group_keys).orderBy(
        col("product_id").isNotNull(), desc("total_revenue"), "product_id"
    )
    # Spark also applies the rank filter before the window's shuffle, so each task shuffles
    # only a few rows even for a very large city.
    ranked = (
        product_orders.groupingSets(
            [[*group_keys, "product_id"], group_keys], *group_keys, "product_id"
        )
        .agg(measures.total_orders(), measures.total_revenue())
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= count + 1)
        .withColumn("market_revenue", first("total_revenue").over(rank_window))
        .withColumn("product_rank", col("place") - 1)
    )
    return ranked.filter(col("product_rank") > 0).select(
        "city",
        calendar.month_number_to_label(col("month_no")).alias("month"),
        "product_rank",
        "product_id",
        "total_orders",
        "total_revenue",
        measures.percent(col("total_revenue"), col("market_revenue")).alias(
            "share_pct"
        ),
    )


def tier_delivery_performance(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return delivery times per city tier and month, with exact percentiles to show the long tail.

    Percentiles come from a histogram of whole days, so a group's orders are never buffered together.
    """
    days = col("delivery_days")
    deliveries = col("total_orders")
    tier_month_window = Window.partitionBy("tier", "month_no")
    histogram = (
        orders.filter(days.isNotNull())
        .groupBy("tier", calendar.month_number("order_date").alias("month_no"), days)
        .agg(measures.total_orders(), measures.total_returns())
        .withColumns(
            {
                "no_slower": F.sum(deliveries).over(tier_month_window.orderBy(days)),
                "in_group": F.sum(deliveries).over(tier_month_window),
            }
        )
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = col("no_slower") * 100 >= col("in_group") * percent
        return F.min(when(reaches_percentile, days)).alias(f"p{percent}_days")

    return (
        histogram.groupBy("tier", "month_no")
        .agg(
            F.sum(deliveries).alias("deliveries"),
            (F.sum(days * deliveries) / F.sum(deliveries)).alias("avg_days"),
            *map(percentile, percentiles),
            measures.percent(F.sum("total_returns"), F.sum(deliveries)).alias(
                "return_rate_pct"
            ),
        )
        .withColumn("month_no", calendar.month_number_to_label(col("month_no")))
        .withColumnRenamed("month_no", "month")
    )
