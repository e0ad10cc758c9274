"""Cohort analysis: monthly retention and revenue of customers grouped by first order month.

`period_number` is the number of calendar months since the cohort month. Every window here runs over
one customer's monthly rows or the cohort-by-period table, so the date range bounds its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    map_from_entries,
    min_by,
    rint,
    sequence,
    struct,
    try_element_at,
    when,
)

from tillhouse.functions import calendar, measures
from tillhouse.operators.customers import exclude_guest_orders
from tillhouse.operators.joins import join_lookup
from tillhouse.session import checkpoint


def _order_month() -> Column:
    return calendar.month_number("order_date")


def _cohort_month() -> Column:
    return calendar.month_number_to_label(col("cohort_no")).alias("cohort_month")


def _retention_pct(active: Column, cohort_size: Column) -> Column:
    return rint(active / cohort_size * 1000) / 10


def _aggregate_customer_months(orders: DataFrame, aggregate: Column) -> DataFrame:
    """Aggregate orders by customer and month, adding `cohort_no` and `period_number`."""
    return (
        exclude_guest_orders(orders)
        .groupBy("customer_id", _order_month().alias("month_no"))
        .agg(aggregate)
        .withColumn(
            "cohort_no", F.min("month_no").over(Window.partitionBy("customer_id"))
        )
        .withColumn("period_number", col("month_no") - col("cohort_no"))
    )


def _aggregate_cohort_periods(orders: DataFrame) -> DataFrame:
    """Return active `customers` and `revenue` for each cohort and period that has orders."""
    return (
        _aggregate_customer_months(orders, F.sum("amount").alias("revenue"))
        .groupBy("cohort_no", "period_number")
        .agg(count("*").alias("customers"), F.sum("revenue").alias("revenue"))
    )


def _aggregate_cohorts(orders: DataFrame, metric_col: str) -> DataFrame:
    """Return each cohort's size, a map of `metric_col` by period, and the periods to report."""
    period = col("period_number")
    global_window = Window.partitionBy()
    cohort_periods = _aggregate_cohort_periods(orders).withColumns(
        {
            "periods_seen": array_sort(collect_set(period).over(global_window)),
            "last_month_no": F.max(col("cohort_no") + period).over(global_window),
        }
    )
    return cohort_periods.groupBy("cohort_no", "periods_seen").agg(
        min_by("customers", period).alias("cohort_size"),
        map_from_entries(collect_list(struct(period, metric_col))).alias("by_period"),
        F.max(col("last_month_no") - col("cohort_no")).alias("last_period"),
    )


def _value_for_period(period: Column) -> Column:
    return coalesce(try_element_at("by_period", period), lit(0))


def assign_cohorts(orders: DataFrame) -> DataFrame:
    """Return non-guest orders with `cohort_month` and `period_number` added."""
    orders = exclude_guest_orders(orders)
    first_months = orders.groupBy("customer_id").agg(
        F.min(_order_month()).alias("cohort_no")
    )
    return join_lookup(orders, first_months, ["customer_id"], "inner").select(
        *orders.columns,
        _cohort_month(),
        (_order_month() - col("cohort_no")).alias("period_number"),
    )


def cohort_counts(orders: DataFrame) -> DataFrame:
    """Count active customers by cohort and period, omitting periods with no activity."""
    return _aggregate_cohort_periods(orders).select(
        _cohort_month(), "period_number", "customers"
    )


def cohort_retention(orders: DataFrame, mask_future: bool = False) -> DataFrame:
    """Return each cohort's retention percentage for every period observed in any cohort.

    Periods that a cohort has not reached yet are 0, or null if `mask_future` is set.
    """
    period = col("period_number")
    active = _value_for_period(period)
    if mask_future:
        active = when(period <= col("last_period"), active)
    return (
        _aggregate_cohorts(orders, "customers")
        .withColumn("period_number", explode("periods_seen"))
        .select(
            _cohort_month(),
            period,
            active.alias("customers"),
            "cohort_size",
            _retention_pct(active, col("cohort_size")).alias("retention_pct"),
        )
    )


def cohort_matrix(orders: DataFrame, mask_future: bool = False) -> DataFrame:
    """Pivot `cohort_retention` to one row per cohort, with columns p0, p1, ..."""
    retention = checkpoint(cohort_retention(orders, mask_future))
    matrix = (
        retention.groupBy("cohort_month").pivot("period_number").max("retention_pct")
    )
    renames = {period: f"p{period}" for period in matrix.columns[1:]}
    return matrix.withColumnsRenamed(renames).orderBy("cohort_month")


def cohort_heatmap(orders: DataFrame, cohorts: int = 8, periods: int = 8) -> DataFrame:
    """Return the retention matrix of the earliest cohorts, always with `periods` period columns."""
    period_cols = (
        _retention_pct(_value_for_period(lit(period)), col("cohort_size")).alias(
            f"p{period}"
        )
        for period in range(periods)
    )
    earliest = (
        _aggregate_cohorts(orders, "customers").orderBy("cohort_no").limit(cohorts)
    )
    return earliest.select(_cohort_month(), *period_cols)


def cohort_revenue(orders: DataFrame) -> DataFrame:
    """Return each cohort's revenue per elapsed month, with cumulative and per-customer totals."""
    period = col("period_number")
    cumulative = F.sum(_value_for_period(period)).over(
        Window.partitionBy("cohort_no").orderBy(period)
    )
    return (
        _aggregate_cohorts(orders, "revenue")
        .withColumn("period_number", explode(sequence(lit(0), "last_period")))
        .select(
            _cohort_month(),
            period,
            "cohort_size",
            _value_for_period(period).alias("revenue"),
            cumulative.alias("cumulative_revenue"),
        )
        .withColumn(
            "revenue_per_customer", col("cumulative_revenue") / col("cohort_size")
        )
    )


def retention_by_source(orders: DataFrame) -> DataFrame:
    """Return retention by acquisition channel, among customers who have reached each period."""
    period = col("period_number")
    first_order = F.min(struct("order_date", "order_id", "traffic_source")).alias(
        "first_order"
    )
    first_source = F.min("first_order").over(Window.partitionBy("customer_id"))[
        "traffic_source"
    ]
    counts = (
        _aggregate_customer_months(orders, first_order)
        .withColumn("traffic_source", first_source)
        .groupBy("traffic_source", "cohort_no", period)
        .count()
    )
    # Period 0 contains the whole cohort, so its count is the denominator for every elapsed period.
    last_month = (
        exclude_guest_orders(orders)
        .agg(calendar.month_number(F.max("order_date")))
        .scalar()
    )
    end_period = when(period == 0, last_month - col("cohort_no")).otherwise(period)
    eligible = col("eligible_customers")
    active = col("active_customers")
    return (
        counts.withColumn("counted_in", explode(sequence(period, end_period)))
        .groupBy("traffic_source", "counted_in")
        .agg(
            measures.sum_where(period == 0, col("count")).alias("eligible_customers"),
            measures.sum_where(period == col("counted_in"), col("count")).alias(
                "active_customers"
            ),
        )
        .withColumnRenamed("counted_in", "period_number")
        .withColumn("retention_pct", measures.percent(active, eligible))
    )
