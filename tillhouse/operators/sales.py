"""Sales KPIs and breakdowns by month, week, payment method and status."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    lit,
    trunc,
    try_divide,
    weekofyear,
    when,
)

from tillhouse.functions import calendar, measures
from tillhouse.functions.rounding import round_scaled
from tillhouse.operators.filters import OrderFilter
from tillhouse.operators.ranking import with_share_of_total


def kpi_summary(
    orders: DataFrame, date_from: date | None = None, date_to: date | None = None
) -> DataFrame:
    """Return one row of KPIs. The date filter applies only when both bounds are given."""
    if date_from and date_to:
        orders = OrderFilter(date_from, date_to).apply(orders)
    return orders.agg(
        *measures.sales_metrics(),
        measures.unique_customers(),
        measures.return_rate("return_rate"),
        measures.rounded_mean("delivery_days").alias("avg_delivery_days"),
        measures.rounded_mean("discount_pct").alias("avg_discount"),
    )


def kpi_comparison(
    orders: DataFrame, current_period: OrderFilter, previous_period: OrderFilter
) -> DataFrame:
    """Compare each KPI between two periods, with the absolute and percentage change."""
    current, previous = (
        kpi_summary(order_filter.apply(orders)).withColumn("is_current", lit(flag))
        for order_filter, flag in ((current_period, True), (previous_period, False))
    )
    is_current = col("is_current")
    value = col("value")
    change = col("current_value") - col("earlier_value")
    return (
        current.union(previous)
        .unpivot("is_current", None, "kpi", "value")
        .groupBy("kpi")
        .agg(
            F.max(when(is_current, value)).alias("current_value"),
            F.max(when(~is_current, value)).alias("earlier_value"),
        )
        .withColumns(
            {
                "change": change,
                "change_pct": measures.percent(change, col("earlier_value")),
            }
        )
    )


def period_growth(
    orders: DataFrame, num_recent: int = 25_000, basis: str = "total"
) -> DataFrame:
    """Compute revenue and order growth against a baseline period.

    The baseline ends the day before the latest `num_recent` orders begin. With `basis='total'`
    all orders are compared with the baseline, which gives cumulative growth. With `basis='recent'`
    only the orders after the baseline are, so flat sales show no growth. Growth is 0 if the
    baseline is empty.
    """
    if basis not in ("total", "recent"):
        raise ValueError(f"The basis is 'total' or 'recent', not {basis!r}.")
    daily = orders.groupBy("order_date").agg(
        measures.total_orders(), measures.total_revenue()
    )
    # The window runs over daily totals, so finding the cutoff does not sort individual orders.
    later_days = Window.orderBy(desc("order_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    later_orders = coalesce(F.sum("total_orders").over(later_days), lit(0))
    is_baseline = col("is_earlier")
    all_days = lit(True)
    totals = daily.withColumn("is_earlier", later_orders >= num_recent).agg(
        F.min(when(~is_baseline, col("order_date"))).alias("cutoff_date"),
        measures.sum_where(all_days, col("total_orders")).alias("total_orders"),
        measures.sum_where(all_days, col("total_revenue")).alias("total_revenue"),
        measures.sum_where(is_baseline, col("total_orders")).alias("prev_orders"),
        measures.sum_where(is_baseline, col("total_revenue")).alias("prev_revenue"),
    )

    def growth_pct(metric: str) -> Column:
        total = col(f"total_{metric}")
        baseline = col(f"prev_{metric}")
        current = total if basis == "total" else total - baseline
        change = round_scaled(try_divide(current - baseline, baseline) * 100, 1)
        return coalesce(change, lit(0.0)).alias(f"{metric}_growth")

    return totals.select("*", growth_pct("revenue"), growth_pct("orders"))


def monthly_report(totals: DataFrame) -> DataFrame:
    """Build the monthly report from orders, revenue, returns and customers per `month_start`."""
    return totals.withColumns(measures.ratio_metrics()).select(
        calendar.month_label("month_start").alias("month"),
        calendar.month_name("month_start").alias("month_name"),
        "total_orders",
        "total_revenue",
        "avg_order_value",
        "total_returns",
        "return_rate_pct",
        "unique_customers",
    )


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate orders, revenue, returns and unique customers by month, oldest first."""
    totals = orders.groupBy(trunc("order_date", "month").alias("month_start")).agg(
        measures.total_orders(),
        measures.total_revenue(),
        measures.total_returns(),
        measures.unique_customers(),
    )
    return monthly_report(totals).orderBy("month")


def weekly_trend(orders: DataFrame, iso_year: bool = False) -> DataFrame:
    """Aggregate orders and revenue by ISO week and calendar year (ISO year if `iso_year`)."""
    return (
        orders.groupBy(
            calendar.week_year("order_date", iso_year).alias("year"),
            weekofyear("order_date").alias("week"),
        )
        .agg(*measures.sales_metrics())
        .orderBy("year", "week")
    )


def payment_summary(orders: DataFrame) -> DataFrame:
    """Return revenue and share of orders per payment method, most used first."""
    return (
        orders.groupBy("payment_method")
        .agg(*measures.sales_metrics())
        .transform(with_share_of_total, "total_orders", "pct_of_orders")
        .withColumn("pct_of_orders", F.round("pct_of_orders", 2))
        .orderBy(desc("total_orders"), asc_nulls_last("payment_method"))
    )


def status_breakdown(orders: DataFrame) -> DataFrame:
    """Return the count and percentage of orders in each status."""
    counts = orders.groupBy("status").agg(count("*").alias("order_count"))
    return with_share_of_total(counts, "order_count", "pct")
