"""Metric definitions shared across reports.

Orders are included regardless of status, so revenue includes returned and cancelled orders.
Averages ignore nulls and are rounded to two decimal places, half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)


def is_returned(status_col: str = "status") -> Column:
    """Check whether an order was returned. A null status evaluates to false."""
    return col(status_col).eqNullSafe("Returned")


def percent(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` as an unrounded percentage of `denominator`, or null if that is 0."""
    return try_divide(numerator * 100.0, denominator)


def sum_where(condition: Column, value: Column) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if there are none."""
    return coalesce(F.sum(when(condition, value)), lit(0))


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column under its original name, for rolling up pre-aggregated totals."""
    return [F.sum(name).alias(name) for name in columns]


def rounded_mean(column: str) -> Column:
    """Return the mean of a column, rounded to two decimal places for reporting."""
    return F.round(avg(column), 2)


def total_orders() -> Column:
    """Count orders."""
    return count("*").alias("total_orders")


def total_revenue() -> Column:
    """Sum order amounts, in rupees."""
    return F.sum("amount").alias("total_revenue")


def sales_metrics() -> list[Column]:
    """Return the base metrics of most reports: order count, revenue and average order value."""
    return [
        total_orders(),
        total_revenue(),
        rounded_mean("amount").alias("avg_order_value"),
    ]


def total_returns() -> Column:
    """Count returned orders."""
    return count_if(is_returned()).alias("total_returns")


def return_rate(name: str = "return_rate_pct") -> Column:
    """Compute the percentage of orders that were returned."""
    return F.round(percent(count_if(is_returned()), count("*")), 2).alias(name)


def unique_customers() -> Column:
    """Count distinct customers exactly. Guests have a null ID and are excluded."""
    return count_distinct("customer_id").alias("unique_customers")


def ratio_metrics() -> dict[str, Column]:
    """Derive average order value and return rate from order, revenue and return totals."""
    order_count = col("total_orders")
    return {
        "avg_order_value": F.round(try_divide("total_revenue", order_count), 2),
        "return_rate_pct": F.round(percent(col("total_returns"), order_count), 2),
    }


def top_name_by(name: str, metric: Column) -> Column:
    """Return `name` from the row with the highest `metric`. Ties sort by name, nulls last."""
    sort_key = struct(-metric, col(name).isNull(), col(name))
    return min_by(name, when(metric.isNotNull(), sort_key))
