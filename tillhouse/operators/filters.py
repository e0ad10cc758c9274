"""Filtering, sorting and listing orders."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, row_number

ANY_STATUS = "All"

RECENT_ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "product_name",
    "category",
    "city",
    "amount",
    "status",
    "payment_method",
    "order_date",
)


@dataclass(frozen=True)
class OrderFilter:
    """Order filter conditions, combined with AND. Dates are inclusive; strings must match exactly.

    None, an empty list or the status 'All' disables a condition. A null column value never matches
    an enabled condition.
    """

    date_from: date | None = None
    date_to: date | None = None
    categories: Sequence[str] | None = None
    cities: Sequence[str] | None = None
    status: str | None = None

    def apply(self, orders: DataFrame) -> DataFrame:
        """Return the matching orders, unsorted."""
        conditions = self._date_conditions(has_month="month" in orders.columns)
        if self.categories:
            conditions.append(col("category").isin(list(self.categories)))
        if self.cities:
            conditions.append(col("city").isin(list(self.cities)))
        if self.status and self.status != ANY_STATUS:
            conditions.append(col("status") == self.status)
        for condition in conditions:
            orders = orders.filter(condition)
        return orders

    def _date_conditions(self, has_month: bool) -> list[Column]:
        date_filters, partition_filters = [], []
        if self.date_from:
            date_filters.append(col("order_date") >= self.date_from)
            partition_filters.append(col("month") >= self.date_from.isoformat()[:7])
        if self.date_to:
            date_filters.append(col("order_date") <= self.date_to)
            partition_filters.append(col("month") <= self.date_to.isoformat()[:7])
        # The fact table is partitioned by month, and Spark cannot prune partitions by date alone.
        return date_filters + partition_filters if has_month else date_filters


def newest_first_ordering() -> list[Column]:
    """Return the sort keys for all order lists; `order_id` breaks ties deterministically."""
    return [desc("order_date"), asc("order_id")]


def sort_newest_first(orders: DataFrame) -> DataFrame:
    """Sort by date descending, then id ascending. Skewed dates are range-partitioned by id."""
    return orders.orderBy(newest_first_ordering())


def filter_orders(orders: DataFrame, selection: OrderFilter) -> DataFrame:
    """Return all orders that match the filter, newest first."""
    return sort_newest_first(selection.apply(orders))


def _get_latest_orders(orders: DataFrame, count: int) -> DataFrame:
    # Find the cutoff date by reading only the date column. Filtering on it then lets the scan of
    # the remaining columns skip files that contain only older orders.
    latest_dates = orders.select("order_date").orderBy(desc("order_date")).limit(count)
    candidates = orders.filter(
        col("order_date") >= latest_dates.agg(F.min("order_date")).scalar()
    )
    return candidates.orderBy(newest_first_ordering()).limit(count)


def recent_orders(orders: DataFrame, count: int = 20) -> DataFrame:
    """Return the latest `count` orders with the columns of the dashboard's order list."""
    return _get_latest_orders(orders.select(*RECENT_ORDER_COLUMNS), count)


def export_preview(
    orders: DataFrame, selection: OrderFilter, count: int = 50
) -> DataFrame:
    """Return the first `count` rows of an export, with row numbers and the total match count."""
    matching = selection.apply(orders)
    return _get_latest_orders(matching, count).select(
        row_number().over(Window.orderBy(newest_first_ordering())).alias("row_no"),
        matching.agg(F.count("*")).scalar().alias("match_count"),
        "*",
    )
