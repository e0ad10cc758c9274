"""Derived tables stored alongside the star schema: cleaned orders and order status history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.operators.cleaning import clean_orders
from tillhouse.operators.statuses import build_status_intervals
from tillhouse.sources.store import TableStore

CLEAN_ORDERS = "clean_orders"
STATUS_HISTORY = "order_status_history"


def write_clean_orders(
    store: TableStore, history: DataFrame, geography: DataFrame
) -> DataFrame:
    """Overwrite the table of cleaned and flagged orders and return the stored rows."""
    with store.release() as release:
        return release.replace(CLEAN_ORDERS, clean_orders(history, geography))


def write_status_history(store: TableStore, feed: DataFrame) -> DataFrame:
    """Rebuild the status history table from the full feed and return the stored rows."""
    with store.release() as release:
        return release.replace(STATUS_HISTORY, build_status_intervals(feed))
