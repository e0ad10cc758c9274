"""Plans that run each streaming job until all available input files are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.store import TableStore
from tillhouse.streaming import orders, visits
from tillhouse.streaming.jobs import read_live_table, start_live_table


def _run_stream_to_completion(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    store = TableStore.scratch(spark, table)
    start_live_table(table, data_dir, store).awaitTermination()
    return read_live_table(table, store)


def stream_order_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order message stream and return the current state of each order."""
    id_columns = ("order_id", "message_id", "customer_id", "product_id")
    return _run_stream_to_completion(spark, data_dir, orders.CURRENT_ORDERS).select(
        *id_columns, "order_date", "city", "status", "tier", "category", "amount"
    )


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals per customer from the order message stream."""
    return _run_stream_to_completion(spark, data_dir, orders.CUSTOMER_TOTALS)


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly revenue report from the order history stream."""
    return _run_stream_to_completion(spark, data_dir, orders.MONTHLY_REVENUE)


def stream_ab_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative end-of-day A/B test statistics from the order history stream."""
    return _run_stream_to_completion(spark, data_dir, orders.AB_MONITOR)


def stream_hourly_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and visitors per hour and funnel stage from the visit event stream."""
    return _run_stream_to_completion(spark, data_dir, visits.HOURLY_STAGES)


def stream_visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the visit event stream by visitor."""
    return _run_stream_to_completion(spark, data_dir, visits.SESSIONS)


def stream_cart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the abandoned-cart reminders that are due from the visit event stream."""
    return _run_stream_to_completion(spark, data_dir, visits.REMINDERS)
