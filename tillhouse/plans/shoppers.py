"""Clickstream and shopping cart analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import attribution, carts, funnel, identity, visits
from tillhouse.sources.landing import read_orders, read_table


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the visit-to-purchase conversion funnel for the last 30 days."""
    return funnel.conversion_funnel(read_table(spark, data_dir, "visit_events"))


def funnel_by_traffic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same-day conversion funnel by traffic source and month."""
    return funnel.funnel_by_traffic_source(read_table(spark, data_dir, "visit_events"))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily count and value of abandoned carts."""
    events = read_table(spark, data_dir, "visit_events")
    return funnel.cart_abandonment(
        events, read_table(spark, data_dir, "product_snapshot")
    )


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize all landed events in a single batch, e.g. for a backfill."""
    return visits.visitor_sessions(read_table(spark, data_dir, "visit_events"))


def monthly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sessions, session growth, visitors and buyers by month."""
    return visits.monthly_traffic(visitor_sessions(spark, data_dir))


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each month's purchases to traffic sources using a 30-day lookback over visits."""
    return attribution.purchase_attribution(read_table(spark, data_dir, "visit_events"))


def unique_visitor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices into individuals or households based on shared customer accounts."""
    return identity.visitor_groups(read_table(spark, data_dir, "visit_events"))


def cart_to_order_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products in each fetched cart that were ordered within the next seven days."""
    cart_pages = read_table(spark, data_dir, "cart_pages")
    return carts.cart_to_order_conversion(cart_pages, read_orders(spark, data_dir))


def frequent_cart_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets in carts as candidates for product bundles."""
    return carts.find_frequent_itemsets(read_table(spark, data_dir, "cart_pages"))
