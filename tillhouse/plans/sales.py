"""Sales reports over the order history."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import measures
from tillhouse.operators import filters, geography, products, sales
from tillhouse.operators.ranking import with_share_of_total
from tillhouse.plans.periods import FINANCIAL_YEAR, PREVIOUS_YEAR, SECOND_HALF_YEAR
from tillhouse.sources.landing import read_orders, read_table

# Delivered orders for the top categories in the key markets.
KEY_MARKET_DELIVERIES = replace(
    FINANCIAL_YEAR,
    categories=("Electronics", "Apparel - Men", "Apparel - Women"),
    cities=("Velmanthe", "Quorovik", "Tarvessa", "D'Quarro"),
    status="Delivered",
)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs for the financial year."""
    orders = read_orders(spark, data_dir)
    return sales.kpi_summary(orders, FINANCIAL_YEAR.date_from, FINANCIAL_YEAR.date_to)


def kpi_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each KPI for the financial year with the previous year."""
    return sales.kpi_comparison(
        read_orders(spark, data_dir), FINANCIAL_YEAR, PREVIOUS_YEAR
    )


def period_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the growth in order count and revenue from the latest 25,000 orders."""
    return sales.period_growth(read_orders(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, revenue, returns and unique customers by month."""
    return sales.monthly_revenue(read_orders(spark, data_dir))


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by week."""
    return sales.weekly_trend(read_orders(spark, data_dir))


def payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and share of orders by payment method."""
    return sales.payment_summary(read_orders(spark, data_dir))


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of orders by status."""
    return sales.status_breakdown(read_orders(spark, data_dir))


def channel_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each traffic source's share of total revenue."""
    revenue = (
        read_orders(spark, data_dir)
        .groupBy("traffic_source")
        .agg(measures.total_revenue())
    )
    return with_share_of_total(revenue, "total_revenue")


def recent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent orders."""
    return filters.recent_orders(read_orders(spark, data_dir))


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year's delivered electronics and apparel orders in key markets, newest first."""
    return filters.filter_orders(read_orders(spark, data_dir), KEY_MARKET_DELIVERIES)


def export_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 rows and total row count of an export for the second half-year."""
    return filters.export_preview(read_orders(spark, data_dir), SECOND_HALF_YEAR)


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, discounts, returns, unique customers and products by category."""
    return products.category_summary(read_orders(spark, data_dir))


def category_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories with the highest revenue, return rate and average order value."""
    return products.category_highlights(category_summary(spark, data_dir))


def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's share of total revenue."""
    return products.category_revenue_share(read_orders(spark, data_dir))


def category_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, revenue share, and MoM and YoY growth by category."""
    return products.category_monthly_growth(read_orders(spark, data_dir))


def format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the category summary metrics as display labels."""
    return products.format_report(category_summary(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 product names by revenue."""
    return products.top_products(read_orders(spark, data_dir))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, return rate and rating for every product in the catalogue or order history."""
    snapshot = read_table(spark, data_dir, "product_snapshot")
    return products.product_performance(read_orders(spark, data_dir), snapshot)


def city_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, delivery time, returns and unique customers by city."""
    return geography.city_performance(read_orders(spark, data_dir))


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 cities by revenue."""
    return geography.top_cities(read_orders(spark, data_dir))


def geo_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities with the highest revenue and the fastest delivery among the top 15."""
    return geography.geo_highlights(top_cities(spark, data_dir))


def geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales and unique customers at the city, state, zone and country levels."""
    return geography.geo_rollup(read_orders(spark, data_dir))


def top_products_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by revenue for each city and month."""
    return geography.top_products_per_city(read_orders(spark, data_dir))


def tier_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, p50, p90 and p99 delivery times by city tier and month."""
    return geography.tier_delivery_performance(read_orders(spark, data_dir))
