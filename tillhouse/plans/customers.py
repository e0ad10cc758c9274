"""Plans for customer purchase history, RFM segmentation and cohort analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import cohorts, customers, quantiles, ranking, rfm
from tillhouse.plans.periods import END_OF_FIRST_HALF
from tillhouse.session import checkpoint
from tillhouse.sources.landing import read_orders


def customer_rfm_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order count, spend, order dates, categories and returns per customer."""
    return customers.purchase_history(read_orders(spark, data_dir))


def frequency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by ascending order count, breaking ties by customer ID."""
    activity = rfm.customer_activity(read_orders(spark, data_dir))
    frequencies = activity.select("customer_id", "frequency")
    return ranking.with_rank(
        frequencies, ["frequency", "customer_id"], "frequency_rank"
    )


def spend_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer an exact spend quintile from 1 to 5."""
    activity = rfm.customer_activity(read_orders(spark, data_dir))
    spend = checkpoint(activity.select("customer_id", "monetary"))
    return quantiles.with_quantile_score(spend, "monetary", "spend_quintile")


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's full purchase history with the three RFM scores."""
    orders = customers.exclude_guest_orders(read_orders(spark, data_dir))
    return rfm.rfm_scores(customers.purchase_history(orders))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM scores and the resulting segment."""
    return rfm.rfm_segments(read_orders(spark, data_dir))


def rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer count, average RFM metrics and revenue per segment."""
    return rfm.segment_summary(rfm_segments(spark, data_dir))


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of customers in each of the six segments."""
    return rfm.segment_distribution(rfm_segments(spark, data_dir))


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transitions between segments during the second half of the year."""
    return rfm.segment_migration(read_orders(spark, data_dir), END_OF_FIRST_HALF)


def segment_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases and returns by segment and category."""
    return rfm.segment_category_mix(read_orders(spark, data_dir))


def customer_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by descending spend, with their cumulative share of revenue."""
    return customers.revenue_rank(read_orders(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and trailing 30-day active customers and revenue."""
    return customers.rolling_active_customers(read_orders(spark, data_dir))


def assign_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each customer order with its cohort and the months since the cohort started."""
    orders = read_orders(spark, data_dir)
    return cohorts.assign_cohorts(
        orders.select("order_id", "customer_id", "order_date")
    )


def cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active customers per cohort and monthly period."""
    return cohorts.cohort_counts(read_orders(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention percentage per cohort and monthly period."""
    return cohorts.cohort_retention(read_orders(spark, data_dir))


def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the full retention table to one column per monthly period."""
    return cohorts.cohort_matrix(read_orders(spark, data_dir))


def cohort_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention matrix for the first eight months of the first eight cohorts."""
    return cohorts.cohort_heatmap(read_orders(spark, data_dir))


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative revenue per customer by cohort and monthly period."""
    return cohorts.cohort_revenue(read_orders(spark, data_dir))


def cohort_retention_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a retention curve for each acquisition channel."""
    return cohorts.retention_by_source(read_orders(spark, data_dir))
