"""Plans for approximate aggregations and ML models, whose results are not exact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.models import (
    clusters,
    daily_revenue,
    outlook,
    recommendations,
    returns,
    uplift,
)
from tillhouse.operators import rfm, sketches
from tillhouse.plans.periods import START_OF_LAST_QUARTER
from tillhouse.sources.landing import read_orders
from tillhouse.sources.store import TableStore


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a buyer sketch per day and category, then estimate distinct buyers from them alone."""
    daily_sketches = sketches.daily_buyer_sketches(read_orders(spark, data_dir))
    with TableStore.scratch(spark, "sketches").release() as release:
        stored_sketches = release.replace("daily_buyers", daily_sketches)
    return sketches.approx_unique_customers(stored_sketches)


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores and segments using approximate quintiles."""
    return rfm.rfm_segments(read_orders(spark, data_dir), approximate=True).drop(
        "rfm_score"
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value by month and category."""
    return sketches.approx_order_value_quantiles(read_orders(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products account for at least 0.5% of a month's orders."""
    return sketches.approx_best_sellers(read_orders(spark, data_dir))


def robust_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier-robust trend to each city's daily revenue."""
    return daily_revenue.fit_robust_trend(read_orders(spark, data_dir))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into six clusters with k-means."""
    return clusters.cluster_customers(read_orders(spark, data_dir))


def return_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the return probability of each delivery in the last quarter."""
    return returns.score_return_risk(
        read_orders(spark, data_dir), START_OF_LAST_QUARTER
    )


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's purchase probability for the last quarter, as of its start."""
    return outlook.repeat_purchase(read_orders(spark, data_dir), START_OF_LAST_QUARTER)


def customer_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's spend for the last quarter, as of its start."""
    return outlook.customer_value(read_orders(spark, data_dir), START_OF_LAST_QUARTER)


def daily_revenue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's last 28 days of revenue from the preceding history."""
    return daily_revenue.forecast_daily_revenue(read_orders(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per customer, using only orders before the last quarter."""
    orders = read_orders(spark, data_dir)
    return recommendations.recommend_products(
        orders.filter(col("order_date") < START_OF_LAST_QUARTER)
    )


def ab_uplift_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the variant's predicted uplift per segment with that observed in the last quarter."""
    return uplift.uplift_by_segment(read_orders(spark, data_dir), START_OF_LAST_QUARTER)
