"""Plans for evaluating the shop's A/B experiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import experiment_checks, experiments
from tillhouse.sources.landing import read_orders, read_table


def ab_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order metrics per experiment arm."""
    return experiments.group_summary(read_orders(spark, data_dir))


def ab_descriptives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics for each metric in both arms."""
    return experiments.descriptive_stats(read_orders(spark, data_dir))


def welch_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on the difference in arm means for each metric."""
    return experiments.welch_t_test(read_orders(spark, data_dir))


def mann_whitney_u(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Mann-Whitney U test between the arms for each metric."""
    return experiments.mann_whitney_u(read_orders(spark, data_dir))


def ab_effect_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effect size (Cohen's d and lift) for each metric."""
    return experiments.effect_size(read_orders(spark, data_dir))


def ab_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full A/B analysis of order value, including a text interpretation."""
    return experiments.ab_test(read_orders(spark, data_dir))


def ab_test_all_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test results and winner for all four metrics, one row per metric."""
    results = experiments.ab_test(read_orders(spark, data_dir), experiments.METRICS)
    return results.drop(
        "std_a", "std_b", "median_a", "median_b", "confidence", "interpretation"
    )


def ab_test_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test order value within each segment, correcting for multiple comparisons."""
    return experiments.ab_test_by_segment(read_orders(spark, data_dir))


def ab_test_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare arm means with standard errors clustered by customer."""
    return experiment_checks.clustered_test(read_orders(spark, data_dir))


def ab_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each month for a sample ratio mismatch between the arms."""
    return experiment_checks.check_arm_balance(read_orders(spark, data_dir))


def ab_bootstrap_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each metric's lift with a 95% confidence interval from 1,000 bootstrap resamples."""
    return experiment_checks.bootstrap_lift(read_orders(spark, data_dir))


def ab_conversion_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the checkout-to-purchase conversion rate differs between the arms."""
    return experiment_checks.conversion_test(
        read_table(spark, data_dir, "visit_events")
    )
