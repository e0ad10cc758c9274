"""Robustness checks for A/B tests, each relaxing an assumption of the standard t-test."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile,
    pmod,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillhouse import kernels
from tillhouse.functions import calendar, measures
from tillhouse.functions.distributions import normal_p_value
from tillhouse.functions.rounding import round_scaled
from tillhouse.operators.experiments import (
    ARMS,
    METRICS,
    SIGNIFICANCE_LEVEL,
    in_arm,
    filter_experiment_orders,
    is_significant,
    metric_value,
    value_counts,
)
from tillhouse.operators.funnel import filter_identified_events, stage_event_time
from tillhouse.session import checkpoint, get_shuffle_partitions

IMBALANCE_LEVEL = 0.001

# Distinct values per bootstrap shard. Each value draws one weight per resample and arm, so this
# bounds task memory.
VALUES_PER_SHARD = 1_000


def _with_z_test(
    df: DataFrame, z_score: Column, flag_col: str, level: float
) -> DataFrame:
    """Add a rounded two-sided `p_value` and a significance flag based on the unrounded value."""
    p_value = col("p_value")
    return df.withColumn("p_value", normal_p_value(z_score)).withColumns(
        {"p_value": round_scaled(p_value, 4), flag_col: is_significant(p_value, level)}
    )


def check_arm_balance(orders: DataFrame, level: float = IMBALANCE_LEVEL) -> DataFrame:
    """Test each month for sample ratio mismatch (50/50) and count customers seen in both arms."""
    n_a, n_b = col("n_a"), col("n_b")
    in_both_arms = col("customer_id").isNotNull() & (n_a > 0) & (n_b > 0)
    monthly_counts = (
        orders.groupBy(
            calendar.month_number("order_date").alias("month_no"), "customer_id"
        )
        .agg(
            *(count_if(in_arm(arm)).alias(f"n_{arm}") for arm in ARMS),
            measures.total_orders(),
        )
        .groupBy("month_no")
        .agg(
            F.sum(n_a).alias("n_a"),
            F.sum(n_b).alias("n_b"),
            F.sum(col("total_orders") - n_a - n_b).alias("n_other"),
            count_if(in_both_arms).alias("customers_in_both"),
        )
        .withColumn("chi_square", try_divide((n_a - n_b) ** 2, n_a + n_b))
    )
    # A chi-square with one degree of freedom is the square of a standard normal value.
    return _with_z_test(monthly_counts, sqrt("chi_square"), "imbalanced", level).select(
        calendar.month_number_to_label(col("month_no")).alias("month"),
        "n_a",
        "n_b",
        "n_other",
        "chi_square",
        "p_value",
        "imbalanced",
        "customers_in_both",
    )


def clustered_test(
    orders: DataFrame,
    metrics: Sequence[str] = METRICS,
    level: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Compare the arms' means using cluster-robust standard errors, clustered by customer.

    Orders from the same customer are correlated, which reduces the effective sample size. Each
    guest order is its own cluster.
    """
    orders = filter_experiment_orders(orders)
    sums, constants = [], []
    for metric in metrics:
        for arm in ARMS:
            value = when(in_arm(arm), metric_value(metric))
            sums.append(count(value).cast("double").alias(f"{metric}_n_{arm}"))
            sums.append(coalesce(F.sum(value), lit(0.0)).alias(f"{metric}_sum_{arm}"))
            constant = when(F.min(value) == F.max(value), F.min(value))
            constants.append(constant.alias(f"{metric}_constant_{arm}"))
    guest_order_id = when(col("customer_id").isNull(), col("order_id"))
    clusters = (
        orders.groupBy("customer_id", guest_order_id)
        .agg(*sums)
        .withColumn("overall", orders.agg(struct(*sums, *constants)).scalar())
    )

    def summarize_metric(metric: str) -> Column:
        size, mean, influence = {}, {}, {}
        for arm in ARMS:
            n_col = f"{metric}_n_{arm}"
            sum_col = f"{metric}_sum_{arm}"
            overall_n = col("overall")[n_col]
            overall_sum = col("overall")[sum_col]
            size[arm] = col(n_col)
            # Floating-point error in the sums would give a constant arm a spurious variance.
            constant = col("overall")[f"{metric}_constant_{arm}"]
            mean[arm] = coalesce(constant, try_divide(overall_sum, overall_n))
            # Compute the cluster's influence on the arm mean.
            scaled_residual = col(sum_col) * overall_n - col(n_col) * overall_sum
            influence[arm] = when(
                constant.isNull(), try_divide(scaled_residual, overall_n**2)
            ).otherwise(0.0)
        num_clusters = count_if(size["a"] + size["b"] > 0)
        variance = try_divide(num_clusters, num_clusters - 1) * F.sum(
            (influence["b"] - influence["a"]) ** 2
        )
        return struct(
            lit(metric).alias("metric"),
            num_clusters.alias("clusters"),
            F.max(mean["b"] - mean["a"]).alias("mean_diff"),
            sqrt(variance).alias("std_err"),
        )

    results = clusters.agg(array(*map(summarize_metric, metrics)).alias("all")).select(
        inline("all")
    )
    return _with_z_test(
        results, try_divide("mean_diff", "std_err"), "significant", level
    )


def bootstrap_lift(
    orders: DataFrame,
    metrics: Sequence[str] = METRICS,
    resamples: int = 1_000,
    seed: int = 0,
) -> DataFrame:
    """Estimate the variant's lift with a nonparametric 95% bootstrap confidence interval.

    Uses the Poisson bootstrap: every order gets an independent Poisson(1) weight per resample.
    The weights of equal values sum to one Poisson draw, so cost scales with distinct values rather
    than orders. Shards and their seeds are derived from the values alone, and sums use decimals,
    so the result does not depend on how the input is partitioned.
    """
    counts = checkpoint(value_counts(orders, metrics))
    num_shards = counts.count() // VALUES_PER_SHARD + 1

    def resample_shard(shard: pd.DataFrame) -> pd.DataFrame:
        return kernels.poisson_resamples(shard, resamples, seed)

    def exact_sum(name: str) -> Column:
        return F.sum(col(name).cast("decimal(38,9)")).cast("double").alias(name)

    totals = (
        counts.withColumn("shard", pmod(xxhash64("value"), lit(num_shards)))
        .repartition(
            min(num_shards, get_shuffle_partitions(orders.sparkSession)), "shard"
        )
        .groupBy("shard")
        .applyInPandas(resample_shard, kernels.RESAMPLE_SCHEMA)
        .groupBy("metric", "resample")
        .agg(*map(exact_sum, ("n_a", "n_b", "sum_a", "sum_b")))
    )
    ratio = try_divide(try_divide("sum_b", "n_b"), try_divide("sum_a", "n_a"))
    lift = 100 * (ratio - 1)
    is_observed = col("resample") == 0
    observed = F.max(when(is_observed, lift))
    # The percentiles are computed over only one row per resample.
    bounds = when(
        observed.isNotNull(), percentile(when(~is_observed, lift), [0.025, 0.975])
    )
    return totals.groupBy("metric").agg(
        observed.alias("lift_pct"),
        bounds[0].alias("ci_lower"),
        bounds[1].alias("ci_upper"),
    )


def conversion_test(events: DataFrame, level: float = SIGNIFICANCE_LEVEL) -> DataFrame:
    """Compare the arms' checkout-to-purchase conversion with a pooled two-proportion z-test.

    The unit of analysis is the visitor. Visitors seen in both arms are excluded.
    """
    visitors = (
        filter_identified_events(events)
        .groupBy("visitor_id")
        .agg(
            *((count_if(in_arm(arm)) > 0).alias(arm) for arm in ARMS),
            F.min(stage_event_time("checkout")).alias("first_checkout"),
            F.max(stage_event_time("purchased")).alias("last_purchase"),
        )
        .where((col("a") != col("b")) & col("first_checkout").isNotNull())
    )
    converted = col("last_purchase") > col("first_checkout")
    arm_counts = visitors.agg(
        *(count_if(arm).alias(f"n_{arm}") for arm in ARMS),
        *(count_if(col(arm) & converted).alias(f"buyers_{arm}") for arm in ARMS),
    )
    n_a = col("n_a").cast("double")
    n_b = col("n_b").cast("double")
    rate_a = try_divide("buyers_a", n_a)
    rate_b = try_divide("buyers_b", n_b)
    pooled_rate = try_divide(col("buyers_a") + col("buyers_b"), n_a + n_b)
    std_err = sqrt(pooled_rate * (1 - pooled_rate) * try_divide(n_a + n_b, n_a * n_b))
    results = arm_counts.withColumns(
        {
            "lift_pct": measures.percent(rate_b - rate_a, rate_a),
            "z_score": try_divide(rate_b - rate_a, std_err),
        }
    )
    return _with_z_test(results, col("z_score"), "significant", level)
