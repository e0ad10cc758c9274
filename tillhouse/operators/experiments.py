"""A/B tests on orders. A is the control and B the variant; other arms are excluded.

Arms are assigned per order. `t_statistic` and `cohens_d` are A minus B, while `lift_pct` is B
relative to A. Undefined statistics are null and are never significant.

The tests operate on one summary row per metric, built by `arm_moments` or `arm_distributions`. Both
take optional grouping `keys` to analyze multiple experiments or segments in the same job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    first,
    format_string,
    greatest,
    inline,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from tillhouse.functions import labels, measures
from tillhouse.functions.distributions import normal_p_value, student_p_value
from tillhouse.functions.rounding import round_scaled
from tillhouse.operators.ranking import with_running_minimum, with_running_totals

METRICS = ("amount", "delivery_days", "discount_pct", "is_returned")
SEGMENT_DIMENSIONS = (
    "category",
    "city",
    "age_group",
    "traffic_source",
    "payment_method",
)

# Maps each arm's result column suffix to its `ab_group` value.
ARMS = {"a": "A", "b": "B"}
SIGNIFICANCE_LEVEL = 0.05
NO_WINNER = "No winner (inconclusive)"

# Conventional Cohen's d thresholds (exclusive lower bounds) and their labels.
EFFECT_SIZES = ((0.8, "Large"), (0.5, "Medium"), (0.2, "Small"))

DESCRIPTIVE_COLUMNS = (
    "n_a",
    "n_b",
    "mean_a",
    "mean_b",
    "std_a",
    "std_b",
    "median_a",
    "median_b",
)
_REPORT_DECIMAL_PLACES = {
    **dict.fromkeys((*DESCRIPTIVE_COLUMNS[2:], "lift_pct"), 2),
    **dict.fromkeys(("t_statistic", "p_value_ttest", "p_value_mwu", "cohens_d"), 4),
}


def metric_value(metric: str) -> Column:
    """Return an order's metric value as a double. Raise ValueError if it is not in `METRICS`."""
    if metric not in METRICS:
        raise ValueError(
            f"Unknown metric {metric!r}; choose from {', '.join(METRICS)}."
        )
    return (measures.is_returned() if metric == "is_returned" else col(metric)).cast(
        "double"
    )


def in_arm(arm: str) -> Column:
    """Return a predicate matching rows in the arm with the given suffix."""
    return col("ab_group") == ARMS[arm]


def filter_experiment_orders(orders: DataFrame) -> DataFrame:
    """Return the orders in arm A or B."""
    return orders.filter(col("ab_group").isin(list(ARMS.values())))


def with_arms(
    df: DataFrame, control: str, variant: str, column: str = "ab_group"
) -> DataFrame:
    """Map any two values of `column` to arms A and B in `ab_group`, so the tests compare them."""
    assignment = col(column)
    arm = when(assignment == control, ARMS["a"]).when(assignment == variant, ARMS["b"])
    return df.withColumn("ab_group", arm)


def is_significant(p_value: Column, level: float = SIGNIFICANCE_LEVEL) -> Column:
    """Return whether an unrounded p-value is below `level`; false if it is null."""
    return coalesce(p_value < level, lit(False))


def group_summary(orders: DataFrame) -> DataFrame:
    """Aggregate order metrics for every `ab_group`, not only A and B."""
    return orders.groupBy("ab_group").agg(
        *measures.sales_metrics(),
        measures.return_rate(),
        measures.unique_customers(),
        measures.rounded_mean("discount_pct").alias("avg_discount_pct"),
        measures.rounded_mean("delivery_days").alias("avg_delivery_days"),
    )


def moment_aggregates(metric: str) -> list[Column]:
    """Return per-arm count, mean and population variance aggregates: `n_a`, `mean_a`, ..."""
    aggregates = []
    for arm in ARMS:
        value = when(in_arm(arm), metric_value(metric))
        # Merging partial variances introduces floating-point error even if all values are equal.
        variance = when(F.min(value) == F.max(value), 0.0).otherwise(var_pop(value))
        aggregates += [
            F.count(value).alias(f"n_{arm}"),
            avg(value).alias(f"mean_{arm}"),
            variance.alias(f"var_{arm}"),
        ]
    return aggregates


def arm_moments(
    orders: DataFrame, metrics: Sequence[str] = METRICS, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute one row of `moment_aggregates` per key group and metric in a single scan."""
    summaries = [struct(lit(m).alias("metric"), *moment_aggregates(m)) for m in metrics]
    grouped = (
        filter_experiment_orders(orders)
        .groupBy(*keys)
        .agg(array(*summaries).alias("summaries"))
    )
    return grouped.select(*keys, inline("summaries"))


def value_counts(
    orders: DataFrame, metrics: Sequence[str] = METRICS, keys: Sequence[str] = ()
) -> DataFrame:
    """Count the orders in arms `a` and `b` for each `metric` and `value`.

    Null values get a count of zero, but their row keeps a metric with no values in the result.
    """
    # Group by metric index: grouping by metric name takes twice as long.
    indexed_values = posexplode(array(*map(metric_value, metrics))).alias(
        "metric", "value"
    )
    stacked = filter_experiment_orders(orders).select(
        *keys, in_arm("a").alias("is_a"), indexed_values
    )
    if not keys:
        metric_range = orders.sparkSession.range(len(metrics), numPartitions=1)
        metric_indices = metric_range.select(col("id").cast("int").alias("metric"))
        stacked = stacked.unionByName(metric_indices, allowMissingColumns=True)
    value, is_a = col("value"), col("is_a")
    return (
        stacked.groupBy(*keys, "metric", value)
        .agg(
            F.count(when(is_a, value)).alias("a"),
            F.count(when(~is_a, value)).alias("b"),
        )
        .withColumn("metric", lit(list(metrics))[col("metric")])
    )


def arm_distributions(
    orders: DataFrame, metrics: Sequence[str] = METRICS, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the `arm_moments` statistics, exact medians and the Mann-Whitney test inputs.

    Ranks come from cumulative counts over distinct values. Orders are never sorted, and even a
    heavily repeated value takes up a single row.
    """
    value = col("value")
    group_cols = [*keys, "metric"]
    sums = {f"sum_{arm}": coalesce(value * col(arm), lit(0.0)) for arm in ARMS}
    counts = value_counts(orders, metrics, keys).withColumns(sums)
    ranked = with_running_totals(counts, [value], [*ARMS, *sums], group_cols)

    def describe_arm(arm: str) -> list[Column]:
        count = col(arm)
        running_count = col(f"{arm}_running")
        n = col(f"{arm}_total")
        mean = try_divide(f"sum_{arm}_total", n)
        variance = F.sum(try_divide(count * (value - mean) ** 2, n))
        median_low = F.min(when((count > 0) & (2 * running_count >= n), value))
        median_high = F.min(when(2 * running_count > n, value))
        return [
            first(n).alias(f"n_{arm}"),
            first(mean).alias(f"mean_{arm}"),
            when(count_if(count > 0) == 1, 0.0).otherwise(variance).alias(f"var_{arm}"),
            ((median_low + median_high) / 2).alias(f"median_{arm}"),
        ]

    # Cast to double: cubing a tie count of a few million would overflow a bigint.
    tie_count = (col("a") + col("b")).cast("double")
    return ranked.groupBy(*group_cols).agg(
        *describe_arm("a"),
        *describe_arm("b"),
        F.sum(col("a") * (col("b_running") - col("b") / 2)).alias("u_statistic"),
        F.sum(tie_count**3 - tie_count).alias("tie_term"),
        F.count(value).alias("distinct_values"),
    )


def _squared_standard_error(arm: str) -> Column:
    """Return the variance of an arm's mean: sample variance divided by sample size."""
    n = col(f"n_{arm}")
    return when(n > 1, col(f"var_{arm}") / (n - 1))


def welch_statistic() -> Column:
    """Compute Welch's t from the arm moments. Requires two values per arm and nonzero variance."""
    std_err = sqrt(_squared_standard_error("a") + _squared_standard_error("b"))
    return try_divide(col("mean_a") - col("mean_b"), std_err)


def _ratio_or_zero(numerator: Column, divisor: Column) -> Column:
    return when(
        numerator.isNotNull(), coalesce(try_divide(numerator, divisor), lit(0.0))
    )


def lift_pct() -> Column:
    """Return the percent lift of B's mean over A's; 0 if A's is 0, null if an arm is empty."""
    return _ratio_or_zero(100 * (col("mean_b") - col("mean_a")), col("mean_a"))


def with_welch_test(summary: DataFrame) -> DataFrame:
    """Add Welch's two-sided t-test: `t_statistic`, `degrees_of_freedom` and `p_value_ttest`."""
    se_sq_a = _squared_standard_error("a")
    se_sq_b = _squared_standard_error("b")
    degrees_of_freedom = try_divide(
        (se_sq_a + se_sq_b) ** 2,
        try_divide(se_sq_a**2, col("n_a") - 1) + try_divide(se_sq_b**2, col("n_b") - 1),
    )
    return summary.withColumns(
        {"t_statistic": welch_statistic(), "degrees_of_freedom": degrees_of_freedom}
    ).withColumn(
        "p_value_ttest", student_p_value(col("t_statistic"), col("degrees_of_freedom"))
    )


def with_rank_test(distributions: DataFrame) -> DataFrame:
    """Add the two-sided Mann-Whitney test: `z_score` and `p_value_mwu`.

    Uses the normal approximation with tie and continuity corrections, regardless of sample size.
    """
    n = (col("n_a") + col("n_b")).cast("double")
    num_pairs = col("n_a").cast("double") * col("n_b")
    variance = num_pairs / 12 * (n + 1 - try_divide("tie_term", n * (n - 1)))
    deviation = greatest(F.abs(col("u_statistic") - num_pairs / 2) - 0.5, lit(0.0))
    z = when(col("distinct_values") > 1, try_divide(deviation, sqrt(variance)))
    return distributions.withColumn("z_score", z).withColumn(
        "p_value_mwu", normal_p_value(col("z_score"))
    )


def with_effect_size(summary: DataFrame) -> DataFrame:
    """Add `cohens_d`, `lift_pct` and `effect_size_label`."""
    pooled_std = sqrt((col("var_a") + col("var_b")) / 2)
    cohens_d = _ratio_or_zero(col("mean_a") - col("mean_b"), pooled_std)
    cases = (
        when(F.abs("cohens_d") > threshold, name) for threshold, name in EFFECT_SIZES
    )
    label = coalesce(*cases, lit("Negligible"))
    return summary.withColumns(
        {"cohens_d": cohens_d, "lift_pct": lift_pct()}
    ).withColumn("effect_size_label", label)


def _with_test_outcome(
    results: DataFrame, level: float, higher_is_better: bool
) -> DataFrame:
    p_value = col("p_value_ttest")
    lift = col("lift_pct")
    significant = is_significant(p_value, level)
    b_is_higher = col("mean_b") >= col("mean_a")
    better_arm = when(b_is_higher == higher_is_better, ARMS["b"]).otherwise(ARMS["a"])
    comparison = concat(
        lit("B is "),
        labels.percent_label(F.abs(lift)),
        when(b_is_higher, " above A").otherwise(" below A"),
    )
    return results.withColumns(
        {
            "significant": significant,
            "confidence": labels.percent_label((1 - p_value) * 100),
            "winner": when(significant, better_arm).otherwise(NO_WINNER),
            "interpretation": format_string(
                f"On mean %s, %s; the difference is %s at the {level} level.",
                "metric",
                coalesce(comparison, lit("the lift is undefined")),
                when(significant, "significant").otherwise("not significant"),
            ),
        }
    )


def _format_report(summary: DataFrame, keys: Sequence[str], *columns: str) -> DataFrame:
    """Select summary columns and round them for display. Rounding is always the last step."""
    summary = summary.withColumns({f"std_{arm}": sqrt(f"var_{arm}") for arm in ARMS})
    rounded = {
        name: round_scaled(col(name), places)
        for name, places in _REPORT_DECIMAL_PLACES.items()
        if name in columns
    }
    return summary.select(*keys, "metric", *columns).withColumns(rounded)


def descriptive_stats(
    orders: DataFrame, metrics: Sequence[str] = METRICS, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the count, mean, population standard deviation and exact median per metric and arm."""
    return _format_report(
        arm_distributions(orders, metrics, keys), keys, *DESCRIPTIVE_COLUMNS
    )


def welch_t_test(
    orders: DataFrame, metrics: Sequence[str] = METRICS, keys: Sequence[str] = ()
) -> DataFrame:
    """Test whether the arms' means differ, without assuming equal variances."""
    results = with_welch_test(arm_moments(orders, metrics, keys))
    return _format_report(results, keys, "n_a", "n_b", "t_statistic", "p_value_ttest")


def effect_size(
    orders: DataFrame, metrics: Sequence[str] = METRICS, keys: Sequence[str] = ()
) -> DataFrame:
    """Return Cohen's d, percent lift and an effect size label for each metric."""
    results = with_effect_size(arm_moments(orders, metrics, keys))
    return _format_report(results, keys, "cohens_d", "lift_pct", "effect_size_label")


def mann_whitney_u(
    orders: DataFrame, metrics: Sequence[str] = METRICS, keys: Sequence[str] = ()
) -> DataFrame:
    """Run the Mann-Whitney U test. U counts pairs where A's value is larger, plus half the ties."""
    results = with_rank_test(arm_distributions(orders, metrics, keys))
    report = _format_report(
        results, keys, "n_a", "n_b", "u_statistic", "z_score", "p_value_mwu"
    )
    return report.withColumnRenamed("p_value_mwu", "p_value")


def ab_test(
    orders: DataFrame,
    metrics: Sequence[str] = ("amount",),
    keys: Sequence[str] = (),
    level: float = SIGNIFICANCE_LEVEL,
    higher_is_better: bool = True,
) -> DataFrame:
    """Report descriptive statistics, Welch and Mann-Whitney tests, effect size and the outcome.

    The outcome is based on Welch's test, with no multiple-testing correction across metrics. The
    higher mean wins; pass `higher_is_better=False` for metrics such as returns or delivery days.
    """
    results = (
        arm_distributions(orders, metrics, keys)
        .transform(with_welch_test)
        .transform(with_rank_test)
        .transform(with_effect_size)
        .transform(_with_test_outcome, level, higher_is_better)
    )
    test_cols = ("t_statistic", "p_value_ttest", "p_value_mwu", "cohens_d", "lift_pct")
    outcome_cols = (
        "significant",
        "confidence",
        "winner",
        "effect_size_label",
        "interpretation",
    )
    return _format_report(
        results, keys, *DESCRIPTIVE_COLUMNS, *test_cols, *outcome_cols
    )


def with_adjusted_p_value(
    tests: DataFrame, p_value_col: str, key_cols: Sequence[str]
) -> DataFrame:
    """Add the Benjamini-Hochberg `p_adjusted` to test results uniquely identified by `key_cols`."""
    ranked = with_running_totals(
        tests.withColumn("tests", lit(1)), [p_value_col, *key_cols], ["tests"]
    )
    scaled = col(p_value_col) * (col("tests_total") / col("tests_running"))
    adjusted = with_running_minimum(
        ranked.withColumn("scaled", scaled),
        [desc("tests_running")],
        "scaled",
        "p_adjusted",
    )
    return adjusted.select(*tests.columns, "p_adjusted")


def ab_test_by_segment(
    orders: DataFrame,
    metric: str = "amount",
    dimensions: Sequence[str] = SEGMENT_DIMENSIONS,
    level: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Run Welch's test for each value of the string columns in `dimensions`.

    Testing many segments produces false positives by chance, so significance is based on p-values
    adjusted to control the false discovery rate at `level`.
    """
    key_cols = ("dimension", "segment")
    segments = orders.select("*", posexplode(array(*dimensions)).alias(*key_cols))
    testable = (
        arm_moments(segments.dropna(subset=["segment"]), [metric], key_cols)
        .filter(welch_statistic().isNotNull())
        .withColumn("dimension", lit(list(dimensions))[col("dimension")])
    )
    p_adjusted = col("p_adjusted")
    return with_adjusted_p_value(
        with_welch_test(testable), "p_value_ttest", key_cols
    ).select(
        *key_cols,
        "n_a",
        "n_b",
        "mean_a",
        "mean_b",
        "t_statistic",
        round_scaled(col("p_value_ttest"), 4).alias("p_value"),
        round_scaled(p_adjusted, 4).alias("p_adjusted"),
        is_significant(p_adjusted, level).alias("significant"),
    )
