import math
import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.builders import collect_column, make_orders, collect_sorted_rows
from tillhouse.operators import experiment_checks, experiments

CONTROL = [10, 20, 20, 30, 40]
VARIANT = [20, 30, 40, 50, 60, 70]


def make_ab_orders(spark, a, b, metric="amount", **extra_cols):
    values = (
        [("A", value) for value in a]
        + [("B", value) for value in b]
        + [("a", 1), (None, 1)]
    )
    return make_orders(
        spark, [{"ab_group": arm, metric: value, **extra_cols} for arm, value in values]
    )


def test_small_sample_uses_t_distribution_instead_of_normal_approximation(spark):
    assert experiments.ab_test(
        make_ab_orders(spark, CONTROL, VARIANT)
    ).first().asDict() == {
        "metric": "amount",
        "n_a": 5,
        "n_b": 6,
        "mean_a": 24,
        "mean_b": 45,
        "std_a": 10.2,
        "std_b": 17.08,
        "median_a": 20,
        "median_b": 45,
        "t_statistic": -2.2868,
        "p_value_ttest": 0.0501,
        "p_value_mwu": 0.0786,
        "cohens_d": -1.493,
        "lift_pct": 87.5,
        "significant": False,
        "confidence": "95.0%",
        "winner": "No winner (inconclusive)",
        "effect_size_label": "Large",
        "interpretation": (
            "On mean amount, B is 87.5% above A; "
            "the difference is not significant at the 0.05 level."
        ),
    }


@pytest.mark.parametrize(("higher_is_better", "winner"), [(True, "B"), (False, "A")])
def test_winner_depends_on_metric_direction(spark, higher_is_better, winner):
    orders = make_ab_orders(spark, CONTROL, VARIANT, "delivery_days")
    result = experiments.ab_test(
        orders, ["delivery_days"], level=0.1, higher_is_better=higher_is_better
    )
    assert result.first().winner == winner


def test_unknown_metric_raises_value_error(spark):
    with pytest.raises(ValueError, match="Unknown metric 'quantity'"):
        experiments.ab_test(make_ab_orders(spark, [1], [2]), ["quantity"])


@pytest.mark.parametrize(
    ("a", "b", "expected"),
    [
        ([], [1.0, 2.0], (None, None, None, None, False)),
        ([0.1] * 37, [0.1] * 29, (None, None, 0, 0, False)),
        ([0.0] * 9, [0.3] * 9, (None, 0, 0, 0, False)),
        ([1.0], [1.0, 3.0], (None, 1, -1.4142, 100, False)),
    ],
)
def test_degenerate_arms(spark, a, b, expected):
    result = experiments.ab_test(
        make_ab_orders(spark, a, b, "discount_pct"), ["discount_pct"]
    )
    columns = ("t_statistic", "p_value_mwu", "cohens_d", "lift_pct", "significant")
    assert collect_sorted_rows(result, *columns) == [expected]


def test_constant_values_have_zero_variance_across_partitions(spark):
    orders = make_ab_orders(spark, [0.1] * 37, [0.7] * 29, "discount_pct").repartition(
        7
    )
    assert collect_column(
        experiments.welch_t_test(orders, ["discount_pct"]), "t_statistic"
    ) == [None]


def test_grouped_ranks_and_medians_match_brute_force(spark, as_if_large):
    rng = random.Random(3)
    samples = {
        city: [
            [rng.choice([5, rng.randrange(60)]) for _ in range(size)]
            for size in (150, 91)
        ]
        for city in ("Town", None)
    }
    town_df, null_city_df = (
        make_ab_orders(spark, a, b, city=city) for city, (a, b) in samples.items()
    )
    for row in experiments.arm_distributions(
        town_df.union(null_city_df), ["amount"], ["city"]
    ).collect():
        a, b = samples.pop(row.city)
        assert row.u_statistic == sum((x > y) + (x == y) / 2 for x in a for y in b)
        assert (row.median_a, row.median_b) == (
            statistics.median(a),
            statistics.median(b),
        )
        assert row.var_a == pytest.approx(statistics.pvariance(a))
    assert not samples


def test_swapping_arms_negates_statistics_and_preserves_p_values(spark):
    orders = make_ab_orders(spark, CONTROL, VARIANT)
    original = experiments.ab_test(orders).first()
    swapped = experiments.ab_test(
        experiments.with_arms(orders, control="B", variant="A")
    ).first()
    assert (original.t_statistic, original.cohens_d) == (
        -swapped.t_statistic,
        -swapped.cohens_d,
    )
    assert (original.p_value_ttest, original.p_value_mwu) == (
        swapped.p_value_ttest,
        swapped.p_value_mwu,
    )


def test_millions_of_ties_do_not_overflow(spark):
    orders = spark.range(6_000_000).select(
        when(col("id") % 2 == 0, "A").otherwise("B").alias("ab_group"),
        when(col("id") < 1_000, "Returned").alias("status"),
    )
    result = experiments.mann_whitney_u(orders, ["is_returned"])
    assert collect_sorted_rows(result, "u_statistic", "p_value") == [
        (3_000_000**2 / 2, 1.0)
    ]


def test_duplicating_orders_does_not_change_clustered_standard_error(spark):
    rows = [
        {
            "customer_id": customer_id,
            "ab_group": "AB"[customer_id % 2],
            "amount": customer_id**2,
        }
        for customer_id in range(12)
    ]
    original, duplicated = (
        experiment_checks.clustered_test(
            make_orders(spark, rows * copies), ["amount"]
        ).first()
        for copies in (1, 10)
    )
    assert (duplicated.clusters, duplicated.std_err) == (
        12,
        pytest.approx(original.std_err),
    )


def test_bootstrap_interval_is_deterministic_and_close_to_delta_method(spark):
    rng = random.Random(4)
    a, b = (
        [rng.choice([0.1, rng.uniform(0, upper)]) for _ in range(2_500)]
        for upper in (30, 33)
    )
    orders = make_ab_orders(spark, a, b, "discount_pct")
    result, repartitioned_result = (
        experiment_checks.bootstrap_lift(df, ["discount_pct"]).first()
        for df in (orders, orders.repartition(5, "order_id"))
    )
    ratio = statistics.mean(b) / statistics.mean(a)
    variance = (statistics.variance(b) + ratio**2 * statistics.variance(a)) / 2_500
    lift = 100 * (ratio - 1)
    std_err = 100 * math.sqrt(variance) / statistics.mean(a)

    assert result == repartitioned_result
    assert result.lift_pct == pytest.approx(lift, rel=1e-9)
    assert result.ci_lower == pytest.approx(lift - 1.96 * std_err, abs=std_err / 3)
    assert result.ci_upper == pytest.approx(lift + 1.96 * std_err, abs=std_err / 3)


def test_bootstrap_handles_undefined_lift_and_single_row_arms(spark):
    assert collect_sorted_rows(
        experiment_checks.bootstrap_lift(make_ab_orders(spark, [100], [150]))
    ) == [
        ("amount", 50, 50, 50),
        ("delivery_days", None, None, None),
        ("discount_pct", None, None, None),
        ("is_returned", None, None, None),
    ]


@pytest.mark.parametrize("a, b", [(0.1, 0.1), (12.3, 12.3), (0.1, 12.3)])
def test_floating_point_error_in_constant_metric_is_not_significant(spark, a, b):
    is_control = F.hash("id") % 2 == 0
    orders = spark.range(30_000, numPartitions=37).select(
        col("id").cast("string").alias("order_id"),
        (col("id") % 997).alias("customer_id"),
        when(is_control, "A").otherwise("B").alias("ab_group"),
        when(is_control, a).otherwise(b).alias("discount_pct"),
    )
    result = experiment_checks.clustered_test(orders, ["discount_pct"])
    assert collect_sorted_rows(result) == [
        ("discount_pct", 997, b - a, 0.0, None, False)
    ]
