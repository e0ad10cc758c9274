"""Test the models on small edge-case inputs. See test_model_accuracy.py for accuracy tests."""

import random
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, explode, floor, lit, pmod, when

from tests.builders import collect_column, make_df, make_orders, collect_sorted_rows
from tests.comparison import assert_same_rows
from tests.odd_shop import EdgeCaseDataGenerator
from tests.scan_log import logged_events, count_shuffled_rows
from tillhouse import kernels
from tillhouse.models import (
    clusters,
    daily_revenue,
    outlook,
    recommendations,
    returns,
    uplift,
)
from tillhouse.operators import joins

CUTOFF = date(2025, 1, 1)


@pytest.fixture(scope="module")
def odd_orders(spark):
    return make_df(
        spark, "order_history", EdgeCaseDataGenerator(seed=7).order_history()
    )


def overwrite_orders_from_date(orders, start_date, **overrides):
    should_overwrite = col("order_date") >= start_date
    return orders.withColumns(
        {
            name: when(should_overwrite, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    )


def test_return_risk_does_not_leak_holdout_labels(odd_orders):
    flipped = when(col("status") == "Delivered", "Returned").otherwise(col("status"))
    before, after = (
        collect_sorted_rows(
            returns.score_return_risk(orders, CUTOFF), "order_id", "return_probability"
        )
        for orders in (
            odd_orders,
            overwrite_orders_from_date(odd_orders, CUTOFF, status=flipped),
        )
    )
    assert_same_rows(before, after)
    assert before and all(0 < probability < 1 for _, probability in before)


def test_return_risk_recovers_category_rates_on_holdout_orders(spark):
    orders_per_return = {"Dresses": 2, "": 5, None: 10, "Tea": 50}
    rows = [
        {
            "category": category,
            "order_date": day,
            "status": "Delivered" if n % step else "Returned",
        }
        for category, step in orders_per_return.items()
        for day in (CUTOFF - timedelta(1), CUTOFF)
        for n in range(2_000)
    ]
    orders = make_orders(spark, [*rows, {"status": "returned"}, {"order_date": CUTOFF}])
    scored = returns.score_return_risk(orders, CUTOFF).join(orders, "order_id")
    rates = (
        scored.groupBy("category").avg("is_returned", "return_probability").collect()
    )
    assert len(rates) == 4
    for _, actual, predicted in rates:
        assert predicted == pytest.approx(actual, abs=0.015)


def test_return_risk_handles_single_class_and_unseen_values(spark):
    holdout_row = {
        "status": "Returned",
        "order_date": CUTOFF,
        "category": "New",
        "discount_pct": 1e300,
    }
    orders = make_orders(
        spark, [{"status": "Delivered", "category": "Toys"}] * 50 + [holdout_row]
    )
    assert (
        0 < returns.score_return_risk(orders, CUTOFF).first().return_probability < 0.5
    )


@pytest.mark.parametrize(
    ("model", "prediction"),
    [
        (outlook.repeat_purchase, "repeat_probability"),
        (outlook.customer_value, "predicted_spend"),
    ],
)
def test_orders_after_cutoff_do_not_affect_predictions(odd_orders, model, prediction):
    modified = overwrite_orders_from_date(
        odd_orders, CUTOFF, customer_id=lit(2), amount=lit(10**9)
    )
    before, after = (
        collect_sorted_rows(model(orders, CUTOFF), "customer_id", prediction)
        for orders in (odd_orders, modified)
    )
    assert_same_rows(before, after)
    assert before and all(value >= 0 for _, value in before)


def test_models_separate_active_from_churned_customers_on_holdout_orders(spark):
    # Odd customer IDs order every 20 days throughout. Even IDs spent more but churned long ago.
    rows = [
        {
            "customer_id": customer_id,
            "order_date": CUTOFF + timedelta(day),
            "amount": 100 if customer_id % 2 else 900,
        }
        for customer_id in range(60)
        for day in range(-600 - customer_id, 90 if customer_id % 2 else -500, 20)
    ]
    orders = make_orders(
        spark, [*rows, {"amount": -50}, {"customer_id": 99, "order_date": CUTOFF}]
    )

    predictions = collect_sorted_rows(
        outlook.repeat_purchase(orders, CUTOFF), "bought_again", "repeat_probability"
    )
    assert len(predictions) == 60
    assert all(abs(label - probability) < 0.1 for label, probability in predictions)

    values = outlook.customer_value(orders, CUTOFF).toPandas()
    churned_spend, active_spend = (
        group.predicted_spend for _, group in values.groupby(values.customer_id % 2)
    )
    assert churned_spend.max() < active_spend.min()
    assert values.predicted_spend.sum() == pytest.approx(
        values.actual_spend.sum(), rel=0.25
    )


def test_customer_value_stays_finite_when_one_customer_has_an_order_spike(
    spark, odd_orders
):
    spike_df = spark.range(300_000).select(
        lit(1).cast("long").alias("customer_id"),
        lit(date(2024, 12, 1)).alias("order_date"),
        lit(100).cast("long").alias("amount"),
    )
    result = outlook.customer_value(
        odd_orders.select(spike_df.columns).union(spike_df), CUTOFF
    )
    assert np.isfinite(collect_column(result, "predicted_spend")).all()


def test_holdout_days_do_not_affect_daily_forecast(odd_orders):
    modified = overwrite_orders_from_date(
        odd_orders, date(2025, 3, 3), amount=lit(1), category=lit("New")
    )
    columns = ("category", "forecast_date", "predicted_revenue")
    before, after = (
        collect_sorted_rows(daily_revenue.forecast_daily_revenue(df), *columns)
        for df in (odd_orders, modified)
    )
    assert_same_rows(before, after)


def test_daily_forecast_learns_weekly_seasonality_and_ignores_outlier_day(spark):
    def baseline_order_count(day):
        return 6 if day.weekday() == 5 else 2

    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(140)]
    rows = [
        {"order_date": day} for day in days for _ in range(baseline_order_count(day))
    ]
    orders = make_orders(spark, rows + [{"order_date": days[-9]}] * 500)
    result = daily_revenue.forecast_daily_revenue(orders, days=7, hold_out=False)
    forecast_dates = [days[-1] + timedelta(step) for step in range(1, 8)]
    expected = [(day, 100.0 * baseline_order_count(day)) for day in forecast_dates]
    assert_same_rows(
        collect_sorted_rows(result, "forecast_date", "predicted_revenue"), expected
    )


def test_daily_forecast_fits_trend_per_category(spark):
    rng = np.random.default_rng(0)
    rows = [
        (category, date(2024, 1, 1) + timedelta(t), 1000, int(rng.poisson(mean)))
        for t in range(400)
        for category, mean in (("rising", 20 + t), ("falling", 420 - t))
    ]
    counts = make_df(
        spark, "category string, order_date date, amount long, orders int", rows
    )
    orders = counts.withColumn("one", explode(array_repeat(lit(1), "orders")))
    result = daily_revenue.forecast_daily_revenue(orders).toPandas()
    trailing_mean = {
        name: 1000 * np.mean([row[3] for row in rows[-112:-56] if row[0] == name])
        for name in set(result.category)
    }
    naive_error = (
        (result.category.map(trailing_mean) - result.actual_revenue).abs().sum()
    )
    assert (
        result.predicted_revenue - result.actual_revenue
    ).abs().sum() < 0.6 * naive_error


def test_daily_forecast_uses_full_history(spark):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(500)]
    orders = make_orders(
        spark,
        [{"order_date": day, "amount": 600 if day == days[0] else 100} for day in days],
    )
    result = daily_revenue.forecast_daily_revenue(
        orders, days=1, hold_out=False, half_life_days=float("inf")
    )
    assert result.first().predicted_revenue == pytest.approx(101)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.just(0) | st.integers(-(10**9), 10**9), min_size=2, max_size=25))
def test_lad_fit_matches_brute_force_minimum_absolute_error(values):
    series = np.array(values, float)
    t = np.arange(len(values))
    min_error = min(
        np.abs(series - series[i] - (series[j] - series[i]) / (j - i) * (t - i)).sum()
        for i, j in combinations(t, 2)
    )
    intercept, slope, error = kernels.fit_lad_line(series)
    assert error == pytest.approx(
        np.abs(series - intercept - slope * t).sum(), abs=1e-3
    )
    assert error == pytest.approx(min_error, abs=1e-3)


def test_robust_trend_covers_full_date_range_and_ignores_outlier(spark):
    rows = [
        {"order_date": date(2024, 6, 1 + t), "amount": 100 + 10 * t} for t in range(21)
    ]
    rows += [
        {"order_date": date(2024, 6, 20), "amount": 10**6},
        {"city": "Town", "amount": 7},
    ]
    assert_same_rows(
        daily_revenue.fit_robust_trend(make_orders(spark, rows)).collect(),
        [(None, 21, 1_004_200, 100.0, 10.0, 1e6), ("Town", 21, 7, 0.0, 0.0, 7.0)],
    )
    single_day_trend = daily_revenue.fit_robust_trend(make_orders(spark, rows[:1]))
    assert collect_sorted_rows(single_day_trend) == [(None, 1, 100, 100, 0, 0)]


@pytest.mark.parametrize("distinct", [1, 4, 6, 7, 40])
def test_cluster_count_is_min_of_six_and_distinct_points(spark, distinct):
    spends = [10**12, *range(-1, 10 * distinct, 10)][:distinct] * 3
    orders = make_orders(
        spark, [{"customer_id": n, "amount": x} for n, x in enumerate(spends)]
    )
    by_spend = sorted(
        set(
            collect_sorted_rows(
                clusters.cluster_customers(orders), "monetary", "cluster_no"
            )
        )
    )
    labels = [label for _, label in by_spend]
    assert len(by_spend) == distinct
    assert labels == sorted(labels, reverse=True)
    assert set(labels) == set(range(1, min(distinct, 6) + 1))


def test_one_dimensional_clustering_is_close_to_brute_force_optimum(spark):
    spends = [-5, 0, 3, 4, 20, 21, 25, 90, 400, 410, 2_000, 2_100, 9_000, 10**9]
    orders = make_orders(
        spark, [{"customer_id": n, "amount": x} for n, x in enumerate(spends)]
    )
    labels = [
        n
        for _, n in collect_sorted_rows(
            clusters.cluster_customers(orders), "monetary", "cluster_no"
        )
    ]

    def compute_inertia(split_points):
        groups = np.split(np.log1p(np.maximum(spends, 0)), split_points)
        return sum(group.var() * group.size for group in groups)

    min_inertia = min(map(compute_inertia, combinations(range(1, len(spends)), 5)))
    split_points = np.flatnonzero(np.diff(labels)) + 1
    assert len(split_points) == 5 and compute_inertia(split_points) <= 1.2 * min_inertia


@pytest.mark.parametrize(
    "family_size", [None, 150], ids=["learned", "larger than a block"]
)
def test_recommendations_match_brute_force_scoring(
    spark, as_if_large, monkeypatch, family_size
):
    rng, catalogue = random.Random(8), range(200)
    products_by_customer = {
        customer: {
            10 * (customer % 20) + rng.randrange(10) for _ in range(rng.randrange(1, 7))
        }
        for customer in range(300)
    }
    products_by_customer |= {
        -1: set(catalogue),
        -2: set(catalogue) - {3, 150},
        -3: set(rng.sample(catalogue, 185)),
    }
    pairs = [
        (customer, product)
        for customer, products in products_by_customer.items()
        for product in products
    ]
    purchases = make_df(spark, "customer_id long, product_id long", pairs)
    if family_size:
        singleton_families = recommendations.product_families(purchases, passes=0)
        stub_families = singleton_families.withColumn(
            "family", floor(col("product_id") / family_size)
        )
        monkeypatch.setattr(
            recommendations, "product_families", lambda _: stub_families
        )
    products = recommendations.product_families(purchases).collect()
    result = recommendations.recommend_products(purchases.union(purchases)).collect()
    families = {
        p.family: [other for other in products if other.family == p.family]
        for p in products
    }

    def score(product, purchased):
        family = families[product.family]
        overlap = sum(other.product_id in purchased for other in family)
        affinity = (
            overlap**2
            / (overlap**2 + 4)
            * product.buyers
            / sum(o.buyers for o in family)
        )
        return 0.2 * affinity + 0.8 * product.buyers / len(pairs)

    for customer, purchased in products_by_customer.items():
        recs = sorted(row for row in result if row.customer_id == customer)
        scores = {
            p.product_id: score(p, purchased)
            for p in products
            if p.product_id not in purchased
        }
        top_scores = pytest.approx(sorted(scores.values(), reverse=True)[:10])
        assert [row.rec_rank for row in recs] == list(range(1, len(recs) + 1))
        assert [row.score for row in recs] == top_scores
        assert [scores.pop(row.product_id) for row in recs] == top_scores


def make_four_item_baskets(spark, num_customers):
    rng = random.Random(3)
    pairs = [
        (customer, (10 * customer + product) % 100)
        for customer in range(num_customers)
        for product in rng.sample(range(12), 4)
    ]
    return make_df(spark, "customer_id long, product_id long", pairs)


def test_recommendations_shuffle_bounded_rows_per_purchase(spark, as_if_large):
    with logged_events(spark) as events:
        recs = recommendations.recommend_products(
            make_four_item_baskets(spark, 5000)
        ).collect()
    assert len(recs) == 10 * 5000
    assert count_shuffled_rows(events) < 13 * 4 * 5000


def test_skew_handling_splits_hot_customers_without_changing_recommendations(
    spark, monkeypatch
):
    reseller_rows = [(-1, product) for product in range(95)] + [
        (-2, 2 * n) for n in range(50)
    ]
    purchases = make_four_item_baskets(spark, 150)
    purchases = purchases.union(make_df(spark, purchases.schema, reseller_rows))
    expected = collect_sorted_rows(recommendations.recommend_products(purchases))

    monkeypatch.setattr(joins, "PROFILED_SHARE", 1.0)
    monkeypatch.setattr(joins, "fits_broadcast", lambda _: False)
    regular_df, hot_df = joins.HotKeys(purchases, ["customer_id"]).apart(purchases)
    assert (regular_df.count(), collect_sorted_rows(hot_df)) == (
        4 * 150,
        sorted(reseller_rows),
    )
    assert (
        collect_sorted_rows(recommendations.recommend_products(purchases)) == expected
    )


def test_uplift_model_identifies_the_only_segment_with_a_treatment_effect(spark):
    def choose_by_hash(salt, *values):
        return lit(list(values))[pmod(F.hash("id", lit(salt)), lit(len(values)))]

    has_uplift = (col("ab_group") == "B") & (col("age_group") == "young")
    # Use enough orders that shrinkage towards the overall effect is small.
    orders = spark.range(3_000_000).select(
        choose_by_hash(1, "A", "B", "holdout").alias("ab_group"),
        choose_by_hash(2, "young", "old", None).alias("age_group"),
        choose_by_hash(3, "Toys", "Cars").alias("category"),
        choose_by_hash(4, CUTOFF, CUTOFF - timedelta(1), CUTOFF - timedelta(2)).alias(
            "order_date"
        ),
        choose_by_hash(5, 100, 400, 900).alias("amount"),
    )
    orders = orders.withColumn(
        "amount", col("amount") * when(has_uplift, 1.2).otherwise(1)
    )
    result = uplift.uplift_by_segment(
        orders, CUTOFF, ["age_group", "category"]
    ).collect()
    best, worst = result[0], result[-1]
    assert (best.segment, best.roll_out_first) == ("young", True)
    assert (worst.segment, worst.roll_out_first) == ("old", False)
    assert best.predicted_uplift_pct == pytest.approx(20, abs=1.5)
    assert best.observed_uplift_pct == pytest.approx(20, abs=1.5)
