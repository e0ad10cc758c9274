"""Compare the models with simple baselines on held-out orders from the largest sample dataset."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tillhouse.plans import estimates

CUTOFF = date(2025, 1, 1)


@pytest.fixture(scope="module")
def shop(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def orders(shop):
    return pd.read_parquet(f"{shop}/order_history.parquet")


def area_under_curve(y_true, y_score):
    positives = y_true.sum()
    rank_sum = y_score.rank()[y_true == 1].sum()
    return (
        (rank_sum - positives * (positives + 1) / 2)
        / positives
        / (len(y_true) - positives)
    )


def log_loss(y_true, y_prob):
    return -np.mean(y_true * np.log(y_prob) + (1 - y_true) * np.log(1 - y_prob))


def test_return_risk_beats_overall_and_category_rate_baselines(spark, shop, orders):
    labeled = orders[orders.status.isin(["Delivered", "Returned"])].fillna(
        {"category": "none"}
    )
    train = labeled[labeled.order_date < CUTOFF]
    was_returned = train.status == "Returned"
    scored = (
        estimates.return_risk_model(spark, shop)
        .toPandas()
        .merge(labeled, on="order_id")
    )
    y_true = scored.is_returned
    y_prob = scored.return_probability
    category_baseline = scored.category.map(was_returned.groupby(train.category).mean())

    assert len(scored) == len(labeled) - len(train)
    assert log_loss(y_true, y_prob) < log_loss(y_true, was_returned.mean())
    assert area_under_curve(y_true, y_prob) > area_under_curve(
        y_true, category_baseline
    )


def test_repeat_purchase_beats_constant_and_recency_baselines(spark, shop, orders):
    result = (
        estimates.repeat_purchase_model(spark, shop).toPandas().set_index("customer_id")
    )
    history = orders[orders.order_date < CUTOFF].groupby("customer_id")
    y_true = result.bought_again
    y_prob = result.repeat_probability

    assert result.frequency.to_dict() == history.size().to_dict()
    last_orders = history.order_date.max().items()
    assert result.recency_days.to_dict() == {
        customer: (CUTOFF - day).days for customer, day in last_orders
    }
    assert (
        y_true == result.index.isin(orders[orders.order_date >= CUTOFF].customer_id)
    ).all()
    assert ((y_prob - y_true) ** 2).mean() < y_true.var(ddof=0)
    assert area_under_curve(y_true, y_prob) > area_under_curve(
        y_true, -result.recency_days
    )


def test_customer_value_totals_reconcile_and_ranking_beats_past_spend(
    spark, shop, orders
):
    result = estimates.customer_value_model(spark, shop).toPandas()
    matched = orders[orders.customer_id.isin(result.customer_id)]
    rank_corr = result.rank().corr().actual_spend

    assert result.past_spend.sum() == matched[matched.order_date < CUTOFF].amount.sum()
    assert (
        result.actual_spend.sum() == matched[matched.order_date >= CUTOFF].amount.sum()
    )
    assert result.predicted_spend.sum() == pytest.approx(
        result.actual_spend.sum(), rel=0.25
    )
    assert rank_corr.predicted_spend > rank_corr.past_spend


def test_daily_forecast_beats_trailing_four_week_mean(spark, shop, orders):
    result = (
        estimates.daily_revenue_model(spark, shop)
        .toPandas()
        .fillna({"category": "none"})
    )
    start = orders.order_date.max() - timedelta(27)
    lookback = orders[
        orders.order_date.between(start - timedelta(28), start - timedelta(1))
    ]
    daily_mean = (
        lookback.fillna({"category": "none"}).groupby("category").amount.sum() / 28
    )
    naive_error = (
        (result.category.map(daily_mean).fillna(0) - result.actual_revenue).abs().sum()
    )

    assert len(result) == 28 * orders.category.nunique(dropna=False)
    assert (
        result.actual_revenue.sum() == orders[orders.order_date >= start].amount.sum()
    )
    assert (result.predicted_revenue - result.actual_revenue).abs().sum() < naive_error


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_recommendation_hit_rate_beats_popularity_baseline(spark, data_root, size):
    data_dir = str(data_root / size)
    orders = pd.read_parquet(f"{data_dir}/order_history.parquet")
    purchases = orders.dropna(subset=["customer_id", "product_id"])
    train = purchases[purchases.order_date < CUTOFF]
    purchased = train.groupby("customer_id").product_id.agg(set)
    holdout = (
        purchases[purchases.order_date >= CUTOFF]
        .groupby("customer_id")
        .product_id.agg(set)
    )
    buyer_counts = train.groupby("product_id").customer_id.nunique()
    best_sellers = list(buyer_counts.sort_values(ascending=False, kind="stable").index)
    result = estimates.product_recommendations(spark, data_dir).toPandas()
    recs_by_customer = result.groupby("customer_id").product_id.agg(set).to_dict()

    hits = baseline_hits = 0
    for customer, products in purchased.items():
        recs = recs_by_customer.get(customer, set())
        assert (
            len(recs) == min(10, len(buyer_counts) - len(products))
            and not recs & products
        )
        baseline_recs = [
            p for p in best_sellers[: 10 + len(products)] if p not in products
        ][:10]
        hits += bool(holdout.get(customer, set()) & recs)
        baseline_hits += bool(holdout.get(customer, set()) & set(baseline_recs))
    assert hits > 1.2 * baseline_hits


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def compute_centroids(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def converged_kmeans_cost(points, seed):
    centroids = np.random.default_rng(seed).choice(points, 6, replace=False)
    while True:
        distances = squared_distances(points, centroids)
        centroids, prev_centroids = (
            compute_centroids(points, distances.argmin(axis=1)),
            centroids,
        )
        if np.allclose(centroids, prev_centroids, atol=1e-3):
            return distances.min(axis=1).sum()


def test_clustering_cost_is_close_to_best_of_ten_converged_kmeans_runs(spark, shop):
    result = estimates.customer_clusters(spark, shop).toPandas()
    features = np.column_stack(
        [result.recency_days, np.log(result.frequency), np.log1p(result.monetary)]
    )
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = result.cluster_no.to_numpy() - 1
    distances = squared_distances(points, compute_centroids(points, labels))
    cost = distances[np.arange(len(points)), labels].sum()

    assert set(result.cluster_no) == {1, 2, 3, 4, 5, 6}
    assert result.groupby("cluster_no").monetary.mean().is_monotonic_decreasing
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert cost <= 1.2 * min(converged_kmeans_cost(points, seed) for seed in range(10))


def test_segments_with_higher_predicted_uplift_have_higher_holdout_uplift(spark, shop):
    result = estimates.ab_uplift_model(spark, shop).toPandas()
    age_segments = result[result.dimension == "age_group"]
    priority_uplift, other_uplift = (
        np.average(group.observed_uplift_pct, weights=group.held_out_orders)
        for group in (
            age_segments[age_segments.roll_out_first],
            age_segments[~age_segments.roll_out_first],
        )
    )
    assert priority_uplift > other_uplift
