"""Tests comparing the approximate reports with exact results on skewed data containing nulls."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_add,
    date_format,
    floor,
    lit,
    pmod,
    when,
    xxhash64,
)

from tillhouse.operators import rfm, sketches


@pytest.fixture(scope="module")
def orders(spark):
    def hash_bucket(salt, num_buckets):
        return pmod(xxhash64("id", lit(salt)), lit(num_buckets))

    def add_skew_and_nulls(salt, base_col):
        return when(hash_bucket(salt, 30) < 10, 1).when(
            hash_bucket(salt, 30) > 10, base_col
        )

    return spark.range(200_000, numPartitions=6).select(
        add_skew_and_nulls(1, hash_bucket(2, 90_000)).alias("customer_id"),
        add_skew_and_nulls(3, floor(F.pow(1e7, hash_bucket(4, 10**6) / 1e6))).alias(
            "product_id"
        ),
        date_add(lit("2024-01-01"), hash_bucket(5, 61).cast("int")).alias("order_date"),
        when(hash_bucket(6, 50) > 9, "Toys")
        .when(hash_bucket(6, 50) > 0, "")
        .alias("category"),
        coalesce(add_skew_and_nulls(7, hash_bucket(8, 50_000)), lit(-5)).alias(
            "amount"
        ),
    )


@pytest.fixture(scope="module")
def exact(orders):
    orders_with_month = orders.withColumn("month", date_format("order_date", "yyyy-MM"))
    return orders_with_month.fillna({"category": "none"}).toPandas()


def test_approx_unique_customers_are_within_five_percent_at_every_grain(orders, exact):
    estimated = sketches.approx_unique_customers(sketches.daily_buyer_sketches(orders))
    rows = estimated.fillna({"category": "none"}).collect()
    assert len(rows) == (3 + 1) * (3 + 1)
    for row in rows:
        group = exact.dropna(subset="customer_id")
        for key in ("month", "category"):
            group = group[group[key] == row[key]] if key in row.grain else group
        assert row.total_orders == len(group)
        assert row.approx_customers == pytest.approx(
            group.customer_id.nunique(), rel=0.05, abs=2
        )


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(orders, exact):
    groups = dict(list(exact.groupby(["month", "category"]).amount))
    for row in (
        sketches.approx_order_value_quantiles(orders)
        .fillna({"category": "none"})
        .collect()
    ):
        amounts = groups.pop((row.month, row.category))
        tolerance = 0.001 + 1 / len(amounts)
        assert row.total_orders == len(amounts)
        for percentile in (50, 90, 99):
            estimate = row[f"p{percentile}_amount"]
            assert estimate in amounts.values
            assert (amounts < estimate).mean() - tolerance <= percentile / 100
            assert (amounts <= estimate).mean() + tolerance >= percentile / 100
    assert not groups


def test_approx_best_sellers_finds_all_heavy_hitters_when_cardinality_exceeds_sketch_size(
    orders, exact
):
    best_sellers = sketches.approx_best_sellers(orders).toPandas()
    for month, product_ids in (
        exact.dropna(subset="product_id").groupby("month").product_id
    ):
        counts = product_ids.value_counts()
        rows = best_sellers[best_sellers.month == month]
        assert set(rows.month_orders) == {len(product_ids)}
        assert set(counts[counts >= 0.005 * len(product_ids)].index) <= set(
            rows.product_id
        )
        for row in rows.itertuples():
            assert counts[row.product_id] >= 0.004 * len(product_ids)
            assert abs(row.approx_orders - counts[row.product_id]) <= 0.001 * len(
                product_ids
            )


def test_approx_rfm_scores_are_monotonic_and_within_quintile_tolerance(orders, exact):
    scored = rfm.rfm_segments(orders, approximate=True).toPandas()
    assert len(scored) == exact.customer_id.nunique() and scored.recency_days.min() == 1
    bins = {
        "recency_days": 6 - scored.r_score,
        "frequency": scored.f_score,
        "monetary": scored.m_score,
    }
    for measure, quintile in bins.items():
        fraction_below = (scored[measure].rank(method="min") - 1) / len(scored)
        assert fraction_below.between(
            (quintile - 1) / 5 - 0.002, quintile / 5 + 0.002
        ).all()
        by_value = quintile.groupby(scored[measure])
        assert by_value.nunique().max() == 1 and by_value.min().is_monotonic_increasing
