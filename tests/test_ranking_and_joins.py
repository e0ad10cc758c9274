import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from tests.builders import collect_column, make_df, collect_sorted_rows
from tillhouse.operators.joins import HotKeys, join_null_safe, join_lookup
from tillhouse.operators.quantiles import (
    compute_quantile_boundaries,
    with_quantile_score,
)
from tillhouse.operators.ranking import (
    with_rank,
    with_running_minimum,
    with_running_totals,
    with_share_of_total,
)
from tillhouse.operators.records import latest_per_key

BIGINTS = (
    st.integers(-(2**63), 2**63 - 1) | st.integers(0, 3) | st.integers(2**62, 2**62 + 9)
)


def test_running_totals_across_partitions_match_python_reference(spark, as_if_large):
    choice = random.Random(1).choice
    groups = ["hot"] * 6 + [None, None, *"abcdefg"]
    rows = [(choice(groups), choice([5, 5, 5, -1, 9]), row_id) for row_id in range(600)]
    result = with_running_totals(
        make_df(spark, "g string, x long, id long", rows),
        [desc("x"), "id"],
        ["x"],
        ["g"],
    )

    running, expected = Counter(), []
    for group, x, row_id in sorted(rows, key=lambda row: (-row[1], row[2])):
        running[group] += x
        expected.append(
            (row_id, running[group], sum(row[1] for row in rows if row[0] == group))
        )
    assert collect_sorted_rows(result, "id", "x_running", "x_total") == sorted(expected)


def test_running_minimum_across_partitions(spark, as_if_large):
    rng = random.Random(1)
    values = [rng.randrange(200) - i for i in range(500)]
    df = make_df(spark, "id long, x long", enumerate(values))
    result = with_running_minimum(df, ["id"], "x", "least")
    assert collect_sorted_rows(result, "id", "least") == list(
        enumerate(accumulate(values, min))
    )


def test_rank_distributes_constant_value_across_partitions(spark, as_if_large):
    ranked = with_rank(spark.range(8_000).withColumn("x", lit(7)), ["x", "id"])
    assert ranked.where(col("rank") != col("id") + 1).isEmpty()
    assert (
        max(collect_column(ranked.groupBy(spark_partition_id()).count(), "count"))
        < 4_000
    )


def test_quantile_score_assigns_ties_to_lowest_matching_bin(spark):
    df = make_df(spark, "x int", [(x,) for x in [None, 1, 2, 2, 2, 3, 4, 5, 6, 7, 8]])
    scores = collect_column(with_quantile_score(df, "x"), "score")
    assert scores == [None, 1, 1, 1, 1, 3, 3, 4, 4, 5, 5]
    reversed_scores = collect_column(
        with_quantile_score(df, "x", reverse=True), "score"
    )
    assert reversed_scores == [None, 5, 5, 5, 5, 3, 3, 2, 2, 1, 1]


def test_quantile_scores_match_pandas_for_closely_spaced_doubles(spark):
    rng = random.Random(2)
    values = [1e6 + rng.random() / 1_000 for _ in range(1_002)] + [-1e12, 0.0]
    scored = with_quantile_score(
        make_df(spark, "x double", [(x,) for x in values]), "x", bins=7
    )
    assert collect_column(scored, "score") == list(pd.qcut(values, 7, labels=False) + 1)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(BIGINTS, BIGINTS), min_size=1, max_size=40))
def test_quantile_boundaries_split_values_like_exact_interpolated_quantiles(
    spark, keys
):
    df = make_df(spark, "x long, tie long", keys)
    boundaries = compute_quantile_boundaries(df, {"key": [col("x"), col("tie")]}, 5)[
        "key"
    ]
    sorted_keys = sorted(keys)
    last_index = len(keys) - 1
    assert boundaries == [sorted_keys[k * last_index // 5] for k in range(6)]

    values = [x for x, _ in sorted_keys]
    for k in range(1, 5):
        index, fraction = divmod(Fraction(k * last_index, 5), 1)
        quantile = values[index] + fraction * (
            values[min(index + 1, last_index)] - values[index]
        )
        assert [x > quantile for x in values] == [x > boundaries[k][0] for x in values]


def test_quantile_boundaries_are_empty_for_all_null_input(spark):
    assert compute_quantile_boundaries(
        make_df(spark, "x long", [(None,)]), {"x": [col("x")]}, 5
    ) == {"x": []}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame (1/3 key 0, 1/3 null keys) and a lookup missing some keys."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 1_000)
    lookup_df = spark.range(900).select(
        col("id").alias("key"), (col("id") + 5).alias("found")
    )
    return spark.range(60_000, numPartitions=16).withColumn("key", key), lookup_df


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join(skewed, as_if_large, how):
    df, lookup_df = skewed
    actual = collect_sorted_rows(join_lookup(df, lookup_df, ["key"], how))
    assert actual == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_only_hot_keys_are_salted_and_replicated_in_lookup(skewed, as_if_large):
    df, lookup_df = skewed
    keys_df = df.select("key")
    salted_df, replicated_df, join_keys = HotKeys(keys_df, ["key"]).split(
        keys_df, lookup_df
    )
    assert (
        max(collect_column(salted_df.groupBy(join_keys).count(), "count")) < 60_000 / 16
    )
    assert collect_sorted_rows(
        replicated_df.where(col("_salt") > 0).select("key").distinct()
    ) == [(0,)]


def test_join_lookup_rejects_unsupported_join_type_and_mismatched_key_types(
    skewed, as_if_large
):
    df, lookup_df = skewed
    with pytest.raises(ValueError, match="'left' or 'inner'"):
        join_lookup(df, lookup_df, ["key"], "full")
    with pytest.raises(TypeError, match="same types"):
        join_lookup(df, lookup_df.withColumn("key", col("key").cast("int")), ["key"])


def test_null_safe_join_matches_null_keys(spark):
    left = make_df(spark, "g string, a int", [(None, 1), ("", 2)])
    right = make_df(spark, "g string, b int", [(None, 3), ("x", 4)])
    assert collect_sorted_rows(join_null_safe(left, right, ["g"], "left")) == [
        (None, 1, 3),
        ("", 2, None),
    ]


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    versions = [
        ("a", 1, 9, "old"),
        ("a", 2, 1, "tied"),
        ("a", 2, 2, None),
        ("a", 2, 2, None),
    ]
    df = make_df(spark, "id string, time int, number int, note string", versions)
    assert collect_sorted_rows(latest_per_key(df, ["id"], ["time", "number"])) == [
        ("a", 2, 2, None)
    ]


def test_share_is_null_when_total_is_zero(spark):
    df = make_df(spark, "x long", [(5,), (-5,)])
    assert collect_column(with_share_of_total(df, "x"), "share_pct") == [None, None]
