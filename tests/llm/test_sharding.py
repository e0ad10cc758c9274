from collections import Counter
from math import comb

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import to_sorted_tuples, documents, edge_case_rows
from tillhouse.llm import sharding


def assert_balanced_and_contiguous(rows, num_shards):
    sizes = [
        len(rows) // num_shards + (shard < len(rows) % num_shards)
        for shard in range(num_shards)
    ]
    expected_positions = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_positions


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    population = np.array([3, 0, 2, 4])
    sample_counts = Counter(
        tuple(sharding.draw_without_replacement(rng, population, 4))
        for _ in range(10_000)
    )
    for sample, count in sample_counts.items():
        probability = np.prod([comb(n, k) for n, k in zip(population, sample)]) / comb(
            9, 4
        )
        assert count / 10_000 == pytest.approx(
            probability, abs=4 * (probability / 10_000) ** 0.5
        )


def test_communication_matrix_has_exact_marginals_for_a_trillion_rows():
    source_sizes = [10**11, 0, 9 * 10**11]
    target_sizes = np.full(4, 25 * 10**10)
    matrix = np.array(
        [
            *sharding.sample_communication_matrix(
                np.random.default_rng(0), source_sizes, target_sizes
            )
        ]
    )
    assert matrix.min() >= 0 and list(matrix.sum(axis=1)) == source_sizes
    assert (matrix.sum(axis=0) == target_sizes).all()


def test_shuffle_is_balanced_uniform_and_independent_of_partitioning(
    spark, either_route
):
    df = spark.range(20_003).toDF("doc_id")
    shuffled_rows = sharding.assign_shards(df, 7).collect()
    assert_balanced_and_contiguous(shuffled_rows, 7)
    assert to_sorted_tuples(
        sharding.assign_shards(df.repartition(5), 7)
    ) == to_sorted_tuples(shuffled_rows)
    assert to_sorted_tuples(sharding.assign_shards(df, 7, seed=1)) != to_sorted_tuples(
        shuffled_rows
    )
    # Chi-square test of id decile against (shard, slot tercile), with 180 degrees of freedom.
    observed = np.array(
        [
            *Counter(
                (doc_id // 2001, shard, slot // 953)
                for doc_id, shard, slot in shuffled_rows
            ).values()
        ]
    )
    assert (
        len(observed) == 210
        and 120 < ((observed - observed.mean()) ** 2 / observed.mean()).sum() < 250
    )


@pytest.mark.parametrize("key", ["doc_id", None])
@pytest.mark.parametrize("shards", [1, 5, 300])
def test_edge_case_rows_are_preserved(spark, key, shards):
    docs_df = documents(spark, edge_case_rows())
    shuffled_df = sharding.assign_shards(
        docs_df.withColumn("slot", docs_df.text), shards, key
    )
    assert shuffled_df.columns == [*docs_df.columns, "shard", "slot"]
    rows = shuffled_df.collect()
    assert_balanced_and_contiguous(rows, shards)
    assert to_sorted_tuples(row[:-2] for row in rows) == to_sorted_tuples(docs_df)


def test_skewed_key_is_spread_across_all_sources(spark, monkeypatch):
    original_draw_matrix = sharding._draw_matrix
    max_source_sizes = []

    def spy_draw_matrix(spark, source_sizes, *args):
        max_source_sizes.append(source_sizes.max())
        return original_draw_matrix(spark, source_sizes, *args)

    monkeypatch.setattr(sharding, "_draw_matrix", spy_draw_matrix)
    skewed_df = spark.range(9000).selectExpr("if(id % 3 = 0, NULL, id) AS doc_id")
    assert_balanced_and_contiguous(sharding.assign_shards(skewed_df, 8).collect(), 8)
    assert max(max_source_sizes) < 100


def test_output_is_partitioned_by_shard(spark, tmp_path):
    sharding.write_shards(spark.range(10).toDF("doc_id"), str(tmp_path / "out"), 3)
    assert [len(pq.read_table(tmp_path / "out" / f"shard={n}")) for n in range(3)] == [
        4,
        3,
        3,
    ]


def test_empty_table(spark):
    assert sharding.assign_shards(documents(spark, []), 8).count() == 0
