import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpora import (
    to_sorted_tuples,
    documents,
    edge_case_rows,
    random_text,
    table,
)
from tillhouse.llm import simhash
from tillhouse.llm.bk_tree import EDGES_PER_NODE, BkForest


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(values, radius):
    components = []
    for value in set(values):
        adjacent = [
            c
            for c in components
            if any(((value ^ v) % 2**64).bit_count() <= radius for v in c)
        ]
        components = [c for c in components if c not in adjacent] + [
            {value}.union(*adjacent)
        ]
    return components


def make_clustered_fingerprints(count, num_clusters, seed=0):
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(num_clusters)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for _ in range(count)
    )
    return sorted({(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks})


def test_bk_tree_search_matches_brute_force():
    values = np.array(make_clustered_fingerprints(600, 6))
    buckets = np.arange(len(values)) % 2
    forest = BkForest.build(buckets, values)
    parents, distances = np.divmod(forest.edges, EDGES_PER_NODE)
    hamming_distances = np.bitwise_count(
        (forest.values[parents] ^ forest.values[forest.children]).view(np.uint64)
    )
    assert (hamming_distances == distances).all() and len(forest.edges) == len(
        values
    ) - 2

    actual_pairs = {
        pair for a, b in forest.search(buckets, values, 3) for pair in zip(a, b)
    }
    within_radius = np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= 3
    rows, columns = np.nonzero(within_radius & (buckets[:, None] == buckets))
    assert actual_pairs == set(zip(values[rows], values[columns]))
    assert not list(forest.search(np.array([5]), values[:1], 3))


@pytest.mark.parametrize("count", [0, 10**7, 10**10, 10**13])
def test_at_least_one_bucket_mask_excludes_any_three_flipped_bits(count):
    masks = simhash._build_bucket_masks(count, 3)
    rng = random.Random(0)
    assert len(masks) == {0: 4, 10**7: 10, 10**10: 20, 10**13: 35}[count]
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_splitting_oversized_buckets_preserves_components(
    spark, either_route, monkeypatch
):
    monkeypatch.setattr(simhash, "LARGEST_BUCKET", 150)
    values = make_clustered_fingerprints(900, 1) + make_clustered_fingerprints(
        300, 40, seed=1
    )
    fingerprints_df = table(
        spark, [(value,) for value in values], value="int64"
    ).select("value")
    bucket_sizes_df = (
        simhash._assign_buckets(fingerprints_df, simhash._build_bucket_masks(0, 3), 3)
        .groupBy("bucket")
        .count()
    )
    assert bucket_sizes_df.agg(F.max("count")).first()[0] <= 150
    expected = [
        (value, min(component))
        for component in reference_components(values, 3)
        if len(component) > 1
        for value in component
    ]
    assert to_sorted_tuples(
        simhash.find_near_duplicate_components(fingerprints_df, 3)
    ) == to_sorted_tuples(expected)


def test_edge_case_rows_and_edit_chains_match_brute_force(spark):
    rows = edge_case_rows()
    words = random_text("drifting", 400).split()
    for step in range(60):
        words[step * 6] = f"edit{step}"
        rows.append((200 - step, " ".join(words)))
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    expected = []
    for component in reference_components([value for _, value in fingerprints], 3):
        members = [
            (doc_id, value) for doc_id, value in fingerprints if value in component
        ]
        min_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [
            (doc_id, f"{value:016x}", min_id, doc_id == min_id)
            for doc_id, value in members
        ]
    assert to_sorted_tuples(
        simhash.find_near_duplicates(documents(spark, rows))
    ) == to_sorted_tuples(expected)
    assert (3, "0" * 16, 1, False) in expected and sum(
        is_kept for *_, is_kept in expected
    ) < 40


def test_deduplication_keeps_min_id_per_component(spark):
    text = random_text(1, 900)
    docs_df = documents(
        spark,
        [(5, text), (5, text), (6, text.upper() + " more"), (7, random_text(2, 900))],
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and to_sorted_tuples(
        deduplicated_df.select("doc_id")
    ) == [(5,), (7,)]


def test_deduplication_keeps_one_row_per_component_with_null_or_duplicate_ids(spark):
    a, b, c, d = (random_text(seed, 50) for seed in "abcd")
    originals = [(1, a), (2, b), (None, c), (None, d)]
    duplicates = [(1, a.upper()), (2, a), (None, b), (None, c.upper())]
    deduplicated_rows = simhash.drop_near_duplicates(
        documents(spark, originals + duplicates)
    ).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.text.lower()) for row in deduplicated_rows
    ) == to_sorted_tuples(originals)


def test_empty_table(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).count() == 0
