import hashlib
import random
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, create_map, lit, substring

from tests.llm.corpora import to_sorted_tuples, documents, edge_case_rows
from tillhouse.llm import exact_dedup
from tillhouse.llm.cuckoo import CuckooFilter, RefCountedCuckooFilter
from tillhouse.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)


def brute_force_duplicates(rows):
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (member_id for member_id in group_ids if member_id is not None),
            default=None,
        )
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        yield doc_id, keep_id, len(group_ids), doc_id == keep_id, digest


def test_cuckoo_filter_resizes_on_overflow_without_losing_keys():
    rng = random.Random(0)
    keys = [rng.getrandbits(64) - 2**63 for _ in range(40_000)]
    cuckoo = RefCountedCuckooFilter(CuckooFilter.empty(1), {})
    false_positives = sum(map(cuckoo.insert, keys[:15_000]))
    assert cuckoo.filter.buckets == 4096 and false_positives < 10
    assert all(key in cuckoo.filter for key in keys[:15_000])
    assert sum(key in cuckoo.filter for key in keys[15_000:]) < 15


@given(st.lists(st.tuples(st.integers(0, 60), st.integers(-3, 3))))
def test_inserts_and_deletes_keys_with_colliding_fingerprints(changes):
    cuckoo = RefCountedCuckooFilter(CuckooFilter.empty(1), {})
    expected = Counter()
    for key, delta in changes:
        hit = cuckoo.change(key, delta)
        expected[key] = max(0, expected[key] + delta)
        assert hit or delta <= 0 or expected[key] == 1
    assert cuckoo.holders == dict(+expected)
    assert all(key in cuckoo.filter for key in +expected)
    assert sum(map(bool, cuckoo.filter.slots)) == len(+expected)


def test_edge_cases_and_skewed_text_match_brute_force(spark, either_route):
    rows = edge_case_rows() + [
        (n, f"text {n % 150}" if n % 3 else "hot") for n in range(100, 700)
    ]
    rows += [
        (800, "one"),
        (801, "One "),
        (802, "e\u0301"),
        (803, "é"),
        (None, "hot"),
        (800, "other"),
    ]
    assert to_sorted_tuples(
        find_exact_duplicates(documents(spark, rows))
    ) == to_sorted_tuples(brute_force_duplicates(rows))


def test_colliding_keys_do_not_merge_different_texts(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_key", lambda digest: F.ascii(digest).cast("long").alias("key")
    )
    rows = [(n, f"text {n % 80}") for n in range(100)]
    assert to_sorted_tuples(
        find_exact_duplicates(documents(spark, rows))
    ) == to_sorted_tuples(brute_force_duplicates(rows))


def test_colliding_digests_do_not_merge_different_texts(spark, monkeypatch):
    digest = exact_dedup._digest()
    monkeypatch.setattr(exact_dedup, "_digest", lambda: substring(digest, 1, 1))
    rows = edge_case_rows() + [(n, f"text {n % 80}") for n in range(100, 200)]
    duplicates_df = find_exact_duplicates(documents(spark, rows)).drop("text_sha256")
    assert to_sorted_tuples(duplicates_df) == to_sorted_tuples(
        row[:-1] for row in brute_force_duplicates(rows)
    )


def test_dedup_keeps_one_row_per_text_with_all_columns(spark):
    docs = documents(
        spark, [(1, "a"), (2, "a"), (2, "a"), (3, None), (4, ""), (None, "b")]
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_sorted_tuples(deduped_df.select("doc_id", "text")) == [
        (2, "a"),
        (4, ""),
        (None, "b"),
    ]


def test_drops_duplicate_that_shares_id_with_retained_row(spark):
    retained_rows = [(1, "a"), (2, "b"), (None, "c"), (None, "d")]
    docs = documents(
        spark, [*retained_rows, (1, "b"), (None, "a"), (None, "c"), (3, None), (3, "")]
    )
    deduped_df = drop_exact_duplicates(
        docs.withColumn("notes", create_map(lit("of"), "text"))
    )
    texts_df = deduped_df.select("doc_id", coalesce("text", lit("")))
    assert to_sorted_tuples(texts_df) == to_sorted_tuples([*retained_rows, (3, "")])


def test_index_retains_digest_until_last_reference_is_deleted(spark):
    corpus = documents(spark, [(1, "a"), (2, "a"), (3, "b"), (4, "c")])
    new_docs = documents(spark, [(10, "a"), (11, "b"), (12, "c"), (13, "new")])
    index = DigestIndex.empty(spark, 100).insert(corpus)
    matches_df = index.find(new_docs, corpus).select("doc_id", "keep_id", "group_size")
    assert to_sorted_tuples(matches_df) == [(10, 2, 2), (11, 3, 1), (12, 4, 1)]

    index = index.delete(documents(spark, [(2, "a"), (3, "b"), (9, "never indexed")]))
    assert to_sorted_tuples(index.find(new_docs, corpus).select("doc_id")) == [
        (10,),
        (12,),
    ]
    assert index.insert(documents(spark, [(5, "b"), (6, "c")])).hits().count() == 1


def test_index_adds_buckets_on_overflow_and_preserves_ref_counts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BUCKET_KEYS", 20)
    initial_docs = documents(spark, [(-1, "twice"), (-2, "twice"), (-3, "once")])
    new_docs = documents(spark, [(n, f"text {n}") for n in range(400)])
    initial_index = DigestIndex.empty(spark, 3).insert(initial_docs)
    resized_index = initial_index.insert(new_docs)
    sizes = [len(shard["keys"]) for shard in resized_index.shards.collect()]
    assert (
        resized_index.buckets > initial_index.buckets
        and sum(sizes) == 402
        and max(sizes) <= 20
    )

    all_docs = initial_docs.union(new_docs)
    matches_df = resized_index.delete(initial_docs.filter("doc_id < -1")).find(
        all_docs, all_docs
    )
    assert sorted(row.doc_id for row in matches_df.collect()) == list(range(-2, 400))


def test_handles_empty_table(spark):
    assert drop_exact_duplicates(documents(spark, [])).count() == 0
