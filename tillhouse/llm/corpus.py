"""Spark helpers shared by the text operators: text expressions and document filtering by ID."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    xxhash64,
)

from tillhouse.operators.joins import SCREEN_KEYS, SCREEN_WORDS, split_by_bloom_filter
from tillhouse.session import materialize

# Broadcast up to this many keys (tens of megabytes) to avoid shuffling the document text.
BROADCAST_KEYS = 2_000_000


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings, as the operators expect."""
    return coalesce(col(name), lit(""))


def valid_utf8_text(name: str = "text") -> Column:
    """Return `text_or_empty` with invalid UTF-8 replaced by U+FFFD, so Python can decode it."""
    return make_valid_utf8(text_or_empty(name))


def is_broadcastable(keys_df: DataFrame) -> bool:
    """Check whether a materialized DataFrame of IDs or hashes is small enough to broadcast."""
    return keys_df.count() <= BROADCAST_KEYS


def split_by_candidate_keys(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` might be in `keys_df` and rows whose `key` is not.

    `keys_df` should be materialized, and the key must have the same type on both sides.
    """
    return split_by_bloom_filter(df, keys_df, key, SCREEN_WORDS, SCREEN_KEYS)


def _split_by_id(docs_df: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    distinct_ids_df = materialize(ids.select("doc_id").distinct())
    if is_broadcastable(distinct_ids_df):
        lookup_df = broadcast(distinct_ids_df)
        candidates_df = docs_df
        unmatched_df = docs_df.limit(0)
    else:
        lookup_df, (candidates_df, unmatched_df) = (
            distinct_ids_df,
            split_by_candidate_keys(docs_df, distinct_ids_df, "doc_id"),
        )
    join_condition = candidates_df["doc_id"].eqNullSafe(lookup_df["doc_id"])
    return (
        candidates_df.join(lookup_df, join_condition, "left_semi"),
        candidates_df.join(lookup_df, join_condition, "left_anti").union(unmatched_df),
    )


def with_ids(docs_df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is in `ids`, using a null-safe semi join."""
    return _split_by_id(docs_df, ids)[0]


def without_ids(docs_df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `ids`, using a null-safe anti join."""
    return _split_by_id(docs_df, ids)[1]


def apply_dedup_verdicts(
    docs_df: DataFrame, verdicts_df: DataFrame, content: Column
) -> DataFrame:
    """Deduplicate the documents according to `verdicts_df`, keeping one complete row per group.

    `verdicts_df` holds each row's `doc_id`, `group`, `kept` flag and `content` value, a hash of its
    text. The hash distinguishes rows that share an ID, including null, and only those rows are
    regrouped. Ties are broken by hash, so reruns are deterministic.
    """
    id_stats_df = verdicts_df.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), count("*").alias("rows")
    )
    affected_ids_df = materialize(id_stats_df.filter(~col("kept") | (col("rows") > 1)))
    unaffected_df = without_ids(docs_df, affected_ids_df)
    shared_ids_df = affected_ids_df.filter("kept")
    if shared_ids_df.isEmpty():
        return unaffected_df
    # Struct equality treats null fields as equal, so a struct join key also matches null IDs.
    kept_keys_df = (
        with_ids(verdicts_df.filter("kept"), shared_ids_df)
        .groupBy("doc_id", "group")
        .agg(F.min("content").alias("content"))
        .select(struct("doc_id", "content").alias("name"))
    )
    candidates_df = (
        with_ids(docs_df, shared_ids_df)
        .select(
            struct("doc_id", content.alias("content")), text_or_empty(), struct("*")
        )
        .toDF("name", "text", "row")
        .groupBy("name", "text")
        .agg(min_by("row", xxhash64(col("row").cast("string"))).alias("row"))
    )
    return unaffected_df.union(
        candidates_df.join(kept_keys_df, "name", "left_semi").select("row.*")
    )
