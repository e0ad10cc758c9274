"""Exact text deduplication using a cuckoo filter index of text digests.

Digests are hash-partitioned into buckets, each with its own filter. A digest that misses the
filter is guaranteed to be new. Only texts with a filter hit are grouped by digest and compared
byte for byte, so neither a false positive nor a hash collision can merge different texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    conv,
    count,
    explode,
    inline,
    lit,
    pmod,
    sha2,
    size,
    struct,
    substring,
    xxhash64,
)

from tillhouse.llm import corpus
from tillhouse.llm.cuckoo import CuckooFilter, RefCountedCuckooFilter
from tillhouse.operators.joins import join_lookup
from tillhouse.session import materialize, get_shuffle_partitions

# A task loads one bucket at a time and needs about 100 bytes of memory per key.
BUCKET_KEYS = 1_000_000
# Arrow batches hold 10,000 rows by default.
BATCHES_COUNTED_TOGETHER = 100

_SAME_TEXT = ["text_sha256", "text"]
_SHARD_COLUMNS = (
    "bucket int, slots binary, keys array<long>, holders array<long>, hits array<long>"
)


def _digest() -> Column:
    return sha2(corpus.text_or_empty(), 256)


def _key(digest: Column) -> Column:
    """Return the index key for a digest: its first 64 bits."""
    return conv(substring(digest, 1, 16), 16, -10).cast("long").alias("key")


def _preaggregate_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate key counts within each task so that a hot key cannot skew its bucket."""
    for chunk in batched(batches, BATCHES_COUNTED_TOGETHER):
        counts = pa.Table.from_batches(chunk)["key"].value_counts()
        yield pa.record_batch(counts.flatten(), ["key", "holders"])


def _apply_changes(bucket: tuple, shard: pa.Table, changes: pa.Table) -> pa.Table:
    state = RefCountedCuckooFilter(CuckooFilter.empty(), {})
    for row in shard.to_pylist():
        state = RefCountedCuckooFilter(
            CuckooFilter(row["slots"]), dict(zip(row["keys"], row["holders"]))
        )
    changes = changes.sort_by("key")
    key_deltas = zip(changes["key"].to_pylist(), changes["holders"].to_pylist())
    hits = {key for key, delta in key_deltas if state.change(key, delta)}
    array_cols = {
        "keys": state.holders,
        "holders": state.holders.values(),
        "hits": hits,
    }
    return pa.table(
        {
            "bucket": pa.array(bucket, pa.int32()),
            "slots": [state.filter.slots.tobytes()],
            **{
                name: pa.array([list(values)], pa.list_(pa.int64()))
                for name, values in array_cols.items()
            },
        }
    )


def _probe(shard: pa.Table, keys: pa.Table) -> pa.Table:
    cuckoo = (
        CuckooFilter(shard["slots"][0].as_py()) if len(shard) else CuckooFilter.empty()
    )
    hits = [key for key in keys["key"].to_pylist() if key in cuckoo]
    return pa.table({"key": pa.array(hits, pa.int64())})


def _compute_digests(docs: DataFrame) -> DataFrame:
    digests = materialize(docs.select("doc_id", _digest().alias("text_sha256")))
    return digests.select("*", _key(col("text_sha256")))


def _fetch_candidate_texts(
    hits: DataFrame, docs: DataFrame, digests: DataFrame
) -> DataFrame:
    """Return the id, digest and text of documents whose key is in the materialized `hits`."""
    candidates = join_lookup(digests, hits, ["key"], "inner")
    return corpus.with_ids(docs.select("doc_id", "text"), candidates).select(
        "doc_id", _digest().alias("text_sha256"), corpus.text_or_empty().alias("text")
    )


def _group_by_text(content: DataFrame) -> DataFrame:
    """Return each distinct text with its max id and row count.

    Partial aggregation means each task shuffles only one copy of a text.
    """
    return content.groupBy(_SAME_TEXT).agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )


def _verify_text_matches(content: DataFrame, indexed: DataFrame) -> DataFrame:
    """Return `content` rows whose text is in `indexed`, with that text's max id and count there."""
    return join_lookup(
        materialize(content), _group_by_text(indexed), _SAME_TEXT, "inner"
    ).drop("text")


def _with_group_stats(digests: DataFrame, content: DataFrame) -> DataFrame:
    """Add `keep_id` and `group_size` to the digests of the rows that are in `content`.

    If every digest maps to a single text, the digest alone is the join key. Only a hash collision
    requires joining on the full text of every duplicate.
    """
    groups = materialize(_group_by_text(content).drop("text"))
    if groups.groupBy("text_sha256").count().where("count > 1").isEmpty():
        return join_lookup(digests, groups, ["text_sha256"])
    # Use a struct as a null-safe join key, so rows with a null id also match.
    row_key = struct("doc_id", "text_sha256").alias("row")
    matches = (
        _verify_text_matches(content, content)
        .select(row_key, "keep_id", "group_size")
        .distinct()
    )
    return digests.select("*", row_key).join(matches, "row", "left")


class DigestIndex(NamedTuple):
    """An incremental index of a corpus's digests. `shards` has one row per bucket ever used.

    Every update returns a new index, materialized in the shared directory. To reuse one in a later
    run, write its `shards` to any location and pass them back with the same number of `buckets`.
    """

    shards: DataFrame
    buckets: int

    @classmethod
    def empty(cls, spark: SparkSession, expected_documents: int) -> DigestIndex:
        """Create an empty index with enough buckets for the expected corpus size."""
        num_buckets = max(
            expected_documents // BUCKET_KEYS + 1, get_shuffle_partitions(spark)
        )
        return cls(spark.createDataFrame([], _SHARD_COLUMNS).limit(0), num_buckets)

    def _beside(self, keys: DataFrame, *shard_cols: str) -> PandasCogroupedOps:
        bucket = pmod(xxhash64("key"), lit(self.buckets)).cast("int")
        shards = self.shards.select("bucket", *shard_cols).groupBy("bucket")
        return shards.cogroup(keys.withColumn("bucket", bucket).groupBy("bucket"))

    def _applied(self, changes: DataFrame) -> DigestIndex:
        cogrouped = self._beside(changes, "slots", "keys", "holders")
        updated_shards = cogrouped.applyInArrow(_apply_changes, _SHARD_COLUMNS)
        return self._replace(shards=materialize(updated_shards))

    def _changed(self, keys: DataFrame, sign: int) -> DigestIndex:
        key_counts = keys.select("key").mapInArrow(
            _preaggregate_counts, "key long, holders long"
        )
        return self._applied(key_counts.withColumn("holders", sign * col("holders")))

    def _with_room_for(self, num_new_keys: int) -> DigestIndex:
        """Return the index, rehashed into more buckets if the new keys could exceed capacity."""
        total_keys = num_new_keys + (
            self.shards.agg(F.sum(size("keys"))).first()[0] or 0
        )
        if total_keys <= self.buckets * BUCKET_KEYS:
            return self
        key_counts = self.shards.select(inline(arrays_zip("keys", "holders")))
        resized = DigestIndex.empty(self.shards.sparkSession, 2 * total_keys)
        return resized._applied(key_counts.toDF("key", "holders"))

    def insert(self, docs: DataFrame) -> DigestIndex:
        """Return a new index with each row's `text` added, resizing if necessary."""
        return self._with_room_for(docs.count())._changed(
            docs.select(_key(_digest())), 1
        )

    def delete(self, docs: DataFrame) -> DigestIndex:
        """Return a new index without these rows. A digest remains while it is still referenced."""
        return self._changed(docs.select(_key(_digest())), -1)

    def hits(self) -> DataFrame:
        """Return each `key` that hit the filter in the last insert, including false positives."""
        return materialize(self.shards.select(explode("hits").alias("key")))

    def find(self, docs: DataFrame, indexed_docs: DataFrame) -> DataFrame:
        """Return the `docs` that duplicate a text in `indexed_docs`, the corpus this index covers.

        Each row has its `text_sha256`, plus the `keep_id` and `group_size` of its matches there.
        """
        digests = _compute_digests(docs)
        cogrouped = self._beside(digests.select("key").distinct(), "slots")
        hits = materialize(cogrouped.applyInArrow(_probe, "key long"))
        docs_to_scan = indexed_docs.limit(0) if hits.isEmpty() else indexed_docs
        indexed_texts = _fetch_candidate_texts(
            hits, docs_to_scan, _compute_digests(docs_to_scan)
        )
        return _verify_text_matches(
            _fetch_candidate_texts(hits, docs, digests), indexed_texts
        )


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row.

    Texts match only if identical, regardless of length; null is treated as empty. The largest id in
    each group is kept, and a null id only if the group has no other. Repeated rows each count
    towards the group size and get the same result.
    """
    digests = _compute_digests(docs)
    index = DigestIndex.empty(docs.sparkSession, digests.count())._changed(digests, 1)
    candidate_texts = _fetch_candidate_texts(index.hits(), docs, digests)
    keep_id = coalesce("keep_id", "doc_id")
    return _with_group_stats(digests, candidate_texts).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per distinct text, with all columns, even when ids are null or not unique."""
    digest = col("text_sha256")
    verdicts = find_exact_duplicates(docs).withColumns(
        {"group": digest, "content": digest}
    )
    return corpus.apply_dedup_verdicts(docs, verdicts, _digest())
