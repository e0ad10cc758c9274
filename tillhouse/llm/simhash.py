"""Near-duplicate detection using SimHash fingerprints and BK-tree search.

A single tree over the whole corpus would be too large to distribute, and each search would visit a
constant fraction of it. Fingerprints are therefore assigned to small *buckets*, such that any two
within the Hamming radius share at least one, and each bucket gets its own tree. A *shard* packs the
trees of many buckets into one row. Shards are broadcast if they fit the session's broadcast
threshold; otherwise each is sent only to the task that probes it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    getbit,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from tillhouse import kernels
from tillhouse.llm import batches, corpus
from tillhouse.llm.bk_tree import BkForest
from tillhouse.operators.identity import connected_components
from tillhouse.operators.joins import join_lookup
from tillhouse.session import materialize, get_shuffle_partitions
from tillhouse.sizing import fits_broadcast

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
BITS = 64

# Target and maximum fingerprints per bucket. Buckets above the maximum are split again.
USUAL_BUCKET = 64
LARGEST_BUCKET = 4096
# More masks give smaller buckets, but each mask adds a copy of the fingerprints to the shuffle.
MAX_MASKS = 36
SHARD_NODES = 250_000
SHARDS_PER_TASK = 8
# Batch sizes that bound memory use when unpacking shingle hashes into bits and searching trees.
SHINGLES_AT_ONCE = 2**15
SEARCHES_AT_ONCE = 512


def simhash(text: bytes, shingle_size: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash, setting each bit set in over half the shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_size, len(words))))),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_votes = np.zeros(BITS, np.int64)
    while digests := b"".join(islice(hashes, SHINGLES_AT_ONCE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), signed=True)


def _content_hash() -> Column:
    return xxhash64(corpus.text_or_empty())


def compute_fingerprints(
    docs_df: DataFrame, shingle_size: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's `doc_id`, its text hash as `content`, and its SimHash as `value`."""
    texts_df = docs_df.select(
        "doc_id",
        _content_hash().alias("content"),
        corpus.valid_utf8_text().alias("text"),
    )
    simhash_batch = batches.vectorize_row_function(
        lambda text: (simhash(text, shingle_size),), "value long"
    )
    return batches.map_last_column(
        texts_df, lambda texts: simhash_batch(texts.cast(pa.binary())), "value long"
    )


def _build_bucket_masks(count: int, radius: int) -> list[int]:
    """Return bitmasks such that any two fingerprints within `radius` match under at least one.

    The bits are divided into blocks, of which at most `radius` can differ. Larger fingerprint
    counts need more blocks to keep the buckets small.
    """
    num_blocks = radius + 1
    while count > USUAL_BUCKET * 2 ** (BITS * (num_blocks - radius) / num_blocks):
        if comb(num_blocks + 1, radius) > MAX_MASKS:
            break
        num_blocks += 1
    bit_to_block = np.arange(BITS) % num_blocks
    return [
        int.from_bytes(
            np.packbits(np.isin(bit_to_block, matching_blocks)).tobytes(), signed=True
        )
        for matching_blocks in combinations(range(num_blocks), num_blocks - radius)
    ]


def _refine_masks(mask: Column, radius: int) -> Column:
    """Split a bucket by extending `mask` with each of `radius` + 1 blocks of its unset bits."""
    unset_bits = F.filter(
        sequence(lit(0), lit(BITS - 1)), lambda bit: getbit(mask, bit) == 0
    )

    def extend_mask(block: Column) -> Column:
        block_bits = F.filter(
            unset_bits, lambda _, index: index % (radius + 1) == block
        )
        one = lit(1).cast("long")
        return aggregate(
            block_bits,
            mask,
            lambda acc, bit: acc.bitwiseOR(call_function("shiftleft", one, bit)),
        )

    return array_distinct(transform(sequence(lit(0), lit(radius)), extend_mask))


def _assign_buckets(
    fingerprints_df: DataFrame, masks: list[int], radius: int
) -> DataFrame:
    """Return (`bucket`, `value`) pairs, splitting buckets until none exceeds `LARGEST_BUCKET`."""
    bucket_key = xxhash64("mask", col("value").bitwiseAND(col("mask")))
    entries_df = fingerprints_df.withColumn(
        "mask", explode(lit(masks).cast("array<long>"))
    )
    assigned_dfs = []
    while True:
        entries_df = entries_df.withColumn("bucket", bucket_key)
        bucket_sizes_df = entries_df.groupBy("bucket").count()
        oversized_df = materialize(
            bucket_sizes_df.filter(col("count") > LARGEST_BUCKET)
        )
        if oversized_df.isEmpty():
            return reduce(
                DataFrame.union, assigned_dfs, entries_df.select("bucket", "value")
            )
        flagged_df = materialize(join_lookup(entries_df, oversized_df, ["bucket"]))
        assigned_dfs.append(
            flagged_df.filter(col("count").isNull()).select("bucket", "value")
        )
        entries_df = materialize(
            flagged_df.filter(col("count").isNotNull())
            .select("value", explode(_refine_masks(col("mask"), radius)).alias("mask"))
            .distinct()
        )


def _row_to_arrays(
    batch: pa.RecordBatch, row_index: int, *columns: str
) -> list[np.ndarray]:
    return [batch[column][row_index].values.to_numpy() for column in columns]


def _build_forests(shards: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in shards:
        for row_index in range(len(batch)):
            forest = BkForest.build(
                *_row_to_arrays(batch, row_index, "probe_buckets", "probe_values")
            )
            arrays = {name: [array] for name, array in forest._asdict().items()}
            yield pa.record_batch(
                {"shard": batch["shard"][row_index : row_index + 1], **arrays}
            )


def _search(shards: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Yield edges spanning each shard's near-duplicate components, at most one per fingerprint."""
    for batch in shards:
        for row_index in range(len(batch)):
            forest = BkForest(*_row_to_arrays(batch, row_index, *BkForest._fields))
            buckets, values = _row_to_arrays(
                batch, row_index, "probe_buckets", "probe_values"
            )
            edges, num_pending = [], 0
            for indices in np.array_split(
                buckets.argsort(), len(values) // SEARCHES_AT_ONCE + 1
            ):
                for a, b in forest.search(buckets[indices], values[indices], radius):
                    edges.append(pa.record_batch({"a": a[a < b], "b": b[a < b]}))
                    num_pending += len(edges[-1])
                if num_pending > len(values):
                    edges, num_pending = _spanning_edges(edges), 0
            yield from _spanning_edges(edges)


def _spanning_edges(edges: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    component_batches = kernels.local_components(iter([pa.concat_batches(edges)]))
    return [batch.rename_columns(["a", "b"]) for batch in component_batches]


def find_near_duplicate_components(
    fingerprints_df: DataFrame, radius: int = MAX_DISTANCE
) -> DataFrame:
    """Return the `component` of each `value` with a neighbor. Input must be materialized and distinct."""
    if not 0 <= radius < 12:
        raise ValueError(f"The distance must be from 0 to 11 bits, not {radius}.")
    spark = fingerprints_df.sparkSession
    entries_df = _assign_buckets(
        fingerprints_df, _build_bucket_masks(fingerprints_df.count(), radius), radius
    )
    num_shards = max(
        entries_df.count() // SHARD_NODES + 1, get_shuffle_partitions(spark)
    )
    num_tasks = max(
        num_shards // SHARDS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    probes_df = materialize(
        entries_df.withColumn("shard", pmod("bucket", lit(num_shards)))
        .repartition(num_tasks, "shard")
        .groupBy("shard")
        .agg(collect_list(struct("bucket", "value")).alias("probes"))
        .selectExpr(
            "shard", "probes.bucket AS probe_buckets", "probes.value AS probe_values"
        )
    )
    forest_ddl = ", ".join(f"`{name}` array<long>" for name in BkForest._fields)
    forests_df = materialize(
        probes_df.mapInArrow(_build_forests, f"shard long, {forest_ddl}")
    )
    edges_df = probes_df.join(
        broadcast(forests_df) if fits_broadcast(forests_df) else forests_df, "shard"
    ).mapInArrow(partial(_search, radius=radius), "a long, b long")
    return connected_components(materialize(edges_df.filter("a != b"))).toDF(
        "value", "component"
    )


def _compute_dedup_verdicts(
    docs_df: DataFrame, shingle_size: int, max_distance: int
) -> DataFrame:
    """Return the `compute_fingerprints` output plus `component_id`, `kept` and a non-null `group`."""
    fingerprints_df = materialize(compute_fingerprints(docs_df, shingle_size))
    min_ids_df = materialize(
        fingerprints_df.groupBy("value").agg(F.min("doc_id").alias("first_id"))
    )
    components_df = find_near_duplicate_components(
        min_ids_df.select("value"), max_distance
    )
    members_df = materialize(components_df.join(min_ids_df, "value"))
    component_ids_df = materialize(
        members_df.groupBy("component").agg(F.min("first_id").alias("least_id"))
    )
    labeled_df = join_lookup(members_df, component_ids_df, ["component"]).drop(
        "first_id"
    )
    groups_df = min_ids_df.join(labeled_df, "value", "left").select(
        "value",
        coalesce("component", "value").alias("group"),
        coalesce("least_id", "first_id").alias("component_id"),
    )
    is_kept = col("doc_id").eqNullSafe(col("component_id"))
    return join_lookup(fingerprints_df, groups_df, ["value"]).withColumn(
        "kept", is_kept
    )


def find_near_duplicates(
    docs_df: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, hexadecimal `fingerprint`, `component_id` and `kept` flag.

    Fingerprints within a Hamming distance of `max_distance` are connected, and each connected
    component is identified by its smallest `doc_id`. That row is kept; a row with a null id is
    kept only if its component has no non-null id.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    `shingle_size` words forms a single shingle. Null or blank text has fingerprint 0, which is
    matched like any other. Texts are never truncated, and duplicate rows get the same result.
    """
    return _compute_dedup_verdicts(docs_df, shingle_size, max_distance).select(
        "doc_id",
        lower(lpad(F.hex("value"), BITS // 4, "0")).alias("fingerprint"),
        "component_id",
        "kept",
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one full row per near-duplicate group, even when ids are null or duplicated."""
    return corpus.apply_dedup_verdicts(
        docs_df,
        _compute_dedup_verdicts(docs_df, shingle_size, max_distance),
        _content_hash(),
    )
