"""Uniform random shuffling of rows into equal-sized shards.

Rows move from *sources* (input partitions) to *segments* (contiguous ranges of a shard), both small
enough for one task. The number of rows each source sends to each segment is sampled from the
hypergeometric distribution that a uniform permutation would produce. Each source permutes its rows
and distributes them according to those counts, and each segment permutes the rows it receives
(Gustedt, "Randomized permutations in a coarse grained parallel environment", 2003). No global sort
is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    floor,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from tillhouse.session import checkpoint, materialize

TASK_ROWS = 1_000_000
# The matrix size is quadratic in the partition count. Past the upper limit, tasks grow instead.
FEWEST_PARTS, MOST_PARTS = 256, 2**14
# Skew threshold: only duplicate keys can give a source this multiple of its expected row count.
CROWDING = 3


def draw_without_replacement(
    rng: np.random.Generator, population: np.ndarray, count: int
) -> np.ndarray:
    """Sample `count` items without replacement and return the number drawn from each category.

    Every item is selected with equal probability, and any surplus or shortfall is corrected the
    same way. Each step treats all items alike, so all subsets of size `count` are equally likely.
    NumPy's multivariate hypergeometric sampler rejects populations of a billion items or more;
    this one has no such limit.
    """
    sampled = np.zeros_like(population)
    while shortfall := count - sampled.sum():
        pool = population - sampled if shortfall > 0 else sampled
        sampled += np.sign(shortfall) * rng.binomial(pool, abs(shortfall) / pool.sum())
    return sampled


def sample_communication_matrix(
    rng: np.random.Generator, sent: Sequence[int], received: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the rows of a hypergeometric matrix with row sums `sent` and column sums `received`."""
    for count in sent:
        row = draw_without_replacement(rng, received, count)
        received = received - row
        yield row


def _split_evenly(total: int, parts: int) -> np.ndarray:
    return total // parts + (np.arange(parts) < total % parts)


def _sample_source_rows(
    bands: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    for band in (row for batch in bands for row in batch.to_pylist()):
        rng = np.random.default_rng([seed, 1, band["sources"][0]])
        rows = sample_communication_matrix(
            rng, band["sent"], np.array(band["received"])
        )
        yield pa.record_batch(
            {"source": band["sources"], "bounds": [row.cumsum() for row in rows]}
        )


def _draw_matrix(
    spark: SparkSession, sent: np.ndarray, received: np.ndarray, seed: int
) -> DataFrame:
    """Sample the communication matrix, returning each `source` with its cumulative `bounds`.

    Sums of rows follow the same distribution as individual rows, so the driver samples only the
    totals for each band of sources. The executors then sample the rows within each band.
    """
    bands = np.array_split(np.arange(len(sent)), isqrt(len(sent)))
    rng = np.random.default_rng([seed, 0])
    band_totals = sample_communication_matrix(
        rng, [sent[band].sum() for band in bands], received
    )
    bands_table = pa.table(
        {
            "sources": bands,
            "sent": [sent[band] for band in bands],
            "received": [*band_totals],
        }
    )
    matrix_df = spark.createDataFrame(bands_table).mapInArrow(
        partial(_sample_source_rows, seed=seed), "source long, bounds array<long>"
    )
    return materialize(matrix_df)


def _with_segment(df: DataFrame, segments: int) -> DataFrame:
    """Add `segment`, the number of `bounds` <= `rank`, using a fixed-depth binary search."""
    df = df.withColumn("segment", lit(0))
    for level in reversed(range(segments.bit_length())):
        candidate = col("segment") + 2**level
        bound_reached = get("bounds", candidate - 1) <= col("rank")
        df = df.withColumn(
            "segment", when(bound_reached, candidate).otherwise(col("segment"))
        )
    return df.drop("bounds")


def _local_rank(partition_col: str, *order: Column | str) -> Column:
    return row_number().over(Window.partitionBy(partition_col).orderBy(*order)) - 1


def assign_shards(
    df: DataFrame, shards: int, key: str | None = "doc_id", seed: int = 0
) -> DataFrame:
    """Assign each row a `shard` and a `slot` within it, both numbered consecutively from 0.

    Shard sizes differ by at most one. Existing `shard` and `slot` columns are replaced. If `key`
    is unique, the result depends only on the keys and `seed`, not on the input partitioning. Rows
    with null or duplicate keys also get distinct slots. If they would skew a source, or no key is
    given, rows are identified by their position in a checkpointed copy instead.
    """
    if shards < 1:
        raise ValueError(f"There must be at least one shard, not {shards}.")
    row_id = xxhash64(key) if key else monotonically_increasing_id()
    keyed_df = df.drop("shard", "slot").select(
        struct("*").alias("row"), row_id.alias("name")
    )
    keyed_df = keyed_df if key else checkpoint(keyed_df)

    total_rows = keyed_df.count()
    num_sources = min(max(total_rows // TASK_ROWS, FEWEST_PARTS), MOST_PARTS)
    keyed_df = keyed_df.withColumn(
        "source", pmod(xxhash64("name", lit(seed)), lit(num_sources))
    )
    source_sizes = np.zeros(num_sources, np.int64)
    for source, count in keyed_df.groupBy("source").count().collect():
        source_sizes[source] = count
    if key and source_sizes.max() > CROWDING * (total_rows / num_sources + 100):
        return assign_shards(df, shards, None, seed)
    segments_per_shard = -(-num_sources // shards)
    segment_sizes = np.array(
        [
            _split_evenly(size, segments_per_shard)
            for size in _split_evenly(total_rows, shards)
        ]
    )
    matrix_df = _draw_matrix(df.sparkSession, source_sizes, segment_sizes.ravel(), seed)

    # Break ties on the row hash so that duplicate keys get the same assignment on a task retry.
    row_hash = xxhash64(col("row").cast("string"))
    source_rank = _local_rank("source", xxhash64(lit(seed), "name"), row_hash)
    segmented_df = _with_segment(
        keyed_df.withColumn("rank", source_rank).join(matrix_df, "source"),
        segment_sizes.size,
    )
    segment_offsets = (segment_sizes.cumsum(axis=1) - segment_sizes).ravel().tolist()
    first_slot = from_json(lit(str(segment_offsets)), "array<long>")[col("segment")]
    segment_rank = _local_rank(
        "segment", xxhash64("source", "rank", lit(seed)), "source", "rank"
    )
    return segmented_df.select(
        "row.*",
        floor(col("segment") / segments_per_shard).cast("int").alias("shard"),
        (first_slot + segment_rank).alias("slot"),
    )


def write_shards(
    df: DataFrame, path: str, shards: int, key: str | None = "doc_id", seed: int = 0
) -> None:
    """Write shuffled rows to a new directory, partitioned by shard and sorted by slot per file."""
    shuffled_df = assign_shards(df, shards, key, seed).sortWithinPartitions(
        "shard", "slot"
    )
    shuffled_df.write.partitionBy("shard").parquet(path)
