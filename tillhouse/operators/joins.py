"""Join utilities that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from tillhouse.session import checkpoint, materialize, get_shuffle_partitions
from tillhouse.sizing import fits_broadcast

# Fraction of rows sampled to detect hot keys. Affects partitioning only, never the join result.
PROFILED_SHARE = 0.01
# Hot keys are salted into buckets of at most a quarter of an average shuffle partition.
PIECES_PER_PARTITION = 4
# Bloom filter size in 64-bit words; a few tens of megabytes at most.
SCREEN_WORDS = 2**21
# Bloom filter key limit. The false positive rate is about 1% at ten million keys, and a third here.
SCREEN_KEYS = 50_000_000


class HotKeys:
    """Detect and salt skewed join keys that have too many rows for a single task.

    Hot keys are computed lazily and cached, so several joins can share one sampling pass.
    `df` may be any table with the same key distribution as the data being joined. `tasks` is
    the number of tasks that will process the rows; it defaults to the shuffle partition count.
    """

    def __init__(
        self, df: DataFrame, on: Sequence[str], tasks: int | None = None
    ) -> None:
        self.on = list(on)
        self._rows = df
        self._tasks = tasks

    @cached_property
    def _pieces(self) -> DataFrame | None:
        """The hash and salt bucket count of each hot key, or None if no key needs salting.

        A key is included only if its rows exceed one bucket, so there are fewer than
        `PIECES_PER_PARTITION` keys per shuffle partition, regardless of data size.
        """
        if fits_broadcast(self._rows):
            return None
        num_partitions = self._tasks or get_shuffle_partitions(self._rows.sparkSession)
        sampled = self._rows.select(self.on).sample(PROFILED_SHARE, seed=0)
        key_counts = sampled.groupBy(xxhash64(*self.on).alias("_key_hash")).count()
        row_fraction = col("count") / key_counts.agg(F.sum("count")).scalar()
        num_buckets = ceil(row_fraction * num_partitions * PIECES_PER_PARTITION).cast(
            "int"
        )
        hot_keys = checkpoint(
            key_counts.select("_key_hash", num_buckets.alias("_pieces")).filter(
                "_pieces > 1"
            )
        )
        return None if hot_keys.isEmpty() else hot_keys

    def apart(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split `df` into non-skewed rows and hot-key rows (None if there are no hot keys)."""
        if self._pieces is None:
            return df, None
        hot_keys = broadcast(self._pieces)
        is_hot = xxhash64(*self.on) == col("_key_hash")
        return df.join(hot_keys, is_hot, "anti"), df.join(hot_keys, is_hot, "semi")

    def split(
        self, df: DataFrame, lookup: DataFrame
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Return both join sides and the join keys, salted to spread hot keys across tasks.

        Each `df` row goes to one salt bucket of its key, and each `lookup` row is replicated to
        all of them. The salt is derived from the input partition ID, so it is stable across task
        retries and also spreads exact duplicate rows.
        """
        if self._pieces is None:
            return df, lookup, self.on
        num_buckets = coalesce("_pieces", lit(1))
        salts = (
            spark_partition_id() % num_buckets,
            explode(sequence(lit(0), num_buckets - 1)),
        )
        salted_df, replicated_lookup = (
            side.withColumn("_key_hash", xxhash64(*self.on))
            .join(broadcast(self._pieces), "_key_hash", "left")
            .select(*side.columns, salt.alias("_salt"))
            for side, salt in zip((df, lookup), salts)
        )
        return salted_df, replicated_lookup, [*self.on, "_salt"]


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join a possibly skewed `df` to `lookup`, which must have one row per key.

    A lookup within the session's broadcast threshold is broadcast, so `df` is not shuffled.
    A larger one uses a shuffle join with the hot keys of `df` salted. Pass `hot_keys` when
    they are cheaper to detect in another table than in `df`.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"A lookup join is 'left' or 'inner', not {how!r}.")
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(on), how)
    if df.select(*on).dtypes != lookup.select(*on).dtypes:
        raise TypeError(
            f"The join columns {list(on)} must have the same types on both sides."
        )
    df, lookup, join_keys = (hot_keys or HotKeys(df, on)).split(df, lookup)
    return df.join(lookup, join_keys, how).drop("_salt")


def filter_to_key_range(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Keep rows whose `key` lies between its minimum and maximum in `other`.

    This never drops a join match. When keys increase over time and `other` is recent, the scan
    skips older files using their statistics, and far fewer rows are shuffled.
    """
    min_key, max_key = (other.agg(agg_fn(key)).scalar() for agg_fn in (F.min, F.max))
    return df.filter(col(key).between(min_key, max_key))


def _bloom_word_and_mask(key: Column, size: int) -> tuple[Column, Column]:
    """Return a key's word index and three-bit mask in a Bloom filter of `size` words."""
    key_hash = xxhash64(key)
    one = lit(1).cast("long")
    shifts = (
        shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in (46, 52, 58)
    )
    bits = (call_function("shiftleft", one, shift) for shift in shifts)
    return pmod(key_hash, lit(size)), reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


def split_by_bloom_filter(
    df: DataFrame,
    existing: DataFrame,
    key: str,
    size: int = SCREEN_WORDS,
    max_keys: int = SCREEN_KEYS,
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` may be in `existing` and rows whose `key` definitely is not.

    `key` must have the same type on both sides. The blocked Bloom filter is broadcast as a table
    of at most `size` rows. It has no false negatives, so a join only needs to shuffle the
    possible matches.
    """
    if existing.count() > max_keys:
        return df, df.limit(0)
    word_index, mask = _bloom_word_and_mask(existing[key], size)
    bloom_filter = materialize(
        existing.groupBy(word_index.alias("place")).agg(bit_or(mask).alias("word"))
    )
    word_index, mask = _bloom_word_and_mask(df[key], size)
    might_contain = (word_index == bloom_filter["place"]) & (
        mask.bitwiseAND(bloom_filter["word"]) == mask
    )
    return (
        df.join(broadcast(bloom_filter), might_contain, "left_semi"),
        df.join(broadcast(bloom_filter), might_contain, "left_anti"),
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on grouping keys using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )
