"""Bloom filter cascades for exact, join-free set membership over a known universe of keys.

The first filter holds the listed keys. The second holds the first filter's false positives from
the universe, the third holds the listed keys that pass the second, and so on until a filter has no
false positives. A key is listed if it passes an odd number of consecutive filters (Larisch et al.,
"CRLite", 2017). Both construction and lookup use only built-in Spark functions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    collect_list,
    explode,
    forall,
    from_json,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
)

from tillhouse.session import materialize

# Filters are literals in the query plan. This limit is 16 MB, or about five million listed keys.
MAX_FILTER_WORDS = 2**21
# False positive probability of every filter after the first.
LATER_LEVEL_FPP = 1 / 16


class BloomFilter(NamedTuple):
    """One level of a cascade. `words` stores the bitset as a JSON array of 64-bit integers."""

    words: str
    bits: int
    hashes: int
    seed: int

    @classmethod
    def of(
        cls, keys_df: DataFrame, num_keys: int, fpp: float, seed: int
    ) -> BloomFilter:
        """Build a filter on `key`, sized for `num_keys` at a false positive rate of about `fpp`."""
        num_hashes = max(1, round(-math.log2(fpp)))
        num_words = int(num_keys * num_hashes / math.log(2)) // 64 + 1
        if num_words > MAX_FILTER_WORDS:
            raise ValueError(
                f"{num_keys} keys are too many for one filter; split the list."
            )
        empty_filter = cls("[]", num_words * 64, num_hashes, seed)
        positions = transform(
            empty_filter._probes(), lambda probe: empty_filter._bit(col("key"), probe)
        )
        words_df = (
            keys_df.select(explode(positions).alias("bit"))
            .selectExpr("bit div 64 AS place", "shiftleft(1L, int(bit % 64)) AS word")
            .union(keys_df.sparkSession.range(num_words).selectExpr("id", "0L"))
            .groupBy("place")
            .agg(bit_or("word").alias("word"))
            .agg(to_json(sort_array(collect_list(struct("place", "word")))["word"]))
        )
        return empty_filter._replace(words=words_df.first()[0])

    def _probes(self) -> Column:
        return sequence(lit(1), lit(self.hashes))

    def _bit(self, key: Column, probe: Column) -> Column:
        return pmod(xxhash64(key, lit(self.seed), probe), lit(self.bits))

    def passes(self, key: Column) -> Column:
        """Check whether the filter might contain `key`."""
        words = from_json(lit(self.words), "array<long>")

        def is_bit_set(probe: Column) -> Column:
            bit = self._bit(key, probe)
            return (
                getbit(words[shiftright(bit, 6).cast("int")], (bit % 64).cast("int"))
                == 1
            )

        return forall(self._probes(), is_bit_set)


def filter_listed_keys(keys: Column, cascade: Sequence[BloomFilter]) -> Column:
    """Filter an array column to its listed keys. The result is exact for keys in the universe."""

    def is_listed(key: Column) -> Column:
        is_member = lit(False)
        for level in reversed(cascade):
            is_member = level.passes(key) & ~is_member
        return is_member

    return F.filter(keys, is_listed)


def _keys_passing_filter(df: DataFrame, keys: Column, level: BloomFilter) -> DataFrame:
    return df.select(explode(filter_listed_keys(keys, [level])).alias("key"))


def build_cascade(listed_df: DataFrame, universe_df: DataFrame) -> list[BloomFilter]:
    """Build a cascade that separates each `key` in `listed_df` from other `keys` in `universe_df`.

    The universe may contain duplicates and be arbitrarily large. The first filter is sized to give
    fewer false positives than there are listed keys, and only those two sets are ever shuffled.
    """
    included_df = materialize(listed_df.select("key").distinct())
    num_keys = included_df.count()
    universe_size = universe_df.agg(F.sum(size("keys"))).first()[0] or 1
    first_level_fpp = LATER_LEVEL_FPP * min(1, (num_keys + 1) / universe_size)
    levels = [BloomFilter.of(included_df, num_keys, first_level_fpp, seed=0)]
    false_positives_df = materialize(
        _keys_passing_filter(universe_df, col("keys"), levels[0])
        .withColumn("listed", lit(False))
        .union(included_df.withColumn("listed", lit(True)))
        .groupBy("key")
        .agg(F.max("listed").alias("listed"))
        .filter(~col("listed"))
        .select("key")
    )
    while num_keys := false_positives_df.count():
        levels.append(
            BloomFilter.of(
                false_positives_df, num_keys, LATER_LEVEL_FPP, seed=len(levels)
            )
        )
        passed_df = _keys_passing_filter(included_df, array("key"), levels[-1])
        included_df = false_positives_df
        false_positives_df = materialize(passed_df)
    return levels
