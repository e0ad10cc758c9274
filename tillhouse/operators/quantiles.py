"""Exact quantiles of a large table, without sorting or shuffling it.

Spark's `percentile` holds every distinct value in one task. Instead, each pass over the table
builds a small histogram that identifies the bin containing each quantile. The next pass refines
only those bins, until each contains a single value. This typically takes three or four passes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    inline,
    lit,
    log1p,
    signum,
    struct,
    when,
)

# Resolution of the initial log-scale histogram and of the later linear histograms. Together they
# limit the result of each pass to a few thousand rows per ordering.
BINS_PER_LOG_UNIT = 32
BINS_PER_RANGE = 512

Key = tuple[int | float, ...]


@dataclass(frozen=True, order=True)
class _Bin:
    """A histogram bin of `count` rows whose sort key is between `low` and `high` in every column.

    A bin without bounds covers all rows with a non-null key.
    """

    ordering: str
    low: Key | None = None
    high: Key | None = None
    count: int = 0

    def holds(self, key: Sequence[Column]) -> Column:
        """Return a predicate that is true when `key` falls in this bin."""
        if self.low is None:
            return key[0].isNotNull()
        bounds = zip(key, self.low, self.high)
        return reduce(and_, (column.between(low, high) for column, low, high in bounds))

    def subdivide(self, key: Sequence[Column]) -> Column:
        """Return the sub-bin index for `key`, which is monotonically non-decreasing in the key."""
        if self.low is None:
            magnitude = log1p(F.abs(key[0].cast("double")))
            return floor(signum(key[0]) * magnitude * BINS_PER_LOG_UNIT)
        # Skip leading key columns that are constant within the bin.
        split_idx = [low < high for low, high in zip(self.low, self.high)].index(True)
        low = self.low[split_idx]
        high = self.high[split_idx]
        # Subtract the midpoint so that bigint keys cannot overflow.
        midpoint = (low + high + 1) // 2 if isinstance(low, int) else low
        return floor((key[split_idx] - midpoint) / float(high - low) * BINS_PER_RANGE)


def _compute_histograms(
    df: DataFrame, orderings: Mapping[str, Sequence[Column]], bins: Sequence[_Bin]
) -> dict[_Bin, list[_Bin]]:
    """Split each of `bins` into its sorted, non-empty sub-bins in a single pass over `df`."""
    key_names = [f"key_{i}" for i, _ in enumerate(orderings[bins[0].ordering])]
    predicates, entries = [], []
    for bin_idx, bin_ in enumerate(bins):
        key = orderings[bin_.ordering]
        fields = zip(
            (lit(bin_idx), bin_.subdivide(key), *key), ("bin", "finer", *key_names)
        )
        predicates.append(bin_.holds(key))
        entries.append(
            when(predicates[-1], struct(*(x.alias(name) for x, name in fields)))
        )
    histogram = (
        df.filter(reduce(or_, predicates))
        .select(inline(array(*entries)))
        .filter(col("bin").isNotNull())
        .groupBy("bin", "finer")
        .agg(
            struct(*map(F.min, key_names)), struct(*map(F.max, key_names)), F.count("*")
        )
    )
    sub_bins = defaultdict(list)
    for bin_idx, _, low, high, count in sorted(histogram.collect()):
        sub_bins[bins[bin_idx]].append(
            _Bin(bins[bin_idx].ordering, tuple(low), tuple(high), count)
        )
    return sub_bins


def _locate_bin(position: int, bins: Sequence[_Bin]) -> tuple[int, _Bin]:
    """Find the row at a sorted position, returning its offset within its bin and that bin."""
    for bin_ in bins:
        if position < bin_.count:
            return position, bin_
        position -= bin_.count
    raise RuntimeError("The rows changed between two passes; checkpoint them first.")


def compute_quantile_boundaries(
    df: DataFrame, orderings: Mapping[str, Sequence[Column]], num_bins: int
) -> dict[str, list[Key]]:
    """Return the keys at sorted positions floor(k * (n - 1) / num_bins) for each named ordering.

    k ranges from 0 (the minimum) to `num_bins` (the maximum); an ordering without rows has no
    boundaries. Any of the n keys exceeds the k-th linearly interpolated quantile if and only if it
    exceeds boundary k, because no key falls between the two. Binning by these boundaries therefore
    needs no floating-point arithmetic.

    A key is a finite number, optionally followed by non-null numeric tie-breakers. All orderings
    must have keys of the same length and type. Rows whose first key column is null are ignored.
    `df` is scanned several times, so checkpoint it first unless it is a stored table.
    """
    root_bins = [_Bin(name) for name in orderings]
    targets = []
    for bins in _compute_histograms(df, orderings, root_bins).values():
        max_position = sum(bin_.count for bin_ in bins) - 1
        targets += [
            _locate_bin(k * max_position // num_bins, bins) for k in range(num_bins + 1)
        ]
    while unresolved := sorted({bin_ for _, bin_ in targets if bin_.low != bin_.high}):
        sub_bins = _compute_histograms(df, orderings, unresolved)
        targets = [
            (
                _locate_bin(position, sub_bins[bin_])
                if bin_ in unresolved
                else (position, bin_)
            )
            for position, bin_ in targets
        ]
    return {
        name: [bin_.low for _, bin_ in targets if bin_.ordering == name]
        for name in orderings
    }


def bin_number(key: Sequence[Column], edges: Sequence[Key]) -> Column:
    """Return 1 plus the number of edges strictly below `key`. Edges may omit the tie-breakers."""

    def is_above(columns: Sequence[Column], edge: Key) -> Column:
        is_greater = columns[0] > edge[0]
        if len(edge) == 1:
            return is_greater
        return is_greater | ((columns[0] == edge[0]) & is_above(columns[1:], edge[1:]))

    return sum((is_above(key, edge).cast("int") for edge in edges), lit(1))


def with_quantile_score(
    df: DataFrame,
    column: str,
    name: str = "score",
    bins: int = 5,
    reverse: bool = False,
) -> DataFrame:
    """Score a numeric column from 1 to `bins` by its exact quantiles; `reverse` inverts the scale.

    Tied values all go to the lowest matching bin, which may leave another bin empty. Null values
    get a null score.
    """
    value = col(column)
    score = bin_number(
        [value], compute_quantile_boundaries(df, {column: [value]}, bins)[column][1:-1]
    )
    return df.withColumn(
        name, when(value.isNotNull(), bins + 1 - score if reverse else score)
    )
