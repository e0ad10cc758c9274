"""Time and ID range filters for pruning state table reads.

Streaming state is stored in sorted files. A filter on a few literal ranges is pushed down to the
scan, which uses file statistics to skip data outside the ranges that a batch touches.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    explode,
    least,
    left,
    length,
    lit,
    sequence,
)

# Beyond this limit, ranges are merged into wider ones: more data is read, but no row is missed.
MAX_RANGES = 32
LONGEST_ID_PREFIX = 64

Ranges = Sequence[tuple[Any, Any]]


def get_period_ranges(df: DataFrame, period_col: str) -> Ranges:
    """Return ranges covering a time slot or date column, whose cardinality is safe to collect."""
    values = sorted(
        row[period_col] for row in df.select(period_col).dropna().distinct().collect()
    )
    indices_by_gap = sorted(
        range(1, len(values)), key=lambda i: values[i] - values[i - 1], reverse=True
    )
    boundaries = sorted({0, *indices_by_gap[: MAX_RANGES - 1], len(values)})
    return [(values[start], values[stop - 1]) for start, stop in pairwise(boundaries)]


def get_id_prefix_ranges(df: DataFrame, column: str) -> Ranges:
    """Return ranges covering a string ID column, one per distinct prefix.

    Uses the longest prefix length that yields at most approximately `MAX_RANGES` ranges.
    """
    ids = df.select(column).dropna()
    prefix_length = col("length")
    max_length = least(length(column), lit(LONGEST_ID_PREFIX))
    cutoff_length = (
        ids.withColumn("length", explode(sequence(lit(0), max_length)))
        .groupBy(prefix_length)
        .agg(approx_count_distinct(left(column, prefix_length)).alias("beginnings"))
        .filter(col("beginnings") > MAX_RANGES)
        .agg(coalesce(F.min(prefix_length), lit(LONGEST_ID_PREFIX)))
        .first()[0]
    )
    ranges = ids.groupBy(left(column, lit(cutoff_length - 1))).agg(
        F.min(column), F.max(column)
    )
    return [(low, high) for _, low, high in ranges.collect()]


def widen_ranges(slots: Ranges, before: int = 0, after: int = 0) -> Ranges:
    """Extend each range by `before` time slots at the start and `after` at the end."""
    return [(low - before, high + after) for low, high in slots]


def overlaps(ranges: Ranges, first: str, last: str | None = None) -> Column:
    """Return whether column `first`, or the interval [`first`, `last`], overlaps any range."""
    conditions = (
        (col(last or first) >= low) & (col(first) <= high) for low, high in ranges
    )
    return reduce(or_, conditions, lit(False))
