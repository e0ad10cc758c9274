"""Exact ranks and running totals over tables too large for one task.

An unpartitioned window sends every row to a single task. Instead, these operators range-partition
the rows by the sort order, aggregate each partition to derive per-partition offsets, and evaluate
the window within each partition in parallel. The `_slice` column holds the partition ID.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    least,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions import measures
from tillhouse.operators.joins import join_null_safe
from tillhouse.session import checkpoint

Ordering = Sequence[Column | str]


def _slice(rows: DataFrame, order_by: Ordering) -> tuple[DataFrame, bool]:
    """Range-partition `rows` and add `_slice`. Also return whether there are several partitions."""
    # Range bounds are sampled, so checkpoint to give both consumers the same partitioning.
    partitioned = checkpoint(
        rows.repartitionByRange(*order_by).withColumn("_slice", spark_partition_id())
    )
    return partitioned, partitioned.rdd.getNumPartitions() > 1


def _compute_partition_offsets(
    partitioned: DataFrame, value_cols: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Sum each value column before and outside each partition, for groups that span partitions.

    Only one group can cross each boundary, so there are fewer than two rows per partition.
    """
    group_window, sums = Window.partitionBy(*keys), {}
    for name in value_cols:
        sums[f"_{name}_before"] = F.sum(name).over(
            group_window.orderBy("_slice")
        ) - col(name)
        sums[f"_{name}_outside"] = F.sum(name).over(group_window) - col(name)
    return (
        partitioned.groupBy(*keys, "_slice")
        .agg(*measures.sum_columns(*value_cols))
        .withColumns({**sums, "_slices": count("*").over(group_window)})
        .filter(col("_slices") > 1)
        .select(*keys, "_slice", *sums)
    )


def with_running_totals(
    rows: DataFrame,
    order_by: Ordering,
    value_cols: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add `<column>_running` and `<column>_total` for each value column, grouped by `keys`.

    The running total includes the current row. Values must not be null, and `order_by` must be
    unique within each group, which also allows a run of equal values to span several partitions.
    """
    partitioned, is_multi_partition = _slice(rows, [*keys, *order_by])
    if is_multi_partition:
        offsets = _compute_partition_offsets(partitioned, value_cols, keys)
        partitioned = join_null_safe(
            partitioned, broadcast(offsets), [*keys, "_slice"], "left"
        )

    window = Window.partitionBy(*keys, "_slice")
    running = window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = []
    for name in value_cols:
        for suffix, frame, scope in (
            ("running", running, "before"),
            ("total", window, "outside"),
        ):
            offset = coalesce(f"_{name}_{scope}", lit(0)) if is_multi_partition else 0
            totals.append((F.sum(name).over(frame) + offset).alias(f"{name}_{suffix}"))
    return partitioned.select(*rows.columns, *totals)


def with_running_minimum(
    rows: DataFrame, order_by: Ordering, column: str, name: str
) -> DataFrame:
    """Add the running minimum of `column`, including the current row. `order_by` must be unique."""
    partitioned, is_multi_partition = _slice(rows, order_by)
    running_min = F.min(column).over(Window.partitionBy("_slice").orderBy(*order_by))
    if is_multi_partition:
        preceding = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
        prev_mins = partitioned.groupBy("_slice").agg(
            F.min(F.min(column)).over(preceding).alias("_before")
        )
        partitioned = partitioned.join(broadcast(prev_mins), "_slice")
        running_min = least(running_min, "_before")
    return partitioned.select(*rows.columns, running_min.alias(name))


def with_previous_value(
    rows: DataFrame, order_by: Sequence[str], column: str, name: str
) -> DataFrame:
    """Add the previous row's value of `column` (lag). `order_by` must be unique and ascending."""
    partitioned, is_multi_partition = _slice(rows, order_by)
    window = Window.partitionBy("_slice").orderBy(*order_by)
    previous = lag(column).over(window)
    if is_multi_partition:
        prev_last = lag(max_by(column, struct(*order_by))).over(
            Window.orderBy("_slice")
        )
        boundary_values = partitioned.groupBy("_slice").agg(prev_last.alias("_before"))
        partitioned = partitioned.join(broadcast(boundary_values), "_slice")
        previous = when(row_number().over(window) == 1, col("_before")).otherwise(
            previous
        )
    return partitioned.select(*rows.columns, previous.alias(name))


def with_rank(rows: DataFrame, order_by: Ordering, name: str = "rank") -> DataFrame:
    """Add a global 1-based row number. `order_by` should end in a unique column to break ties."""
    numbered = with_running_totals(
        rows.withColumn("_rows", lit(1)), order_by, ["_rows"]
    )
    return numbered.select(*rows.columns, col("_rows_running").alias(name))


def with_share_of_total(
    rows: DataFrame, measure: str, name: str = "share_pct"
) -> DataFrame:
    """Add each row's unrounded percentage of the measure's total, or null if the total is 0."""
    # Reference every column to prevent pruning, so both uses of `rows` match and are computed once.
    aggregates = struct(F.sum(measure).alias("total"), F.max(xxhash64(*rows.columns)))
    total = rows.agg(aggregates).scalar()["total"]
    return rows.withColumn(name, measures.percent(col(measure), total))
