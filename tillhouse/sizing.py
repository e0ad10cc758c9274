"""Broadcast and repartitioning decisions based on Spark's plan size estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.session import materialize

# Below this size, shuffling a table costs more than parsing it in place.
WORTH_SPREADING_BYTES = 2**20


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a table is within `spark.sql.autoBroadcastJoinThreshold`."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return _estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def materialize_for_size_stats(df: DataFrame) -> DataFrame:
    """Materialize `df` for accurate size statistics, unless it already fits in a broadcast.

    Spark estimates a join's size as the product of its input sizes, which can prevent a small
    result from being broadcast.
    """
    return df if fits_broadcast(df) else materialize(df)


def repartition_for_parallelism(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition rows that are expensive to parse if there are too few splits to use all cores.

    Responses and CSV lines compress so well that one file split can hold minutes of work. Input
    with at least one full split per core is returned unchanged, which bounds the shuffle size.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    if WORTH_SPREADING_BYTES <= _estimate_size_bytes(df) < num_cores * split_bytes:
        return df.repartition(num_cores, unique_key)
    return df
