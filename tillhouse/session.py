"""SparkSession setup and helpers for checkpointing, scratch storage and concurrent execution."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single dashboard refresh exceeds the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every column operation slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# A task writes to up to this many table partitions at once, then sorts only the remaining rows.
MAX_OPEN_FILES_PER_TASK = 40
MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"

_CHECKPOINT_DIR_LOCK = threading.Lock()
_WRITES_LOCK = threading.Lock()
_unsorted_write_counts: Counter[SparkSession] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the library's defaults. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("tillhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate results, which must survive executor loss.

    Uses `spark.checkpoint.dir`, falling back to the SparkContext's checkpoint directory. Only a
    local session may leave both unset; it then gets a temporary directory deleted at process exit.
    """
    sc = spark.sparkContext
    with _CHECKPOINT_DIR_LOCK:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="tillhouse-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that later actions see the same partitions."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Like `checkpoint`, but write Parquet to enable column pruning and accurate size statistics.

    With `partition_by`, filters on that column also benefit from partition pruning.
    """
    path = make_scratch_path(df.sparkSession, "step")
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers so that partitioned writes avoid sorting and spilling.

    The Spark setting is session-wide, so it is reference-counted and unset when the last active
    context exits. A value set by the user is left unchanged.
    """
    with _WRITES_LOCK:
        owns_setting = (
            spark in _unsorted_write_counts
            or spark.conf.get(MAX_OPEN_FILES_KEY, None) is None
        )
        if owns_setting:
            spark.conf.set(MAX_OPEN_FILES_KEY, MAX_OPEN_FILES_PER_TASK)
            _unsorted_write_counts[spark] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _WRITES_LOCK:
                _unsorted_write_counts[spark] -= 1
                if not _unsorted_write_counts[spark]:
                    del _unsorted_write_counts[spark]
                    spark.conf.unset(MAX_OPEN_FILES_KEY)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in separate threads so that their Spark jobs can use idle cores."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from literals, so that evaluating it needs no Python worker."""
    structs = [
        struct(
            *(lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields))
        )
        for row in rows
    ]
    struct_array = array(*structs).cast(ArrayType(schema.toNullable()))
    return spark.range(1, numPartitions=1).select(inline(struct_array))
