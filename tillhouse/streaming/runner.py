"""Exactly-once micro-batch writes to a table store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.joins import join_null_safe
from tillhouse.session import checkpoint
from tillhouse.sizing import fits_broadcast
from tillhouse.sources.store import Release, TableStore
from tillhouse.streaming.ranges import overlaps, get_period_ranges

BatchHandler = Callable[[DataFrame, Release], None]


def start_stream(
    name: str,
    source: DataFrame,
    store: TableStore,
    handler: BatchHandler,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run `handler` on each micro-batch of `source` and commit its writes as one release.

    While `handler` runs, reads from the store return the tables as they were before the batch.
    The batch ID is committed with the release, so a batch replayed after a restart is skipped.

    `every` is the processing-time trigger interval, such as '1 minute'. If omitted, the stream
    processes all available data and stops.
    """
    last_batch_key = f"last_batch_of_{name}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        batch_store = store.in_session(batch.sparkSession)
        if batch_id <= batch_store.properties().get(last_batch_key, -1):
            # Spark commits its state store for a batch only if the batch is fully consumed.
            batch.write.save(format="noop", mode="append")
            return
        with batch_store.release() as release:
            handler(batch, release)
            release.properties[last_batch_key] = batch_id

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        source.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/streams/{name}")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
        .start()
    )


def deduplicate_across_batches(
    release: Release, name: str, df: DataFrame, period_col: str
) -> DataFrame:
    """Return distinct rows not seen in earlier batches and append them to state table `name`.

    `period_col` must be a non-null column of time slots, days or months. Only the state for this
    batch's periods is read.
    """
    df = df.distinct()
    if release.store.has(name):
        df = checkpoint(df)
        seen_df = release.store.read(name).filter(
            overlaps(get_period_ranges(df, period_col), period_col)
        )
        if fits_broadcast(df):
            # Prefilter with a broadcast semi join to avoid shuffling the state table.
            seen_df = join_null_safe(seen_df, broadcast(df), df.columns, "left_semi")
        df = join_null_safe(df, seen_df, df.columns, "left_anti")
    return release.append(name, df, sorted_by=period_col)
