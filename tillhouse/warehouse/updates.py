"""Incremental updates to a loaded warehouse.

Each job commits one atomic release, so an interrupted run changes nothing and is safe to retry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.operators import changes
from tillhouse.operators.joins import split_by_bloom_filter, filter_to_key_range
from tillhouse.operators.orders import enrich_orders
from tillhouse.operators.records import conform_to_schema
from tillhouse.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_ORDERS, WarehouseTable
from tillhouse.session import checkpoint, run_concurrently, materialize
from tillhouse.sizing import fits_broadcast
from tillhouse.sources.store import Release, TableStore
from tillhouse.warehouse.load import rebalance_by_month

QUARANTINED_FEED = "quarantine_feed"
MONTHLY_RETURNS = "monthly_returns"


def _split_merge_candidates(
    df: DataFrame, changes_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may match `changes_df` on `key` and rows that cannot.

    Small tables skip the Bloom filter, so all their rows are candidates.
    """
    return (
        (df, df.limit(0))
        if fits_broadcast(df)
        else split_by_bloom_filter(df, changes_df, key)
    )


def read_with_changes(store: TableStore, table: WarehouseTable) -> DataFrame:
    """Read a table with change metadata (e.g. `change_kind`) from its latest update since load."""
    df = store.read(table.name)
    if not store.has(table.changes_name):
        return df.withColumn("change_kind", lit("unchanged"))
    changes_df = store.read(table.changes_name)
    candidates_df, unchanged_df = _split_merge_candidates(df, changes_df, table.key)
    joined_df = candidates_df.join(changes_df, table.key, "left").unionByName(
        unchanged_df, allowMissingColumns=True
    )
    return joined_df.fillna("unchanged", ["change_kind"])


def _rewrite_month_partitions(
    release: Release, fact: DataFrame, changes_df: DataFrame
) -> None:
    """Apply inserts and updates to the fact table, rewriting only the affected month partitions.

    Existing orders that cannot match an update are copied to the new files without a shuffle.
    """
    months = [row.month for row in changes_df.select("month").distinct().collect()]
    existing_df = fact.filter(col("month").isin(months))
    updates_df = changes_df.filter(col("change_kind") == "updated")
    candidates_df, unchanged_df = _split_merge_candidates(
        existing_df, updates_df, "order_id"
    )
    updated_df = changes.apply_order_updates(candidates_df, updates_df)
    inserts_df = conform_to_schema(
        changes_df.filter(col("change_kind") == "inserted"), FACT_ORDERS
    )
    merged_df = rebalance_by_month(updated_df.unionByName(inserts_df)).unionByName(
        unchanged_df
    )
    release.replace_partitions(FACT_ORDERS.name, merged_df, months)


def merge_order_feed(
    store: TableStore, feed: DataFrame, products: DataFrame, geography: DataFrame
) -> None:
    """Upsert the feed into the fact table, inserting new orders and applying late-arriving updates.

    Only affected month partitions are rewritten. New orders are also merged into the customer
    dimension if it exists. New orders missing an id, date or price are quarantined. Feeds must be
    merged oldest first; replaying the latest feed is idempotent.
    """
    incoming_df = enrich_orders(feed, products, geography)
    change_kind = col("change_kind")
    with store.release() as release:
        fact = store.read(FACT_ORDERS.name)
        pruned_fact = filter_to_key_range(fact, feed, "order_id")
        classified_df = materialize(
            changes.classify_order_changes(pruned_fact, incoming_df)
        )
        changes_df = classified_df.filter(change_kind.isin("inserted", "updated"))
        rejected_df = (
            classified_df.filter(change_kind == "rejected")
            .drop("change_kind")
            .unionByName(
                feed.filter(col("order_id").isNull()), allowMissingColumns=True
            )
        )
        write_jobs = [
            lambda: _rewrite_month_partitions(release, fact, changes_df),
            lambda: release.replace(
                FACT_ORDERS.changes_name, changes_df.select("order_id", change_kind)
            ),
            lambda: release.replace(QUARANTINED_FEED, rejected_df),
        ]
        if store.has(DIM_CUSTOMERS.name):
            write_jobs.append(
                lambda: _upsert_dim_customers(
                    release, classified_df.filter(change_kind == "inserted")
                )
            )
        run_concurrently(store.spark, *write_jobs)


def _replace_dimension(release: Release, table: WarehouseTable, df: DataFrame) -> None:
    """Overwrite a dimension table, writing the key and any extra columns to its change log."""
    df = checkpoint(df)
    table_cols = [*table.schema.names, "loaded_at"]
    change_cols = [name for name in df.columns if name not in table_cols]
    run_concurrently(
        df.sparkSession,
        lambda: release.replace(table.name, df.select(table_cols)),
        lambda: release.replace(table.changes_name, df.select(table.key, *change_cols)),
    )


def _upsert_dim_customers(release: Release, orders: DataFrame) -> None:
    merged_df = changes.merge_customers(release.store.read(DIM_CUSTOMERS.name), orders)
    _replace_dimension(release, DIM_CUSTOMERS, merged_df)


def upsert_products(store: TableStore, products: DataFrame) -> None:
    """Upsert cleaned products into the dimension, keeping existing rows absent from the input."""
    with store.release() as release:
        existing_df = store.read_like(
            DIM_PRODUCTS.name, conform_to_schema(products, DIM_PRODUCTS)
        )
        _replace_dimension(
            release, DIM_PRODUCTS, changes.upsert_products(existing_df, products)
        )


def merge_customers(store: TableStore, orders: DataFrame, batch_name: str) -> bool:
    """Merge new orders into the customer dimension without rescanning historical orders.

    The batch name is committed atomically with the result, so a redelivered batch is skipped.
    Returns whether the batch was new.
    """
    if batch_name in store.properties().get("customer_batches", []):
        return False
    with store.release() as release:
        _upsert_dim_customers(release, orders)
        release.properties.setdefault("customer_batches", []).append(batch_name)
    return True


def restate_monthly_returns(
    store: TableStore, history: DataFrame, feed: DataFrame
) -> None:
    """Restate the monthly summary for returns and cancellations that arrived after month close.

    If the summary does not exist yet, it is first initialised from `history`.
    """
    if not store.has(MONTHLY_RETURNS):
        with store.release() as release:
            release.upsert(MONTHLY_RETURNS, changes.monthly_returns(history), ["month"])
    with store.release() as release:
        restated_df = changes.restate_months(store.read(MONTHLY_RETURNS), history, feed)
        release.upsert(MONTHLY_RETURNS, restated_df, ["month"])
