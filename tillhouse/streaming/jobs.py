"""Registry of live tables and the landing tables they stream from."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.landing import read_table, stream_table
from tillhouse.sources.store import TableStore
from tillhouse.streaming import orders, visits
from tillhouse.warehouse.extract import saved_products


@dataclass(frozen=True)
class LiveTable:
    """A live table's source table, stream start function and lookup table readers.

    `present` is an optional transform applied to the stored table on read.
    """

    source: str
    start: Callable[..., StreamingQuery]
    lookups: tuple[Callable[[SparkSession, str], DataFrame], ...] = ()
    present: Callable[[DataFrame], DataFrame] | None = None


_read_geography = partial(read_table, name="city_geography")
_read_product_snapshot = partial(read_table, name="product_snapshot")

LIVE_TABLES = {
    orders.CURRENT_ORDERS: LiveTable(
        "order_feed", orders.start_order_upserts, (saved_products, _read_geography)
    ),
    orders.CUSTOMER_TOTALS: LiveTable(
        "order_feed",
        orders.start_customer_totals,
        (_read_product_snapshot,),
        orders.summed_totals,
    ),
    orders.MONTHLY_REVENUE: LiveTable("order_history", orders.start_monthly_revenue),
    orders.AB_MONITOR: LiveTable("order_history", orders.start_ab_monitor),
    visits.HOURLY_STAGES: LiveTable("visit_events", visits.start_hourly_stages),
    visits.SESSIONS: LiveTable(
        "visit_events", visits.start_visitor_sessions, present=visits.without_slots
    ),
    visits.REMINDERS: LiveTable(
        "visit_events", visits.start_cart_recovery, present=visits.without_slots
    ),
}


def start_live_table(
    name: str, data_dir: str, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Start or resume the stream that updates table `name` in `store` from a landing directory.

    Lookup tables are read at startup; restart the stream to pick up a new product catalogue.
    """
    table = LIVE_TABLES[name]
    lookups = [reader(store.spark, data_dir) for reader in table.lookups]
    return table.start(
        stream_table(store.spark, data_dir, table.source), store, *lookups, every
    )


def read_live_table(name: str, store: TableStore) -> DataFrame:
    """Read a live table as of its last committed micro-batch."""
    stored_df = store.read(name)
    transform = LIVE_TABLES[name].present
    return transform(stored_df) if transform else stored_df
