"""Live tables built from the order message and booked order streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    greatest,
    lit,
    rint,
    struct,
    to_date,
    trunc,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions import measures
from tillhouse.functions.pricing import to_rupees
from tillhouse.operators import experiments, sales
from tillhouse.operators.joins import HotKeys, join_lookup
from tillhouse.operators.orders import (
    MESSAGE_ORDERING,
    PRODUCT_COLUMNS,
    flag_returns,
    get_latest_messages,
    price_orders,
    price_latest_messages,
)
from tillhouse.session import checkpoint, run_concurrently
from tillhouse.sizing import materialize_for_size_stats
from tillhouse.sources.store import Release, TableStore
from tillhouse.streaming.ranges import get_id_prefix_ranges, overlaps
from tillhouse.streaming.runner import deduplicate_across_batches, start_stream

CURRENT_ORDERS = "current_orders"
QUARANTINED_MESSAGES = "quarantine_messages"
MONTHLY_REVENUE = "monthly_revenue"
CUSTOMER_TOTALS = "customer_totals"
AB_MONITOR = "ab_monitor"

_MONTHLY_BUYERS = "monthly_buyers"
_ORDER_STATE = "counted_orders"
_LEDGER_METRICS = ("frequency", "monetary", "total_returns")


def start_order_upserts(
    feed: DataFrame,
    store: TableStore,
    products: DataFrame,
    geography: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert one priced, enriched row per order. An older message never overwrites a newer one."""
    products = materialize_for_size_stats(products.select(*PRODUCT_COLUMNS))

    def upsert_batch(batch: DataFrame, release: Release) -> None:
        orders = price_latest_messages(batch, products, geography)
        quarantined_df = batch.filter(col("order_id").isNull()).distinct()
        run_concurrently(
            batch.sparkSession,
            lambda: release.upsert(
                CURRENT_ORDERS, orders, ["order_id"], MESSAGE_ORDERING
            ),
            lambda: release.upsert(
                QUARANTINED_MESSAGES, quarantined_df, ["message_id"]
            ),
        )

    return start_stream(CURRENT_ORDERS, feed, store, upsert_batch, every)


def _update_monthly_revenue(batch: DataFrame, release: Release) -> None:
    metric_cols = ("total_orders", "total_revenue", "total_returns", "unique_customers")
    buyers = batch.select("month_start", "customer_id").dropna()
    new_buyers = deduplicate_across_batches(
        release, _MONTHLY_BUYERS, buyers, "month_start"
    )
    partial_totals = (
        batch.groupBy("month_start")
        .agg(
            measures.total_orders(), measures.total_revenue(), measures.total_returns()
        )
        .unionByName(
            new_buyers.select("month_start", lit(1).alias("unique_customers")),
            allowMissingColumns=True,
        )
    )
    if release.store.has(MONTHLY_REVENUE):
        month_start = to_date("month", "yyyy-MM").alias("month_start")
        stored_totals = release.store.read(MONTHLY_REVENUE).select(
            month_start, *metric_cols
        )
        partial_totals = partial_totals.unionByName(stored_totals)
    totals = partial_totals.groupBy("month_start").agg(
        *measures.sum_columns(*metric_cols)
    )
    release.replace(
        MONTHLY_REVENUE, sales.monthly_report(totals.fillna(0)).drop("month_name")
    )


def start_monthly_revenue(
    orders: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Update the monthly report incrementally. Late orders count toward their order month."""
    input_df = orders.select(
        trunc("order_date", "month").alias("month_start"),
        "customer_id",
        "amount",
        "status",
    )
    return start_stream(
        MONTHLY_REVENUE, input_df, store, _update_monthly_revenue, every
    )


def _build_ledger_entries(orders: DataFrame, sign: int) -> DataFrame:
    return orders.filter(col("customer_id").isNotNull()).select(
        "customer_id",
        "order_date",
        lit(sign).alias("frequency"),
        (sign * coalesce("amount", lit(0))).alias("monetary"),
        (sign * col("is_returned")).alias("total_returns"),
    )


def _aggregate_daily_ledger(ledger: DataFrame) -> DataFrame:
    sum_exprs = measures.sum_columns(*_LEDGER_METRICS)
    return ledger.groupBy("customer_id", "order_date").agg(*sum_exprs)


def _update_customer_totals(incoming: DataFrame, release: Release) -> None:
    """Upsert each order's latest state and append the resulting deltas to the customer ledger."""
    retracted = incoming.limit(0)
    if release.store.has(_ORDER_STATE):
        range_filter = overlaps(get_id_prefix_ranges(incoming, "order_id"), "order_id")
        state_df = release.store.read(_ORDER_STATE).filter(range_filter)
        previous_df = state_df.select(
            "order_id", struct(*incoming.columns).alias("earlier")
        )
        previous_sequence = struct(*(f"earlier.{name}" for name in MESSAGE_ORDERING))
        is_newer = col("earlier").isNull() | (
            struct(*MESSAGE_ORDERING) > previous_sequence
        )
        updates = checkpoint(
            incoming.join(previous_df, "order_id", "left").filter(is_newer)
        )
        incoming, retracted = updates.drop("earlier"), updates.select("earlier.*")
    entries = _aggregate_daily_ledger(
        _build_ledger_entries(incoming, +1).union(_build_ledger_entries(retracted, -1))
    )
    deltas = entries.filter(greatest(*map(F.abs, _LEDGER_METRICS)) > 0)
    run_concurrently(
        incoming.sparkSession,
        lambda: release.append(CUSTOMER_TOTALS, deltas, sorted_by="customer_id"),
        lambda: release.upsert(_ORDER_STATE, incoming, ["order_id"]),
    )


def summed_totals(ledger: DataFrame) -> DataFrame:
    """Aggregate the stored ledger entries into one row per customer."""
    has_orders = col("frequency") > 0
    last_date = F.max(when(has_orders, col("order_date"))).alias("last_order_date")
    by_customer = _aggregate_daily_ledger(ledger).groupBy("customer_id")
    return by_customer.agg(*measures.sum_columns(*_LEDGER_METRICS), last_date).filter(
        has_orders
    )


def start_customer_totals(
    feed: DataFrame,
    store: TableStore,
    raw_products: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each customer's order count, spend, returns and last order date.

    A newer message retracts the order's previous contribution, even if the customer has changed.
    The table stores signed deltas per customer and day, so a batch never reads a customer's
    history and the last order date can also be retracted. `summed_totals` aggregates the deltas.
    """
    base_cols = ("order_id", *MESSAGE_ORDERING, "customer_id", "order_date")
    prices = raw_products.select(
        col("id").alias("product_id"), to_rupees(col("price")).alias("unit_price")
    )

    def process_batch(batch: DataFrame, release: Release) -> None:
        hot_keys = HotKeys(batch, ["product_id"])
        incoming = (
            join_lookup(
                get_latest_messages(batch), prices, ["product_id"], hot_keys=hot_keys
            )
            .transform(price_orders)
            .transform(flag_returns)
            .select(*base_cols, "amount", "is_returned")
        )
        _update_customer_totals(checkpoint(incoming), release)

    input_df = feed.select(*base_cols, "product_id", "quantity", "discount", "status")
    return start_stream(CUSTOMER_TOTALS, input_df, store, process_batch, every)


def compare_arms_cumulatively(daily_moments: DataFrame) -> DataFrame:
    """Compute the cumulative lift and Welch t statistic for each day from daily per-arm moments."""
    running_window = Window.orderBy("order_date")
    origins, moments = {}, {}
    for arm in experiments.ARMS:
        n, mean, variance = (col(f"{name}_{arm}") for name in ("n", "mean", "var"))
        # Center on the arm's first daily mean to avoid catastrophic cancellation in the variance.
        origins[f"origin_{arm}"] = first(mean, ignorenulls=True).over(running_window)
        offset = mean - col(f"origin_{arm}")
        running_n = F.sum(n).over(running_window)
        mean_offset = try_divide(F.sum(n * offset).over(running_window), running_n)
        mean_square = try_divide(
            F.sum(n * (variance + offset**2)).over(running_window), running_n
        )
        moments[f"n_{arm}"] = running_n
        # Amounts are whole rupees, so rounding recovers each day's exact sum.
        moments[f"mean_{arm}"] = try_divide(
            F.sum(rint(n * mean)).over(running_window), running_n
        )
        moments[f"var_{arm}"] = mean_square - mean_offset**2
    return (
        daily_moments.withColumns(origins)
        .withColumns(moments)
        .select(
            "order_date",
            "n_a",
            "n_b",
            "mean_a",
            "mean_b",
            experiments.lift_pct().alias("lift_pct"),
            experiments.welch_statistic().alias("t_statistic"),
        )
    )


def start_ab_monitor(
    orders: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Track the experiment's cumulative lift in order value and its t statistic by day."""
    # These moments are kept in Spark's state store, with one row per calendar day.
    daily_moments = (
        experiments.filter_experiment_orders(orders)
        .groupBy("order_date")
        .agg(*experiments.moment_aggregates("amount"))
    )

    def write_comparison(all_daily_moments: DataFrame, release: Release) -> None:
        release.replace(AB_MONITOR, compare_arms_cumulatively(all_daily_moments))

    return start_stream(
        AB_MONITOR,
        daily_moments,
        store,
        write_comparison,
        every,
        output_mode="complete",
    )
