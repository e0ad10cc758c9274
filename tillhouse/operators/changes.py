"""Detect the changes that a new batch makes to a stored table. `warehouse.updates` applies them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    struct,
    trunc,
    when,
)

from tillhouse.functions import calendar, measures
from tillhouse.operators.customers import combine_profiles, build_customer_profiles
from tillhouse.operators.joins import filter_to_key_range
from tillhouse.operators.orders import flag_returns, get_latest_messages
from tillhouse.operators.quality import is_missing_required
from tillhouse.schemas import FACT_ORDERS, PRODUCT

# Columns that can still change once an order is booked. Its price and location are immutable.
UPDATABLE_COLUMNS = ("status", "delivery_days")
REFUNDED_STATUSES = ("Returned", "Cancelled")


def _fields_equal(left: str, right: str, field_names: Sequence[str]) -> Column:
    """Compare the given fields of two struct columns. Struct equality is null-safe per field."""
    left_fields, right_fields = (
        struct(*(col(side)[name].alias(name) for name in field_names))
        for side in (left, right)
    )
    return left_fields == right_fields


def classify_order_changes(fact: DataFrame, incoming: DataFrame) -> DataFrame:
    """Add `change_kind` to enriched orders: 'inserted', 'updated', 'unchanged' or 'rejected'.

    An existing order keeps its month, and each updatable value where the incoming one is null. A
    new order is rejected if it is missing a value that the fact table requires.
    """
    stored = fact.select(
        "order_id", struct("month", *UPDATABLE_COLUMNS).alias("stored")
    )
    merged_columns = {
        name: coalesce(name, f"stored.{name}") for name in UPDATABLE_COLUMNS
    }
    is_new = col("stored").isNull()
    change_kind = (
        when(is_new & is_missing_required(FACT_ORDERS), "rejected")
        .when(is_new, "inserted")
        .when(_fields_equal("stored", "amended", UPDATABLE_COLUMNS), "unchanged")
        .otherwise("updated")
    )
    return (
        incoming.join(stored, "order_id", "left")
        .withColumns({"month": coalesce("stored.month", "month"), **merged_columns})
        .withColumn("amended", struct(*UPDATABLE_COLUMNS))
        .select(*incoming.columns, change_kind.alias("change_kind"))
    )


def apply_order_updates(fact: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the 'updated' rows from `classify_order_changes`, and refresh their `loaded_at`."""
    updates = changes.filter(col("change_kind") == "updated").select(
        "order_id",
        struct(*UPDATABLE_COLUMNS, current_timestamp().alias("loaded_at")).alias(
            "update"
        ),
    )
    merged_columns = {
        name: coalesce(f"update.{name}", name)
        for name in (*UPDATABLE_COLUMNS, "loaded_at")
    }
    updated_fact = fact.join(updates, "order_id", "left").withColumns(merged_columns)
    return flag_returns(updated_fact).select(fact.columns)


def upsert_products(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the upserted product dimension, with each row's `change_kind` and `old_price_usd`.

    An incoming product overwrites the entire stored row. It counts as 'updated' if its name,
    category or price differs. Stored products absent from the batch are 'kept'. A row with no
    changed values also retains its `loaded_at`.
    """
    old, new = col("old"), col("new")
    joined = stored.select(
        "product_id", struct(*PRODUCT.names).alias("old"), "loaded_at"
    ).join(
        incoming.select("product_id", struct(*PRODUCT.names).alias("new")),
        "product_id",
        "full",
    )
    change_kind = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(
            _fields_equal("old", "new", ("product_name", "category", "price_usd")),
            "unchanged",
        )
        .otherwise("updated")
    )
    loaded_at = when(col("current") == old, col("loaded_at")).otherwise(
        current_timestamp()
    )
    return joined.withColumn("current", coalesce(new, old)).select(
        "current.*",
        loaded_at.alias("loaded_at"),
        old["price_usd"].alias("old_price_usd"),
        change_kind.alias("change_kind"),
    )


def merge_customers(stored: DataFrame, new_orders: DataFrame) -> DataFrame:
    """Merge a batch of new orders into the customer dimension, and add each row's `change_kind`."""
    is_stored = col("loaded_at").isNotNull()
    change_kind = (
        when(bool_and(is_stored), "unchanged")
        .when(bool_or(is_stored), "updated")
        .otherwise("inserted")
    )
    return combine_profiles(
        stored.unionByName(
            build_customer_profiles(new_orders), allowMissingColumns=True
        ),
        F.max(coalesce("loaded_at", current_timestamp())).alias("loaded_at"),
        change_kind.alias("change_kind"),
    )


def _net_revenue(status_column: str) -> Column:
    is_refunded = col(status_column).isin(*REFUNDED_STATUSES).eqNullSafe(True)
    return measures.sum_where(~is_refunded, col("amount"))


def _aggregate_by_month(orders: DataFrame, *aggregates: Column) -> DataFrame:
    monthly = orders.groupBy(trunc("order_date", "month").alias("month")).agg(
        *aggregates
    )
    return monthly.withColumn("month", calendar.month_label("month"))


def monthly_returns(orders: DataFrame) -> DataFrame:
    """Aggregate returns and net revenue per month as booked, in the schema of `restate_months`."""
    return_count = count_if(measures.is_returned())
    return _aggregate_by_month(
        orders,
        measures.total_orders(),
        lit(0).cast("long").alias("changed_orders"),
        return_count.alias("returns_before"),
        return_count.alias("returns_after"),
        _net_revenue("status").alias("net_revenue_before"),
        _net_revenue("status").alias("net_revenue_after"),
    )


def restate_months(summary: DataFrame, orders: DataFrame, feed: DataFrame) -> DataFrame:
    """Apply late-arriving statuses to a `monthly_returns` summary, and return the changed rows.

    `feed` must hold all messages since the months were booked. The corrections are added to the
    booked figures, never to earlier corrections, so restating is idempotent.
    """
    latest_messages = get_latest_messages(
        feed.select("order_id", "updated_at", "message_id", "status")
    )
    new_statuses = latest_messages.select(
        "order_id", col("status").alias("new_status")
    ).dropna()
    changed_orders = (
        filter_to_key_range(orders, feed, "order_id")
        .join(new_statuses, "order_id")
        .filter(~col("status").eqNullSafe(col("new_status")))
    )
    returns_after, returns_before = (
        count_if(measures.is_returned(status_column))
        for status_column in ("new_status", "status")
    )
    corrections = _aggregate_by_month(
        changed_orders,
        count("*").alias("changed"),
        (returns_after - returns_before).alias("more_returns"),
        (_net_revenue("new_status") - _net_revenue("status")).alias("more_revenue"),
    )
    restated_columns = {
        "changed_orders": col("changed"),
        "returns_after": col("returns_before") + col("more_returns"),
        "net_revenue_after": col("net_revenue_before") + col("more_revenue"),
    }
    return (
        summary.join(corrections, "month", "left")
        .fillna(0)
        .filter(array(*restated_columns) != array(*restated_columns.values()))
        .withColumns(restated_columns)
        .select(summary.columns)
    )
