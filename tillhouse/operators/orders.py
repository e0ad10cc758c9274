"""Transform order messages into priced orders with product, geography and calendar columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tillhouse.functions.calendar import calendar_columns
from tillhouse.functions.measures import is_returned
from tillhouse.functions.pricing import AMOUNT_BOUNDS, order_amount
from tillhouse.functions.rounding import round_scaled
from tillhouse.operators.joins import HotKeys, join_lookup
from tillhouse.operators.records import latest_per_key
from tillhouse.schemas import ENRICHED_ORDER
from tillhouse.sizing import fits_broadcast, materialize_for_size_stats

MESSAGE_ORDERING = ("updated_at", "message_id")
PRODUCT_COLUMNS = ("product_id", "product_name", "category_mapped", "price_inr")


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Return the latest message for each order, dropping messages with a null `order_id`."""
    return latest_per_key(
        feed.filter(col("order_id").isNotNull()), ["order_id"], MESSAGE_ORDERING
    )


def enrich_with_products(
    orders: DataFrame, products: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add `product_name`, the reporting `category` and `unit_price`; null for an unknown product."""
    lookup = products.select(*PRODUCT_COLUMNS).withColumnsRenamed(
        {"category_mapped": "category", "price_inr": "unit_price"}
    )
    if not fits_broadcast(orders):
        lookup = materialize_for_size_stats(lookup)
    return join_lookup(orders, lookup, ["product_id"], hot_keys=hot_keys)


def enrich_with_geography(
    orders: DataFrame, geography: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add `state`, `zone` and `tier`; null for an unknown city."""
    return join_lookup(orders, geography, ["city"], hot_keys=hot_keys)


def price_orders(
    orders: DataFrame, bounds: tuple[int, int] = AMOUNT_BOUNDS
) -> DataFrame:
    """Add `amount` and `discount_pct`, from `unit_price`, `quantity` and a fractional `discount`.

    A null quantity defaults to 1 and a null discount to 0. The amount uses the unrounded discount.
    """
    quantity = coalesce("quantity", lit(1))
    discount = coalesce("discount", lit(0.0))
    return orders.withColumns(
        {
            "quantity": quantity,
            "discount_pct": round_scaled(discount * 100, 1),
            "amount": order_amount(col("unit_price"), quantity, discount, bounds),
        }
    )


def flag_returns(orders: DataFrame) -> DataFrame:
    """Add `is_returned` as 0 or 1, so that it can be summed and averaged."""
    return orders.withColumn("is_returned", is_returned().cast("int"))


def to_fact_layout(orders: DataFrame) -> DataFrame:
    """Conform priced orders to the fact table schema, adding calendar columns and the return flag."""
    with_calendar = orders.withColumns(calendar_columns("order_date"))
    return flag_returns(with_calendar).select(ENRICHED_ORDER.names)


def price_latest_messages(
    feed: DataFrame, products: DataFrame, geography: DataFrame
) -> DataFrame:
    """Return each order's latest message, enriched with product, geography and price columns."""
    # The raw feed has the same hot keys as the deduplicated one, and is far cheaper to sample.
    return (
        get_latest_messages(feed)
        .transform(enrich_with_products, products, HotKeys(feed, ["product_id"]))
        .transform(enrich_with_geography, geography, HotKeys(feed, ["city"]))
        .transform(price_orders)
    )


def enrich_orders(
    feed: DataFrame, products: DataFrame, geography: DataFrame
) -> DataFrame:
    """Return one row per order in the fact table schema, including orders with missing values."""
    return to_fact_layout(price_latest_messages(feed, products, geography))
