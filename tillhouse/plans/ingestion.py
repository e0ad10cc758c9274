"""Plans for the extract job, end to end and per step so intermediate outputs can be inspected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import calendar
from tillhouse.operators import catalogue, orders
from tillhouse.sources.landing import read_table_if_exists, read_orders, read_table
from tillhouse.sources.store import TableStore
from tillhouse.warehouse import extract


def _stage_rows(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    with store.release() as release:
        return extract.stage(release, name, df)


def read_products_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the latest title, description, category and price of each fetched product."""
    pages = read_table(spark, data_dir, "product_pages")
    return catalogue.parse_latest_products(pages, named_only=False).drop("rating")


def normalize_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the product snapshot's columns to match the warehouse schema."""
    return catalogue.normalize_products(read_table(spark, data_dir, "product_snapshot"))


def convert_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot product's price in USD and INR."""
    converted = catalogue.convert_currency(normalize_products(spark, data_dir))
    return converted.select("product_id", "price_usd", "price_inr")


def extract_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each snapshot product's rating score and count in the warehouse format."""
    with_ratings = catalogue.extract_rating(normalize_products(spark, data_dir))
    return with_ratings.select("product_id", "rating_score", "rating_count")


def map_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot product's raw category and mapped reporting category."""
    return extract.saved_products(spark, data_dir).select(
        "product_id", "category", "category_mapped"
    )


def ingest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fetched catalogue, or fall back to the snapshot, and stage the cleaned products."""
    store = TableStore.scratch(spark, "catalogue")
    source_catalogue = extract.read_catalogue(
        store,
        read_table_if_exists(spark, data_dir, "product_pages"),
        read_table_if_exists(spark, data_dir, "product_snapshot"),
    )
    products = source_catalogue.cleaned(read_table(spark, data_dir, "category_map"))
    return _stage_rows(store, extract.STAGED_PRODUCTS, products)


def flatten_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the fetched carts to one row per line item and stage the result."""
    with TableStore.scratch(spark, "carts").release() as release:
        return extract.stage_cart_lines(
            release, read_table(spark, data_dir, "cart_pages")
        )


def enrich_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order in the feed with its product name, reporting category and INR price."""
    feed = read_table(spark, data_dir, "order_feed")
    latest = orders.get_latest_messages(
        feed.select(
            "order_id", *orders.MESSAGE_ORDERING, "product_id", "quantity", "discount"
        )
    )
    enriched = orders.enrich_with_products(
        latest, extract.saved_products(spark, data_dir)
    )
    return enriched.select(
        "order_id",
        "product_id",
        "product_name",
        "category",
        "unit_price",
        "quantity",
        "discount",
    )


def enrich_with_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order in the feed with its city's state, zone and tier."""
    feed = read_table(spark, data_dir, "order_feed")
    latest = orders.get_latest_messages(
        feed.select("order_id", *orders.MESSAGE_ORDERING, "city")
    )
    enriched = orders.enrich_with_geography(
        latest, read_table(spark, data_dir, "city_geography")
    )
    return enriched.select("order_id", "city", "state", "zone", "tier")


def price_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount charged for each order in the feed."""
    priced = orders.price_orders(enrich_with_products(spark, data_dir))
    return priced.select("order_id", "quantity", "unit_price", "discount_pct", "amount")


def flag_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a return flag from each historical order's status."""
    return orders.flag_returns(
        read_orders(spark, data_dir).select("order_id", "status")
    )


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive month, weekday, week and year columns from each historical order's date."""
    order_dates = read_orders(spark, data_dir).select("order_id", "order_date")
    return order_dates.withColumns(calendar.calendar_columns("order_date"))


def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the order feed with all fact table columns and stage the result."""
    enriched = orders.enrich_orders(
        read_table(spark, data_dir, "order_feed"),
        extract.saved_products(spark, data_dir),
        read_table(spark, data_dir, "city_geography"),
    )
    return _stage_rows(
        TableStore.scratch(spark, "orders"), extract.STAGED_ORDERS, enriched
    )


def stage_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the order history as CSV, as a reload would, and read it back."""
    store = TableStore.scratch(spark, "history")
    return _stage_rows(
        store,
        extract.STAGED_ORDERS,
        orders.to_fact_layout(read_orders(spark, data_dir)),
    )


def extract_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full extract job and return a summary of the staged data."""
    inputs = extract.LandedData.read(spark, data_dir)
    return extract.run_extract(inputs, TableStore.scratch(spark, "staging"))
