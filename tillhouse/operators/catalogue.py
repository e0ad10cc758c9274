"""Parse catalogue service responses into clean product records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    posexplode,
    to_json,
    try_variant_get,
)

from tillhouse.functions.json_values import (
    json_integer,
    json_number,
    json_text,
    parse_json_document,
)
from tillhouse.functions.pricing import RUPEES_PER_DOLLAR, to_rupees
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.records import latest_per_key
from tillhouse.schemas import PRODUCT, RAW_PRODUCT
from tillhouse.sizing import repartition_for_parallelism

# Fields stay variants until their type is checked, so the string "12" is not coerced to a price.
CATALOGUE_RESPONSE = """struct<products: array<struct<
    id: variant, title: variant, description: variant,
    category: variant, price: variant, rating: variant
>>>"""

# Warehouse defaults for values that the catalogue does not provide.
DEFAULT_RATING_SCORE = 4.0
DEFAULT_RATING_COUNT = 100
DEFAULT_CATEGORY_LABEL = "Other"


def _parse_product_list() -> Column:
    return parse_json_document(col("body"), CATALOGUE_RESPONSE)["products"]


def has_product_list(pages: DataFrame) -> bool:
    """Return whether any response body is valid JSON with a `products` array, even an empty one."""
    return not pages.filter(_parse_product_list().isNotNull()).isEmpty()


def parse_latest_products(pages: DataFrame, named_only: bool = True) -> DataFrame:
    """Return the latest version of each product in the pages, with schema `schemas.RAW_PRODUCT`.

    Malformed bodies and elements without an integer id are skipped. With `named_only`, elements
    without a title are skipped as well, so an older version with a title takes precedence.
    """
    element = col("element")
    elements = repartition_for_parallelism(pages, "page_id").select(
        "fetched_at",
        "page_id",
        posexplode(_parse_product_list()).alias("position", "element"),
    )
    versions = elements.select(
        "fetched_at",
        "page_id",
        "position",
        json_integer(element["id"]).alias("id"),
        *(
            json_text(element[name]).alias(name)
            for name in ("title", "description", "category")
        ),
        json_number(element["price"]).alias("price"),
        nullif(to_json(element["rating"]), lit("null")).alias("rating"),
    )
    valid_versions = versions.dropna(subset=["id", "title"] if named_only else ["id"])
    latest_versions = latest_per_key(
        valid_versions, ["id"], ["fetched_at", "page_id", "position"]
    )
    return latest_versions.select(RAW_PRODUCT.names)


def normalize_products(raw_products: DataFrame) -> DataFrame:
    """Rename raw product columns to their warehouse names, and drop unused fields."""
    return raw_products.select(RAW_PRODUCT.names).withColumnsRenamed(
        {"id": "product_id", "title": "product_name", "price": "price_usd"}
    )


def convert_currency(products: DataFrame, rate: float = RUPEES_PER_DOLLAR) -> DataFrame:
    """Add `price_inr`, converted from `price_usd` at `rate`."""
    return products.withColumn("price_inr", to_rupees(col("price_usd"), rate))


def parse_rating(rating: Column, accept_scalar: bool) -> Column:
    """Return a JSON rating object's `rate` or, with `accept_scalar`, a plain number; else null."""
    parsed = parse_json_document(rating, "variant")
    rate = json_number(try_variant_get(parsed, "$.rate", "variant"))
    return coalesce(rate, json_number(parsed)) if accept_scalar else rate


def extract_rating(products: DataFrame, accept_scalar: bool = False) -> DataFrame:
    """Replace the JSON `rating` with `rating_score` and `rating_count`."""
    score = coalesce(
        parse_rating(col("rating"), accept_scalar), lit(DEFAULT_RATING_SCORE)
    )
    return products.withColumns(
        {"rating_score": score, "rating_count": lit(DEFAULT_RATING_COUNT)}
    ).drop("rating")


def map_categories(products: DataFrame, category_map: DataFrame) -> DataFrame:
    """Add `category_mapped`, the report label for an exact raw category match, or 'Other'."""
    label = coalesce("category_label", lit(DEFAULT_CATEGORY_LABEL))
    labelled = join_lookup(products, category_map, ["category"])
    return labelled.select(*products.columns, label.alias("category_mapped"))


def clean_products(
    raw_products: DataFrame, category_map: DataFrame, rate: float = RUPEES_PER_DOLLAR
) -> DataFrame:
    """Conform raw products to `schemas.PRODUCT`, adding INR prices, ratings and category labels."""
    return (
        normalize_products(raw_products)
        .transform(convert_currency, rate)
        .transform(extract_rating)
        .transform(map_categories, category_map)
        .select(PRODUCT.names)
    )
