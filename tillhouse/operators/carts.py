"""Line items, order conversion and frequent itemsets for fetched carts."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    date_add,
    datediff,
    explode,
    explode_outer,
    inline,
    lit,
    posexplode,
    product,
    size,
    sort_array,
    transform,
)

from tillhouse.operators.joins import join_lookup
from tillhouse.operators.records import latest_per_key
from tillhouse.session import checkpoint, materialize, get_shuffle_partitions
from tillhouse.sizing import repartition_for_parallelism

# FP-growth holds each partition's carts in one in-memory tree, and traverses it recursively.
# It is used only while cart size and carts per product stay within these limits.
TREE_DEPTH_LIMIT = 100
TREE_CARTS_LIMIT = 2_000_000


def _item_product_id(item: Column) -> Column:
    """Return an item's product ID from `id`, falling back to the legacy `product_id` field."""
    return coalesce(item["id"], item["product_id"])


def flatten_carts(pages: DataFrame) -> DataFrame:
    """Explode fetched carts into one row per item, dated by fetch day, without deduplicating.

    A missing user ID defaults to 0 and a missing quantity to 1.
    """
    item = col("item")
    # With a plain explode, Spark first filters out pages without carts, which parses each raw
    # response twice more. Such pages have no items, so `explode_outer` gives the same result.
    return (
        pages.select("fetched_at", explode_outer("carts").alias("cart"))
        .select(
            col("cart.id").alias("cart_id"),
            coalesce("cart.user_id", lit(0)).alias("user_id"),
            col("fetched_at").cast("date").alias("cart_date"),
            explode("cart.products").alias("item"),
        )
        .filter(item.isNotNull())
        .withColumns(
            {
                "product_id": _item_product_id(item),
                "quantity": coalesce(item["quantity"], lit(1)),
            }
        )
        .drop("item")
    )


def get_latest_carts(pages: DataFrame) -> DataFrame:
    """Return the latest fetched version of each cart, with its distinct `products`."""
    products = array_distinct(
        array_compact(transform("cart.products", _item_product_id))
    )
    cart_versions = (
        repartition_for_parallelism(pages, "page_id")
        .select("fetched_at", "page_id", posexplode("carts").alias("position", "cart"))
        .select(
            "*",
            col("cart.id").alias("cart_id"),
            "cart.user_id",
            products.alias("products"),
        )
        .drop("cart")
        .filter(col("cart_id").isNotNull())
    )
    return latest_per_key(
        cart_versions, ["cart_id"], ["fetched_at", "page_id", "position"]
    ).select(
        "cart_id",
        "user_id",
        col("fetched_at").cast("date").alias("cart_date"),
        "products",
    )


def cart_to_order_conversion(
    pages: DataFrame, orders: DataFrame, days: int = 7
) -> DataFrame:
    """Count each cart's products that its owner ordered within `days` days of its last fetch."""
    cart_date = col("cart_date")
    cart_keys = ("cart_id", "user_id", "cart_date")
    cart_items = checkpoint(
        get_latest_carts(pages).select(
            *cart_keys, explode_outer("products").alias("product_id")
        )
    )
    first_fetch, last_fetch = (
        pages.agg(agg_func("fetched_at").cast("date")).scalar()
        for agg_func in (F.min, F.max)
    )
    # Pre-aggregate to one row per buyer and product, with at most one entry per calendar day.
    # Joining the orders directly would fan out each of a reseller's carts to each of its orders.
    purchases = (
        orders.filter(
            col("order_date").between(first_fetch, date_add(last_fetch, days))
        )
        .groupBy(col("customer_id").alias("user_id"), "product_id")
        .agg(collect_set("order_date").alias("order_dates"))
    )
    dates_in_window = F.filter(
        "order_dates", lambda day: datediff(day, cart_date).between(0, days)
    )
    return (
        join_lookup(cart_items, purchases, ["user_id", "product_id"])
        .withColumn("ordered_on", array_min(dates_in_window))
        .groupBy(*cart_keys)
        .agg(
            count("product_id").alias("cart_products"),
            count("ordered_on").alias("ordered_products"),
            F.min("ordered_on").alias("first_order_date"),
        )
    )


def _mine_frequent_itemsets(
    baskets: DataFrame, min_carts: int, max_product_freq: int
) -> DataFrame:
    """Return every itemset (`items`) found in at least `min_carts` baskets, with its `freq`."""
    basket_count, max_basket_size = baskets.agg(
        count("*"), F.max(size("items"))
    ).first()
    if basket_count < min_carts:
        return baskets.limit(0).withColumn("freq", lit(0).cast("long"))
    # Both algorithms round the support up to a count, so subtract 0.5 to absorb float error.
    min_support = (min_carts - 0.5) / basket_count
    num_partitions = get_shuffle_partitions(baskets.sparkSession)
    if max_basket_size <= TREE_DEPTH_LIMIT and max_product_freq <= TREE_CARTS_LIMIT:
        return (
            FPGrowth(minSupport=min_support, numPartitions=num_partitions)
            .fit(baskets)
            .freqItemsets
        )
    # PrefixSpan finds the same itemsets in single-element sequences. It is slower, but keeps
    # extending a prefix across the cluster until the carts that contain it fit in one task.
    sequences = baskets.repartition(num_partitions).select(
        array("items").alias("sequence")
    )
    prefix_span = PrefixSpan(minSupport=min_support, maxPatternLength=max_basket_size)
    patterns = prefix_span.findFrequentSequentialPatterns(sequences)
    return patterns.select(col("sequence")[0].alias("items"), "freq")


def find_frequent_itemsets(
    pages: DataFrame, min_carts: int = 5, one_in: int = 10_000
) -> DataFrame:
    """Find sets of two or more products in at least `min_carts` carts and 1/`one_in` of all carts.

    A cart contains the union of the products in all its fetches. `lift` is the ratio of a set's
    observed frequency to the frequency expected if its products were chosen independently.
    """
    carts = (
        repartition_for_parallelism(pages, "page_id")
        .select(inline("carts"))
        .dropna(subset=["id"])
    )
    cart_items = checkpoint(
        carts.select(col("id").alias("cart_id"), explode("products").alias("item"))
        .select("cart_id", _item_product_id(col("item")).alias("product_id"))
        .dropna()
        .distinct()
    )
    cart_count = carts.select("id").distinct().count()
    threshold = max(min_carts, math.ceil(cart_count / one_in))
    frequent_products = materialize(
        cart_items.groupBy("product_id").count().filter(col("count") >= threshold)
    )
    # Collect only frequent products per cart. Their number is bounded by `one_in` times the mean
    # cart size, regardless of the number of carts or the size of the largest one.
    baskets = checkpoint(
        join_lookup(
            cart_items, frequent_products.select("product_id"), ["product_id"], "inner"
        )
        .groupBy("cart_id")
        .agg(collect_list("product_id").alias("items"))
        .filter(size("items") > 1)
        .select("items")
    )
    itemsets = _mine_frequent_itemsets(
        baskets, threshold, frequent_products.agg(F.max("count")).first()[0]
    )
    itemset_products = itemsets.filter(size("items") > 1).select(
        array_join(sort_array("items").cast("array<string>"), ",").alias("product_ids"),
        size("items").alias("set_size"),
        col("freq").alias("carts"),
        explode("items").alias("product_id"),
    )
    return (
        itemset_products.join(frequent_products, "product_id")
        .groupBy("product_ids", "set_size", "carts")
        .agg(
            (col("carts") / cart_count / product(col("count") / cart_count)).alias(
                "lift"
            )
        )
    )
