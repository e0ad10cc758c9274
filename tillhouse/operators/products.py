"""Sales by category and by product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    lag,
    lit,
)

from tillhouse.functions import calendar, labels, measures
from tillhouse.operators.catalogue import parse_rating
from tillhouse.operators.forecast import monthly_series
from tillhouse.operators.ranking import with_share_of_total


def category_summary(orders: DataFrame) -> DataFrame:
    """Summarize sales, discounts, returns, customers and products per category, sorted by revenue."""
    return (
        orders.groupBy("category")
        .agg(
            *measures.sales_metrics(),
            measures.rounded_mean("discount_pct").alias("avg_discount_pct"),
            measures.return_rate(),
            measures.unique_customers(),
            count_distinct("product_id").alias("unique_products"),
        )
        .orderBy(desc("total_revenue"), asc_nulls_last("category"))
    )


def category_highlights(categories: DataFrame) -> DataFrame:
    """Return a category summary's top categories by revenue, return rate and average order value."""
    metric_specs = (
        ("total_revenue", "top_category", "top_revenue"),
        ("return_rate_pct", "most_returned_category", "top_return_rate_pct"),
        ("avg_order_value", "best_aov_category", "top_avg_order_value"),
    )
    agg_exprs = []
    for metric, category_alias, value_alias in metric_specs:
        agg_exprs.append(
            measures.top_name_by("category", col(metric)).alias(category_alias)
        )
        agg_exprs.append(F.max(metric).alias(value_alias))
    highlights = categories.agg(
        *agg_exprs, F.sum("unique_products").alias("unique_products")
    )
    return highlights.filter(col("unique_products").isNotNull())


def category_revenue_share(orders: DataFrame) -> DataFrame:
    """Return each category's share of total revenue."""
    revenue = orders.groupBy("category").agg(measures.total_revenue())
    return with_share_of_total(revenue, "total_revenue")


def format_report(categories: DataFrame) -> DataFrame:
    """Format a category summary's currency and percentage columns as display labels."""
    return categories.select(
        "category",
        "total_orders",
        "unique_customers",
        labels.short_rupees(col("total_revenue")).alias("revenue_label"),
        labels.whole_rupees(col("avg_order_value")).alias("aov_label"),
        labels.percent_label(col("return_rate_pct")).alias("return_label"),
        labels.percent_label(col("avg_discount_pct")).alias("discount_label"),
    )


def category_monthly_growth(orders: DataFrame) -> DataFrame:
    """Return each category's monthly revenue share, month-over-month and year-over-year growth."""
    revenue = col("total_revenue")

    def growth_pct(lag_months: int) -> Column:
        prior_revenue = lag(revenue, lag_months).over(
            Window.partitionBy("category").orderBy("t")
        )
        return measures.percent(revenue - prior_revenue, prior_revenue)

    with_growth = monthly_series(orders, ["category"], gaps="fill_all").withColumns(
        {"mom_growth_pct": growth_pct(1), "yoy_growth_pct": growth_pct(12)}
    )
    month_revenue = F.sum(revenue).over(Window.partitionBy("month_no"))
    return with_growth.select(
        "category",
        calendar.month_number_to_label(col("month_no")).alias("month"),
        revenue,
        measures.percent(revenue, month_revenue).alias("share_pct"),
        "mom_growth_pct",
        "yoy_growth_pct",
    )


def top_products(orders: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` product names by revenue, each with its most frequent category."""
    # Strings in an aggregation buffer force a sort-based aggregate, so sum before choosing the
    # category.
    per_category = orders.groupBy("product_name", "category").agg(
        measures.total_orders(), measures.total_revenue(), measures.total_returns()
    )
    metric_cols = ("total_orders", "total_revenue", "total_returns")
    return (
        per_category.groupBy("product_name")
        .agg(
            measures.top_name_by("category", col("total_orders")).alias("category"),
            *measures.sum_columns(*metric_cols),
        )
        .orderBy(desc("total_revenue"), asc_nulls_last("product_name"))
        .limit(count)
        .withColumns(measures.ratio_metrics())
        .drop("total_returns")
    )


def product_performance(orders: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Return sales, return rate and rating per product, including unsold and delisted products."""
    catalogue = raw_products.select(
        col("id").alias("product_id"),
        lit(True).alias("in_catalogue"),
        col("title").alias("product_name"),
        parse_rating(col("rating"), accept_scalar=True).alias("rating"),
    )
    return_count = count_if(measures.is_returned())
    sales = (
        orders.filter(col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            measures.total_orders(),
            F.sum(coalesce("quantity", lit(1))).alias("units"),
            measures.total_revenue(),
            measures.unique_customers(),
            measures.percent(return_count, F.count("*")).alias("return_rate_pct"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    return (
        catalogue.join(sales, "product_id", "full")
        .fillna(False, ["in_catalogue"])
        .fillna(0, ["total_orders", "units", "total_revenue", "unique_customers"])
    )


def product_demand(
    products: DataFrame, cart_lines: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return counts of cart lines, cart units, distinct cart users and orders for every product."""
    cart_metrics = cart_lines.groupBy("product_id").agg(
        F.count("*").alias("cart_lines"),
        F.sum("quantity").alias("cart_units"),
        count_distinct("user_id").alias("cart_users"),
    )
    return (
        products.select("product_id", "product_name", "price_usd")
        .join(cart_metrics, "product_id", "left")
        .join(
            orders.groupBy("product_id").agg(measures.total_orders()),
            "product_id",
            "left",
        )
        .fillna(0, ["cart_lines", "cart_units", "cart_users", "total_orders"])
    )
