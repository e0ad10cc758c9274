"""Plans for loading, validating, updating and querying the warehouse."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, lit

from tillhouse.functions import measures
from tillhouse.operators import catalogue, quality
from tillhouse.operators.orders import to_fact_layout
from tillhouse.operators.records import conform_to_schema
from tillhouse.plans.periods import FESTIVE_SEASON, FINANCIAL_YEAR, SECOND_HALF_YEAR
from tillhouse.schemas import (
    CUSTOMER,
    DIM_PRODUCTS,
    FACT_ORDERS,
    ORDER,
    STRING,
    build_schema,
)
from tillhouse.session import create_literal_df
from tillhouse.sources.landing import read_or_empty, read_orders, read_table
from tillhouse.sources.store import TableStore
from tillhouse.warehouse import (
    dashboard,
    derived,
    export,
    extract,
    load,
    reports,
    updates,
    views,
)

_BUSY_GROUPS = """
    SELECT '{view}' AS view_name,
           count(*) AS row_count,
           coalesce(sum({orders}), 0) AS total_orders,
           coalesce(sum({revenue}), 0) AS total_revenue,
           max({revenue}) AS top_revenue
    FROM {view}
    WHERE {orders} >= :min_orders
"""


def read_staged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged CSV records that parse as orders, before fact table validation."""
    staged_df = load.read_landed_order_lines(spark, data_dir)
    return staged_df.filter(col("reason").isNull()).select("line_id", *ORDER.names)


def quarantine_order_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine staged CSV lines that fail validation, along with the rejection reason."""
    _, rejected_df = quality.validate_rows(
        load.read_landed_order_lines(spark, data_dir), FACT_ORDERS, "line_id"
    )
    quarantine_df = rejected_df.select(
        "line_id", "file_name", "line_no", "line", "reason"
    )
    with TableStore.scratch(spark, "quarantine").release() as release:
        return release.replace(load.REJECTED_ORDERS, quarantine_df)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each warehouse constraint in the landing tables."""
    return quality.check_constraints(
        read_table(spark, data_dir, "order_feed"),
        read_orders(spark, data_dir),
        read_table(spark, data_dir, "product_snapshot"),
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the order history to the fact table's columns, types and defaults."""
    return conform_to_schema(
        to_fact_layout(read_orders(spark, data_dir)), FACT_ORDERS
    ).drop("loaded_at")


def load_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalogue snapshot into the product dimension."""
    store = TableStore.scratch(spark, "warehouse")
    with store.release() as release:
        load.load_products(release, extract.saved_products(spark, data_dir))
    return store.read(DIM_PRODUCTS.name).drop("loaded_at")


def load_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged CSV records into the fact table, keeping the latest record per order."""
    store = TableStore.scratch(spark, "warehouse")
    staged_df = load.read_landed_order_lines(spark, data_dir)
    with store.release() as release:
        load.load_orders(release, staged_df, "line_id", with_customers=False)
    return store.read(FACT_ORDERS.name).drop("loaded_at")


def build_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the customer dimension from the order history."""
    with TableStore.scratch(spark, "warehouse").release() as release:
        return load.write_customers(release, read_orders(spark, data_dir)).select(
            CUSTOMER.names
        )


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged CSV records and catalogue snapshot, and return the post-load checks."""
    checks_df = load.load_landed(TableStore.scratch(spark, "warehouse"), data_dir)
    total_cols = (
        "product_count",
        "customer_count",
        "total_orders",
        "total_revenue",
        "revenue_crore",
    )
    return checks_df.select(
        *total_cols,
        "categories",
        "first_date",
        "last_date",
        "orphan_orders",
        "view_count",
    )


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract and load steps, and aggregate the published fact table by month."""
    store = TableStore.scratch(spark, "warehouse")
    load.build_warehouse(extract.LandedData.read(spark, data_dir), store)
    return (
        store.read(FACT_ORDERS.name)
        .groupBy("month")
        .agg(
            measures.total_orders(),
            measures.total_revenue(),
            measures.total_returns(),
            measures.unique_customers(),
            count_distinct("category").alias("categories"),
        )
    )


def run_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and return the counts and checks recorded in its manifest."""
    store = TableStore.scratch(spark, "warehouse")
    load.build_warehouse(extract.LandedData.read(spark, data_dir), store)
    manifest = store.manifest.read()
    extract_keys = (
        "catalogue",
        "product_count",
        "cart_line_count",
        "order_count",
        "total_revenue",
    )
    entries = [("extract", key, str(manifest[key])) for key in extract_keys]
    entries += [("load", key, value) for key, value in manifest["checks"].items()]
    return create_literal_df(
        spark, entries, build_schema(step=STRING, entry=STRING, value=STRING)
    )


def verify_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the post-load checks on the order history and record the results in a manifest."""
    checks_df = quality.summarize_order_fact(
        read_or_empty(spark, data_dir, "order_history")
    ).select(
        "total_orders",
        "revenue_crore",
        "unique_customers",
        "categories",
        "date_range",
        "is_empty",
    )
    return load.record_checks(TableStore.scratch(spark, "warehouse"), checks_df)


def merge_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the fact table from order history, merge the feed, and return rows with change types."""
    store = TableStore.scratch(spark, "warehouse")
    with store.release() as release:
        load.write_fact(release, read_orders(spark, data_dir))
    # The lookup tables are optional: they only enrich new orders and don't affect the merge logic.
    category_map_df, geography_df = (
        read_or_empty(spark, data_dir, table_name)
        for table_name in ("category_map", "city_geography")
    )
    products_df = catalogue.clean_products(
        read_table(spark, data_dir, "product_snapshot"), category_map_df
    )
    updates.merge_order_feed(
        store, read_table(spark, data_dir, "order_feed"), products_df, geography_df
    )
    order_cols = ("order_id", "customer_id", "product_id", "order_date", "amount")
    return updates.read_with_changes(store, FACT_ORDERS).select(
        *order_cols, "status", "delivery_days", "is_returned", "change_kind"
    )


def upsert_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalogue snapshot, upsert fetched products, and return rows with change types."""
    store = TableStore.scratch(spark, "warehouse")
    with store.release() as release:
        load.load_products(release, extract.saved_products(spark, data_dir))
    fetched_df = catalogue.parse_latest_products(
        read_table(spark, data_dir, "product_pages")
    )
    category_map_df = read_table(spark, data_dir, "category_map")
    updates.upsert_products(
        store, catalogue.clean_products(fetched_df, category_map_df)
    )
    product_cols = ("product_id", "product_name", "category", "category_mapped")
    return updates.read_with_changes(store, DIM_PRODUCTS).select(
        *product_cols, "price_usd", "old_price_usd", "change_kind"
    )


def restate_monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly returns and net revenue from order history, then restate them from the feed."""
    store = TableStore.scratch(spark, "summary")
    feed_df = read_table(spark, data_dir, "order_feed")
    updates.restate_monthly_returns(store, read_orders(spark, data_dir), feed_df)
    return store.read(updates.MONTHLY_RETURNS)


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard datasets for the financial year and return a summary of each."""
    store = TableStore.scratch(spark, "dashboard")
    return dashboard.refresh_dashboard(
        store, read_orders(spark, data_dir), FINANCIAL_YEAR
    )


def export_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export orders from the second half of the year to CSV and read the files back."""
    store = TableStore.scratch(spark, "exports")
    return store.read(
        export.export_orders(store, read_orders(spark, data_dir), SECOND_HALF_YEAR)
    )


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each report view's groups with at least five orders in a single SQL query."""
    views.register_views(to_fact_layout(read_orders(spark, data_dir)))
    metric_cols_by_view = dict.fromkeys(
        views.REPORT_VIEWS, ("total_orders", "total_revenue")
    )
    metric_cols_by_view["vw_customer_rfm"] = ("frequency", "monetary")
    query = "UNION ALL".join(
        _BUSY_GROUPS.format(view=view, orders=orders_col, revenue=revenue_col)
        for view, (orders_col, revenue_col) in metric_cols_by_view.items()
    )
    return views.run_sql(spark, query, {"min_orders": 5})


def clean_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order history with spellings and locations corrected and duplicates flagged."""
    store = TableStore.scratch(spark, "clean")
    geography_df = read_table(spark, data_dir, "city_geography")
    cleaned_df = derived.write_clean_orders(
        store, read_orders(spark, data_dir), geography_df
    )
    cleaned_cols = ("city", "state", "zone", "tier", "status", "payment_method")
    return cleaned_df.select(
        "order_id",
        "customer_id",
        "order_date",
        "amount",
        *cleaned_cols,
        "repaired",
        "duplicate_of",
    )


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the status history of each order in the feed, with the duration of each status."""
    feed_df = read_table(spark, data_dir, "order_feed")
    return derived.write_status_history(TableStore.scratch(spark, "statuses"), feed_df)


def warehouse_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order history to the fact table and return key metrics from seven reports."""
    store = TableStore.scratch(spark, "warehouse")
    with store.release() as release:
        load.write_fact(release, read_orders(spark, data_dir))
    report = partial(reports.run_report, spark, store.root)

    def unpivot_metrics(df: DataFrame, *metric_cols: str) -> DataFrame:
        return df.unpivot([], metric_cols, "item", "value")

    kpi_cols = ("total_orders", "total_revenue", "unique_customers")
    forecast_df = report("forecast", periods=6).filter(col("row_type") == "forecast")
    report_dfs = {
        "kpis": unpivot_metrics(report("kpis", FESTIVE_SEASON), *kpi_cols),
        "growth": unpivot_metrics(report("growth"), "revenue_growth", "orders_growth"),
        "top_products": report("top_products", top=25).select(
            "product_name", "total_revenue"
        ),
        "top_cities": report("top_cities", top=5).select("city", "total_revenue"),
        "recent_orders": report("recent_orders", top=100).select("order_id", "amount"),
        "forecast": forecast_df.select("month", "forecast").dropna(),
        "ab_test": unpivot_metrics(
            report("ab_test", metric="delivery_days"), "t_statistic"
        ),
    }
    labelled_dfs = (
        df.select(lit(name), df[0], df[1].cast("double"))
        for name, df in report_dfs.items()
    )
    return reduce(DataFrame.union, labelled_dfs).toDF("report", "item", "value")
