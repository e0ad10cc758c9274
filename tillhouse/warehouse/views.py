"""Spark SQL access to the warehouse's three tables and seven report views."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import customers, experiments, geography, products, sales
from tillhouse.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_ORDERS
from tillhouse.sources.store import TableStore

REPORT_VIEWS = {
    "vw_monthly_revenue": sales.monthly_revenue,
    "vw_category_summary": products.category_summary,
    "vw_customer_rfm": customers.purchase_history,
    "vw_city_performance": geography.city_performance,
    "vw_ab_test_results": experiments.group_summary,
    "vw_payment_summary": sales.payment_summary,
    "vw_weekly_trend": sales.weekly_trend,
}

SqlParameters = Mapping[str, Any] | Sequence[Any]


def register_views(fact: DataFrame) -> None:
    """Register the fact table and the reports as temp views. Views are evaluated lazily."""
    fact.createOrReplaceTempView(FACT_ORDERS.name)
    for name, build_report in REPORT_VIEWS.items():
        build_report(fact).createOrReplaceTempView(name)


def register_warehouse_tables(store: TableStore) -> None:
    """Register the store's current tables and their reports as temp views."""
    register_views(store.read(FACT_ORDERS.name))
    for dimension in (DIM_PRODUCTS, DIM_CUSTOMERS):
        if store.has(dimension.name):
            store.read(dimension.name).createOrReplaceTempView(dimension.name)
        else:
            store.spark.catalog.dropTempView(dimension.name)


def count_views(spark: SparkSession) -> int:
    """Return the number of report views registered in the session."""
    return sum(spark.catalog.tableExists(name) for name in REPORT_VIEWS)


def run_sql(
    spark: SparkSession, statement: str, parameters: SqlParameters = ()
) -> DataFrame:
    """Run a parameterised SQL statement. Pass a mapping for `:name` or a sequence for `?`."""
    sql_args = dict(parameters) if isinstance(parameters, Mapping) else list(parameters)
    return spark.sql(statement, args=sql_args)


def fetch_scalar(
    spark: SparkSession, statement: str, parameters: SqlParameters = ()
) -> Any:
    """Return the first column of the first result row, or None if the result is empty."""
    row = run_sql(spark, statement, parameters).first()
    return None if row is None else row[0]
