"""Compute and store the twelve dashboard datasets in a single run.

Four datasets share one customer-month aggregate. Each of the others scans only the columns it
needs, which is cheaper on columnar files than caching the orders for all of them.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, trunc

from tillhouse.functions import measures
from tillhouse.operators import (
    cohorts,
    experiments,
    forecast,
    geography,
    products,
    rfm,
    sales,
)
from tillhouse.operators.customers import exclude_guest_orders
from tillhouse.operators.filters import OrderFilter, filter_orders
from tillhouse.session import run_concurrently, materialize
from tillhouse.sources.store import Release, TableStore

log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Dataset:
    """A dashboard dataset definition: a transform of the orders and an optional revenue column.

    The `shared` transforms run before `compute`. Their results are materialized once and reused
    across datasets.
    """

    compute: Transform
    revenue_column: str | None = "total_revenue"
    shared: tuple[Transform, ...] = ()


def _aggregate_customer_months(orders: DataFrame) -> DataFrame:
    """Aggregate orders to one row per customer and month, keeping the latest order date."""
    return orders.groupBy(
        "customer_id", trunc("order_date", "month").alias("month_start")
    ).agg(
        F.max("order_date").alias("order_date"),
        F.sum("amount").alias("amount"),
        measures.total_orders(),
        measures.total_returns(),
    )


def _aggregate_monthly_totals(customer_months: DataFrame) -> DataFrame:
    return customer_months.groupBy("month_start").agg(
        *measures.sum_columns("total_orders", "total_returns"),
        measures.total_revenue(),
        count("customer_id").alias("unique_customers"),
    )


def _build_monthly_report(monthly_totals: DataFrame) -> DataFrame:
    return sales.monthly_report(monthly_totals).orderBy("month")


def _build_forecast(monthly_totals: DataFrame) -> DataFrame:
    forecast_input = monthly_totals.selectExpr(
        "month_start AS order_date", "total_revenue AS amount"
    )
    return forecast.actuals_with_forecast(forecast_input)


def _build_rfm_segments(customer_months: DataFrame) -> DataFrame:
    return rfm.rfm_segments_from_activity(
        exclude_guest_orders(customer_months)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.sum("total_orders").alias("frequency"),
            F.sum("amount").alias("monetary"),
        )
    )


def datasets(selection: OrderFilter) -> dict[str, Dataset]:
    """Return the dataset definitions by name.

    `selection` filters the order list; only its date range applies to the KPIs.
    """
    date_range = {"date_from": selection.date_from, "date_to": selection.date_to}
    return {
        "kpis": Dataset(partial(sales.kpi_summary, **date_range)),
        "recent": Dataset(partial(filter_orders, selection=selection), "amount"),
        "monthly": Dataset(
            _build_monthly_report,
            shared=(_aggregate_customer_months, _aggregate_monthly_totals),
        ),
        "categories": Dataset(products.category_summary),
        "cities": Dataset(geography.top_cities),
        "payments": Dataset(sales.payment_summary),
        "top_prods": Dataset(products.top_products),
        "ab_summary": Dataset(experiments.group_summary),
        "rfm_raw": Dataset(
            _build_rfm_segments, "monetary", shared=(_aggregate_customer_months,)
        ),
        "forecast": Dataset(
            _build_forecast,
            shared=(_aggregate_customer_months, _aggregate_monthly_totals),
        ),
        "ab_tests": Dataset(
            partial(experiments.ab_test, metrics=experiments.METRICS), None
        ),
        "cohort": Dataset(
            cohorts.cohort_matrix, None, shared=(_aggregate_customer_months,)
        ),
    }


def publish_datasets(
    store: TableStore, orders: DataFrame, definitions: Mapping[str, Dataset]
) -> dict[str, str]:
    """Compute datasets concurrently, commit them atomically, and return errors by dataset name.

    A failed dataset does not stop the others. It is dropped from the release so that the dashboard
    never mixes results from different runs or filters.
    """
    failures = {}
    cache = {(): orders}
    lock = threading.RLock()

    def get_or_materialize(steps: tuple[Transform, ...]) -> DataFrame:
        if steps not in cache:
            with lock:
                if steps not in cache:
                    cache[steps] = materialize(
                        steps[-1](get_or_materialize(steps[:-1]))
                    )
        return cache[steps]

    def try_write_dataset(release: Release, name: str) -> None:
        try:
            release.replace(
                name,
                definitions[name].compute(get_or_materialize(definitions[name].shared)),
            )
        except Exception as error:
            log.exception("The dashboard dataset '%s' failed.", name)
            release.withdraw(name)
            failures[name] = f"{type(error).__name__}: {error}".splitlines()[0]

    with store.release() as release:
        run_concurrently(
            store.spark,
            *(partial(try_write_dataset, release, name) for name in definitions),
        )
    store.manifest.update(
        refreshed_at=datetime.now(UTC).isoformat(), failed_datasets=failures
    )
    return failures


def refresh_dashboard(
    store: TableStore, orders: DataFrame, selection: OrderFilter
) -> DataFrame:
    """Overwrite the stored datasets and return the row count and total revenue of each.

    A failed dataset has a null `row_count`; its error is recorded in the manifest.
    """
    definitions = datasets(selection)
    failures = publish_datasets(store, orders, definitions)

    def summarize_dataset(name: str) -> DataFrame:
        null_long = lit(None).cast("long")
        if name in failures:
            return store.spark.range(1).select(lit(name), null_long, null_long)
        revenue = F.sum(definitions[name].revenue_column or null_long)
        return store.read(name).agg(lit(name), count("*"), revenue)

    return reduce(DataFrame.union, map(summarize_dataset, definitions)).toDF(
        "dataset", "row_count", "revenue"
    )
