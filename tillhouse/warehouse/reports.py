"""Warehouse reports with a configurable date range, metric, forecast horizon and top N."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import (
    cohorts,
    experiments,
    forecast,
    geography,
    products,
    rfm,
    sales,
)
from tillhouse.operators.filters import OrderFilter, recent_orders
from tillhouse.schemas import FACT_ORDERS
from tillhouse.sources.store import TableStore


@dataclass(frozen=True)
class ReportSpec:
    """A report's operator and the name of the optional argument it accepts after the orders."""

    compute: Callable[..., DataFrame]
    argument: str | None = None


def _run_forecast(orders: DataFrame, periods: int = 3) -> DataFrame:
    return forecast.actuals_with_forecast(orders, periods=periods)


def _run_ab_test(orders: DataFrame, metric: str = "amount") -> DataFrame:
    return experiments.ab_test(orders, [metric])


REPORTS = {
    "kpis": ReportSpec(sales.kpi_summary),
    "growth": ReportSpec(sales.period_growth),
    "monthly": ReportSpec(sales.monthly_revenue),
    "weekly": ReportSpec(sales.weekly_trend),
    "payments": ReportSpec(sales.payment_summary),
    "statuses": ReportSpec(sales.status_breakdown),
    "categories": ReportSpec(products.category_summary),
    "top_products": ReportSpec(products.top_products, "top"),
    "top_cities": ReportSpec(geography.top_cities, "top"),
    "recent_orders": ReportSpec(recent_orders, "top"),
    "segments": ReportSpec(rfm.rfm_segments),
    "cohorts": ReportSpec(cohorts.cohort_matrix),
    "forecast": ReportSpec(_run_forecast, "periods"),
    "ab_summary": ReportSpec(experiments.group_summary),
    "ab_test": ReportSpec(_run_ab_test, "metric"),
}


def run_report(
    spark: SparkSession,
    location: str,
    name: str,
    selection: OrderFilter = OrderFilter(),
    **report_args: int | str,
) -> DataFrame:
    """Run one of `REPORTS` on the orders matching `selection` in the warehouse at `location`.

    Defaults to all orders, the 'amount' metric, a three-month horizon, and the top 10 products,
    15 cities or 20 orders. Raises ValueError for an unknown report or unsupported argument.
    """
    if name not in REPORTS:
        raise ValueError(
            f"A warehouse's reports are {', '.join(REPORTS)}; not {name!r}."
        )
    if unknown_args := sorted(report_args.keys() - {REPORTS[name].argument}):
        raise ValueError(
            f"The report {name!r} takes no {' and no '.join(unknown_args)}."
        )
    orders = selection.apply(TableStore(spark, location).read(FACT_ORDERS.name))
    return REPORTS[name].compute(orders, *report_args.values())
