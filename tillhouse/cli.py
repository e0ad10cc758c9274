"""The command line: run the warehouse jobs, the streams and the ready-made reports."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.filters import OrderFilter
from tillhouse.operators.sales import status_breakdown
from tillhouse.operators.statuses import get_statuses_as_of
from tillhouse.plans import (
    customers,
    estimates,
    experiments,
    forecasts,
    ingestion,
    live,
    sales,
    shoppers,
    warehouse,
)
from tillhouse.schemas import DIM_PRODUCTS, FACT_ORDERS
from tillhouse.session import build_session
from tillhouse.sources.landing import read_table_if_exists, read_orders, read_table
from tillhouse.sources.store import MissingTableError, TableStore
from tillhouse.streaming.jobs import LIVE_TABLES, read_live_table, start_live_table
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

Options = argparse.Namespace


class IncompleteRunError(RuntimeError):
    """A job has published what it could, but part of its work failed."""


def discover_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of the plan modules, by name."""
    areas = (
        ingestion,
        warehouse,
        sales,
        customers,
        forecasts,
        experiments,
        shoppers,
        live,
        estimates,
    )
    return {
        name: plan
        for area in areas
        for name, plan in inspect.getmembers(area, inspect.isfunction)
        if plan.__module__ == area.__name__ and not name.startswith("_")
    }


def _build_order_filter(options: Options) -> OrderFilter:
    return OrderFilter(
        options.date_from,
        options.date_to,
        options.category,
        options.city,
        options.status,
    )


def _build_response_folders(options: Options) -> extract.ResponseFolders:
    return extract.ResponseFolders(
        options.catalogue_responses, options.cart_responses, options.logged
    )


def run_extract(spark: SparkSession, options: Options) -> DataFrame:
    """Stage the landed catalogue, carts and orders as CSV."""
    landed = extract.LandedData.read(
        spark, options.landing, _build_response_folders(options)
    )
    return extract.run_extract(landed, TableStore(spark, options.store))


def run_load(spark: SparkSession, options: Options) -> DataFrame:
    """Replace the warehouse's tables with what is staged, and verify them."""
    store = TableStore(spark, options.store)
    return (
        load.load_landed(store, options.landing)
        if options.landing
        else load.load_staged(store)
    )


def run_build(spark: SparkSession, options: Options) -> DataFrame:
    """Extract, then load."""
    store = TableStore(spark, options.store)
    return load.build_from_responses(
        store, options.landing, _build_response_folders(options)
    )


def run_ensure(spark: SparkSession, options: Options) -> None:
    """Load the booked orders, but only if the warehouse has no readable orders."""
    built = load.ensure_warehouse(
        TableStore(spark, options.store),
        lambda store: load.load_history(store, read_orders(spark, options.landing)),
    )
    print("built" if built else "skipped")


def run_verify(spark: SparkSession, options: Options) -> DataFrame:
    """Check the warehouse and record the result in its manifest."""
    store = TableStore(spark, options.store)
    if store.has(FACT_ORDERS.name):
        views.register_warehouse_tables(store)
    return load.verify(store)


def run_tables(spark: SparkSession, options: Options) -> None:
    """List the stored tables with their folders."""
    store = TableStore(spark, options.store)
    if options.superseded:
        print(*store.superseded_folders(), sep="\n")
        return
    for name in sorted(store.table_names()):
        print(name, *store.folders(name))


def run_update(spark: SparkSession, options: Options) -> DataFrame:
    """Upsert the fetched catalogue, then merge the order feed into the fact."""
    store = TableStore(spark, options.store)
    fetched = extract.read_catalogue(
        store,
        read_table_if_exists(spark, options.landing, "product_pages"),
        read_table_if_exists(spark, options.landing, "product_snapshot"),
    )
    feed, category_map, geography = (
        read_table(spark, options.landing, name)
        for name in ("order_feed", "category_map", "city_geography")
    )
    updates.upsert_products(store, fetched.cleaned(category_map))
    updates.merge_order_feed(store, feed, store.read(DIM_PRODUCTS.name), geography)
    return updates.read_with_changes(store, FACT_ORDERS).groupBy("change_kind").count()


def run_restate(spark: SparkSession, options: Options) -> DataFrame:
    """Correct the stored monthly returns and net revenue from the order feed."""
    store = TableStore(spark, options.store)
    history = read_orders(spark, options.landing)
    feed = read_table(spark, options.landing, "order_feed")
    updates.restate_monthly_returns(store, history, feed)
    return store.read(updates.MONTHLY_RETURNS).orderBy("month")


def run_clean(spark: SparkSession, options: Options) -> DataFrame:
    """Store the booked orders repaired, and list those that were changed or are booked twice."""
    store = TableStore(spark, options.store)
    history = read_orders(spark, options.landing)
    geography = read_table(spark, options.landing, "city_geography")
    cleaned = derived.write_clean_orders(store, history, geography)
    return cleaned.filter("repaired OR duplicate_of IS NOT NULL")


def run_statuses(spark: SparkSession, options: Options) -> DataFrame:
    """Store the history of the feed's order statuses, and count them as of some moment."""
    feed = read_table(spark, options.landing, "order_feed")
    spells = derived.write_status_history(TableStore(spark, options.store), feed)
    return status_breakdown(get_statuses_as_of(spells, options.as_of))


def run_dashboard(spark: SparkSession, options: Options) -> DataFrame:
    """Recompute and store the dashboard's datasets."""
    store = TableStore(spark, options.store)
    stored = dashboard.refresh_dashboard(
        store, store.read(FACT_ORDERS.name), _build_order_filter(options)
    )
    if failures := store.manifest.read()["failed_datasets"]:
        raise IncompleteRunError(
            f"Some datasets failed; the others were stored: {failures}"
        )
    return stored


def run_export(spark: SparkSession, options: Options) -> None:
    """Write a slice of the orders as CSV, and print the folder."""
    store = TableStore(spark, options.store)
    name = export.export_orders(
        store, store.read(FACT_ORDERS.name), _build_order_filter(options)
    )
    print(*store.folders(name))


def run_sql(spark: SparkSession, options: Options) -> DataFrame:
    """Query the warehouse's tables and report views."""
    views.register_warehouse_tables(TableStore(spark, options.store))
    return views.run_sql(spark, options.statement, dict(options.param))


def run_stream(spark: SparkSession, options: Options) -> DataFrame:
    """Keep a live table current from the files that land."""
    store = TableStore(spark, options.store)
    start_live_table(
        options.table, options.landing, store, options.every
    ).awaitTermination()
    return read_live_table(options.table, store)


def run_report(spark: SparkSession, options: Options) -> DataFrame:
    """Run a report on a warehouse with your own settings, or a ready-made plan on landed tables."""
    given = {name: getattr(options, name) for name in ("metric", "periods", "top")}
    given = {name: value for name, value in given.items() if value is not None}
    if options.store:
        return reports.run_report(
            spark, options.store, options.name, _build_order_filter(options), **given
        )
    if (
        given
        or _build_order_filter(options) != OrderFilter()
        or options.name not in discover_plans()
    ):
        raise ValueError(
            "With --landing, name a ready-made plan and give it no settings."
        )
    return discover_plans()[options.name](spark, options.landing)


def _name_and_value(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _add_report_options(report: argparse.ArgumentParser) -> None:
    plans = discover_plans()
    report.add_argument(
        "name", choices={**plans, **reports.REPORTS}, metavar="NAME", help="see below"
    )
    source = report.add_mutually_exclusive_group(required=True)
    source.add_argument("--store", help="the folder of a warehouse")
    source.add_argument("--landing", help="the folder of landed tables")
    report.add_argument("--metric", help="what ab_test compares")
    report.add_argument("--periods", type=int, help="how many months to forecast")
    report.add_argument(
        "--top", type=int, help="how many products, cities or orders to list"
    )
    report.formatter_class = argparse.RawDescriptionHelpFormatter
    described = (f"  {name:30}{plan.__doc__}" for name, plan in plans.items())
    report.epilog = "\n".join(
        [
            "With --store:",
            f"  {', '.join(reports.REPORTS)}",
            "",
            "With --landing:",
            *described,
        ]
    )


def build_parser() -> argparse.ArgumentParser:
    """The commands and their options. Each `run_*` function is the command of that name."""
    pairs = {
        "action": "append",
        "default": [],
        "type": _name_and_value,
        "metavar": "NAME=VALUE",
    }
    common, landing, store, selection = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    common.add_argument("--master", help="the Spark master, if not set by spark-submit")
    common.add_argument("--conf", **pairs, help="a Spark setting")
    common.add_argument(
        "--output", help="a new folder for the result; else its head is shown"
    )
    landing.add_argument("--landing", required=True, help="the folder of landed tables")
    store.add_argument("--store", required=True, help="the folder of the stored tables")
    selection.add_argument("--from", dest="date_from", type=date.fromisoformat)
    selection.add_argument("--to", dest="date_to", type=date.fromisoformat)
    selection.add_argument("--category", action="append")
    selection.add_argument("--city", action="append")
    selection.add_argument("--status")

    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.removeprefix("run_")
        command = commands.add_parser(
            name, help=run.__doc__, parents=[*parents, common]
        )
        command.set_defaults(run=run)
        return command

    for job in (run_build, run_extract):
        command = add(job, landing, store)
        command.add_argument(
            "--catalogue-responses", help="a folder of JSON, for product_pages"
        )
        command.add_argument(
            "--cart-responses", help="a folder of JSON, for cart_pages"
        )
        command.add_argument(
            "--logged",
            action="store_true",
            help="responses are lines of a log, not a file each",
        )
    for job in (run_ensure, run_update, run_restate, run_clean):
        add(job, landing, store)
    add(run_statuses, landing, store).add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.max,
        help="a time in UTC",
    )
    add(run_load, store).add_argument(
        "--landing", help="load this folder's order_csv and product_snapshot instead"
    )
    add(run_verify, store)
    for job in (run_dashboard, run_export):
        add(job, store, selection)
    add(run_tables, store).add_argument(
        "--superseded",
        action="store_true",
        help="list the folders that are no longer used",
    )
    sql = add(run_sql, store)
    sql.add_argument("statement")
    sql.add_argument("--param", **pairs, help="the text for :NAME in the statement")
    stream = add(run_stream, landing, store)
    stream.add_argument("table", choices=LIVE_TABLES)
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    _add_report_options(add(run_report, selection))
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = build_parser().parse_args(arguments)
    spark = build_session(options.master, dict(options.conf))
    try:
        result = options.run(spark, options)
    except (
        MissingTableError,
        AnalysisException,
        IncompleteRunError,
        ValueError,
    ) as error:
        print(str(error).splitlines()[0], file=sys.stderr)
        return 1
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(50, truncate=60)
    return 0
