"""Extract stage: clean the catalogue, flatten carts, enrich orders, and stage all three as CSV."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillhouse.operators import catalogue
from tillhouse.operators.carts import flatten_carts
from tillhouse.operators.orders import enrich_orders
from tillhouse.schemas import CART_LINE, LONG, build_schema
from tillhouse.session import run_concurrently, create_literal_df
from tillhouse.sizing import repartition_for_parallelism
from tillhouse.sources import landing
from tillhouse.sources.landing import read_table_if_exists, read_table
from tillhouse.sources.store import MissingTableError, Release, TableStore
from tillhouse.sources.tally import WriteMetrics

SNAPSHOT = "catalogue_snapshot"
STAGED_PRODUCTS = "staged_products"
STAGED_CARTS = "staged_carts"
STAGED_ORDERS = "staged_orders"


@dataclass(frozen=True)
class ResponseFolders:
    """Directories of JSON API responses, stored one per file or, if `logged`, one per line."""

    catalogue: str | None = None
    carts: str | None = None
    logged: bool = False

    def pages(self, spark: SparkSession) -> dict[str, DataFrame | None]:
        """Read the responses, keyed by landing table name. A missing directory maps to None."""
        reader = landing.read_response_log if self.logged else landing.read_responses
        tables = {}
        if self.catalogue:
            tables["product_pages"] = landing.read_or_none(
                reader, spark, self.catalogue
            )
        if self.carts:
            raw_df = landing.read_or_none(reader, spark, self.carts)
            tables["cart_pages"] = (
                None if raw_df is None else landing.decode_cart_responses(raw_df)
            )
        return tables


@dataclass(frozen=True)
class LandedData:
    """Input tables for an extract run. Those affected by a service outage may be None."""

    order_feed: DataFrame
    category_map: DataFrame
    city_geography: DataFrame
    product_pages: DataFrame | None = None
    product_snapshot: DataFrame | None = None
    cart_pages: DataFrame | None = None
    origin: str = "unnamed"

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        response_dirs: ResponseFolders = ResponseFolders(),
    ) -> LandedData:
        """Read the input tables from a landing directory, with overrides from `response_dirs`."""
        overrides = response_dirs.pages(spark)
        required = ("order_feed", "category_map", "city_geography")
        optional = {
            "product_pages",
            "product_snapshot",
            "cart_pages",
        } - overrides.keys()
        return cls(
            **{name: read_table(spark, data_dir, name) for name in required},
            **{name: read_table_if_exists(spark, data_dir, name) for name in optional},
            **overrides,
            origin=data_dir,
        )


@dataclass(frozen=True)
class Catalogue:
    """Raw products and their source: a 'fresh' fetch or the 'snapshot'."""

    raw_products: DataFrame
    read_from: str

    def cleaned(self, category_map: DataFrame) -> DataFrame:
        """Drop products with a null title and convert the rest to the warehouse schema."""
        return catalogue.clean_products(
            self.raw_products.dropna(subset=["title"]), category_map
        )


def saved_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean a landing directory's product snapshot, keeping products without a title."""
    snapshot = read_table(spark, data_dir, "product_snapshot")
    return catalogue.clean_products(
        snapshot, read_table(spark, data_dir, "category_map")
    )


def save_snapshot(store: TableStore, raw_products: DataFrame) -> DataFrame:
    """Overwrite the catalogue snapshot and return it as read back from its JSON files."""
    with store.release() as release:
        return release.replace(SNAPSHOT, raw_products, "json")


def read_catalogue(
    store: TableStore,
    pages: DataFrame | None,
    seed_snapshot: DataFrame | None = None,
    require_title: bool = True,
) -> Catalogue:
    """Read the catalogue, falling back to a snapshot if the service is unavailable.

    A valid response is saved as the new snapshot and returned. Otherwise, use the snapshot from
    a previous run, or `seed_snapshot` if none has been saved yet.
    """
    if pages is not None and catalogue.has_product_list(pages):
        raw_products = catalogue.parse_latest_products(pages, require_title)
        return Catalogue(save_snapshot(store, raw_products), "fresh")
    if store.has(SNAPSHOT):
        return Catalogue(store.read(SNAPSHOT), "snapshot")
    if seed_snapshot is not None:
        return Catalogue(seed_snapshot, "snapshot")
    raise MissingTableError(
        f"No usable catalogue response, and no snapshot in {store.root}."
    )


def stage(
    release: Release, name: str, df: DataFrame, metrics: WriteMetrics | None = None
) -> DataFrame:
    """Write `df` as CSV with a header and return it as read back from the files."""
    return release.replace(name, metrics.watch(df) if metrics else df, "staging_csv")


def stage_cart_lines(
    release: Release, pages: DataFrame | None, metrics: WriteMetrics | None = None
) -> DataFrame:
    """Stage and return the flattened cart lines. If there are none, drop the staged table."""
    if pages is not None and not flatten_carts(pages).isEmpty():
        cart_lines = flatten_carts(repartition_for_parallelism(pages, "page_id"))
        return stage(release, STAGED_CARTS, cart_lines, metrics)
    release.withdraw(STAGED_CARTS)
    return create_literal_df(release.store.spark, [], CART_LINE)


def run_extract(inputs: LandedData, store: TableStore) -> DataFrame:
    """Atomically overwrite the three staging tables and record the run in the manifest.

    Returns a single row with the row counts and total revenue of the staged data.
    """
    raw_catalogue = read_catalogue(store, inputs.product_pages, inputs.product_snapshot)
    products = raw_catalogue.cleaned(inputs.category_map)
    orders = enrich_orders(inputs.order_feed, products, inputs.city_geography)
    product_metrics = WriteMetrics(product_count=count("*"))
    cart_metrics = WriteMetrics(cart_line_count=count("*"))
    order_metrics = WriteMetrics(order_count=count("*"), total_revenue=F.sum("amount"))
    with store.release() as release:
        run_concurrently(
            store.spark,
            lambda: stage(release, STAGED_PRODUCTS, products, product_metrics),
            lambda: stage_cart_lines(release, inputs.cart_pages, cart_metrics),
            lambda: stage(release, STAGED_ORDERS, orders, order_metrics),
        )
    totals = product_metrics.totals() | cart_metrics.totals() | order_metrics.totals()
    store.manifest.update(
        extracted_at=datetime.now(UTC).isoformat(),
        source=inputs.origin,
        catalogue=raw_catalogue.read_from,
        **totals,
    )
    schema = build_schema(**dict.fromkeys(totals, LONG))
    return create_literal_df(store.spark, [tuple(totals.values())], schema)
