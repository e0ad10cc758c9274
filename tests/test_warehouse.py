"""Tests for the warehouse write jobs: outputs, failure handling and idempotency."""

import csv
from dataclasses import replace
from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    concat,
    lit,
    nullif,
    pmod,
    when,
)

from tests.builders import BASE_TIMESTAMP, make_df, make_orders, collect_sorted_rows
from tests.comparison import assert_same_rows, run_in_duckdb
from tests.conftest import using_settings
from tests.odd_shop import write_edge_case_tables
from tests.scan_log import (
    logged_events,
    rows_scanned,
    count_shuffled_rows,
    get_task_metrics,
)
from tillhouse.models.returns import score_return_risk
from tillhouse.operators import cohorts, forecast, quality, rfm, sales
from tillhouse.operators.customers import build_customer_profiles
from tillhouse.operators.filters import OrderFilter
from tillhouse.operators.records import conform_to_schema
from tillhouse.plans.ingestion_sql import EXTRACT_TO_STAGING
from tillhouse.plans.warehouse import run_manifest
from tillhouse.plans.warehouse_sql import BUILD_WAREHOUSE
from tillhouse.schemas import (
    CUSTOMER,
    CUSTOMER_ATTRIBUTES,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_ORDERS,
    ORDER,
)
from tillhouse.session import MAX_OPEN_FILES_KEY, unsorted_writes
from tillhouse.sources.landing import read_orders
from tillhouse.sources.store import MissingTableError
from tillhouse.warehouse import (
    dashboard,
    derived,
    export,
    extract,
    load,
    updates,
    views,
)

STAR_SCHEMA_TABLES = (FACT_ORDERS, DIM_PRODUCTS, DIM_CUSTOMERS)

# By default, Spark truncates file locations in query plans to 100 characters.
UNTRUNCATED_METADATA_CONF = {"spark.sql.maxMetadataStringLength": "2000"}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("shop"), seed=2)


@pytest.fixture
def landed(spark, shop):
    return extract.LandedData.read(spark, shop)


@pytest.fixture
def history(spark, shop):
    return read_orders(spark, shop)


def snapshot_tables(store):
    return [
        collect_sorted_rows(store.read(table.name).drop("loaded_at"))
        for table in STAR_SCHEMA_TABLES
    ]


def stop(*_):
    raise RuntimeError("stopped")


def test_build_is_atomic_and_idempotent(spark, store, landed, monkeypatch):
    checks = load.build_warehouse(landed, store).first()
    initial_snapshot = snapshot_tables(store)
    manifest = store.manifest.read()
    assert all(
        store.read(t.name).columns == [*t.schema.names, "loaded_at"]
        for t in STAR_SCHEMA_TABLES
    )
    assert (
        manifest["order_count"]
        == checks.total_orders + store.read(load.REJECTED_ORDERS).count()
    )
    assert (
        manifest["extracted_at"] < manifest["loaded_at"]
        and manifest["location"] == store.root
    )
    assert manifest["checks"]["view_count"] == "7"
    assert (
        views.fetch_scalar(spark, "SELECT count(*) FROM dim_customers")
        == checks.customer_count
    )

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(load, "write_customers", stop)
        load.build_warehouse(
            replace(landed, order_feed=landed.order_feed.limit(9)), store
        )
    assert snapshot_tables(store) == initial_snapshot

    load.build_warehouse(landed, store)
    assert snapshot_tables(store) == initial_snapshot


def test_manifest_matches_duckdb_totals(spark, shop):
    manifest = {
        (step, entry): value
        for step, entry, value in run_manifest(spark, shop).collect()
    }
    columns, (staged_totals,) = run_in_duckdb(EXTRACT_TO_STAGING, shop)
    assert [manifest["extract", name] for name, _ in columns] == [
        str(value) for value in staged_totals
    ]
    monthly_rows = run_in_duckdb(BUILD_WAREHOUSE, shop)[1]
    assert manifest["load", "total_orders"] == str(sum(row[1] for row in monthly_rows))
    assert manifest["load", "total_revenue"] == str(sum(row[2] for row in monthly_rows))


@pytest.mark.parametrize(
    "messages", ["true", "product_id IS NULL", "order_id IS NULL", "false"]
)
def test_extract_reports_totals_without_scanning_staged_tables(
    spark, store, landed, messages
):
    feed = landed.order_feed.union(landed.order_feed).filter(messages)
    with using_settings(spark, UNTRUNCATED_METADATA_CONF), rows_scanned(
        spark
    ) as scanned:
        totals = extract.run_extract(replace(landed, order_feed=feed), store).first()
    assert scanned and not [location for location in scanned if "/staged_" in location]
    amounts = collect_sorted_rows(store.read(extract.STAGED_ORDERS), "amount")
    assert totals.asDict() == {
        "product_count": store.read(extract.STAGED_PRODUCTS).count(),
        "cart_line_count": store.read(extract.STAGED_CARTS).count(),
        "order_count": len(amounts),
        "total_revenue": sum(amount or 0 for (amount,) in amounts),
    }


def test_model_transform_works_after_extract(spark, store, landed):
    extract.run_extract(landed, store)
    training_df = spark.range(4).select(
        (col("id") % 2).alias("label"), array_to_vector(array("id")).alias("features")
    )
    model = LogisticRegression(maxIter=1).fit(training_df)
    assert len(collect_sorted_rows(model.transform(training_df), "prediction")) == 4


def test_reload_drops_stale_partitions(spark, store, history):
    load.load_history(store, history)
    load.load_history(store, make_orders(spark, [{"customer_id": 500}]))
    assert collect_sorted_rows(store.read(FACT_ORDERS.name), "month") == [("2024-06",)]
    assert collect_sorted_rows(store.read(DIM_CUSTOMERS.name), "customer_id") == [
        (500,)
    ]


def test_api_outage_falls_back_to_snapshot_and_drops_stale_carts(spark, store, landed):
    fresh_totals = extract.run_extract(landed, store).first()
    assert (
        store.has(extract.STAGED_CARTS)
        and store.manifest.read()["catalogue"] == "fresh"
    )

    error_pages = make_df(
        spark,
        "product_pages",
        [(1, BASE_TIMESTAMP, '{"message": "slow down"}'), (2, BASE_TIMESTAMP, None)],
    )
    fallback_totals = extract.run_extract(
        replace(landed, product_pages=error_pages, cart_pages=None), store
    ).first()
    assert fallback_totals.asDict() == {**fresh_totals.asDict(), "cart_line_count": 0}
    assert (
        not store.has(extract.STAGED_CARTS)
        and store.manifest.read()["catalogue"] == "snapshot"
    )


def test_empty_product_list_is_valid_response(spark, store, landed):
    pages = make_df(spark, "product_pages", [(1, BASE_TIMESTAMP, '{"products": []}')])
    catalogue = extract.read_catalogue(store, pages, landed.product_snapshot)
    assert catalogue.read_from == "fresh" and catalogue.raw_products.isEmpty()


def test_missing_inputs_raise_descriptive_errors(store):
    with pytest.raises(MissingTableError, match="no snapshot"):
        extract.read_catalogue(store, None)
    with pytest.raises(MissingTableError, match="run the extract first"):
        load.load_staged(store)
    with pytest.raises(MissingTableError, match="no staged orders"):
        load.load_landed(store, store.root)


def test_verify_records_empty_warehouse(store):
    checks = load.verify(store).first()
    assert (checks.is_empty, checks.total_orders, checks.date_range) == (True, 0, None)
    assert store.manifest.read()["checks"]["is_empty"] == "True"


def test_rejects_all_duplicate_key_rows_without_sequence_column(spark):
    rows = [{"order_id": "twice"}] * 2 + [
        {"order_id": "once"},
        {"order_id": "once", "amount": None},
    ]
    accepted, rejected = quality.validate_rows(make_orders(spark, rows), FACT_ORDERS)
    assert collect_sorted_rows(accepted, "order_id") == [("once",)]
    assert collect_sorted_rows(rejected, "reason") == [("duplicate_key",)] * 2 + [
        ("missing_required",)
    ]


def test_conform_to_schema_casts_fills_defaults_and_drops_extra_columns(spark):
    df = make_df(
        spark, "extra int, total_orders int, customer_id string", [(1, None, "7")]
    )
    loaded_at = datetime(2025, 4, 1, tzinfo=UTC)
    conformed = conform_to_schema(df, DIM_CUSTOMERS, loaded_at)
    assert conformed.drop("loaded_at").schema.toNullable() == DIM_CUSTOMERS.schema
    row = conformed.first()
    assert (row.customer_id, row.city, row.total_orders, row.total_spend) == (
        7,
        None,
        0,
        0.0,
    )
    assert row.loaded_at.astimezone(UTC) == loaded_at


def test_ensure_warehouse_skips_healthy_fact_and_rebuilds_corrupt_fact(spark, store):
    build = partial(load.load_history, history=make_orders(spark, [{"customer_id": 1}]))
    assert load.ensure_warehouse(store, build)
    files = sorted(Path(store.root).rglob("*"))
    assert not load.ensure_warehouse(store, build)
    assert sorted(Path(store.root).rglob("*")) == files

    for path in Path(store.root, FACT_ORDERS.name).rglob("part-*.parquet"):
        path.write_text("damaged on purpose for this test")
    assert load.ensure_warehouse(store, build)
    assert store.read(FACT_ORDERS.name).count() == 1


@pytest.mark.parametrize(
    "harm", [Path.unlink, partial(Path.write_bytes, data=b"PAR1")], ids=["lost", "cut"]
)
def test_ensure_warehouse_detects_single_missing_or_truncated_file(spark, store, harm):
    monthly_orders = [{"order_date": date(2024, month, 1)} for month in range(1, 13)]
    build = partial(load.load_history, history=make_orders(spark, monthly_orders))
    load.ensure_warehouse(store, build)
    harm(next(Path(store.root, FACT_ORDERS.name).rglob("month=2024-07/part-*.parquet")))
    assert load.ensure_warehouse(store, build)
    assert store.read(FACT_ORDERS.name).count() == 12


def test_feed_merge_keeps_customers_in_sync_and_is_idempotent(
    spark, store, shop, landed, history
):
    inputs = (
        landed.order_feed,
        extract.saved_products(spark, shop),
        landed.city_geography,
    )
    load.load_history(store, history)
    updates.merge_order_feed(store, *inputs)
    fact = store.read(FACT_ORDERS.name)
    customers = store.read(DIM_CUSTOMERS.name)
    assert fact.count() > history.count() and load.has_orders(store)
    assert collect_sorted_rows(customers, *CUSTOMER.names) == collect_sorted_rows(
        build_customer_profiles(fact), *CUSTOMER.names
    )
    rejected = store.read(updates.QUARANTINED_FEED)
    assert (
        rejected.filter(quality.is_missing_required(FACT_ORDERS)).count()
        == rejected.count()
        > 0
    )

    updates.merge_order_feed(store, *inputs)
    assert collect_sorted_rows(store.read(FACT_ORDERS.name)) == collect_sorted_rows(
        fact
    )
    assert collect_sorted_rows(store.read(DIM_CUSTOMERS.name)) == collect_sorted_rows(
        customers
    )


def test_late_return_rewrites_only_original_month_partition(spark, store, shop, landed):
    orders = [
        {"order_id": "june"},
        {"order_id": "july", "order_date": date(2024, 7, 1)},
    ]
    message = {"order_id": "june", "order_date": date(2025, 4, 1), "status": "Returned"}
    feed = make_df(
        spark,
        "order_feed",
        [{"message_id": 1, "updated_at": BASE_TIMESTAMP, **message}],
    )
    load.load_history(store, make_orders(spark, orders))
    updates.merge_order_feed(
        store, feed, extract.saved_products(spark, shop), landed.city_geography
    )

    rewritten_partitions = Path(store.folders(FACT_ORDERS.name)[-1]).glob("month=*")
    assert [folder.name for folder in rewritten_partitions] == ["month=2024-06"]
    fact = store.read(FACT_ORDERS.name)
    assert collect_sorted_rows(fact, "month", "is_returned") == [
        ("2024-06", 1),
        ("2024-07", 0),
    ]
    read_changes = partial(updates.read_with_changes, store, FACT_ORDERS)
    assert collect_sorted_rows(read_changes(), "change_kind") == [
        ("unchanged",),
        ("updated",),
    ]

    load.load_history(store, make_orders(spark, orders))
    assert collect_sorted_rows(read_changes(), "change_kind") == [("unchanged",)] * 2


def make_unclustered_orders(spark, num_orders, tasks):
    """Build orders for 100 customers and three months, interleaved across IDs and partitions."""
    orders = spark.range(num_orders, numPartitions=tasks).select(
        col("id").cast("string").alias("order_id"),
        (col("id") % 100).alias("customer_id"),
        add_months(lit(date(2024, 6, 1)), (col("id") % 3).cast("int")).alias(
            "order_date"
        ),
        lit(100).alias("amount"),
    )
    return conform_to_schema(orders, FACT_ORDERS).select(ORDER.names)


def test_merge_shuffles_unchanged_orders_only_for_change_detection(
    spark, store, shop, landed, as_if_large
):
    with store.release() as release:
        load.write_fact(release, make_unclustered_orders(spark, 10_000, tasks=1))
    messages = [
        {
            "message_id": i,
            "updated_at": BASE_TIMESTAMP,
            "order_id": str(i),
            "status": "Returned",
        }
        for i in (1, 5, 9999)
    ]
    lookups = (extract.saved_products(spark, shop), landed.city_geography)
    with logged_events(spark) as events:
        updates.merge_order_feed(
            store, make_df(spark, "order_feed", messages), *lookups
        )
        merged = updates.read_with_changes(store, FACT_ORDERS)
        actual = collect_sorted_rows(merged, "change_kind", "is_returned")
    assert actual == [("unchanged", 0)] * 9997 + [("updated", 1)] * 3
    assert count_shuffled_rows(events) < 11_000


def test_write_fact_skips_shuffle_and_sort_when_files_are_large_enough(
    spark, store, as_if_large
):
    with logged_events(spark) as events, store.release() as release:
        fact = load.write_fact(release, make_unclustered_orders(spark, 90_000, tasks=2))
    plans = [event.get("physicalPlanDescription", "") for event in events]
    write_plans = [plan for plan in plans if "WriteFiles" in plan]
    assert write_plans and not any(") Sort" in plan for plan in write_plans)
    assert fact.count() == 90_000 and count_shuffled_rows(events) < 100


def test_write_fact_repartitions_by_month_to_avoid_small_files(
    spark, store, as_if_large
):
    with store.release() as release:
        fact = load.write_fact(release, make_unclustered_orders(spark, 600, tasks=20))
    assert fact.count() == 600 and len(fact.inputFiles()) == 3


def test_unsorted_writes_restores_session_config(spark):
    session = spark.newSession()
    with unsorted_writes(session):
        with unsorted_writes(session):
            pass
        assert int(session.conf.get(MAX_OPEN_FILES_KEY)) > 0
    assert session.conf.get(MAX_OPEN_FILES_KEY, None) is None
    session.conf.set(MAX_OPEN_FILES_KEY, "3")
    with unsorted_writes(session):
        assert session.conf.get(MAX_OPEN_FILES_KEY) == "3"
    assert session.conf.get(MAX_OPEN_FILES_KEY) == "3"


def test_ensure_warehouse_does_not_shuffle_orders_in_large_build(
    spark, store, as_if_large
):
    build = partial(
        load.load_history, history=make_unclustered_orders(spark, 90_000, tasks=2)
    )
    with logged_events(spark) as events:
        assert load.ensure_warehouse(store, build)
    assert [store.read(t.name).count() for t in (FACT_ORDERS, DIM_CUSTOMERS)] == [
        90_000,
        100,
    ]
    assert count_shuffled_rows(events) < 300


def with_customer_attributes(orders, customer_id):
    """Replace `customer_id` in `make_unclustered_orders` output and add varied, nullable attributes."""
    attributes = {}
    for offset, name in enumerate(CUSTOMER_ATTRIBUTES):
        value = nullif((col("order_id").cast("long") + offset) % 7, lit(0))
        attributes[name] = concat(lit(name), value.cast("string"))
    return orders.withColumns({"customer_id": customer_id, **attributes})


def test_ensure_warehouse_bounds_disk_usage_with_high_customer_cardinality(
    spark, store, as_if_large
):
    num_orders = 1_100_000
    customer_id = col("order_id").cast("long") % (num_orders // 2)
    history = with_customer_attributes(
        make_unclustered_orders(spark, num_orders, tasks=2), customer_id
    )
    with logged_events(spark) as events:
        assert load.ensure_warehouse(store, partial(load.load_history, history=history))
    assert [store.read(t.name).count() for t in (FACT_ORDERS, DIM_CUSTOMERS)] == [
        num_orders,
        num_orders // 2,
    ]
    shuffle_bytes = sum(
        get_task_metrics(events, "Shuffle Write Metrics", "Shuffle Bytes Written")
    )
    output_bytes = sum(get_task_metrics(events, "Output Metrics", "Bytes Written"))
    assert shuffle_bytes < 45 * num_orders
    assert output_bytes < 16 * num_orders


@pytest.mark.parametrize("reseller_share", [0, 0.5])
def test_orders_per_task_bounds_shuffle_reads_without_changing_profiles(
    spark, as_if_large, reseller_share
):
    order_num = col("order_id").cast("long")
    customer_id = when(order_num % 10 < 10 * reseller_share, -1).when(
        order_num % 11 > 0, order_num % 4001
    )
    orders = with_customer_attributes(
        make_unclustered_orders(spark, 20_000, tasks=2), customer_id
    )
    null_id_orders = orders.filter(order_num < 50).withColumn(
        "order_id", lit(None).cast("string")
    )
    orders = orders.union(orders.filter(order_num < 500)).union(null_id_orders)
    with logged_events(spark) as events:
        actual = collect_sorted_rows(
            build_customer_profiles(orders, orders_per_task=400)
        )
    assert actual == collect_sorted_rows(build_customer_profiles(orders))
    assert (
        max(get_task_metrics(events, "Shuffle Read Metrics", "Total Records Read"))
        < 600
    )


def test_upserting_unchanged_products_preserves_load_timestamps(spark, store, shop):
    products = extract.saved_products(spark, shop).dropna(subset=["product_name"])
    updates.upsert_products(store, products)
    initial_rows = collect_sorted_rows(store.read(DIM_PRODUCTS.name))
    updates.upsert_products(store, products.filter("product_id > 3"))
    assert collect_sorted_rows(store.read(DIM_PRODUCTS.name)) == initial_rows
    change_kinds = collect_sorted_rows(
        updates.read_with_changes(store, DIM_PRODUCTS), "change_kind"
    )
    assert set(change_kinds) == {("kept",), ("unchanged",)}


def test_out_of_order_and_replayed_customer_batches_match_full_rebuild(store, history):
    batches = [history.filter(pmod(F.hash("order_id"), lit(3)) == i) for i in range(3)]
    with store.release() as release:
        load.write_customers(release, batches[0])
    applied = [
        updates.merge_customers(store, batches[i], f"part {i}") for i in (2, 1, 2)
    ]
    assert applied == [True, True, False]
    columns = DIM_CUSTOMERS.schema.names
    stored = store.read(DIM_CUSTOMERS.name)
    assert collect_sorted_rows(stored, *columns) == collect_sorted_rows(
        build_customer_profiles(history), *columns
    )


def test_restatement_is_idempotent_and_reversible(spark, store):
    history = make_orders(
        spark, [{"order_id": "a", "status": "Delivered"}, {"order_id": "b"}]
    )
    messages = [
        {
            "message_id": i,
            "updated_at": BASE_TIMESTAMP,
            "order_id": "a",
            "status": status,
        }
        for i, status in enumerate(["Returned", "Delivered"])
    ]
    for num_messages, expected in [
        (1, (1, 1, 100)),
        (1, (1, 1, 100)),
        (2, (0, 0, 200)),
    ]:
        updates.restate_monthly_returns(
            store, history, make_df(spark, "order_feed", messages[:num_messages])
        )
        summary = store.read(updates.MONTHLY_RETURNS)
        actual = collect_sorted_rows(
            summary, "changed_orders", "returns_after", "net_revenue_after"
        )
        assert actual == [expected]


def test_publish_drops_failed_dataset_and_overwrites_others(store, history):
    passthrough = dashboard.Dataset(lambda orders: orders)
    dashboard.publish_datasets(
        store, history, {"steady": passthrough, "shaky": passthrough}
    )
    failures = dashboard.publish_datasets(
        store,
        history.limit(3),
        {"steady": passthrough, "shaky": dashboard.Dataset(stop)},
    )
    expected = {"shaky": "RuntimeError: stopped"}
    assert failures == store.manifest.read()["failed_datasets"] == expected
    assert store.table_names() == ["steady"] and store.read("steady").count() == 3


def test_datasets_from_shared_aggregates_match_standalone_reports(store, history):
    dashboard.refresh_dashboard(store, history, OrderFilter())
    reports = {
        "monthly": sales.monthly_revenue,
        "forecast": forecast.actuals_with_forecast,
        "rfm_raw": rfm.rfm_segments,
        "cohort": cohorts.cohort_matrix,
    }
    for name, report in reports.items():
        expected = report(history)
        assert store.read(name).dtypes == expected.dtypes
        assert_same_rows(store.read(name).collect(), expected.collect())


def test_model_scoring_works_after_write_jobs_in_same_session(store, landed, history):
    load.build_warehouse(landed, store)
    dashboard.publish_datasets(
        store, history, {"monthly": dashboard.Dataset(sales.monthly_revenue)}
    )
    assert score_return_risk(history, date(2025, 1, 1)).collect()


def test_rerun_overwrites_derived_tables(store, history, landed):
    for _ in range(2):
        derived.write_clean_orders(store, history, landed.city_geography)
        derived.write_status_history(store, landed.order_feed)
    cleaned = store.read(derived.CLEAN_ORDERS)
    status_history = store.read(derived.STATUS_HISTORY)
    assert cleaned.columns == [*ORDER.names, "repaired", "duplicate_of"]
    assert cleaned.count() == history.count()
    order_ids = landed.order_feed.select("order_id").dropna().distinct()
    assert collect_sorted_rows(
        status_history.filter("is_current"), "order_id"
    ) == collect_sorted_rows(order_ids)


def test_export_writes_csv_sorted_by_date_descending_across_files(
    store, history, as_if_large
):
    year_filter = OrderFilter(date(2024, 1, 1), date(2024, 12, 31))
    export.export_orders(store, history.limit(5), year_filter)
    name = export.export_orders(store, history, year_filter)
    assert store.table_names() == [name] == ["orders_2024-01-01_2024-12-31"]

    files = sorted(Path(*store.folders(name)).glob("*.csv"))
    exported = []
    for path in files:
        with path.open(encoding="utf-8", newline="") as file:
            reader = csv.DictReader(file)
            assert reader.fieldnames == ORDER.names
            exported += [(row["order_id"], row["product_name"]) for row in reader]
    expected = sorted(
        year_filter.apply(history).collect(),
        key=lambda o: (-o.order_date.toordinal(), o.order_id),
    )
    assert len(files) > 1
    assert exported == [
        (order.order_id, order.product_name or "") for order in expected
    ]


def test_query_parameters_prevent_sql_injection(spark):
    views.register_views(make_orders(spark, [{"city": "D'Quarro"}, {"city": "Town"}]))
    query = "SELECT total_revenue FROM vw_city_performance WHERE city = :city"
    assert views.fetch_scalar(spark, query, {"city": "D'Quarro"}) == 100
    assert views.fetch_scalar(spark, query, {"city": "' OR '' = '"}) is None
    assert (
        views.run_sql(
            spark, "SELECT * FROM fact_orders WHERE city = ?", ("Town",)
        ).count()
        == 1
    )
