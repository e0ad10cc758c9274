"""Test the scans, shuffles and broadcasts in the physical query plans."""

import re
from datetime import date

import pytest

from tests.builders import BASE_TIMESTAMP, make_df, make_orders, collect_sorted_rows
from tests.conftest import using_settings
from tests.scan_log import rows_scanned
from tillhouse import sizing
from tillhouse.operators.carts import flatten_carts
from tillhouse.operators.filters import OrderFilter
from tillhouse.plans import (
    customers,
    experiments,
    ingestion,
    sales,
    shoppers,
    warehouse,
)
from tillhouse.session import materialize
from tillhouse.sources.landing import decode_cart_responses
from tillhouse.warehouse import load


@pytest.fixture
def explain(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def plan_of(spark, data_root, explain):
    return lambda query: explain(query(spark, str(data_root / "sf0.001")))


def count_nodes(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def test_report_prunes_unused_columns(plan_of):
    assert "ReadSchema: struct<order_date:date,amount:bigint>" in plan_of(
        sales.weekly_trend
    )


def test_all_order_filters_are_pushed_down(plan_of):
    scans = re.findall(r"PushedFilters: .*", plan_of(sales.filter_orders))
    for predicate in (
        "GreaterThanOrEqual(order_date",
        "In(category",
        "In(city",
        "EqualTo(status",
    ):
        assert scans and all(predicate in pushed_filters for pushed_filters in scans)


def test_date_range_filter_prunes_fact_table_partitions(spark, store, explain):
    with store.release() as release:
        fact = load.write_fact(release, make_orders(spark, [{}]))
    plan = explain(OrderFilter(date(2024, 6, 2), date(2024, 8, 1)).apply(fact))
    assert re.search(
        r"PartitionFilters: .*month#\d+ >= 2024-06.*month#\d+ <= 2024-08", plan
    )


@pytest.mark.parametrize(
    "query",
    [
        ingestion.enrich_with_products,
        customers.assign_cohorts,
        customers.segment_category_mix,
        shoppers.cart_abandonment,
        shoppers.cart_to_order_conversion,
        shoppers.funnel_by_traffic_source,
        warehouse.check_constraints,
    ],
)
def test_only_hot_keys_are_broadcast_above_size_threshold(plan_of, as_if_large, query):
    for broadcast_node in re.findall(
        r"^\(\d+\) BroadcastExchange\nInput .*", plan_of(query), re.MULTILINE
    ):
        assert "_key_hash" in broadcast_node


def test_rfm_scoring_needs_no_shuffle_after_cut_points_are_computed(plan_of):
    assert count_nodes(plan_of(customers.rfm_segments), "Exchange") == 0


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert count_nodes(plan_of(sales.top_products), "TakeOrderedAndProject") == 1
    # The limit is 11: the top ten products plus the total row for their market.
    assert "row_number(), 11, Partial" in plan_of(sales.top_products_per_city)


def test_four_metrics_are_tested_in_one_scan(plan_of):
    assert count_nodes(plan_of(experiments.welch_t_test), "Scan parquet") == 1


@pytest.mark.parametrize(
    "query, table, scans",
    [
        (shoppers.conversion_funnel, "visit_events", 2),
        (shoppers.funnel_by_traffic_source, "visit_events", 1),
        (shoppers.purchase_attribution, "visit_events", 1),
        (sales.payment_summary, "order_history", 1),
        (sales.city_performance, "order_history", 1),
        (sales.top_products_per_city, "order_history", 1),
        (sales.status_breakdown, "order_history", 1),
        (warehouse.order_status_history, "order_feed", 1),
        # Eight datasets scan separately (the sorted list scans twice), and four share one scan.
        (warehouse.refresh_dashboard, "order_history", 10),
    ],
)
def test_query_has_no_redundant_table_scans(spark, data_root, query, table, scans):
    data_dir = data_root / "sf0.001"
    with rows_scanned(spark) as rows_by_location:
        query(spark, str(data_dir)).collect()
    total_rows = sum(
        count
        for location, count in rows_by_location.items()
        if f"{table}.parquet" in location
    )
    assert (
        0
        < total_rows
        <= scans * spark.read.parquet(f"{data_dir}/{table}.parquet").count()
    )


def test_staged_orders_are_repartitioned_only_when_cores_would_be_idle(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(sizing, "WORTH_SPREADING_BYTES", 0)
    assert count_nodes(plan_of(warehouse.read_staged_orders), "Exchange") == 1
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "10"}):
        assert count_nodes(plan_of(warehouse.read_staged_orders), "Exchange") == 0


def test_filtering_parsed_lines_does_not_reparse_csv(plan_of):
    assert plan_of(warehouse.read_staged_orders).count("from_csv(") == 1


def test_flattening_carts_decodes_each_response_once(spark, explain):
    # Synthetic responses: a duplicated valid one, then empty and deliberately malformed ones.
    valid_body = (
        '{"carts": [null, {"id": 1}, {"products": [{"productId": 4}, null, {}]}]}'
    )
    bodies = [
        valid_body,
        valid_body,
        '{"carts": []}',
        '{"carts": null}',
        '{"carts": [',
        "",
        None,
    ]
    responses = materialize(
        make_df(spark, "product_pages", [(1, BASE_TIMESTAMP, body) for body in bodies])
    )
    pages = decode_cart_responses(responses)
    line_items = flatten_carts(pages)
    assert (
        collect_sorted_rows(line_items.drop("cart_date"))
        == [(None, 0, None, 1)] * 2 + [(None, 0, 4, 1)] * 2
    )
    assert (
        explain(line_items).count("parseJson") == explain(pages).count("parseJson") > 0
    )
