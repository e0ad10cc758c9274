"""Tests that run plans on small inputs and compare them with hand-calculated results."""

from datetime import date, datetime

import pytest

from tests.builders import make_event
from tests.comparison import assert_same_rows
from tests.odd_shop import write_rows
from tillhouse.plans import (
    customers,
    experiments,
    forecasts,
    sales,
    shoppers,
    warehouse,
)


@pytest.fixture
def run(spark, tmp_path):
    """Write the given landing tables and run a plan. Orders get a default ID, date and amount."""

    def run_plan(plan, orders=(), **tables):
        defaults = {"order_date": date(2024, 6, 1), "amount": 100}
        history = [
            {"order_id": f"O-{n:02d}", **defaults, **row}
            for n, row in enumerate(orders)
        ]
        for name, rows in {"order_history": history, **tables}.items():
            write_rows(tmp_path / f"{name}.parquet", name, rows)
        return plan(spark, str(tmp_path))

    return run_plan


def test_segment_p_values_are_adjusted_for_multiple_comparisons(run):
    # Arms {0, 2} and {d, d + 2} have 2 degrees of freedom, for which p = 1 - d / sqrt(4 + d * d).
    segments = {
        f"d={d}": [("A", 0), ("A", 2), ("B", d), ("B", d + 2)] for d in (48, 8, 7, 0)
    }
    segments |= {
        "constant": [("A", 1), ("B", 5)] * 2,
        "too few": [("A", 1), ("A", 2), ("B", 3)],
    }
    orders = [
        {"category": name, "ab_group": arm, "amount": amount}
        for name, values in segments.items()
        for arm, amount in values
    ]
    result = run(experiments.ab_test_by_segment, orders)
    expected = [
        ("d=48", -48 / 2**0.5, 0.0009, 0.0035, True),
        # Benjamini-Hochberg caps 0.0299 * 4 / 2 at the next rank's 0.0385 * 4 / 3.
        ("d=8", -8 / 2**0.5, 0.0299, 0.0513, False),
        ("d=7", -7 / 2**0.5, 0.0385, 0.0513, False),
        ("d=0", 0.0, 1.0, 1.0, False),
    ]
    columns = ("segment", "t_statistic", "p_value", "p_adjusted", "significant")
    assert_same_rows(result.select(*columns).collect(), expected)


def test_conversion_counts_purchases_after_checkout_for_single_arm_visitors(run):
    # (arm, purchase minute) for each visitor; all visitors check out at minute 10.
    visitors = [
        ("A", 11),
        ("A", 10),
        ("A", 9),
        ("A", 9),
        ("B", 11),
        ("B", 12),
        ("B", 99),
        ("B", 9),
    ]
    events = [
        make_event(100, 50, 10, "checkout", ab_group="A"),
        make_event(101, 50, 11, "purchased", ab_group="B"),
    ]
    for visitor_id, (arm, minute) in enumerate(visitors):
        events += [
            make_event(2 * visitor_id, visitor_id, 10, "checkout", ab_group=arm),
            make_event(2 * visitor_id + 1, visitor_id, minute, "purchased"),
        ]
    result = run(experiments.ab_conversion_test, visit_events=events * 2)
    assert_same_rows(result.collect(), [(4, 4, 1, 3, 200.0, 2**0.5, 0.1573, False)])


def test_ab_balance_is_checked_per_month(run):
    arms_by_month = {6: ["A", "A", "A", "B", "a", None], 7: ["A"] * 11, 8: ["holdout"]}
    orders = [
        {"order_date": date(2024, month, 1), "ab_group": arm, "customer_id": 1}
        for month, arms in arms_by_month.items()
        for arm in arms
    ]
    expected = [
        ("2024-06", 3, 1, 2, 1.0, 0.3173, False, 1),
        ("2024-07", 11, 0, 0, 11.0, 0.0009, True, 0),
        ("2024-08", 0, 0, 1, None, None, False, 0),
    ]
    assert_same_rows(run(experiments.ab_balance_check, orders).collect(), expected)


@pytest.mark.parametrize(
    "shift, label",
    [
        (None, "Negligible"),
        (2, "Negligible"),
        (3, "Small"),
        (-5, "Small"),
        (6, "Medium"),
        (8, "Medium"),
        (-9, "Large"),
    ],
)
def test_effect_size_label_thresholds(run, shift, label):
    orders = [{"ab_group": "A", "amount": amount} for amount in (100, 120)]
    orders += [
        {"ab_group": "B", "amount": amount + shift} for amount in (100, 120) if shift
    ]
    assert run(experiments.ab_test, orders).first().effect_size_label == label


def test_cart_matches_same_customer_orders_within_seven_days(run):
    items = [
        {"id": 1},
        {"id": 1, "product_id": 9},
        {"product_id": 2},
        {"id": 3},
        {"id": 4},
        {},
    ]
    carts = [
        {"id": 1, "user_id": 7, "products": items},
        {"id": 2, "products": items[:1]},
        {"id": 3, "user_id": 7},
    ]
    pages = [
        {
            "page_id": 2,
            "fetched_at": datetime(2024, 6, 1),
            "carts": [{"id": 1, "user_id": 8}],
        },
        {"page_id": 1, "fetched_at": datetime(2024, 6, 10, 23), "carts": carts},
    ]
    purchases = [
        (7, 1, 10),
        (7, 1, 12),
        (7, 2, 17),
        (7, 3, 18),
        (7, 4, 9),
        (8, 4, 11),
        (None, 1, 11),
    ]
    orders = [
        {
            "customer_id": customer_id,
            "product_id": product_id,
            "order_date": date(2024, 6, day),
        }
        for customer_id, product_id, day in purchases
    ]
    cart_date = date(2024, 6, 10)
    expected = [
        (1, 7, cart_date, 4, 2, cart_date),
        (2, None, cart_date, 1, 0, None),
        (3, 7, cart_date, 0, 0, None),
    ]
    assert_same_rows(
        run(shoppers.cart_to_order_conversion, orders, cart_pages=pages).collect(),
        expected,
    )


def test_geo_rollup_counts_distinct_customers_at_each_level(run):
    orders = [
        {
            "zone": "N",
            "state": "S",
            "city": "a",
            "customer_id": 1,
            "status": "Returned",
        },
        {"zone": "N", "state": "S", "city": "b", "customer_id": 1, "amount": 20},
        {"city": "a", "amount": 3},
    ]
    expected = [
        ("total", None, None, None, 3, 123, 1, 1),
        ("zone", "N", None, None, 2, 120, 1, 1),
        ("zone", None, None, None, 1, 3, 0, 0),
        ("state", "N", "S", None, 2, 120, 1, 1),
        ("state", None, None, None, 1, 3, 0, 0),
        ("city", "N", "S", "a", 1, 100, 1, 1),
        ("city", "N", "S", "b", 1, 20, 0, 1),
        ("city", None, None, "a", 1, 3, 0, 0),
    ]
    assert_same_rows(run(sales.geo_rollup, orders).collect(), expected)


def test_returning_customer_moves_others_down_one_rfm_segment(run):
    # As of the end of September, customer k scores k on recency, frequency and monetary value.
    orders = [
        {"customer_id": k, "order_date": date(2024, 9, k)}
        for k in range(1, 6)
        for _ in range(k)
    ]
    orders += [{"customer_id": 1, "order_date": date(2024, 10, 2)}] * 9
    orders += [{"customer_id": 6, "order_date": date(2024, 10, 1), "amount": 50}, {}]
    expected = [
        ("Lost", "Champions", 1, 900),
        ("Lost", "Lost", 1, 0),
        ("Need Attention", "Lost", 1, 0),
        ("Loyal", "Need Attention", 1, 0),
        ("Champions", "Loyal", 1, 0),
        ("New", "Need Attention", 1, 50),
    ]
    assert_same_rows(run(customers.rfm_segment_migration, orders).collect(), expected)


def test_retention_by_source_excludes_future_months(run):
    purchases = [
        (1, 1, "ads"),
        (1, 3, None),
        (2, 2, "ads"),
        (2, 3, "mail"),
        (3, 2, None),
        (3, 2, "ads"),
        (None, 9, "ads"),
    ]
    orders = [
        {
            "customer_id": customer_id,
            "order_date": date(2024, month, 1),
            "traffic_source": source,
        }
        for customer_id, month, source in purchases
    ]
    expected = [
        ("ads", 0, 2, 2, 100.0),
        ("ads", 1, 2, 1, 50.0),
        ("ads", 2, 1, 1, 100.0),
        (None, 0, 1, 1, 100.0),
        (None, 1, 1, 0, 0.0),
    ]
    assert_same_rows(
        run(customers.cohort_retention_by_source, orders).collect(), expected
    )


def test_backtest_includes_empty_months_and_clips_forecasts_at_zero(run):
    revenue = {1: 600, 2: 500, 3: 400, 4: 300, 5: 200, 6: 100, 8: 50}
    orders = [
        {"order_date": date(2024, month, 1), "amount": amount}
        for month, amount in revenue.items()
    ]
    expected = [(None, 1, 2, 25.0, 75.0, -25.0), (None, 2, 1, 50.0, 50.0, -50.0)]
    assert_same_rows(run(forecasts.forecast_backtest, orders).collect(), expected)


def test_constraint_violations_are_counted_and_orphans_are_non_blocking(run):
    base_message = {
        "order_id": "a",
        "order_date": date(2025, 4, 1),
        "product_id": 1,
        "customer_id": 1,
    }
    feed = [
        base_message,
        base_message,
        {**base_message, "product_id": 2},
        {"order_id": "", "product_id": 3, "customer_id": 2},
        {},
    ]
    result = run(
        warehouse.check_constraints,
        [{"customer_id": 1, "product_id": 1}, {"product_id": 9}, {}],
        order_feed=feed,
        product_snapshot=[{"id": 1, "title": "", "price": 0.0}, {"id": 2}],
    )
    expected = [
        ("order_feed", "duplicate_key", 2, True),
        ("order_feed", "null_order_id", 1, True),
        ("order_feed", "null_order_date", 2, True),
        ("order_feed", "null_amount", 3, True),
        ("order_feed", "orphan_product", 1, False),
        ("order_feed", "orphan_customer", 1, False),
        ("order_history", "duplicate_key", 0, False),
        ("order_history", "orphan_product", 1, False),
        ("order_history", "null_order_date", 0, False),
        ("order_history", "null_amount", 0, False),
        ("product_snapshot", "duplicate_key", 0, False),
        ("product_snapshot", "null_title", 1, True),
    ]
    assert_same_rows(result.collect(), expected)


def test_kpis_are_compared_year_over_year(run):
    orders = [
        {"order_date": date(2023, 3, 31)},
        {"order_date": date(2024, 3, 31), "customer_id": 1, "delivery_days": 4},
        {
            "order_date": date(2024, 4, 1),
            "customer_id": 1,
            "delivery_days": 3,
            "status": "Returned",
        },
        {
            "order_date": date(2025, 3, 31),
            "customer_id": 1,
            "amount": 200,
            "discount_pct": 5.0,
        },
    ]
    expected = [
        ("total_orders", 2.0, 1.0, 1.0, 100.0),
        ("total_revenue", 300.0, 100.0, 200.0, 200.0),
        ("avg_order_value", 150.0, 100.0, 50.0, 50.0),
        ("unique_customers", 1.0, 1.0, 0.0, 0.0),
        ("return_rate", 50.0, 0.0, 50.0, None),
        ("avg_delivery_days", 3.0, 4.0, -1.0, -25.0),
        ("avg_discount", 5.0, None, None, None),
    ]
    assert_same_rows(run(sales.kpi_year_over_year, orders).collect(), expected)


def test_traffic_growth_uses_previous_calendar_month_only(run):
    april_minute = 40 * 24 * 60
    june_minute = 100 * 24 * 60
    event_rows = [
        (1, 0, "visited"),
        (1, 30, "viewed"),
        (1, 61, "purchased"),
        (2, 0, "visited"),
        (2, 99, None),
    ]
    event_rows += [(1, april_minute, "visited"), (1, june_minute, "purchased")]
    events = [
        make_event(event_id, *fields) for event_id, fields in enumerate(event_rows)
    ]
    expected = [
        ("2025-03", 4, 2, 1, 50.0, None),
        ("2025-04", 1, 1, 0, 0.0, -75.0),
        ("2025-06", 1, 1, 1, 100.0, None),
    ]
    assert_same_rows(
        run(shoppers.monthly_traffic, visit_events=events).collect(), expected
    )


def test_purchases_are_attributed_to_visits_in_thirty_day_lookback(run, as_if_large):
    lookback_minutes = 720 * 60
    event_rows = [
        (1, -lookback_minutes - 1, "visited", "old"),
        (1, -lookback_minutes, "visited", "ads"),
        (1, -5, "visited", None),
    ]
    event_rows += [
        (1, 0, "purchased", "own"),
        (1, 0, "visited", "ads"),
        (1, 0, "visited", "mail"),
    ]
    event_rows += [
        (1, 1, "purchased", "own"),
        (2, 0, "purchased", "own"),
        (2, 1, "visited", "late"),
    ]
    events = [
        make_event(event_id, *fields, traffic_source=source)
        for event_id, (*fields, source) in enumerate(event_rows)
    ]
    expected = [
        ("2025-03", "ads", 1, 0, 2, 2 / 4 + 1 / 3),
        ("2025-03", None, 1, 0, 2, 1 / 4 + 1 / 3),
        ("2025-03", "mail", 0, 2, 2, 1 / 4 + 1 / 3),
        ("2025-03", "own", 1, 1, 1, 1.0),
    ]
    assert_same_rows(
        run(shoppers.purchase_attribution, visit_events=events * 2).collect(), expected
    )


def test_recurring_status_starts_new_interval(run, as_if_large):
    def timestamp_at(minute):
        return make_event(0, 0, minute, None)["event_time"]

    status_updates = [
        ("a", 0, "Lost"),
        ("a", 0, "Sent"),
        ("a", 30, "Sent"),
        ("a", 90, None),
        ("a", 100, None),
    ]
    status_updates += [("a", 105, "Sent"), ("b", 200, "Sent"), (None, 0, "Sent")]
    feed = [
        {
            "message_id": message_id,
            "order_id": order_id,
            "updated_at": timestamp_at(minute),
            "status": status,
        }
        for message_id, (order_id, minute, status) in enumerate(status_updates)
    ]
    expected = [
        ("a", 1, "Sent", timestamp_at(0), timestamp_at(90), 1.5, False),
        ("a", 2, None, timestamp_at(90), timestamp_at(105), 0.25, False),
        ("a", 3, "Sent", timestamp_at(105), None, None, True),
        ("b", 1, "Sent", timestamp_at(200), None, None, True),
    ]
    assert_same_rows(
        run(warehouse.order_status_history, order_feed=feed[::-1] * 2).collect(),
        expected,
    )


def test_cleaning_normalizes_values_fills_geography_and_flags_duplicates(run):
    geo_attributes = {"state": "S", "zone": "Z", "tier": "T"}
    geography = [{"city": city, **geo_attributes} for city in ("Vélo", "VÉLO")]
    orders = [
        {
            "city": " vélo ",
            "tier": "own",
            "status": "RETURNED",
            "payment_method": "upi ",
        },
        {
            "city": "Vélo",
            **geo_attributes,
            "status": "Returned\t",
            "payment_method": "Cheque",
        },
        {"city": "  ", "status": "", "customer_id": 1},
        {"city": "  ", "status": "", "customer_id": 1},
        {"customer_id": 1},
        {},
        {},
    ]
    result = run(warehouse.clean_order_history, orders, city_geography=geography)
    nulls = (None,) * 6
    expected = [
        ("O-00", "VÉLO", "S", "Z", "own", "Returned", "UPI", True, None),
        ("O-01", "Vélo", "S", "Z", "T", "Returned\t", "Cheque", False, None),
        ("O-02", *nulls, True, None),
        ("O-03", *nulls, True, "O-02"),
        *((f"O-0{i}", *nulls, False, None) for i in (4, 5, 6)),
    ]
    assert_same_rows(
        result.drop("customer_id", "order_date", "amount").collect(), expected
    )
