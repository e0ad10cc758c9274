"""Example-based tests for customer profiles, RFM segments and cohorts."""

from datetime import date, timedelta

from tests.builders import collect_column, make_df, make_orders, collect_sorted_rows
from tillhouse.operators import cohorts, customers, rfm

# Columns: recency, frequency, spend, R/F/M scores and segment. Customers 4 and 7 have the same
# order count, but the customer id tie-breaker puts them in different quintiles.
TEN_CUSTOMERS = [
    (1, 9, 900, 5, 5, 5, "Champions"),
    (5, 5, 400, 5, 4, 2, "Loyal"),
    (90, 7, 1000, 1, 5, 5, "Loyal"),
    (10, 2, 600, 4, 2, 3, "Potential Loyalist"),
    (80, 5, 700, 1, 4, 4, "At Risk"),
    (20, 1, 100, 4, 1, 1, "Lost"),
    (40, 2, 300, 3, 3, 2, "Need Attention"),
    (30, 2, 500, 3, 3, 3, "Need Attention"),
    (60, 1, 200, 2, 1, 1, "Lost"),
    (70, 1, 800, 2, 2, 4, "Need Attention"),
]


def test_assigns_all_six_rfm_segments(spark):
    activity_df = make_df(
        spark,
        "customer_id long, last_order_date date, frequency long, monetary long",
        [
            (customer_id, date(2025, 4, 1) - timedelta(recency), frequency, spend)
            for customer_id, (recency, frequency, spend, *_) in enumerate(
                TEN_CUSTOMERS, 1
            )
        ],
    )
    segmented_df = rfm.with_segment(rfm.rfm_scores(activity_df)).orderBy("customer_id")
    columns = (
        "recency_days",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        "segment",
    )
    assert [
        tuple(row) for row in segmented_df.select(*columns).collect()
    ] == TEN_CUSTOMERS


def test_tied_customers_differ_only_in_frequency_score_in_exact_mode(spark):
    orders_df = make_orders(
        spark, [{"customer_id": customer_id} for customer_id in range(5)]
    )
    score_columns = ("r_score", "f_score", "m_score")
    assert collect_sorted_rows(rfm.rfm_segments(orders_df), *score_columns) == [
        (5, f, 1) for f in range(1, 6)
    ]
    assert (
        collect_sorted_rows(
            rfm.rfm_segments(orders_df, approximate=True), *score_columns
        )
        == [(5, 1, 1)] * 5
    )


def test_later_guest_order_does_not_affect_recency(spark):
    orders_df = make_orders(
        spark, [{"customer_id": 1}, {"order_date": date(2025, 1, 1)}]
    )
    assert collect_sorted_rows(
        rfm.rfm_segments(orders_df), "customer_id", "recency_days"
    ) == [(1, 1)]


def test_profile_attributes_follow_booking_order_and_skip_nulls_but_not_empty_strings(
    spark,
):
    rows = [
        {"order_id": "10", "city": "", "order_date": date(2024, 9, 1)},
        {
            "order_id": "9",
            "city": "Town",
            "age_group": "65+",
            "order_date": date(2024, 1, 1),
        },
    ]
    profiles_df = customers.build_customer_profiles(
        make_orders(spark, [{"customer_id": 1, **r} for r in rows])
    )
    actual = collect_sorted_rows(
        profiles_df, "city", "age_group", "tier", "total_spend"
    )
    assert actual == [("", "65+", None, 200.0)]


def test_repeat_customer_is_counted_once_per_rolling_window(spark):
    purchases = [(1, 1), (1, 2), (2, 2), (None, 6)]
    orders_df = make_orders(
        spark,
        [{"customer_id": c, "order_date": date(2024, 6, d)} for c, d in purchases],
    )
    daily_df = customers.rolling_active_customers(orders_df, days=3).orderBy(
        "report_date"
    )
    assert collect_column(daily_df, "customers_3d") == [1, 2, 2, 2, 0, 0]
    assert collect_column(daily_df, "revenue_3d") == [100, 300, 300, 200, 0, 100]


def make_two_cohort_orders(spark):
    november = date(2024, 11, 30)
    december = date(2024, 12, 1)
    january = date(2025, 1, 1)
    dates_by_customer = {
        1: [november, december, january],
        2: [november] * 2,
        3: [november, january],
        4: [december],
    }
    rows = [
        {"customer_id": customer_id, "order_date": day}
        for customer_id, days in dates_by_customer.items()
        for day in days
    ]
    return make_orders(spark, rows)


def test_retention_matrix(spark):
    matrix_df = cohorts.cohort_matrix(make_two_cohort_orders(spark))
    assert matrix_df.columns == ["cohort_month", "p0", "p1", "p2"]
    assert collect_sorted_rows(matrix_df) == [
        ("2024-11", 100, 33.3, 66.7),
        ("2024-12", 100, 0, 0),
    ]


def test_mask_future_distinguishes_future_periods_from_zero_retention(spark):
    matrix_df = cohorts.cohort_matrix(make_two_cohort_orders(spark), mask_future=True)
    assert collect_sorted_rows(matrix_df)[1] == ("2024-12", 100, 0, None)
