"""Example-based tests for the sales reports, order filter and revenue forecast."""

from datetime import date

import pytest
from pyspark.sql.functions import col, date_from_unix_date, spark_partition_id, when

from tests.builders import collect_column, make_orders, collect_sorted_rows
from tillhouse.operators import forecast, geography, products, sales
from tillhouse.operators.filters import (
    OrderFilter,
    filter_orders,
    recent_orders,
    sort_newest_first,
)


def make_daily_orders(spark, days):
    return make_orders(spark, [{"order_date": date(2024, 6, day)} for day in days])


def make_monthly_orders(spark, revenue, **overrides):
    months = [
        (month, amount) for month, amount in enumerate(revenue, 1) if amount is not None
    ]
    rows = [
        {"order_date": date(2024, month, 5), "amount": amount, **overrides}
        for month, amount in months
    ]
    return make_orders(spark, rows)


def test_kpi_date_filter_applies_only_when_both_bounds_are_set(spark):
    orders = make_daily_orders(spark, [1, 2, 3])
    june_2 = date(2024, 6, 2)
    assert sales.kpi_summary(orders, june_2).first().total_orders == 3
    assert sales.kpi_summary(orders, None, june_2).first().total_orders == 3
    assert sales.kpi_summary(orders, june_2, june_2).first().total_orders == 1


@pytest.mark.parametrize(("basis", "growth"), [("total", 100.0), ("recent", 0.0)])
def test_period_growth_with_flat_sales(spark, basis, growth):
    row = sales.period_growth(make_daily_orders(spark, [1, 2, 3, 4]), 2, basis).first()
    actual = (row.cutoff_date, row.prev_revenue, row.revenue_growth)
    assert actual == (date(2024, 6, 3), 200, growth)


def test_previous_period_excludes_orders_on_cutoff_date(spark):
    assert (
        sales.period_growth(make_daily_orders(spark, [1, 2, 2, 2, 3]), 2)
        .first()
        .prev_orders
        == 1
    )


def test_weekly_trend_groups_late_december_by_calendar_or_iso_year(spark):
    days = [date(2024, 1, 1), date(2024, 12, 30), date(2025, 1, 1)]
    orders = make_orders(spark, [{"order_date": day} for day in days])
    columns = ("year", "week", "total_orders")
    assert collect_sorted_rows(sales.weekly_trend(orders), *columns) == [
        (2024, 1, 2),
        (2025, 1, 1),
    ]
    actual = collect_sorted_rows(sales.weekly_trend(orders, iso_year=True), *columns)
    assert actual == [(2024, 1, 1), (2025, 1, 2)]


def test_averages_round_half_away_from_zero(spark):
    rows = [{"amount": 1}] * 199 + [{"amount": 2}]
    assert (
        sales.monthly_revenue(make_orders(spark, rows)).first().avg_order_value == 1.01
    )
    refunds = [{"amount": -row["amount"]} for row in rows]
    assert (
        sales.monthly_revenue(make_orders(spark, refunds)).first().avg_order_value
        == -1.01
    )


def test_ties_break_by_name_ascending_with_nulls_last(spark):
    names = [None, "b", "B", "a"]
    orders = make_orders(
        spark, [dict.fromkeys(["product_name", "city", "category"], n) for n in names]
    )
    assert collect_column(products.top_products(orders, 3), "product_name") == [
        "B",
        "a",
        "b",
    ]
    assert collect_column(geography.top_cities(orders, 3), "city") == ["B", "a", "b"]
    actual = (
        products.category_highlights(products.category_summary(orders))
        .first()
        .top_category
    )
    assert actual == "B"


def test_city_with_multiple_tiers_aggregates_to_one_row(spark):
    tiers = ["Tier-1", "Tier-2", "Tier-2"]
    orders = make_orders(spark, [{"city": "Town", "tier": tier} for tier in tiers])
    assert collect_sorted_rows(
        geography.city_performance(orders), "tier", "total_orders"
    ) == [("Tier-2", 3)]


def test_fastest_city_is_null_without_shipped_orders(spark):
    cities = geography.top_cities(make_orders(spark, [{"city": "Town"}]))
    assert collect_sorted_rows(geography.geo_highlights(cities)) == [
        ("Town", 100, 1, None, None, None)
    ]


@pytest.mark.parametrize(
    ("selection", "expected"),
    [
        (OrderFilter(), "cab"),
        (OrderFilter(categories=[], cities=[], status="All"), "cab"),
        (OrderFilter(date_from=date(2024, 6, 2)), "c"),
        (OrderFilter(date_to=date(2024, 6, 1)), "ab"),
        (OrderFilter(cities=["D'Quarro"]), "ca"),
        (OrderFilter(cities=["D'Quarro"], categories=["Toys"], status="Shipped"), "a"),
        (OrderFilter(status="shipped"), ""),
    ],
)
def test_filter_orders_combines_predicates_and_sorts_newest_first(
    spark, selection, expected
):
    rows = [
        {"order_id": "b"},
        {"order_id": "a", "city": "D'Quarro", "category": "Toys", "status": "Shipped"},
        {"order_id": "c", "city": "D'Quarro", "order_date": date(2024, 6, 2)},
    ]
    assert collect_column(
        filter_orders(make_orders(spark, rows), selection), "order_id"
    ) == list(expected)


def test_sort_distributes_skewed_date_across_partitions(spark, as_if_large):
    row_id = col("id")
    day = when(row_id % 3 == 0, 40).otherwise(row_id % 100).cast("int")
    orders = spark.range(300_000).select(
        row_id.cast("string").alias("order_id"),
        date_from_unix_date(day).alias("order_date"),
    )
    sorted_pdf = (
        sort_newest_first(orders).withColumn("task", spark_partition_id()).toPandas()
    )
    assert sorted_pdf.order_id.nunique() == len(sorted_pdf) == 300_000
    assert sorted_pdf.order_date.is_monotonic_decreasing
    assert sorted_pdf.task.value_counts().max() < 300_000 / 6
    hot_date_pdf = sorted_pdf[sorted_pdf.order_date == sorted_pdf.order_date.mode()[0]]
    assert (
        hot_date_pdf.order_id.is_monotonic_increasing
        and hot_date_pdf.task.nunique() > 2
    )


def test_recent_orders_includes_earlier_dates_to_reach_limit(spark):
    recent_df = recent_orders(make_daily_orders(spark, [1, 5, 5, 9]), 2)
    assert collect_column(recent_df, "order_id") == ["O-000003", "O-000001"]


@pytest.mark.parametrize(
    ("interval", "bands"),
    [
        ("slope", [(185, 172, 198), (207, 191, 223), (229, 210, 248)]),
        ("prediction", [(185, 156, 214), (207, 171, 243), (229, 186, 272)]),
    ],
)
def test_forecast_intervals(spark, interval, bands):
    orders = make_monthly_orders(spark, [100, 120, 130, 170])
    result = forecast.actuals_with_forecast(orders, interval=interval)
    actual = collect_sorted_rows(
        result.where("row_type = 'forecast'"), "forecast", "ci_lower", "ci_upper"
    )
    assert actual == bands
    assert set(collect_sorted_rows(result, "slope", "r_squared")) == {(22.0, 0.931)}


def test_forecast_and_lower_bound_are_clamped_at_zero_but_upper_bound_is_not(spark):
    forecast_df = forecast.revenue_forecast(
        make_monthly_orders(spark, [500, 300, 100]), periods=1
    )
    assert collect_sorted_rows(
        forecast_df, "month", "forecast", "ci_lower", "ci_upper"
    ) == [("2024-04", 0, 0, -100)]


@pytest.mark.parametrize(
    ("revenue", "expected"),
    [
        ([], (0, None, None, None, None, None)),
        ([70], (1, None, None, None, None, None)),
        ([70, 80], (2, 10, 70, 1, None, None)),
        ([70, 70, 70], (3, 0, 70, None, 0, None)),
        ([10**14 + 7 * month for month in range(7)], (7, 7, 10**14, 1, 0, None)),
    ],
)
def test_fit_trend_returns_null_for_undefined_statistics(spark, revenue, expected):
    actual = tuple(forecast.fit_trend(make_monthly_orders(spark, revenue)).first())
    assert actual == pytest.approx(expected)


@pytest.mark.parametrize(
    ("gaps", "expected"),
    [("skip", [5, 7]), ("fill", [5, 0, 7, 0]), ("fill_all", [0, 5, 0, 7, 0])],
)
def test_monthly_series_handles_missing_months(spark, gaps, expected):
    orders = make_monthly_orders(spark, [None, 5, None, 7], category="Toys").union(
        make_monthly_orders(spark, [1, None, None, None, 1])
    )
    series = forecast.monthly_series(orders, ["category"], gaps).where(
        "category = 'Toys'"
    )
    assert collect_sorted_rows(series, "t", "total_revenue") == list(
        enumerate(expected)
    )


@pytest.mark.parametrize(
    "setting", [{"periods": 0}, {"interval": "wide"}, {"gaps": "zero"}]
)
def test_forecast_rejects_invalid_settings(spark, setting):
    with pytest.raises(ValueError):
        forecast.actuals_with_forecast(make_monthly_orders(spark, [1, 2]), **setting)
