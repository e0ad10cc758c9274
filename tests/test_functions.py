import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, struct

from tests.builders import collect_column, make_df
from tests.conftest import using_settings
from tillhouse.functions import calendar, json_values, labels, pricing, rounding
from tillhouse.functions.distributions import normal_p_value, student_p_value


def evaluate(spark, function, types, inputs):
    """Apply a column function to each input (a value or argument tuple) and collect the results."""
    schema = ", ".join(f"x{index} {dtype}" for index, dtype in enumerate(types.split()))
    df = make_df(
        spark, schema, [args if isinstance(args, tuple) else (args,) for args in inputs]
    )
    return collect_column(
        df.select(function(*map(col, df.columns)).alias("result")), "result"
    )


def test_to_rupees_rounds_half_paisa_ties(spark):
    converted = evaluate(
        spark, pricing.to_rupees, "double", [9.99, 1.49, 2.99, 0.79, None]
    )
    assert converted == [834.16, 124.42, 249.67, 65.96, None]


def test_to_rupees_matches_numpy(spark):
    dollars = np.arange(20_000) / 100
    converted = evaluate(spark, pricing.to_rupees, "double", dollars.tolist())
    assert converted == (dollars * 83.5).round(2).tolist()


def test_amounts_round_half_to_even_and_stay_within_bounds(spark):
    cases = {
        (201.0, 1, 0.5): 100,
        (203.0, 1, 0.5): 102,
        (10.0, 1, 0.0): 99,
        (500.0, -2, 0.0): 99,
        (30_000.0, 2, 0.0): 49_999,
        (1e300, 2**31 - 1, -1e30): 49_999,
        (None, 1, 0.0): None,
    }
    assert evaluate(spark, pricing.order_amount, "double int double", cases) == [
        *cases.values()
    ]


def test_format_fixed_matches_python_for_two_decimal_values(spark):
    values = [hundredths / 100 for hundredths in range(-300, 10_001)] + [1_234_567.25]
    formatted = evaluate(spark, lambda x: rounding.format_fixed(x, 1), "double", values)
    assert formatted == [f"{value:.1f}" for value in values]


def test_rounding_does_not_return_negative_zero(spark):
    (rounded,) = evaluate(spark, rounding.round_scaled, "double", [-0.2])
    assert math.copysign(1, rounded) == 1


def test_currency_formatting(spark):
    cases = {
        500_561_417: "₹50.06 Cr",
        12_345_678_901_234: "₹1234567.89 Cr",
        250_000: "₹2.5L",
        99_999: "₹100.0K",
        1_150: "₹1.1K",
        999.9: "₹999",
        -5_000: "₹-5000",
        math.nan: "₹0",
        None: "₹0",
    }
    assert evaluate(spark, labels.short_rupees, "double", cases) == [*cases.values()]
    assert evaluate(spark, labels.whole_rupees, "double", [12_345.5, None]) == [
        "₹12,346",
        None,
    ]


def test_calendar_columns_at_year_boundary(spark):
    def build_calendar_struct(day):
        return struct(
            *calendar.calendar_columns(day).values(), calendar.week_year(day, iso=True)
        )

    days = [date(2024, 12, 29), date(2024, 12, 30), date(2025, 1, 1), None]
    assert [
        tuple(row) for row in evaluate(spark, build_calendar_struct, "date", days)
    ] == [
        ("2024-12", "Dec 2024", "Sunday", 52, 2024, 2024),
        ("2024-12", "Dec 2024", "Monday", 1, 2024, 2025),
        ("2025-01", "Jan 2025", "Wednesday", 1, 2025, 2025),
        (None,) * 6,
    ]


def test_hour_start_ignores_dst_gap_in_session_time_zone(spark):
    with using_settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        hours = evaluate(
            spark, calendar.hour_start, "timestamp_ntz", [datetime(2025, 3, 9, 2, 30)]
        )
    assert hours == [datetime(2025, 3, 9, 2)]


def test_time_slots_have_equal_width_before_and_after_epoch(spark):
    times = [
        datetime(1969, 12, 31, 23, 29),
        datetime(1969, 12, 31, 23, 59),
        datetime(1970, 1, 1),
    ]
    slots = evaluate(spark, lambda t: calendar.time_slot(t, 30), "timestamp_ntz", times)
    assert slots == [-2, -1, 0]


def test_normal_p_value_matches_erfc(spark):
    z_scores = [0.0, -1.0, 1.959964, 6.0, 100.0, math.inf]
    expected = [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores]
    assert evaluate(spark, normal_p_value, "double", z_scores) == pytest.approx(
        expected, rel=1e-9
    )
    assert evaluate(spark, normal_p_value, "double", [None, math.nan]) == [None, None]


def test_student_p_value_matches_closed_forms_and_table_values(spark):
    cases = {
        (3.0, 1.0): 1 - 2 * math.atan(3) / math.pi,
        (-3.0, 2.0): 1 - 3 / math.sqrt(11),
        (2.228139, 10.0): 0.05,
        (0.0, 7.5): 1.0,
        (1.959964, 9e7): 0.05,
        (1.959964, 1e13): 0.05,
        (None, 3.0): None,
        (1.0, 0.0): None,
        (1.0, None): None,
    }
    actual = evaluate(spark, student_p_value, "double double", cases)
    assert actual == pytest.approx([*cases.values()], abs=1e-6)


def test_json_extractors_do_not_coerce_types(spark):
    def extract_typed_values(text):
        value = json_values.parse_json_document(text, "variant")
        extractors = (
            json_values.json_text,
            json_values.json_integer,
            json_values.json_number,
        )
        return struct(*(extract(value) for extract in extractors))

    all_null = (None, None, None)
    cases = {
        '"7"': ("7", None, None),
        "7": (None, 7, 7.0),
        "7.0": (None, None, 7.0),
        "-7e1": (None, None, -70.0),
        "1" + "0" * 25: (None, None, 1e25),
        **dict.fromkeys(
            ["true", "null", "[7]", "7 x", "7]", "7,7", "", None], all_null
        ),
    }
    assert [
        tuple(row) for row in evaluate(spark, extract_typed_values, "string", cases)
    ] == [*cases.values()]
