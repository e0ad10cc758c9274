"""Date and time helpers that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    extract,
    floor,
    hour,
    lit,
    make_date,
    make_dt_interval,
    minute,
    month,
    unix_date,
    weekofyear,
    year,
)


def month_label(date: Column | str) -> Column:
    """Format a date as a year-month label, e.g. '2024-04'."""
    return date_format(date, "yyyy-MM")


def month_name(date: Column | str) -> Column:
    """Format a date as a short month name and year, e.g. 'Apr 2024'."""
    return date_format(date, "MMM yyyy")


def month_number(date: Column | str) -> Column:
    """Return months since year 0, a cheaper grouping key than labels that supports subtraction."""
    return year(date) * 12 + month(date) - 1


def month_start(month_index: Column) -> Column:
    """Convert a `month_number` value to the first day of that month."""
    return make_date(floor(month_index / 12), month_index % 12 + 1, lit(1))


def month_number_to_label(month_index: Column) -> Column:
    """Convert a `month_number` value to its `month_label`."""
    return month_label(month_start(month_index))


def week_year(date: Column | str, iso: bool = False) -> Column:
    """Return the year to report with an ISO week: the calendar year, or the ISO year if `iso`.

    They differ around New Year: 2024-12-30 is in week 1, with calendar year 2024 and ISO year 2025.
    """
    return extract(lit("YEAROFWEEK"), date) if iso else year(date)


def calendar_columns(date: Column | str) -> dict[str, Column]:
    """Return the five calendar columns of the order fact table, keyed by column name."""
    return {
        "month": month_label(date),
        "month_name": month_name(date),
        "dow": date_format(date, "EEEE"),
        "week": weekofyear(date),
        "year": year(date),
    }


def minutes_interval(minutes: int) -> Column:
    """Return a day-time interval of the given minutes, for timestamp arithmetic."""
    return make_dt_interval(mins=lit(minutes))


def hour_start(time: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour, avoiding the time zone conversion in `F.date_trunc`."""
    return time.cast("date").cast("timestamp_ntz") + make_dt_interval(hours=hour(time))


def time_slot(time: Column, slot_minutes: int) -> Column:
    """Return the index of the fixed-width time bucket that contains a TIMESTAMP_NTZ."""
    epoch_days = unix_date(time.cast("date")).cast("long")
    return floor(((epoch_days * 24 + hour(time)) * 60 + minute(time)) / slot_minutes)
