"""Linear trends and forecasts of revenue.

Every operator takes optional `keys` and fits one series per key group in a single job.
Orders are aggregated by month first, so window partitions hold one row per calendar month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    first,
    inline,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from tillhouse.functions import calendar, labels, measures
from tillhouse.functions.distributions import student_p_value
from tillhouse.functions.rounding import round_scaled

# Z-score for a two-sided 95% interval.
Z_95 = 1.96


def monthly_series(
    orders: DataFrame, keys: Sequence[str] = (), gaps: str = "skip"
) -> DataFrame:
    """Return `total_revenue` per key group and `month_no`, with a zero-based time index `t`.

    `gaps` controls months without orders: 'skip' omits them, 'fill' zero-fills from the series'
    first month to the table's last, and 'fill_all' zero-fills the table's entire month range.
    """
    if gaps not in ("skip", "fill", "fill_all"):
        raise ValueError(
            f"Gaps are treated by 'skip', 'fill' or 'fill_all', not {gaps!r}."
        )
    month = col("month_no")
    month_window = Window.partitionBy(*keys).orderBy("month_no")
    monthly = orders.groupBy(
        *keys, calendar.month_number("order_date").alias("month_no")
    ).agg(measures.total_revenue())
    if gaps == "skip":
        return monthly.withColumn("t", row_number().over(month_window) - 1)

    global_min, global_max = (
        orders.agg(calendar.month_number(agg_fn("order_date"))).scalar()
        for agg_fn in (F.min, F.max)
    )
    series_min = first(month).over(month_window)
    start = global_min if gaps == "fill_all" else series_min
    # Explode each month with orders into itself plus the missing months before the next one.
    expanded = monthly.withColumns(
        {
            "start": start,
            "covers_from": when(month == series_min, start).otherwise(month),
            "covers_to": coalesce(lead(month).over(month_window) - 1, global_max),
        }
    ).withColumn("covered", explode(sequence("covers_from", "covers_to")))
    filled_month = col("covered")
    return expanded.select(
        *keys,
        filled_month.alias("month_no"),
        when(filled_month == month, col("total_revenue"))
        .otherwise(0)
        .alias("total_revenue"),
        (filled_month - col("start")).alias("t"),
    )


def _mean_t() -> Column:
    return (col("n_months") - 1) / 2


def _sum_of_squares_t() -> Column:
    """Return the sum of squared deviations of 0, 1, ..., n - 1 from their mean."""
    n = col("n_months").cast("double")
    return n * (n * n - 1) / 12


def _trend_value_at(t: Column) -> Column:
    return col("mean_revenue") + col("slope") * (t - _mean_t())


def _clip_at_zero(value: Column) -> Column:
    return when(value < 0, 0.0).otherwise(value)


def _with_trend_line(series: DataFrame, window: WindowSpec) -> DataFrame:
    """Add a least-squares fit over each row's window frame, which must start at t = 0."""
    revenue = col("total_revenue").cast("double")
    sums = series.withColumns(
        {
            "n_months": count("*").over(window).cast("int"),
            "_sum": F.sum(revenue).over(window),
            "_moment": F.sum(col("t") * revenue).over(window),
        }
    )
    return sums.withColumns(
        {
            "mean_revenue": col("_sum") / col("n_months"),
            "slope": try_divide(
                col("_moment") - _mean_t() * col("_sum"), _sum_of_squares_t()
            ),
        }
    ).drop("_sum", "_moment")


def _with_fit_statistics(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each series' trend line and fit statistics to its rows. Undefined values are null."""
    revenue = col("total_revenue")
    n = col("n_months")
    window = Window.partitionBy(*keys)
    # Sum the squared residuals directly. Subtracting large sums of squares would leave
    # floating-point error even for a perfect fit.
    ss_residual = F.sum((revenue - _trend_value_at(col("t"))) ** 2).over(window)
    ss_total = F.sum((revenue - col("mean_revenue")) ** 2).over(window)
    fitted = _with_trend_line(series, window).withColumns(
        {
            "residual_std": when(n > 2, sqrt(ss_residual / (n - 2))),
            "r_value": col("slope") * sqrt(try_divide(_sum_of_squares_t(), ss_total)),
        }
    )
    return fitted.withColumn(
        "slope_std_err", try_divide("residual_std", sqrt(_sum_of_squares_t()))
    )


def _is_last_month() -> Column:
    return col("t") == col("n_months") - 1


def _forecast_columns(t: Column, interval: str) -> dict[str, Column]:
    if interval not in ("slope", "prediction"):
        raise ValueError(f"The interval is 'slope' or 'prediction', not {interval!r}.")
    std_error = col("slope_std_err" if interval == "slope" else "residual_std")
    leverage = 1 / col("n_months") + try_divide(
        (t - _mean_t()) ** 2, _sum_of_squares_t()
    )
    half_width = Z_95 * std_error * sqrt(1 + leverage)
    return {
        "forecast": _clip_at_zero(_trend_value_at(t)),
        "ci_lower": _clip_at_zero(_trend_value_at(t) - half_width),
        "ci_upper": _trend_value_at(t) + half_width,
    }


def _check_periods(periods: int) -> None:
    if periods < 1:
        raise ValueError("A forecast needs at least one period.")


def fit_trend(
    orders: DataFrame, keys: Sequence[str] = (), gaps: str = "skip"
) -> DataFrame:
    """Fit a least-squares line to monthly revenue, with its correlation and p-value."""
    stat_cols = ("n_months", "slope", "intercept", "r_value", "slope_std_err")
    fits = (
        _with_fit_statistics(monthly_series(orders, keys, gaps), keys)
        .withColumn("intercept", _trend_value_at(lit(0)))
        .groupBy(*keys)
        .agg(*(first(name).alias(name) for name in stat_cols))
        .fillna(0, ["n_months"])
    )
    t_statistic = try_divide("slope", "slope_std_err")
    p_value = student_p_value(t_statistic, col("n_months").cast("double") - 2)
    return fits.withColumn("p_value", round_scaled(p_value, 4))


def revenue_forecast(
    orders: DataFrame,
    keys: Sequence[str] = (),
    periods: int = 3,
    interval: str = "slope",
    gaps: str = "skip",
) -> DataFrame:
    """Return unrounded forecasts and interval bounds for each series' next `periods` months.

    `interval='prediction'` gives the standard 95% prediction interval. The dashboard's 'slope'
    interval scales by the slope's standard error instead; it is much narrower and is not a 95%
    interval for monthly revenue. The forecast and the lower bound are clipped at 0.
    """
    _check_periods(periods)
    step = col("step")
    forecast_cols = _forecast_columns(col("t") + step, interval)
    return (
        _with_fit_statistics(monthly_series(orders, keys, gaps), keys)
        .filter(_is_last_month())
        .withColumn("step", explode(sequence(lit(1), lit(periods))))
        .select(
            *keys,
            calendar.month_number_to_label(col("month_no") + step).alias("month"),
            "n_months",
            "slope",
            *(value.alias(name) for name, value in forecast_cols.items()),
        )
    )


def actuals_with_forecast(
    orders: DataFrame,
    keys: Sequence[str] = (),
    periods: int = 3,
    interval: str = "slope",
    gaps: str = "skip",
) -> DataFrame:
    """Return monthly actuals plus the `revenue_forecast` months in whole rupees, for charting.

    In 'actual' rows the forecast equals the revenue, so the chart can draw one continuous line.
    """
    _check_periods(periods)
    step = col("step")
    revenue = col("total_revenue")
    is_actual, t = step == 0, col("t") + step
    forecast_cols = {
        name: round_scaled(value)
        for name, value in _forecast_columns(t, interval).items()
    }
    steps = sequence(lit(0), when(_is_last_month(), periods).otherwise(0))
    return (
        _with_fit_statistics(monthly_series(orders, keys, gaps), keys)
        .withColumn("step", explode(steps))
        .select(
            *keys,
            calendar.month_number_to_label(col("month_no") + step).alias("month"),
            t.alias("t"),
            when(is_actual, "actual").otherwise("forecast").alias("row_type"),
            when(is_actual, revenue).alias("total_revenue"),
            when(is_actual, revenue)
            .otherwise(forecast_cols["forecast"])
            .alias("forecast"),
            when(~is_actual, forecast_cols["ci_lower"]).alias("ci_lower"),
            when(~is_actual, forecast_cols["ci_upper"]).alias("ci_upper"),
            round_scaled(col("r_value") ** 2, 3).alias("r_squared"),
            round_scaled(col("slope"), 2).alias("slope"),
        )
    )


def forecast_highlights(chart_data: DataFrame) -> DataFrame:
    """Return the fit and the first and last forecasts from one series' `actuals_with_forecast`."""
    return (
        chart_data.filter(col("row_type") == "forecast")
        .groupBy("r_squared", "slope")
        .agg(
            F.min("month").alias("next_month"),
            min_by("forecast", "t").alias("next_forecast"),
            F.max("month").alias("outlook_month"),
            max_by("forecast", "t").alias("outlook_forecast"),
        )
    )


def format_forecast(chart_data: DataFrame) -> DataFrame:
    """Format the forecast rows of `actuals_with_forecast` as currency, with a dash for 0 or null."""

    def format_label(name: str) -> Column:
        text = when(col(name) != 0, labels.short_rupees(col(name))).otherwise("—")
        return text.alias(f"{name}_label")

    forecasts = chart_data.filter(col("row_type") == "forecast")
    return forecasts.select(
        "month", *map(format_label, ("forecast", "ci_lower", "ci_upper"))
    )


def backtest(
    orders: DataFrame, keys: Sequence[str] = (), periods: int = 3, min_months: int = 6
) -> DataFrame:
    """Backtest the forecast over an expanding window against a naive last-value baseline.

    Returns the mean absolute error of both, and the forecast's bias, per series and `horizon`.
    """
    _check_periods(periods)
    month_window = Window.partitionBy(*keys).orderBy("t")
    future_actuals = [
        struct(
            lit(horizon).alias("horizon"),
            lead("total_revenue", horizon).over(month_window).alias("actual"),
        )
        for horizon in range(1, periods + 1)
    ]
    actual = col("actual")
    error = _clip_at_zero(_trend_value_at(col("t") + col("horizon"))) - actual
    return (
        _with_trend_line(monthly_series(orders, keys, "fill_all"), month_window)
        .withColumn("outcomes", array(*future_actuals))
        .select("*", inline("outcomes"))
        .filter((col("n_months") >= min_months) & actual.isNotNull())
        .groupBy(*keys, "horizon")
        .agg(
            count("*").alias("forecasts"),
            avg(F.abs(error)).alias("mae"),
            avg(F.abs(col("total_revenue") - actual)).alias("naive_mae"),
            avg(error).alias("bias"),
        )
    )
