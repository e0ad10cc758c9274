"""Plans for monthly revenue trends and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.calendar import month_number_to_label
from tillhouse.operators import forecast
from tillhouse.sources.landing import read_orders


def time_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly revenue series used to fit the trend, with a zero-based time index."""
    series = forecast.monthly_series(read_orders(spark, data_dir))
    return series.select(
        month_number_to_label(col("month_no")).alias("month"), "t", "total_revenue"
    )


def revenue_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to monthly revenue and report its correlation and p-value."""
    return forecast.fit_trend(read_orders(spark, data_dir))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate the revenue trend three months ahead, with the dashboard's confidence band."""
    return forecast.revenue_forecast(read_orders(spark, data_dir))


def actuals_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast chart data: monthly actuals plus the three-month forecast."""
    return forecast.actuals_with_forecast(read_orders(spark, data_dir))


def forecast_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecasts one and three months ahead, with the trend's goodness of fit."""
    return forecast.forecast_highlights(actuals_with_forecast(spark, data_dir))


def format_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the three-month forecast and its confidence bounds as currency labels."""
    return forecast.format_forecast(actuals_with_forecast(spark, data_dir))


def forecast_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast three months ahead for products with enough history for a prediction interval."""
    forecasts = forecast.revenue_forecast(
        read_orders(spark, data_dir), ["product_id"], interval="prediction", gaps="fill"
    )
    return forecasts.filter(col("product_id").isNotNull() & (col("n_months") >= 3))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each category's trend forecast against a naive last-month baseline."""
    return forecast.backtest(read_orders(spark, data_dir), ["category"])
