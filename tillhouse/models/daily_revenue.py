"""Daily revenue trends and forecasts that are robust to outliers from sale days and bulk orders."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    struct,
    try_divide,
)
from pyspark.sql.types import ArrayType

from tillhouse import kernels
from tillhouse.functions import measures
from tillhouse.operators.joins import join_null_safe
from tillhouse.schemas import DOUBLE, INT, LONG, extend_schema
from tillhouse.session import checkpoint

# Half-life of the exponential decay used to down-weight older days.
HALF_LIFE_DAYS = 60
# Shrinkage prior: with this many recent orders, a category's own trend and weekday factors get the
# same weight as the shop-wide estimates.
PRIOR_ORDERS = 1_000


def fit_robust_trend(orders: DataFrame, group_col: str = "city") -> DataFrame:
    """Fit a least-absolute-deviations trend line to each group's daily revenue.

    Every series spans the table's full date range, starting at t = 0, with days without orders
    filled with 0. Orders are pre-aggregated, so a task only loads one group's daily totals at a time.
    """
    date_range = orders.agg(array(F.min("order_date"), F.max("order_date"))).scalar()
    daily_revenue = (
        orders.groupBy(group_col, "order_date")
        .agg(measures.total_revenue())
        .withColumn("span", date_range)
        .select(
            group_col,
            "total_revenue",
            datediff("order_date", col("span")[0]).alias("t"),
            (datediff(col("span")[1], col("span")[0]) + 1).alias("n_days"),
        )
    )
    output_schema = extend_schema(
        daily_revenue.select(group_col).schema,
        n_days=INT,
        total_revenue=LONG,
        intercept=DOUBLE,
        slope=DOUBLE,
        abs_error=DOUBLE,
    )

    def fit_group(group: pd.DataFrame) -> pd.DataFrame:
        series = np.zeros(group["n_days"].iloc[0])
        series[group["t"]] = group["total_revenue"]
        trend = kernels.fit_lad_line(series)
        row = (
            group[group_col].iloc[0],
            len(series),
            group["total_revenue"].sum(),
            *trend,
        )
        return pd.DataFrame([row], columns=output_schema.names)

    return daily_revenue.groupBy(group_col).applyInPandas(fit_group, output_schema)


def _fit_categories(history: DataFrame, half_life_days: float) -> DataFrame:
    """Fit each category's daily order `level`, `slope` and weekday `factors`, with decayed totals."""
    output_schema = extend_schema(
        history.select("category").schema,
        level=DOUBLE,
        slope=DOUBLE,
        factors=ArrayType(DOUBLE),
        recent_orders=DOUBLE,
        recent_revenue=DOUBLE,
    )

    def fit_category(days: pd.DataFrame) -> pd.DataFrame:
        order_counts = np.zeros(-days["day"].min())
        order_counts[days["day"]] = days["total_orders"]
        params = kernels.fit_weekly_seasonality(order_counts, half_life_days)
        decayed_totals = (
            0.5 ** (-days["day"] / half_life_days)
            @ days[["total_orders", "total_revenue"]]
        )
        return pd.DataFrame(
            [(days["category"].iloc[0], *params, *decayed_totals)],
            columns=output_schema.names,
        )

    return checkpoint(
        history.groupBy("category").applyInPandas(fit_category, output_schema)
    )


def forecast_daily_revenue(
    orders: DataFrame,
    days: int = 28,
    hold_out: bool = True,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast each category's revenue for `days` days as expected orders times average order value.

    Each category's trend and weekday factors are fitted on its full history with exponentially
    decaying weights, then shrunk towards the shop-wide estimates, more strongly for categories with
    fewer orders. With `hold_out`, the last `days` days are excluded from training and forecast
    instead, so the predictions can be evaluated against `actual_revenue`.
    """
    daily_sales = checkpoint(
        orders.groupBy("category", "order_date").agg(
            measures.total_orders(), measures.total_revenue()
        )
    )
    forecast_start = date_add(
        daily_sales.agg(F.max("order_date")).scalar(), 1 - days if hold_out else 1
    )
    daily_sales = daily_sales.withColumn("day", datediff("order_date", forecast_start))
    day = col("day")
    level = col("level")
    recent_orders = col("recent_orders")
    category_params = _fit_categories(daily_sales.where(day < 0), half_life_days)

    def normalise_by_total_level(metric: Column, default: float) -> Column:
        return coalesce(try_divide(F.sum(metric), F.sum(level)), lit(default))

    shop_factors = (
        normalise_by_total_level(level * col("factors")[i], 1)
        for i in range(kernels.DAYS_PER_WEEK)
    )
    shop_growth = normalise_by_total_level(col("slope"), 0).alias("growth")
    shop_prior = (
        category_params.where(level > 0)
        .agg(struct(shop_growth, array(*shop_factors).alias("factors")))
        .scalar()
    )

    category_weight = recent_orders / (recent_orders + PRIOR_ORDERS)
    weekday = day % kernels.DAYS_PER_WEEK
    slope = (
        category_weight * col("slope")
        + (1 - category_weight) * level * shop_prior["growth"]
    )
    weekday_factor = (
        category_weight * col("factors")[weekday]
        + (1 - category_weight) * shop_prior["factors"][weekday]
    )
    expected_orders = greatest(level + slope * day, lit(0.0)) * weekday_factor
    avg_order_value = greatest(try_divide("recent_revenue", recent_orders), lit(0.0))
    forecast_days = category_params.withColumn(
        "day", explode(sequence(lit(0), lit(days - 1)))
    )
    return join_null_safe(
        forecast_days, daily_sales.where(day >= 0), ["category", "day"], "left"
    ).select(
        "category",
        date_add(forecast_start, day).alias("forecast_date"),
        coalesce("total_revenue", lit(0)).alias("actual_revenue"),
        (expected_orders * avg_order_value).alias("predicted_revenue"),
    )
