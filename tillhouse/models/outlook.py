"""Predict each customer's repeat purchase probability and spend over a future horizon.

The models are trained on features as of one horizon before the cutoff, with labels from the period
between that date and the cutoff. Orders on or after the cutoff are only reported as actuals
alongside the predictions, and never leak into them.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    try_divide,
    when,
)

from tillhouse.functions.measures import sum_where
from tillhouse.models.fitting import fit_linear_predictor, aggregate_weighted_cells
from tillhouse.operators.customers import exclude_guest_orders
from tillhouse.session import checkpoint

# Half-life of the exponential decay used to down-weight older orders in a customer's order rate.
HALF_LIFE_DAYS = 120
# Pseudo-count for shrinking a customer's average order value towards the shop-wide average.
PRIOR_ORDERS = 4


def _customer_aggregates_as_of(as_of_date: date, horizon_days: int) -> Column:
    """Aggregate a customer's orders before `as_of_date` and in the horizon starting on that date."""
    age_days = datediff(lit(as_of_date), "order_date")
    amount = col("amount")
    is_past = age_days > 0
    is_in_horizon = age_days.between(1 - horizon_days, 0)
    return struct(
        F.min(when(is_past, age_days)).alias("recency_days"),
        F.max(when(is_past, age_days)).alias("tenure_days"),
        count_if(is_past).alias("frequency"),
        sum_where(is_past, F.pow(0.5, age_days / HALF_LIFE_DAYS)).alias(
            "recent_orders"
        ),
        sum_where(is_past, amount).alias("past_spend"),
        count_if(is_in_horizon).alias("actual_orders"),
        sum_where(is_in_horizon, amount).alias("actual_spend"),
    )


def _build_training_and_scoring_sets(
    orders: DataFrame, cutoff: date, horizon_days: int
) -> tuple[DataFrame, DataFrame]:
    """Build customer snapshots as of one horizon before the cutoff and at the cutoff, in one pass."""
    snapshot_dates = {"training": cutoff - timedelta(horizon_days), "present": cutoff}
    customers = checkpoint(
        exclude_guest_orders(orders)
        .groupBy("customer_id")
        .agg(
            *(
                _customer_aggregates_as_of(day, horizon_days).alias(name)
                for name, day in snapshot_dates.items()
            )
        )
    )
    training_set, scoring_set = (
        customers.select("customer_id", f"{name}.*").filter(col("frequency") > 0)
        for name in snapshot_dates
    )
    return training_set, scoring_set


def _features() -> list[Column]:
    # Counts use reciprocal transforms, which saturate, so high-volume resellers are not outliers.
    return [
        log1p(col("recency_days") / 30),
        log1p(col("tenure_days") / 30),
        2 / sqrt("frequency"),
        2 / sqrt(col("recent_orders") + 0.5),
        log((col("recent_orders") + 0.1) / col("frequency")),
    ]


def repeat_purchase(
    orders: DataFrame, cutoff: date, horizon_days: int = 90
) -> DataFrame:
    """Predict each existing customer's probability of ordering in the horizon by logistic regression."""
    training_set, scoring_set = _build_training_and_scoring_sets(
        orders, cutoff, horizon_days
    )
    bought_again = (col("actual_orders") > 0).cast("int")
    cells = aggregate_weighted_cells(
        training_set, _features(), bought_again, exposure=lit(1)
    )
    log_odds = fit_linear_predictor(cells, _features(), "binomial")
    return scoring_set.select(
        "customer_id",
        "recency_days",
        "frequency",
        bought_again.alias("bought_again"),
        (1 / (1 + exp(-log_odds))).alias("repeat_probability"),
    )


def customer_value(
    orders: DataFrame,
    cutoff: date,
    horizon_days: int = 90,
    max_rate_ratio: float = 20.0,
) -> DataFrame:
    """Predict each existing customer's spend as expected orders times average order value.

    Expected orders come from a Poisson regression. Their ratio to the recent order rate is capped
    at `max_rate_ratio` in both training and scoring, so a single account that becomes a reseller
    cannot distort the fit.
    """
    training_set, scoring_set = _build_training_and_scoring_sets(
        orders, cutoff, horizon_days
    )
    order_rate = col("recent_orders") + 0.1
    cells = aggregate_weighted_cells(
        training_set, _features(), col("actual_orders"), exposure=order_rate
    )
    capped_cells = cells.withColumn("label", least("label", lit(max_rate_ratio)))
    rate_ratio = exp(fit_linear_predictor(capped_cells, _features(), "poisson"))
    expected_orders = order_rate * least(rate_ratio, lit(max_rate_ratio))
    shop_avg_order_value = scoring_set.agg(
        try_divide(F.sum("past_spend"), F.sum("frequency"))
    ).scalar()
    avg_order_value = (col("past_spend") + PRIOR_ORDERS * shop_avg_order_value) / (
        col("frequency") + PRIOR_ORDERS
    )
    return scoring_set.select(
        "customer_id",
        "past_spend",
        "actual_spend",
        greatest(expected_orders * avg_order_value, lit(0.0)).alias("predicted_spend"),
    )
