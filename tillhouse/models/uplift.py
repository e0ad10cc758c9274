"""Estimate the experiment variant's uplift per segment, to prioritize its rollout.

Uplift is measured on log order value and reported in percent. It thus reflects the change in the
typical order, and is robust to a few very large orders.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expm1,
    greatest,
    lit,
    log1p,
    sqrt,
    try_divide,
    when,
)

from tillhouse.models.fitting import with_hashed_features
from tillhouse.operators.experiments import ARMS, in_arm, filter_experiment_orders
from tillhouse.schemas import DOUBLE, build_schema
from tillhouse.session import checkpoint, create_literal_df

PROFILE_COLUMNS = ("age_group", "category", "payment_method", "tier", "traffic_source")

# Ridge strength: a segment's effect is shrunk by half when it has this much weight, which is
# about 10,000 orders. That suits effects of a few percent on order values that vary severalfold.
PRIOR_WEIGHT = 2_500.0


def _compute_arm_contrasts(
    orders: DataFrame, feature_columns: Sequence[str]
) -> DataFrame:
    """Compute the difference in mean log order value (B - A) and its `weight` for each stratum."""
    log_amount = log1p(greatest("amount", lit(0)))
    n_a, n_b = (count_if(in_arm(arm)).cast("double") for arm in ARMS)
    mean_a, mean_b = (avg(when(in_arm(arm), log_amount)) for arm in ARMS)
    return (
        filter_experiment_orders(orders)
        .groupBy(*feature_columns)
        .agg(
            count("*").alias("orders"),
            (mean_b - mean_a).alias("label"),
            (n_a * n_b / (n_a + n_b)).alias("weight"),
        )
    )


def _weighted_mean(value: Column, weight_column: str) -> Column:
    return try_divide(F.sum(value * col(weight_column)), F.sum(weight_column))


def fit_uplift_model(
    orders: DataFrame, feature_columns: Sequence[str] = PROFILE_COLUMNS
) -> LinearRegressionModel:
    """Fit a ridge regression of the difference between arms on the order's features.

    Comparing the arms within each stratum (feature combination) cancels its baseline order value.
    """
    # A weak zero-effect prior keeps the fit defined even if no stratum has both arms.
    prior = create_literal_df(
        orders.sparkSession,
        [(-1, 1e-6), (1, 1e-6)],
        build_schema(label=DOUBLE, weight=DOUBLE),
    )
    contrasts = _compute_arm_contrasts(orders, feature_columns).filter(
        col("weight") > 0
    )
    training_df = checkpoint(
        with_hashed_features(
            contrasts.unionByName(prior, allowMissingColumns=True), feature_columns
        )
    )
    label = col("label")
    label_stddev = sqrt(
        _weighted_mean(label**2, "weight") - _weighted_mean(label, "weight") ** 2
    )
    # Spark defines the penalty per unit of weight, and divides it by the label's standard deviation.
    reg_param = training_df.agg(PRIOR_WEIGHT * label_stddev / F.sum("weight")).first()[
        0
    ]
    estimator = LinearRegression(
        weightCol="weight", regParam=reg_param, standardization=False, maxIter=30
    )
    return estimator.fit(training_df)


def with_predicted_uplift(
    df: DataFrame,
    model: LinearRegressionModel,
    feature_columns: Sequence[str] = PROFILE_COLUMNS,
) -> DataFrame:
    """Add `predicted_uplift_pct` to orders, or to any DataFrame that has the feature columns."""
    scored = model.transform(with_hashed_features(df, feature_columns))
    return scored.select(
        *df.columns, (100 * expm1("prediction")).alias("predicted_uplift_pct")
    )


def uplift_by_segment(
    orders: DataFrame, cutoff: date, feature_columns: Sequence[str] = PROFILE_COLUMNS
) -> DataFrame:
    """Train on orders before `cutoff`, and compare predicted and observed uplift on the holdout.

    Returns one row per segment, sorted by descending predicted uplift. `roll_out_first` flags
    segments whose predicted uplift is both positive and above the overall average.
    """
    is_before_cutoff = col("order_date") < cutoff
    model = fit_uplift_model(orders.filter(is_before_cutoff), feature_columns)
    holdout_df = checkpoint(
        with_predicted_uplift(
            _compute_arm_contrasts(orders.filter(~is_before_cutoff), feature_columns),
            model,
            feature_columns,
        )
    )
    predicted = col("predicted_uplift_pct")
    rollout_threshold = holdout_df.agg(
        greatest(_weighted_mean(predicted, "orders"), lit(0.0))
    ).scalar()
    return (
        holdout_df.unpivot(
            ["orders", "label", "weight", predicted],
            list(feature_columns),
            "dimension",
            "segment",
        )
        .dropna(subset=["segment"])
        .groupBy("dimension", "segment")
        .agg(
            F.sum("orders").alias("held_out_orders"),
            _weighted_mean(predicted, "orders").alias("predicted_uplift_pct"),
            (100 * expm1(_weighted_mean(col("label"), "weight"))).alias(
                "observed_uplift_pct"
            ),
        )
        .withColumn("roll_out_first", predicted > rollout_threshold)
        .orderBy(predicted.desc())
    )
