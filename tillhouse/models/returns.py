"""Predict the probability that a delivered order is returned."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, width_bucket

from tillhouse.models.fitting import with_hashed_features
from tillhouse.operators.orders import flag_returns
from tillhouse.schemas import INT, LONG, build_schema
from tillhouse.session import checkpoint, create_literal_df

FEATURE_COLUMNS = (
    "category",
    "payment_method",
    "tier",
    "delivery_band",
    "discount_band",
)

# The ridge penalty, as the inverse prior variance of a feature value's effect on the log odds.
PRIOR_PRECISION = 8.0
MIN_PROBABILITY = 1e-6


def _with_features(orders: DataFrame) -> DataFrame:
    return orders.withColumns(
        {
            "delivery_band": width_bucket("delivery_days", lit(2), lit(6), 4),
            "discount_band": width_bucket("discount_pct", lit(5), lit(25), 4),
        }
    )


def get_settled_orders(orders: DataFrame) -> DataFrame:
    """Return delivered and returned orders, labelled with `is_returned`."""
    return flag_returns(orders.filter(col("status").isin("Delivered", "Returned")))


def fit_return_model(settled_orders: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression of returns on category, payment, tier, delivery time, discount."""
    # One pseudo-observation per class keeps the fit defined when a class is absent from the data.
    prior = create_literal_df(
        settled_orders.sparkSession,
        [(0, 1), (1, 1)],
        build_schema(is_returned=INT, count=LONG),
    )
    counts = (
        _with_features(settled_orders).groupBy(*FEATURE_COLUMNS, "is_returned").count()
    )
    training_df = checkpoint(
        with_hashed_features(
            counts.unionByName(prior, allowMissingColumns=True), FEATURE_COLUMNS
        )
    )
    estimator = LogisticRegression(
        labelCol="is_returned",
        weightCol="count",
        regParam=PRIOR_PRECISION / training_df.agg(F.sum("count")).first()[0],
        standardization=False,
        tol=1e-4,
    )
    return estimator.fit(training_df)


def with_return_probability(
    orders: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    """Add `return_probability`, strictly between 0 and 1. Order status is not used."""
    scored = model.transform(
        with_hashed_features(_with_features(orders), FEATURE_COLUMNS)
    )
    probability = least(
        greatest(vector_to_array(col("probability"))[1], lit(MIN_PROBABILITY)),
        lit(1 - MIN_PROBABILITY),
    )
    return scored.select(*orders.columns, probability.alias("return_probability"))


def score_return_risk(orders: DataFrame, cutoff: date) -> DataFrame:
    """Train on settled orders before `cutoff`, and return scores and labels for the later ones."""
    settled_orders = get_settled_orders(orders)
    is_before_cutoff = col("order_date") < cutoff
    model = fit_return_model(settled_orders.filter(is_before_cutoff))
    return with_return_probability(
        settled_orders.filter(~is_before_cutoff), model
    ).select("order_id", "is_returned", "return_probability")
