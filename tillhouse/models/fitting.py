"""Shared feature engineering and model fitting helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, floor, lit

from tillhouse.session import checkpoint

NUM_HASHED_FEATURES = 2**13

# Numeric features are log-scaled, so a cell groups values within roughly 25% of each other.
CELL_WIDTH = 0.25


def with_hashed_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a one-hot `features` vector. Hashing needs no vocabulary and handles null or unseen values."""
    hasher = FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES,
        inputCols=list(columns),
        categoricalCols=list(columns),
        outputCol="features",
    )
    return hasher.transform(df)


def aggregate_weighted_cells(
    df: DataFrame, features: Sequence[Column], outcome: Column, exposure: Column
) -> DataFrame:
    """Bin rows by feature values into weighted cells, with outcome per unit of exposure as `label`."""
    cells = df.groupBy(*(floor(feature / CELL_WIDTH) for feature in features)).agg(
        array_to_vector(array(*map(avg, features))).alias("features"),
        (F.sum(outcome) / F.sum(exposure)).alias("label"),
        F.sum(exposure).alias("weight"),
    )
    return checkpoint(cells.select("features", "label", "weight"))


def fit_linear_predictor(
    cells: DataFrame, features: Sequence[Column], family: str
) -> Column:
    """Fit a GLM to the output of `aggregate_weighted_cells` and return its linear predictor.

    The predictor is a column expression over the features, or 0 if there are no training rows.
    """
    if cells.isEmpty():
        return lit(0.0)
    model = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=1e-3, tol=1e-3
    ).fit(cells)
    terms = (
        feature * float(coef) for feature, coef in zip(features, model.coefficients)
    )
    return sum(terms, lit(model.intercept))
