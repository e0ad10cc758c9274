"""NumPy kernels that run on executors, over chunks whose size Spark has already bounded.

This module is pickled by value, so executors need NumPy, pandas and Arrow but not this package.
It must therefore not import anything from the package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Arrow batches default to 10,000 rows, so union-find runs on about two million edges at a time.
BATCHES_PER_CHUNK = 200

RESAMPLE_SCHEMA = (
    "metric string, resample int, n_a long, n_b long, sum_a double, sum_b double"
)

# Enough bisection steps to narrow the slope interval beyond double precision.
SLOPE_BISECTIONS = 70

DAYS_PER_WEEK = 7
SEASONALITY_ITERATIONS = 15
# Ridge penalty that keeps the slope near 0 until about two weeks of data are available.
SLOPE_PENALTY = 250


def local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the smallest node in its connected component, per chunk of edges (`a`, `b`)."""
    while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        nodes, endpoints = np.unique(
            [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        yield pa.record_batch({"node": nodes, "root": nodes[parent]})


def poisson_resamples(
    shard_pdf: pd.DataFrame, num_resamples: int, seed: int
) -> pd.DataFrame:
    """Compute each arm's count and sum per Poisson bootstrap resample of one shard of value counts.

    Resample 0 is the observed data.
    """
    rng = np.random.default_rng([seed, shard_pdf["shard"].iloc[0]])
    results = []
    for metric, metric_pdf in shard_pdf.sort_values("value").groupby("metric"):
        result = {"metric": metric, "resample": np.arange(num_resamples + 1)}
        for arm in ("a", "b"):
            arm_pdf = metric_pdf[metric_pdf[arm] > 0]
            counts = arm_pdf[arm].to_numpy()
            weights = np.vstack(
                [counts, rng.poisson(counts, (num_resamples, len(counts)))]
            )
            result[f"n_{arm}"] = weights.sum(axis=1)
            result[f"sum_{arm}"] = (weights * arm_pdf["value"].to_numpy()).sum(axis=1)
        results.append(pd.DataFrame(result))
    return pd.concat(results)


def fit_lad_line(series: np.ndarray) -> tuple[float, float, float]:
    """Fit a least absolute deviations line to (t, series[t]).

    Returns the intercept, slope and total absolute error. For a given slope, the optimal intercept
    is the median of the detrended series. The error is then convex in the slope, so bisecting on
    the sign of its derivative finds the minimum.
    """
    t, half = np.arange(len(series)), len(series) // 2
    high = float(np.ptp(series))
    low = -high
    for _ in range(SLOPE_BISECTIONS):
        slope = (low + high) / 2
        residual_order = np.argpartition(series - slope * t, half)
        if residual_order[:half].sum() < residual_order[len(series) - half :].sum():
            low = slope
        else:
            high = slope
    detrended = series - slope * t
    intercept = float(np.median(detrended))
    return intercept, slope, float(np.abs(detrended - intercept).sum())


def fit_weekly_seasonality(
    counts: np.ndarray, half_life: float
) -> tuple[float, float, np.ndarray]:
    """Fit a linear trend with multiplicative weekday seasonality to daily counts.

    Returns the level, slope and weekday factors. Time 0 is the day after the last observation, and
    the factors start on that weekday. Weights decay exponentially with a half-life of `half_life`
    days, and outliers such as sale days are sharply downweighted.
    """
    t = np.arange(-len(counts), 0)
    weekday = t % DAYS_PER_WEEK
    decay = 0.5 ** (-t / half_life)
    weights, factors = decay, np.ones(DAYS_PER_WEEK)
    for _ in range(SEASONALITY_ITERATIONS):
        design = factors[weekday] * np.array([np.ones(len(t)), t])
        gram_matrix = (design * weights) @ design.T + np.diag([0, SLOPE_PENALTY])
        level, slope = np.linalg.lstsq(gram_matrix, (design * weights) @ counts)[0]
        trend = np.maximum(level + slope * t, 0)
        observed, expected = (
            np.bincount(weekday, weights * x, DAYS_PER_WEEK) for x in (counts, trend)
        )
        factors = np.divide(
            observed, expected, out=np.ones(DAYS_PER_WEEK), where=expected > 0
        )
        scaled_residuals = np.abs(counts - trend * factors[weekday]) / np.sqrt(
            trend + 1
        )
        weights = decay / (
            1 + (scaled_residuals / max(3, 4 * np.median(scaled_residuals))) ** 8
        )
        factors /= factors.mean() or 1
    return max(float(level), 0.0), float(slope), factors
