"""Customer segmentation with k-means, as an alternative to the fixed RFM rules."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    datediff,
    floor,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
    unix_date,
    when,
)

from tillhouse.operators.rfm import customer_activity
from tillhouse.session import checkpoint, run_concurrently

FEATURE_COLUMNS = ("x_recency", "x_frequency", "x_monetary")

# In standard deviations. A grid cell is much smaller than a cluster, so it can be treated as a
# single point.
CELL_WIDTH = 0.15

Centroid = Sequence[float]


def _standardise_features(customers: DataFrame) -> DataFrame:
    """Add `recency_days` and the three z-scored feature columns. Constant features are set to 0."""
    raw_features = (
        -unix_date("last_order_date"),
        log("frequency"),
        log1p(greatest("monetary", lit(0))),
    )
    latest_order_date, *feature_stats = customers.agg(
        F.max("last_order_date"),
        *(
            array(avg(x), when(F.min(x) < F.max(x), stddev_pop(x)))
            for x in raw_features
        ),
    ).first()
    scaled_features = {
        name: (x - mean) / stddev if stddev else lit(0.0)
        for name, x, (mean, stddev) in zip(FEATURE_COLUMNS, raw_features, feature_stats)
    }
    recency = datediff(lit(latest_order_date), "last_order_date") + 1
    return customers.withColumns({"recency_days": recency, **scaled_features})


def _aggregate_grid_cells(points: DataFrame) -> DataFrame:
    cells = points.groupBy(
        *(floor(col(name) / CELL_WIDTH) for name in FEATURE_COLUMNS)
    ).agg(array(*map(avg, FEATURE_COLUMNS)).alias("centre"), count("*").alias("weight"))
    # Sort so that a given seed picks the same initial centroids regardless of input row order.
    sorted_cells = cells.sortWithinPartitions("centre")
    return checkpoint(
        sorted_cells.select(array_to_vector(col("centre")).alias("features"), "weight")
    )


def _fit_centroids(
    points: DataFrame, num_clusters: int, num_restarts: int, seed: int
) -> list[Centroid]:
    cells = _aggregate_grid_cells(points)
    if cells.count() < 2:
        # K-means is undefined for a single point, and standardised features have zero mean.
        return [[0.0] * len(FEATURE_COLUMNS)]
    # An extreme outlier can consume a whole initialisation step, so allow one step per centroid.
    params = {
        "k": num_clusters,
        "initSteps": num_clusters,
        "weightCol": "weight",
        "tol": 0.02,
    }
    estimators = [
        KMeans(**params, maxIter=40, seed=seed + restart)
        for restart in range(num_restarts)
    ]
    models = run_concurrently(
        points.sparkSession,
        *(partial(estimator.fit, cells) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _assign_nearest_centroid(
    points: DataFrame, centroids: Sequence[Centroid]
) -> DataFrame:
    """Add the index of the nearest centroid (`centre`) and the squared `distance` to it."""
    candidates = [
        struct(
            sum(
                (col(name) - coord) ** 2
                for name, coord in zip(FEATURE_COLUMNS, centroid)
            ).alias("distance"),
            lit(index).alias("centre"),
        )
        for index, centroid in enumerate(centroids)
    ]
    return points.withColumn("nearest", array_min(array(*candidates))).select(
        "*", "nearest.*"
    )


def cluster_customers(
    orders: DataFrame, num_clusters: int = 6, num_restarts: int = 10, seed: int = 0
) -> DataFrame:
    """Assign each customer a `cluster_no`, numbered from 1 in descending order of mean spend.

    The features are recency, log frequency and log spend. Customers with identical features share
    a cluster. Fewer than `num_clusters` clusters are returned only if there are fewer distinct
    feature vectors.
    """
    points = _standardise_features(checkpoint(customer_activity(orders)))
    centroids = _fit_centroids(points, num_clusters, num_restarts, seed)
    while True:
        assignments = _assign_nearest_centroid(points, centroids)
        outlier = F.max(
            struct("distance", array(*FEATURE_COLUMNS).alias("point"))
        ).alias("outlier")
        cluster_stats = (
            assignments.groupBy("centre")
            .agg(avg("monetary").alias("spend"), outlier)
            .collect()
        )
        max_distance, farthest_point = max(
            (row.outlier for row in cluster_stats), default=(0, None)
        )
        if len(cluster_stats) == num_clusters or max_distance == 0:
            break
        # K-means can leave a cluster empty. Reseed it with the point farthest from its centroid.
        centroids = [centroids[row.centre] for row in cluster_stats] + [farthest_point]

    clusters_by_spend = [
        row.centre
        for row in sorted(cluster_stats, key=lambda row: (-row.spend, row.centre))
    ]
    cluster_no = array_position(
        lit(clusters_by_spend).cast("array<int>"), col("centre")
    ).cast("int")
    return assignments.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        cluster_no.alias("cluster_no"),
    )
