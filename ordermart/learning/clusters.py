"""Behavioural user segmentation with k-means."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.models.lifetime_value import (
    recency_frequency_monetary,
    valid_user_orders,
    user_totals,
)
from ordermart.session import checkpoint, run_concurrently
from ordermart.sources import Source, read_table

_FEATURES = ["recency_days", "count_of_orders", "life_time_value"]
_SCALED_FEATURES = [f"scaled_{feature}" for feature in _FEATURES]
_CELLS_PER_STDDEV = 20
# A single k-means initialisation converges to a clearly worse local optimum in about one run in six.
_NUM_INITS = 3


def user_behavior_clusters(
    spark: SparkSession, source: Source, clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster users by recency, frequency and monetary value with k-means, numbering clusters by ascending mean value.

    Features are log-transformed so that a few very large accounts do not form their own cluster, then
    standardised so that each has equal weight.
    """
    totals = checkpoint(
        user_totals(valid_user_orders(read_table(spark, source, "vehicle_orders")))
    )
    users = recency_frequency_monetary(totals)
    if totals.isEmpty():
        return users.withColumn("cluster_id", F.lit(1))

    points = _with_scaled_features(users)
    assigned = points.withColumn(
        "nearest", _nearest_centroid(_fit_centroids(points, clusters, seed))
    )
    means = (
        assigned.groupBy("nearest")
        .agg(F.avg("life_time_value").alias("mean"))
        .collect()
    )
    sorted_clusters = [
        row.nearest for row in sorted(means, key=lambda row: (row.mean, row.nearest))
    ]
    cluster_id = F.array_position(F.lit(sorted_clusters), F.col("nearest")).cast("int")
    return assigned.select(*users.columns, cluster_id.alias("cluster_id"))


def _with_scaled_features(users: DataFrame) -> DataFrame:
    log_features = [
        F.log1p(F.greatest(F.col(feature).cast("double"), F.lit(0.0)))
        for feature in _FEATURES
    ]
    moments = users.agg(
        *(F.array(F.avg(value), F.stddev_pop(value)) for value in log_features)
    ).first()
    scaled = [
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, (mean, stddev) in zip(log_features, moments)
    ]
    return users.withColumns(dict(zip(_SCALED_FEATURES, scaled)))


def _fit_centroids(
    points: DataFrame, clusters: int, seed: int
) -> list[Sequence[float]]:
    """Bin users into a fine grid and fit k-means on the cell means, weighted by user count.

    Every user contributes to the fit, but the cost per iteration scales with the number of cells rather than users.
    """
    cells = points.groupBy(
        *(F.floor(F.col(feature) * _CELLS_PER_STDDEV) for feature in _SCALED_FEATURES)
    ).agg(
        array_to_vector(F.array(*map(F.avg, _SCALED_FEATURES))).alias("features"),
        F.count("*").alias("users"),
    )
    cells = checkpoint(cells.select("features", "users"))
    first_cells = cells.take(clusters + 1)
    if len(first_cells) <= clusters:
        return [cell.features for cell in first_cells]
    seeds = range(seed, seed + _NUM_INITS)
    estimators = [
        KMeans(k=clusters, weightCol="users", seed=init_seed, maxIter=100, tol=0.01)
        for init_seed in seeds
    ]
    models = run_concurrently(
        points.sparkSession, [partial(estimator.fit, cells) for estimator in estimators]
    )
    return min(models, key=lambda model: model.summary.trainingCost).clusterCenters()


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    distances = F.array(
        *(
            sum(
                (F.col(feature) - float(coord)) ** 2
                for feature, coord in zip(_SCALED_FEATURES, centroid)
            )
            for centroid in centroids
        )
    )
    return F.array_position(distances, F.array_min(distances)).cast("int")
