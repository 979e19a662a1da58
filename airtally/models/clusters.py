"""Cluster province-days by their hourly load profile."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    sqrt,
    struct,
    transform,
    zip_with,
)

from airtally.functions.clock import hour_of_day
from airtally.session import run_concurrently
from airtally.storage.scratch import materialize

_HOURS = range(24)
_NUM_STARTS = 8


def build_load_profiles(timed_orders: DataFrame, min_orders: int) -> DataFrame:
    """Build a load profile for each province and day with at least `min_orders` orders.

    `shape` holds the fraction of orders that start in each of the 24 hours.
    """
    hour = hour_of_day(col("start_ms")).alias("hour_of_day")
    profile = transform(
        lit(list(_HOURS)), lambda h: coalesce(col("hours")[h], lit(0)) / col("total")
    )
    return (
        timed_orders.groupBy("province", "day", hour)
        .count()
        .groupBy("province", "day")
        .agg(
            F.sum("count").alias("total"),
            map_from_entries(collect_list(struct("hour_of_day", "count"))).alias(
                "hours"
            ),
        )
        .filter(col("total") >= min_orders)
        .withColumn("shape", profile)
        .drop("hours")
    )


def cluster_load_profiles(
    profiles: DataFrame, num_clusters: int, seed: int
) -> DataFrame:
    """Replace `shape` with `cluster_no` and the Euclidean `distance` to that cluster's centroid.

    k-means only finds a local optimum, so run it to convergence from several seeds and keep the lowest-cost model.
    """
    sorted_profiles = materialize(profiles.sortWithinPartitions("province", "day"))
    points = sorted_profiles.withColumn("features", array_to_vector("shape"))
    if points.isEmpty():
        null_columns = {
            "cluster_no": lit(None).cast("int"),
            "distance": lit(None).cast("double"),
        }
        return points.withColumns(null_columns).drop("shape", "features")

    estimators = [
        KMeans(
            k=num_clusters,
            seed=seed * _NUM_STARTS + run_index,
            maxIter=300,
            tol=0.0,
            predictionCol="label",
        )
        for run_index in range(_NUM_STARTS)
    ]
    models = run_concurrently(
        profiles.sparkSession,
        [partial(estimator.fit, points) for estimator in estimators],
    )
    labelled = (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(points)
        .drop("features")
    )

    centroids = labelled.groupBy("label").agg(
        array(*(avg(col("shape")[h]) for h in _HOURS)).alias("mean")
    )
    squared_diffs = zip_with(
        "shape", "mean", lambda value, mean: (value - mean) * (value - mean)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return (
        labelled.join(centroids, "label")
        .withColumns({"cluster_no": col("label"), "distance": distance})
        .drop("label", "shape", "mean")
    )
