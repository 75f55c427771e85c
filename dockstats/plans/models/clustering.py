"""Cluster stations by their weekday usage profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    avg,
    broadcast,
    col,
    expr,
    lit,
    sqrt,
    zip_with,
)

from dockstats.functions import clock, stock
from dockstats.operators.status import filter_valid_station_ids, observations
from dockstats.sources import inputs
from dockstats.sources.scratch import materialize

_HOURS = range(24)

# With very few stations, k-means can leave a cluster empty, so it is retried with a new seed.
_MAX_STARTS = 10


def build_weekday_profiles(status: DataFrame) -> DataFrame:
    """Build each station's `profile`: its mean fill ratio per hour of day, Monday to Friday.

    Stations without data for all 24 hours are dropped.
    """
    hourly_fills = (expr(f"max(IF(hour = {hour}, fill, NULL))") for hour in _HOURS)
    return (
        filter_valid_station_ids(observations(status))
        .filter(stock.is_usable() & ~clock.is_weekend(col("date")))
        .groupBy("station_id", "hour")
        .agg(avg(stock.fill()).alias("fill"))
        .groupBy("station_id")
        .agg(
            avg("fill").alias("mean_fill"),
            (F.max("fill") - F.min("fill")).alias("daily_swing"),
            array_compact(array(*hourly_fills)).alias("profile"),
        )
        .filter(array_size("profile") == len(_HOURS))
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster profiles with k-means, using each cluster's lowest station id as its id.

    `distance` is the Euclidean distance from a station's profile to its cluster centroid.
    """
    assignments = _assign_clusters(materialize(profiles), num_clusters)
    centroids = assignments.groupBy("cluster").agg(
        F.min("station_id").alias("cluster_id"),
        array(*(avg(col("profile")[hour]) for hour in _HOURS)).alias("centre"),
    )
    squared_diffs = zip_with(
        "profile", "centre", lambda value, mean: (value - mean) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there are at most `num_clusters` centroids.
    return assignments.join(broadcast(centroids), "cluster").select(
        "station_id",
        "mean_fill",
        "daily_swing",
        "cluster_id",
        distance.alias("distance"),
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add a `cluster` column, capping the cluster count at the number of distinct profiles."""
    k = profiles.select("profile").distinct().limit(num_clusters).count()
    if k < 2:
        return profiles.withColumn("cluster", F.hash("profile"))
    features_df = profiles.withColumn("features", array_to_vector(col("profile")))
    for seed in range(_MAX_STARTS):
        model = KMeans(k=k, seed=seed, maxIter=100, predictionCol="cluster").fit(
            features_df
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(features_df).drop("features")
    raise RuntimeError(
        f"k-means left one of {k} clusters empty in {_MAX_STARTS} starts"
    )


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into four usage patterns, such as emptying or filling in the morning."""
    return cluster_profiles(build_weekday_profiles(inputs.raw_status(spark, data_dir)))
