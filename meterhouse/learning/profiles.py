"""Cluster zones by their hourly pickup distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    collect_set,
    expr,
    lit,
    max_by,
    sort_array,
    when,
    zip_with,
)

from meterhouse.sources.scratch import materialize

_HOURS = range(24)


def cluster_zones(
    fact: DataFrame, clusters: int = 4, min_trips: int = 20, seed: int = 7
) -> DataFrame:
    """Run k-means on the 24 hourly pickup shares of each zone with at least `min_trips` trips.

    Clusters are numbered in order of their lowest zone key. Fewer than `clusters` are returned only
    if there are too few distinct profiles.
    """
    shares = ", ".join(
        f"sum(IF(pickup_hour = {hour}, count, 0)) / sum(count)" for hour in _HOURS
    )
    profiles = materialize(
        fact.groupBy(col("pickup_zone_key").alias("zone_key"), "pickup_hour")
        .count()
        .groupBy("zone_key")
        .agg(
            F.sum("count").alias("trips"),
            expr("int(min_by(pickup_hour, struct(-count, pickup_hour)))").alias(
                "peak_hour"
            ),
            expr(f"array({shares})").alias("profile"),
        )
        .filter(col("trips") >= min_trips)
        .orderBy("zone_key"),
        "profiles",
    )
    return _format_cluster_assignments(_assign_clusters(profiles, clusters, seed))


def _assign_clusters(profiles: DataFrame, clusters: int, seed: int) -> DataFrame:
    """Add a cluster `label`, capping the cluster count at the number of distinct profiles."""
    k = min(clusters, profiles.select("profile").distinct().count())
    if k < 2:
        return profiles.withColumn("label", lit(0))
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    model = KMeans(k=k, seed=seed, predictionCol="label").fit(vectors)
    labelled = model.transform(vectors).drop("features")
    # K-means may leave clusters empty. Reseed each with the profile farthest from its centroid.
    n_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
    for new_label in range(n_nonempty - k, 0):
        outlier = (
            _with_centroid_distances(labelled)
            .agg(max_by("profile", "squared_distance"))
            .first()[0]
        )
        is_outlier = col("profile") == lit(outlier)
        labelled = labelled.withColumn(
            "label", when(is_outlier, new_label).otherwise(col("label"))
        )
    return labelled


def _with_centroid_distances(labelled: DataFrame) -> DataFrame:
    means = ", ".join(f"avg(profile[{hour}])" for hour in _HOURS)
    centroids = labelled.groupBy("label").agg(
        F.min("zone_key").alias("lowest_zone"), expr(f"array({means})").alias("centre")
    )
    squared_diffs = zip_with(
        "profile", "centre", lambda x, mean: (x - mean) * (x - mean)
    )
    return labelled.join(centroids, "label").withColumn(
        "squared_distance", aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
    )


def _format_cluster_assignments(labelled: DataFrame) -> DataFrame:
    zones = _with_centroid_distances(labelled)
    cluster_order = zones.agg(sort_array(collect_set("lowest_zone"))).scalar()
    cluster_no = (array_position(cluster_order, col("lowest_zone")) - 1).cast("int")
    return zones.select(
        "zone_key",
        "trips",
        "peak_hour",
        cluster_no.alias("cluster_no"),
        "squared_distance",
    )
