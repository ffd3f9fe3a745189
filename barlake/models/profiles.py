"""Cluster instruments by their intraday trading profiles."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    floor,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    transform,
    zip_with,
)

from barlake.functions.building import array_literal, compute_once
from barlake.models.vectors import array_sum
from barlake.operators.bars import filter_timed_bars
from barlake.operators.numbering import number_rows
from barlake.workspace import checkpoint

_HOURS = 24

Centroids = dict[int, np.ndarray]


def build_trading_profiles(bars: DataFrame, min_bars: int = 20) -> DataFrame:
    """Compute each instrument's number of ``bars``, ``mean_hour`` and ``profile`` (fraction of bars per hour of day)."""
    hour, count = col("hour"), col("count")
    hourly_counts = (
        filter_timed_bars(bars)
        .groupBy("isin", floor(col("minute") / 60).alias("hour"))
        .count()
    )
    instruments = hourly_counts.groupBy("isin").agg(
        F.sum(count).alias("bars"),
        (F.sum(hour * count) / F.sum(count)).alias("mean_hour"),
        map_from_entries(collect_list(struct(hour, count))).alias("by_hour"),
    )
    hours_of_day = sequence(lit(0), lit(_HOURS - 1))
    profile = transform(
        hours_of_day, lambda h: coalesce(col("by_hour")[h], lit(0)) / col("bars")
    )
    return instruments.filter(col("bars") >= min_bars).select(
        "isin", "bars", "mean_hour", profile.alias("profile")
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 4, tolerance: float = 0.01
) -> DataFrame:
    """Cluster profiles with k-means and return each one's ``cluster_no`` and distance to its centroid.

    Clusters are initialised as equal-sized buckets ordered by ``mean_hour``, which MLlib's k-means does not
    support. This makes the result deterministic and never worse than the initial bucketing. Iteration stops
    once the fraction of instruments that would be reassigned is at most ``tolerance``.
    """
    ranked = checkpoint(number_rows(profiles, ["mean_hour", "isin"]))
    n_profiles = ranked.count()
    assignment = _ntile(col("row_no"), n_profiles, n_clusters)
    centroids, _ = _update_centroids(ranked, assignment, assignment)
    while centroids:
        nearest_cluster = array_min(_squared_distances(centroids))["cluster_no"]
        next_centroids, n_reassigned = _update_centroids(
            ranked, nearest_cluster, assignment
        )
        if n_reassigned <= tolerance * n_profiles:
            break
        assignment = nearest_cluster
        centroids = next_centroids

    assigned_distance = F.filter(
        _squared_distances(centroids),
        lambda entry: entry["cluster_no"] == col("cluster_no"),
    )
    return ranked.withColumn("cluster_no", assignment).select(
        "isin",
        "bars",
        "cluster_no",
        sqrt(assigned_distance[0]["squared"]).alias("centre_distance"),
    )


def _ntile(row_no: Column, n_rows: int, n_buckets: int) -> Column:
    """Assign row numbers 1 to ``n_rows`` to equal-sized, zero-based buckets. Earlier buckets take the remainder."""
    bucket_size, remainder = divmod(n_rows, n_buckets)
    bucket_ends = [
        bucket * bucket_size + min(bucket, remainder) for bucket in range(1, n_buckets)
    ]
    return sum(((row_no > end).cast("int") for end in bucket_ends), lit(0))


def _update_centroids(
    profiles: DataFrame, assignment: Column, previous_assignment: Column
) -> tuple[Centroids, int]:
    """Return each cluster's centroid and the number of profiles that changed cluster."""
    clusters = (
        profiles.select(
            "profile",
            previous_assignment.alias("before"),
            compute_once(assignment).alias("cluster_no"),
        )
        .groupBy("cluster_no")
        .agg(
            array(*[expr(f"avg(profile[{hour}])") for hour in range(_HOURS)]).alias(
                "centre"
            ),
            count_if(col("cluster_no") != col("before")).alias("moved"),
        )
        .collect()
    )
    return {row.cluster_no: np.array(row.centre) for row in clusters}, sum(
        row.moved for row in clusters
    )


def _squared_distances(centroids: Centroids) -> Column:
    """Build an array of structs holding the profile's ``squared`` distance to each centroid and its ``cluster_no``."""
    cluster_ids = sorted(centroids)

    def squared_distance(cluster_id: Column, centroid: Column) -> Column:
        squared_diffs = zip_with(
            "profile", centroid, lambda value, mean: (value - mean) * (value - mean)
        )
        return struct(
            array_sum(squared_diffs).alias("squared"), cluster_id.alias("cluster_no")
        )

    centroid_array = array_literal(
        [centroids[cluster_id].tolist() for cluster_id in cluster_ids], "array<double>"
    )
    return zip_with(array_literal(cluster_ids, "int"), centroid_array, squared_distance)
