"""Clustering of pickup locations by hourly demand profile, such as office, residential and nightlife patterns."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sqrt,
    struct,
    transform,
    try_element_at,
)

from cabcordon.functions.arithmetic import collection_literal
from cabcordon.functions.vectors import array_literal, squared_distance
from cabcordon.workspace import materialize

_HOURS_PER_DAY = 24

# Round squared distances to this many decimals so that floating-point summation order cannot affect tie-breaking.
_DECIMALS = 12


def hourly_profiles(trips: DataFrame) -> DataFrame:
    """Return the ``trips`` count and ``profile`` (24 hourly shares of pickups) for each non-null ``pickup_loc``."""
    counts = (
        trips.dropna(subset="pickup_loc")
        .groupBy("pickup_loc", F.hour("pickup_time").alias("hour"))
        .count()
    )
    locations = counts.groupBy("pickup_loc").agg(
        F.sum("count").alias("trips"),
        map_from_entries(collect_list(struct("hour", "count"))).alias("by_hour"),
    )
    shares = transform(
        sequence(lit(0), lit(_HOURS_PER_DAY - 1)),
        lambda hour: coalesce(try_element_at("by_hour", hour), lit(0)) / col("trips"),
    )
    return locations.select("pickup_loc", "trips", shares.alias("profile"))


def profile_clusters(trips: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each location's k-means ``cluster``, numbered by lowest location id, and ``distance`` to its centroid.

    Unlike MLlib's k-means, the result is independent of partitioning and has no empty clusters: a missing centroid is
    seeded from the location with the largest trip-weighted squared distance to its nearest centroid. Fewer than
    ``num_clusters`` are returned only if there are fewer distinct profiles.
    """
    profiles = materialize(hourly_profiles(trips), "profiles")
    centroids = np.empty((0, _HOURS_PER_DAY))
    while True:
        while len(centroids) < num_clusters and (
            seed_profile := _find_farthest_profile(profiles, centroids)
        ):
            centroids = np.vstack([centroids, seed_profile])
        previous = centroids
        centroids = _cluster_means(profiles, centroids)
        if centroids.shape == previous.shape and np.allclose(
            centroids, previous, rtol=0, atol=10**-_DECIMALS
        ):
            break

    assignments = _assign_clusters(profiles, centroids)
    min_loc_ids = dict(assignments.groupBy("centre").min("pickup_loc").collect())
    cluster = (
        array_position(
            collection_literal(sorted(min_loc_ids, key=min_loc_ids.get), "array<int>"),
            col("centre"),
        )
        - 1
    )
    return assignments.select(
        "pickup_loc", "trips", cluster.cast("int").alias("cluster"), "distance"
    )


def _assign_clusters(profiles: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the nearest centroid's index (``centre``), exact ``distance`` and rounded squared distance (``misfit``)."""
    sq_distances = transform(
        array_literal(centroids), lambda centroid: squared_distance("profile", centroid)
    )
    candidates = transform(
        sq_distances,
        lambda sq_dist, index: struct(
            F.round(sq_dist, _DECIMALS).alias("misfit"),
            index.alias("centre"),
            sqrt(sq_dist).alias("distance"),
        ),
    )
    return profiles.withColumn("nearest", array_min(candidates)).select(
        *profiles.columns, "nearest.*"
    )


def _find_farthest_profile(
    profiles: DataFrame, centroids: np.ndarray
) -> list[float] | None:
    cost = coalesce("misfit", lit(1.0)) * col("trips")
    farthest = (
        _assign_clusters(profiles, centroids)
        .filter(cost > 0)
        .orderBy(cost.desc(), "pickup_loc")
        .first()
    )
    return farthest.profile if farthest else None


def _cluster_means(profiles: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Return the mean profile of each non-empty cluster."""
    shares = _assign_clusters(profiles, centroids).select(
        "centre", posexplode("profile").alias("hour", "share")
    )
    means = shares.groupBy("centre", "hour").avg("share").collect()
    return np.array([mean for _, _, mean in sorted(means)]).reshape(-1, _HOURS_PER_DAY)
