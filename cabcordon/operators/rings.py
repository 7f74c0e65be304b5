"""Hop distance from each location to the zone, using breadth-first search over edges inferred from short trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from cabcordon.operators.graphs import to_directed_edges, build_undirected_edges
from cabcordon.operators.joins import broadcast_if_small
from cabcordon.operators.zones import add_inside_flags
from cabcordon.workspace import materialize

# Checkpointing truncates the lineage but costs as much as several iterations.
_CHECKPOINT_INTERVAL = 4


def compute_border_rings(
    clean_df: DataFrame, lookup_df: DataFrame, zone_df: DataFrame, max_miles: float = 2
) -> DataFrame:
    """Compute each known location's degree (``neighbours``) and minimum hop count to the zone (``ring``).

    Two locations are adjacent if most trips between them are at most ``max_miles`` long. ``ring`` is null if the
    zone is unreachable.
    """
    pairs_df = build_undirected_edges(
        add_inside_flags(clean_df, lookup_df).filter(
            col("pickup_inside") & col("dropoff_inside")
        ),
        (
            2 * count_if(col("trip_distance") <= max_miles) > count("trip_distance")
        ).alias("is_close"),
    )
    self_loops_df = lookup_df.select(
        "locationid", col("locationid").alias("neighbour"), lit(0).alias("steps")
    )
    adjacency_df = to_directed_edges(
        pairs_df.filter("is_close").drop("is_close")
    ).withColumn("steps", lit(1))
    edges_df = materialize(adjacency_df.unionByName(self_loops_df), "neighbours")

    rings_df = zone_df.withColumn("ring", lit(0))
    search_depth = 0
    max_ring = 0
    while max_ring == search_depth:
        for _ in range(_CHECKPOINT_INTERVAL):
            rings_df = (
                rings_df.join(broadcast_if_small(edges_df), "locationid")
                .groupBy(col("neighbour").alias("locationid"))
                .agg(F.min(col("ring") + col("steps")).alias("ring"))
            )
        rings_df = materialize(rings_df, "rings")
        search_depth += _CHECKPOINT_INTERVAL
        max_ring = rings_df.agg(F.max("ring")).first()[0]

    degrees_df = edges_df.groupBy("locationid").agg(F.sum("steps").alias("neighbours"))
    return degrees_df.join(rings_df, "locationid", "left").select(
        "locationid", "ring", "neighbours"
    )
