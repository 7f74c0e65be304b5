"""Detect travel markets as communities in the location graph, using iterative modularity optimisation."""

from itertools import count

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from cabcordon.functions.arithmetic import sum_or_zero, uniform_hash
from cabcordon.operators.graphs import to_directed_edges, build_undirected_edges
from cabcordon.operators.joins import broadcast_if_small
from cabcordon.workspace import materialize


def detect_travel_communities(
    clean: DataFrame, lookup: DataFrame, min_gain: float = 1e-4
) -> DataFrame:
    """Group locations into communities with mostly internal trips, each labelled with its smallest location id.

    Communities are initialised from boroughs. Locations then move to their most strongly connected community until
    no move improves modularity by more than ``min_gain``. Simultaneous moves can cancel out, so an iteration is
    accepted only if modularity improves. Otherwise it is retried with half the moves, down to the single best move,
    which is always an improvement.
    """
    edges = materialize(
        to_directed_edges(build_undirected_edges(clean, F.count("*").alias("weight"))),
        "links",
    )
    total_weight = edges.agg(F.sum("weight")).first()[0] or 1
    assignments = (
        edges.groupBy("locationid")
        .agg(F.sum("weight").alias("trips"))
        .join(broadcast_if_small(lookup), "locationid", "left")
        .select("locationid", "trips", _min_member_id("borough"))
    )

    moves, summary = _find_best_moves(assignments, edges, total_weight)
    sample_fraction = 1.0
    for attempt in count():
        if summary.top_gain is None or summary.top_gain <= min_gain:
            break
        is_sampled = uniform_hash("locationid", lit(attempt)) < sample_fraction
        should_move = (col("gain") > min_gain) & (
            is_sampled | (col("locationid") == summary.top_location)
        )
        community = (
            when(should_move, col("best"))
            .otherwise(col("community"))
            .alias("community")
        )
        new_moves, new_summary = _find_best_moves(
            moves.select("locationid", "trips", community), edges, total_weight
        )
        if new_summary.modularity > summary.modularity + min_gain / 2:
            moves, summary = new_moves, new_summary
        else:
            sample_fraction /= 2
    return moves.select("locationid", "trips", _min_member_id("community"))


def _min_member_id(group_col: str) -> Column:
    return F.min("locationid").over(Window.partitionBy(group_col)).alias("community")


def _find_best_moves(
    assignments: DataFrame, edges: DataFrame, total_weight: int
) -> tuple[DataFrame, Row]:
    """Return each location's ``best`` alternative community and its modularity ``gain``, plus a summary row."""
    assignments = assignments.withColumn(
        "volume", F.sum("trips").over(Window.partitionBy("community"))
    )
    neighbours = assignments.drop("trips").toDF(
        "neighbour", "candidate", "candidate_volume"
    )
    candidate_weights = (
        edges.join(neighbours, "neighbour")
        .groupBy("locationid", "candidate", "candidate_volume")
        .agg(F.sum("weight").alias("weight"))
    )

    def modularity_term(weight: Column, volume: Column) -> Column:
        """Return observed minus expected edge weight to a community, as a fraction of total edge weight."""
        return (weight - col("trips") * (volume / total_weight)) / total_weight

    is_internal = col("candidate") == col("community")
    internal_weight = sum_or_zero(when(is_internal, col("weight")))
    candidate_score = modularity_term(col("weight"), col("candidate_volume")).alias(
        "attraction"
    )
    best = F.max(when(~is_internal, struct(candidate_score, "candidate")))
    moves = (
        candidate_weights.join(assignments, "locationid")
        .groupBy(*assignments.columns)
        .agg(
            best["candidate"].alias("best"),
            (
                2
                * (
                    best["attraction"]
                    - modularity_term(internal_weight, col("volume") - col("trips"))
                )
            ).alias("gain"),
            modularity_term(internal_weight, col("volume")).alias("modularity"),
        )
    )
    moves = materialize(moves, "moves")
    summary = moves.agg(
        F.sum("modularity").alias("modularity"),
        F.max("gain").alias("top_gain"),
        max_by("locationid", struct("gain", "locationid")).alias("top_location"),
    )
    return moves, summary.first()
