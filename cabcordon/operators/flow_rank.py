"""Rank locations by taxi flow. Trips are aggregated per route once, and PageRank iterates over those edges."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cabcordon.config import DEFAULTS, PolicyYears
from cabcordon.functions.clock import in_years, year_of
from cabcordon.functions.trips import has_route
from cabcordon.operators.joins import broadcast_if_small, join_null_safe
from cabcordon.workspace import materialize

# Checkpointing truncates the lineage but takes as long as several iterations.
_CHECKPOINT_INTERVAL = 8


def compute_pagerank(
    clean: DataFrame,
    years: PolicyYears = DEFAULTS.years,
    damping: float = 0.85,
    tolerance: float = 1e-7,
) -> DataFrame:
    """Compute the PageRank ``score`` per year and location, using trip counts as edge weights.

    Iteration stops when the maximum relative score change between checkpoints is at most ``tolerance``.
    """
    flows = (
        clean.filter(in_years("pickup_time", *years) & has_route())
        .groupBy(year_of("pickup_time").alias("year"), "pickup_loc", "dropoff_loc")
        .count()
        .toDF("year", "locationid", "target", "trips")
    )
    edges = materialize(_build_transition_edges(materialize(flows, "flows")), "links")
    scores = _iterate_until_converged(edges, damping, tolerance)
    yearly_total = F.sum("score").over(Window.partitionBy("year"))
    return scores.dropna(subset="locationid").withColumn(
        "score", col("score") / yearly_total
    )


def _build_transition_edges(flows: DataFrame) -> DataFrame:
    """Return the transition probability (``share``) from each location to each ``target``.

    Dangling nodes (locations without departures) link to a virtual hub with a null id, which links uniformly to all
    locations. This gives the standard scores up to a constant factor, with only one join and one sum per iteration.
    """
    departures = F.sum("trips").over(Window.partitionBy("year", "locationid"))
    direct_edges = flows.select(
        "year", "locationid", "target", (col("trips") / departures).alias("share")
    )
    locations = (
        flows.select("year", "locationid", lit(0.0).alias("stranded"))
        .union(flows.select("year", "target", lit(1.0)))
        .groupBy("year", "locationid")
        .agg(F.min("stranded").alias("stranded"))
    )
    hub = lit(None).cast("bigint")
    to_hub = locations.select("year", "locationid", hub, "stranded")
    from_hub = locations.select(
        "year", hub, "locationid", 1 / count("*").over(Window.partitionBy("year"))
    )
    return direct_edges.union(to_hub).union(from_hub)


def _iterate_until_converged(
    edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Propagate scores along the edges until they converge."""
    node_keys = ["year", "locationid"]
    score = col("score")
    prev_score = col("previous")
    out_edges = broadcast_if_small(
        edges.withColumnsRenamed({"year": "source_year", "locationid": "source"})
    )
    join_condition = (col("source_year") == col("year")) & col("source").eqNullSafe(
        col("locationid")
    )
    target_keys = [col("year"), col("target").alias("locationid")]
    next_score = (1 - damping + damping * F.sum(score * col("share"))).alias("score")
    slowest_decay = damping**_CHECKPOINT_INTERVAL

    scores = edges.select(*node_keys).distinct().withColumn("score", lit(1.0))
    delta = math.inf
    while delta > tolerance:
        baseline = scores.withColumnRenamed("score", "previous")
        prev_delta = delta
        for _ in range(_CHECKPOINT_INTERVAL):
            scores = (
                scores.join(out_edges, join_condition)
                .groupBy(*target_keys)
                .agg(next_score)
            )
        checkpoint = materialize(
            join_null_safe(scores, baseline.hint("merge"), node_keys), "scores"
        )
        delta = checkpoint.agg(F.max(F.abs(prev_score / score - 1))).first()[0] or 0.0

        # Rank sinks converge at the slowest possible rate. Once that term dominates, extrapolate by adding the rest
        # of its geometric series in one step. With a decay below one third, this converges for any graph.
        should_extrapolate = (
            0.8 * slowest_decay < delta / prev_delta and slowest_decay < 1 / 3
        )
        tail_factor = slowest_decay / (1 - slowest_decay) if should_extrapolate else 0.0
        scores = checkpoint.select(
            *node_keys, (score + (score - prev_score) * tail_factor).alias("score")
        )
    return scores
