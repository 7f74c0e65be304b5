"""Build an undirected graph with locations as nodes and trips as edges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, greatest, inline, least, struct


def build_undirected_edges(trips: DataFrame, agg_expr: Column) -> DataFrame:
    """Aggregate trips per unordered location pair (``low``, ``high``), excluding self-loops."""
    endpoints = ("pickup_loc", "dropoff_loc")
    non_loops = trips.filter(col("pickup_loc") != col("dropoff_loc"))
    return non_loops.groupBy(
        least(*endpoints).alias("low"), greatest(*endpoints).alias("high")
    ).agg(agg_expr)


def to_directed_edges(edges: DataFrame) -> DataFrame:
    """Expand each undirected edge into two directed edges from ``locationid`` to ``neighbour``."""
    directions = (
        struct(col(src).alias("locationid"), col(dst).alias("neighbour"))
        for src, dst in (("low", "high"), ("high", "low"))
    )
    return edges.select(inline(array(*directions)), "*").drop("low", "high")
