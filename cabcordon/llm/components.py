"""Connected components, computed either in memory within a task or distributed across the cluster."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    when,
)

from cabcordon.llm.tables import lookup
from cabcordon.operators.joins import broadcast_if_small
from cabcordon.workspace import materialize


def find_local_roots(
    num_nodes: int, edge_batches: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Map each node to the smallest node in its component using union-find. Edges are streamed, never stored."""
    roots = np.arange(num_nodes)
    for left, right in edge_batches:
        while (roots_differ := roots[left] != roots[right]).any():
            left = roots[left[roots_differ]]
            right = roots[right[roots_differ]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(compressed_roots := roots[roots], roots):
                roots = compressed_roots
    return roots


def find_component_roots(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Alternates large-star and small-star steps until every component is a star. The edge count never grows, and the
    number of iterations is polylogarithmic in the size of the largest component. Each step needs only a minimum per
    node, so adjacency lists are never collected. Each iteration is materialized to the shared directory.
    """
    endpoint_cols = pairs.columns
    ordered_pairs = pairs.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges = materialize(
        ordered_pairs.filter(col("node") != col("root")).distinct(), "links"
    )
    while not (
        unconverged_nodes := materialize(_find_unconverged_nodes(edges), "unsettled")
    ).isEmpty():
        edges = materialize(
            _small_star(_large_star(edges, broadcast_if_small(unconverged_nodes))),
            "links",
        )
    return edges


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return each node (``end``) that is neither a star's root nor a leaf, with its smallest neighbour (``least``)."""
    endpoints = edges.select(explode(array("node", "root")).alias("end"), "root")
    node_stats = endpoints.groupBy("end").agg(
        F.min("root").alias("least"), count("*").alias("degree")
    )
    return node_stats.filter((col("least") < col("end")) & (col("degree") > 1)).drop(
        "degree"
    )


def _large_star(edges: DataFrame, unconverged_nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    joined = edges.join(unconverged_nodes, col("root") == col("end"), "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(
        lookup(edges.groupBy("node").agg(F.min("root").alias("least"))), "node"
    )
    relinked_node = when(col("root") == col("least"), col("node")).otherwise(
        col("root")
    )
    return joined.select(
        relinked_node.alias("node"), col("least").alias("root")
    ).distinct()
