"""Unsupervised anomaly detection on the joint distribution of trip duration, distance and amounts.

Each feature is bucketed, and the model is a small Bayesian network over bucket frequencies: duration given distance,
fare given both, and so on. A high fare is therefore anomalous for a short trip but not a long one, and flat fares or
unrecorded cash tips need no special handling. Null features do not indicate fraud and add nothing to the score.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    greatest,
    isnotnull,
    lit,
    log2,
    percentile,
    rint,
    struct,
    when,
    zeroifnull,
)

from cabcordon.functions.arithmetic import log_bucket
from cabcordon.operators.joins import broadcast_if_small, join_null_safe
from cabcordon.workspace import materialize

# Maps each feature to its parents in the Bayesian network.
_CONDITIONING_FEATURES = {
    "distance": (),
    "duration": ("distance",),
    "fare": ("distance", "duration"),
    "tip": ("fare",),
    "other_charges": ("fare",),
}
# Log-scale buckets keep the model small even with extreme feature values.
_BUCKET_RESOLUTION = 3
# Prior strength: with fewer trips than this in the parent buckets, the feature's marginal frequency dominates.
_PRIOR_TRIPS = 2


def anomaly_scores(trips: DataFrame, contamination: float = 0.005) -> DataFrame:
    """Add each trip's surprisal in bits as ``score``, and the top contributing feature as ``oddest``.

    The highest-scoring trips, roughly a ``contamination`` fraction of the total, are flagged as ``suspicious``.
    """
    bucket_cols = {
        f"{name}_band": log_bucket(value, _BUCKET_RESOLUTION)
        for name, value in _feature_columns().items()
    }
    bucketed = trips.withColumns(bucket_cols)
    cell_counts = materialize(bucketed.groupBy(*bucket_cols).count(), "cells")
    scores = materialize(
        _score_cells(cell_counts).select(*cell_counts.columns, "score", "oddest"),
        "cell-scores",
    )
    # Scores have a narrow range, so rounding up limits the percentile's input to a few thousand distinct values.
    rounded_score = ceil(col("score") * 100) / 100
    threshold = scores.agg(
        percentile(rounded_score, 1 - contamination, col("count"))
    ).first()[0]
    return join_null_safe(
        bucketed, broadcast_if_small(scores), list(bucket_cols)
    ).select(
        *trips.columns,
        "score",
        "oddest",
        (col("score") > threshold).alias("suspicious"),
    )


def _feature_columns() -> dict[str, Column]:
    itemised_total = (
        col("fare") + col("tip_amount") + zeroifnull("congestion_surcharge")
    )
    return {
        "distance": col("trip_distance"),
        "duration": col("duration_minutes"),
        "fare": col("fare"),
        "tip": col("tip_amount"),
        "other_charges": rint(col("total_amount") - itemised_total),
    }


def _score_cells(cell_counts: DataFrame) -> DataFrame:
    total_trips = lit(cell_counts.agg(F.sum("count")).first()[0] or 1)

    def count_trips_by(*features: str) -> Column:
        if not features:
            return total_trips
        return F.sum("count").over(
            Window.partitionBy(*(f"{name}_band" for name in features))
        )

    def compute_surprisal(feature: str, parents: tuple[str, ...]) -> Column:
        prior = _PRIOR_TRIPS * count_trips_by(feature) / total_trips
        bits = log2(
            (count_trips_by(*parents) + _PRIOR_TRIPS)
            / (count_trips_by(*parents, feature) + prior)
        )
        return when(isnotnull(f"{feature}_band"), bits).otherwise(0.0)

    scored = cell_counts.withColumns(
        {
            feature: compute_surprisal(feature, parents)
            for feature, parents in _CONDITIONING_FEATURES.items()
        }
    )
    top_feature = greatest(
        *(
            struct(col(name).alias("bits"), lit(name).alias("name"))
            for name in _CONDITIONING_FEATURES
        )
    )
    return scored.withColumns(
        {
            "score": reduce(add, map(col, _CONDITIONING_FEATURES)),
            "oddest": top_feature["name"],
        }
    )
