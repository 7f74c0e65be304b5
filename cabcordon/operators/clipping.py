"""Build a speed heatmap with outliers removed by iterative sigma clipping.

Each scan aggregates a cell's speeds into narrow buckets, and clipping runs on those aggregates until no outliers
remain. The result is exact unless a clipping bound falls inside a bucket. In that case the trips are rescanned with
finer buckets around the latest bounds, improving resolution a few hundred times per scan. Individual trips are never
shuffled or persisted.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    transform,
    var_pop,
    when,
    xxhash64,
)

from cabcordon.functions.arithmetic import collection_literal, log_bucket
from cabcordon.session import create_small_df

_HOURS_PER_WEEK = 7 * 24
_SPEED_RESOLUTION = 64
# Speeds within this relative tolerance of a bound are bucketed by their distance from it. The distance is scaled up
# so that even adjacent doubles can be distinguished.
_NEAR = 0.02
_SCALE_FACTOR = 1e30
_DISTANCE_RESOLUTION = 8


class _ClippingResult(NamedTuple):
    kept_trips: int
    avg_speed: float
    bounds: list[float]
    is_exact: bool


def compute_sigma_clipped_heatmap(
    features: DataFrame, num_stddevs: float = 3.0
) -> DataFrame:
    """Return the total trip count, and the count and mean speed after clipping, per weekday and hour.

    Each iteration drops speeds more than ``num_stddevs`` sample standard deviations from the remaining speeds' mean.
    """
    speeds = features.dropna(subset="speed_mph").select(
        expr("int(weekday * 24 + hour) AS cell"), "speed_mph"
    )
    bounds: dict[int, list[float]] = {cell: [] for cell in range(_HOURS_PER_WEEK)}
    rows = []
    while bounds:
        buckets = _compute_bucket_moments(speeds, bounds)
        bounds = {}
        for cell, cell_buckets in buckets.groupby("cell"):
            clipped = _sigma_clip_buckets(cell_buckets, num_stddevs)
            if clipped.is_exact:
                rows.append(
                    (
                        *divmod(cell, 24),
                        int(cell_buckets.trips.sum()),
                        clipped.kept_trips,
                        clipped.avg_speed,
                    )
                )
            else:
                bounds[cell] = clipped.bounds
    schema = (
        "weekday bigint, hour bigint, trips bigint, kept_trips bigint, avg_speed double"
    )
    return create_small_df(features.sparkSession, rows, schema)


def _compute_bucket_moments(
    speeds: DataFrame, bounds: dict[int, list[float]]
) -> pd.DataFrame:
    """Collect per-bucket moments for the given cells: a few hundred rows per cell, regardless of trip count."""
    speed = col("speed_mph")
    cell_bounds = collection_literal(
        [bounds.get(cell) for cell in range(_HOURS_PER_WEEK)], "array<array<double>>"
    )[col("cell")]

    def bucket_by_distance(bound: Column) -> Column:
        is_near = F.abs(speed - bound) <= _NEAR * (1 + F.abs(bound))
        return when(
            is_near, log_bucket((speed - bound) * _SCALE_FACTOR, _DISTANCE_RESOLUTION)
        )

    subkeys = (
        [xxhash64(transform(cell_bounds, bucket_by_distance))]
        if any(bounds.values())
        else []
    )
    moments = {
        "trips": count,
        "low": F.min,
        "high": F.max,
        "centre": avg,
        "spread": var_pop,
    }
    grouped = speeds.where(cell_bounds.isNotNull()).groupBy(
        "cell", log_bucket(speed, _SPEED_RESOLUTION), *subkeys
    )
    aggregated = grouped.agg(
        *(agg_func(speed).alias(name) for name, agg_func in moments.items())
    )
    return aggregated.select("cell", *moments).toArrow().to_pandas()


def _sigma_clip_buckets(buckets: pd.DataFrame, num_stddevs: float) -> _ClippingResult:
    """Sigma-clip whole buckets by their means. The result is approximate if a bound falls inside a bucket."""
    counts, low, high, means, variances = (
        buckets[["trips", "low", "high", "centre", "spread"]].to_numpy().T
    )
    means = means.clip(low, high)
    inliers = np.ones(len(buckets), bool)
    bounds = []
    is_exact = True
    while True:
        pooled_mean = np.average(means[inliers], weights=counts[inliers])
        min_speed, max_speed = low[inliers].min(), high[inliers].max()
        if min_speed == max_speed:
            break
        sum_of_squares = counts[inliers] @ (
            variances[inliers] + (means[inliers] - pooled_mean) ** 2
        )
        margin = num_stddevs * np.sqrt(sum_of_squares / (counts[inliers].sum() - 1))
        lower, upper = pooled_mean - margin, pooled_mean + margin
        bounds += [bound for bound in (lower, upper) if min_speed <= bound <= max_speed]
        is_exact &= not (
            inliers
            & ((low < lower) & (lower <= high) | (low <= upper) & (upper < high))
        ).any()
        outliers = inliers & ((means < lower) | (upper < means))
        if not outliers.any():
            break
        inliers &= ~outliers
    return _ClippingResult(
        int(counts[inliers].sum()), float(pooled_mean), bounds, is_exact
    )
