"""Classify trips as implausible ("ghost") or clean, and report the rows that are neither."""

import math
from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    signum,
    when,
)

from cabcordon.config import DEFAULTS, GhostLimits
from cabcordon.functions.clock import seconds_between, year_start
from cabcordon.functions.trips import ghost_rules, is_ghost
from cabcordon.session import create_small_df


def with_metrics(trips: DataFrame) -> DataFrame:
    """Add ``duration_minutes`` and ``avg_speed_mph``; the speed is 0 unless the duration is positive."""
    seconds = seconds_between("pickup_time", "dropoff_time")
    speed = when(seconds > 0, col("trip_distance") / (seconds / 3600)).otherwise(0.0)
    return trips.withColumns({"duration_minutes": seconds / 60, "avg_speed_mph": speed})


def trip_metrics(trips: DataFrame, min_year: int = DEFAULTS.first_year) -> DataFrame:
    """Return trips picked up in or after ``min_year``, with duration and speed added."""
    return with_metrics(trips.filter(col("pickup_time") >= year_start(min_year)))


def ghost_trips(metrics: DataFrame, limits: GhostLimits = DEFAULTS.limits) -> DataFrame:
    """Return trips with excessive speed, a high fare for a short duration, or a fare with zero distance."""
    return metrics.filter(is_ghost(*limits))


def clean_trips(metrics: DataFrame, limits: GhostLimits = DEFAULTS.limits) -> DataFrame:
    """Return trips that violate no ghost rule. Trips where nulls make the check inconclusive are excluded."""
    return metrics.filter(~is_ghost(*limits))


def with_verdict(
    trips: DataFrame,
    min_year: int = DEFAULTS.first_year,
    limits: GhostLimits = DEFAULTS.limits,
) -> DataFrame:
    """Add trip metrics and a ``verdict``: no_pickup, before_<min_year>, ghost, clean or undecided."""
    no_pickup, too_early, ghost, clean, undecided = _verdict_labels(min_year)
    ghost_condition = is_ghost(*limits)
    verdict = (
        when(col("pickup_time").isNull(), no_pickup)
        .when(col("pickup_time") < year_start(min_year), too_early)
        .when(~ghost_condition, clean)
        .when(ghost_condition, ghost)
        .otherwise(undecided)
    )
    return with_metrics(trips).withColumn("verdict", verdict)


def verdict_counts(
    trips: DataFrame,
    min_year: int = DEFAULTS.first_year,
    limits: GhostLimits = DEFAULTS.limits,
) -> DataFrame:
    """Count total rows (``raw_rows``) and rows with each verdict, per fleet and ``source_file``."""
    counts = (
        count_if(col("verdict") == verdict).alias(verdict)
        for verdict in _verdict_labels(min_year)
    )
    classified = with_verdict(trips, min_year, limits)
    return classified.groupBy("taxi_type", "source_file").agg(
        count("*").alias("raw_rows"), *counts
    )


def unlogged_trips(
    trips: DataFrame,
    min_year: int = DEFAULTS.first_year,
    limits: GhostLimits = DEFAULTS.limits,
) -> DataFrame:
    """Return rows that are neither ghost nor clean, with their original columns and the verdict as ``reason``."""
    classified = with_verdict(trips, min_year, limits)
    verdict = col("verdict")
    return classified.filter(~verdict.isin("ghost", "clean")).select(
        *trips.columns, verdict.alias("reason")
    )


def ghost_rules_by_vendor(
    metrics: DataFrame, limits: GhostLimits = DEFAULTS.limits
) -> DataFrame:
    """Return violation counts for each rule, the ghost count and the ghost rate, per fleet and ``vendor_id``."""
    violation_counts = (
        count_if(rule).alias(name) for name, rule in ghost_rules(*limits).items()
    )
    return (
        metrics.groupBy("taxi_type", "vendor_id")
        .agg(
            count("*").alias("trips"),
            *violation_counts,
            count_if(is_ghost(*limits)).alias("ghosts"),
        )
        .withColumn("ghost_rate", col("ghosts") / col("trips"))
    )


def threshold_sweep(
    metrics: DataFrame,
    max_mph: Sequence[int] = (55, 65, 75),
    min_minutes: Sequence[float] = (0.5, 1.0, 2.0),
    max_short_fare: Sequence[int] = (10, 20, 30),
) -> DataFrame:
    """Return ghost, clean and undecided trip counts and clean revenue for every combination of thresholds.

    Trips on the same side of every threshold get the same verdicts, so they are bucketed in a single scan. The
    combinations are then evaluated against those few buckets instead of the individual trips.
    """
    buckets = metrics.groupBy(
        _snap_up(col("avg_speed_mph"), max_mph).alias("avg_speed_mph"),
        _snap_down(col("duration_minutes"), min_minutes).alias("duration_minutes"),
        _snap_up(col("fare"), (0, *max_short_fare)).alias("fare"),
        signum("trip_distance").alias("trip_distance"),
    ).agg(count("*").alias("trips"), F.sum("total_amount").alias("revenue"))

    thresholds = dict(
        zip(GhostLimits._fields, (max_mph, min_minutes, max_short_fare), strict=True)
    )
    for name, limits in thresholds.items():
        buckets = buckets.withColumn(name, explode(lit(list(limits))))
    ghost_condition = is_ghost(*map(col, thresholds))
    totals = buckets.groupBy(*thresholds).agg(
        F.sum(when(ghost_condition, col("trips"))).alias("ghost"),
        F.sum(when(~ghost_condition, col("trips"))).alias("clean"),
        F.sum(when(ghost_condition.isNull(), col("trips"))).alias("undecided"),
        F.sum(when(~ghost_condition, col("revenue"))).alias("clean_revenue"),
    )
    schema = "max_mph int, min_minutes double, max_short_fare int"
    grid = create_small_df(metrics.sparkSession, product(*thresholds.values()), schema)
    return grid.join(totals, list(thresholds), "left").fillna(0)


def _verdict_labels(min_year: int) -> tuple[str, ...]:
    return "no_pickup", f"before_{min_year}", "ghost", "clean", "undecided"


def _snap_up(value: Column, limits: Iterable[float]) -> Column:
    """Round up to the nearest limit or infinity, preserving ``value > limit`` for every limit."""
    return coalesce(
        *(when(value <= limit, float(limit)) for limit in (*sorted(limits), math.inf))
    )


def _snap_down(value: Column, limits: Iterable[float]) -> Column:
    """Round down to the nearest limit or negative infinity, preserving ``value < limit`` for every limit."""
    return -_snap_up(-value, (-limit for limit in limits))
