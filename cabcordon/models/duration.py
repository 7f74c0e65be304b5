"""Counterfactual trip durations at pre-pricing traffic speeds."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    floor,
    greatest,
    hour,
    least,
    lit,
    log,
    log1p,
    sqrt,
    when,
    zeroifnull,
)

from cabcordon.config import DEFAULTS
from cabcordon.functions.clock import weekday_of, year_start
from cabcordon.functions.trips import has_duration
from cabcordon.functions.vectors import array_literal
from cabcordon.operators.joins import broadcast_if_small
from cabcordon.operators.routes import ROUTE_KEYS
from cabcordon.workspace import materialize

# 24 weekday hours followed by 24 weekend hours.
_TIME_SLOTS = 48
_BUCKETS_PER_LOG_MILE = 16
# Shrinkage strength: a time slot or route needs about this many trips before its own estimate outweighs the baseline.
_PRIOR_TRIPS = 20
# Exponents are clamped to this magnitude to avoid double overflow and underflow.
_MAX_EXPONENT = 700.0


@dataclass(frozen=True)
class DurationModel:
    """Model of log duration in minutes as a distance curve plus time slot and route effects.

    The curve is fitted up to ``reach``, the log of the longest training distances. Beyond that, duration is
    extrapolated in proportion to distance.
    """

    curve: np.ndarray
    reach: float
    slot_effects: np.ndarray
    route_effects: DataFrame

    @classmethod
    def fit(cls, trips: DataFrame) -> Self:
        """Fit on trips with a positive duration, using two scans whose output does not grow with the trip count."""
        log_minutes = log("duration_minutes")
        # Small enough to collect: 48 slots by about 37 buckets per order of magnitude of distance.
        cells = (
            trips.groupBy(
                _time_slot().alias("slot"),
                floor(_log_miles() * _BUCKETS_PER_LOG_MILE).alias("band"),
            )
            .agg(count("*"), avg(_log_miles()), avg(log_minutes))
            .drop("band")
            .collect()
        )
        slots, counts, log_distances, log_durations = (
            np.array(cells, dtype=float).reshape(-1, 4).T
        )
        curve, slot_effects = _fit_weighted_ridge(
            slots, counts, log_distances, log_durations
        )
        max_log_miles = float(log_distances.max(initial=0))

        residual = log_minutes - _baseline_estimate(curve, max_log_miles, slot_effects)
        route_effects = trips.groupBy(*ROUTE_KEYS).agg(
            (F.sum(residual) / (count("*") + _PRIOR_TRIPS)).alias("route_effect")
        )
        return cls(
            curve,
            max_log_miles,
            slot_effects,
            materialize(route_effects, "route-effects"),
        )

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_minutes``. Unseen routes and routes with a null key fall back to the baseline estimate."""
        baseline = _baseline_estimate(self.curve, self.reach, self.slot_effects)
        log_minutes = baseline + coalesce("route_effect", lit(0.0))
        clamped = greatest(least(log_minutes, lit(_MAX_EXPONENT)), lit(-_MAX_EXPONENT))
        joined = trips.join(broadcast_if_small(self.route_effects), ROUTE_KEYS, "left")
        return joined.select(*trips.columns, exp(clamped).alias("predicted_minutes"))


def predict_priced_trips(
    trips: DataFrame, pricing_start_year: int = DEFAULTS.years.after
) -> DataFrame:
    """Train on trips before ``pricing_start_year`` and predict durations for trips from that year onwards."""
    valid_trips = trips.filter(has_duration()).select(
        "taxi_type", "pickup_time", *ROUTE_KEYS, "trip_distance", "duration_minutes"
    )
    is_priced = col("pickup_time") >= year_start(pricing_start_year)
    return DurationModel.fit(valid_trips.filter(~is_priced)).predict(
        valid_trips.filter(is_priced)
    )


def _time_slot() -> Column:
    return hour("pickup_time") + when(
        weekday_of("pickup_time").isin(0, 6), 24
    ).otherwise(0)


def _log_miles() -> Column:
    return log1p(F.abs(zeroifnull("trip_distance")))


def _baseline_estimate(
    curve: np.ndarray, max_log_miles: float, slot_effects: np.ndarray
) -> Column:
    intercept, linear_coef, sqrt_coef = curve.tolist()
    capped = least(_log_miles(), lit(max_log_miles))
    excess = _log_miles() - capped
    return (
        intercept
        + linear_coef * capped
        + sqrt_coef * sqrt(capped)
        + excess
        + array_literal(slot_effects)[_time_slot()]
    )


def _fit_weighted_ridge(
    slot: np.ndarray,
    trip_counts: np.ndarray,
    log_miles: np.ndarray,
    log_minutes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a ridge regression weighted by trip count, returning the three curve coefficients and the slot effects."""
    design = np.column_stack(
        [
            np.ones_like(slot),
            log_miles,
            np.sqrt(log_miles),
            np.eye(_TIME_SLOTS)[slot.astype(int)],
        ]
    )
    penalty = np.diag([1e-9, 1e-3, 1e-3, *[_PRIOR_TRIPS] * _TIME_SLOTS])
    weighted = design.T * trip_counts
    coefficients = np.linalg.solve(weighted @ design + penalty, weighted @ log_minutes)
    return coefficients[:-_TIME_SLOTS], coefficients[-_TIME_SLOTS:]
