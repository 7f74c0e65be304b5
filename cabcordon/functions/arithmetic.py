"""Numeric column helpers shared across reports."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    from_json,
    lit,
    log1p,
    shiftrightunsigned,
    signum,
    try_divide,
    xxhash64,
)

_RANDOM_BITS = 52


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def has_multiple_values(value: Column | str) -> Column:
    """Return whether a group has more than one distinct value.

    Compares min and max because rounding error can give a constant column a nonzero variance.
    """
    return F.min(value) < F.max(value)


def percent_change(before: Column, after: Column) -> Column:
    """Return the percent change from ``before`` to ``after``, or null if ``before`` is 0."""
    return try_divide((after - before) * 100.0, before)


def to_cents(dollars: Column) -> Column:
    """Convert dollars to whole cents so that floating-point error does not affect comparisons."""
    return F.round(dollars * 100)


def log_bucket(value: Column, resolution: float) -> Column:
    """Return an order-preserving, log-scale bucket index.

    Buckets are ``1 / resolution`` wide near 0 and widen as the magnitude grows.
    """
    return floor(signum(value) * log1p(F.abs(value)) * resolution)


def uniform_hash(*cols: Column | str) -> Column:
    """Hash columns to a uniform value strictly between 0 and 1 that is deterministic across retries."""
    return (
        shiftrightunsigned(xxhash64(*cols), 64 - _RANDOM_BITS) + 0.5
    ) / 2**_RANDOM_BITS


def collection_literal(value: Any, data_type: str) -> Column:
    """Convert a list or dict to a single literal, avoiding the JVM call per element that ``lit`` makes."""
    return from_json(lit(json.dumps(value)), data_type)
