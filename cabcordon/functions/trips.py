"""Row-level audit rules for trips."""

from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, zeroifnull

from cabcordon.functions.arithmetic import to_cents

Limit = float | Column


def ghost_rules(
    max_mph: Limit, min_minutes: Limit, max_short_fare: Limit
) -> dict[str, Column]:
    """Return the predicates that flag ghost (implausible) trips, keyed by rule name."""
    fare = col("fare")
    return {
        "too_fast": col("avg_speed_mph") > max_mph,
        "short_expensive": (col("duration_minutes") < min_minutes)
        & (fare > max_short_fare),
        "no_distance": (col("trip_distance") == 0) & (fare > 0),
    }


def is_ghost(max_mph: Limit, min_minutes: Limit, max_short_fare: Limit) -> Column:
    """Return true if any ghost rule matches, false if none does, or null if null inputs make the result unknown."""
    return reduce(or_, ghost_rules(max_mph, min_minutes, max_short_fare).values())


def paid_surcharge() -> Column:
    """Return whether a congestion surcharge was paid. Never null: a null surcharge counts as unpaid."""
    return coalesce(col("congestion_surcharge") > 0, lit(False))


def unitemised_cents() -> Column:
    """Return the total amount minus the itemised charges, in cents.

    A null surcharge or airport fee is treated as 0. Any other null input makes the result null.
    """
    required_charges = map(col, ("fare", "extra", "tip_amount", "tolls_amount"))
    charges = (
        *required_charges,
        zeroifnull("congestion_surcharge"),
        zeroifnull("airport_fee"),
    )
    return to_cents(col("total_amount") - reduce(add, charges))


def has_duration() -> Column:
    """Return whether the trip has a positive duration, which is required to compute its speed."""
    return col("dropoff_time") > col("pickup_time")


def has_route() -> Column:
    """Return whether the pickup and dropoff locations are both non-null."""
    return col("pickup_loc").isNotNull() & col("dropoff_loc").isNotNull()
