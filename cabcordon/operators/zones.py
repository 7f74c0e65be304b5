"""Congestion zone and border definitions, and related trip filters. A null or unknown location is outside the zone."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from cabcordon.config import DEFAULTS
from cabcordon.functions.clock import year_start
from cabcordon.operators.joins import broadcast_if_small


def congestion_zone(
    lookup: DataFrame,
    borough: str = DEFAULTS.zone_borough,
    exclude: Sequence[str] = DEFAULTS.zone_excludes,
) -> DataFrame:
    """Return IDs of the borough's named locations whose name contains no ``exclude`` substring (case-sensitive)."""
    return lookup.filter(_is_in_zone(borough, exclude)).select("locationid")


def get_border_zones(
    lookup: DataFrame, zone: DataFrame, borough: str = DEFAULTS.zone_borough
) -> DataFrame:
    """Return IDs of the borough's locations outside the zone. No geometry is used, so they may not be adjacent."""
    borough_locations = lookup.filter(col("borough") == borough).select("locationid")
    return borough_locations.join(broadcast_if_small(zone), "locationid", "left_anti")


def classify_locations(
    lookup: DataFrame,
    borough: str = DEFAULTS.zone_borough,
    exclude: Sequence[str] = DEFAULTS.zone_excludes,
) -> DataFrame:
    """Add an ``area`` column that classifies each location as zone, border or other."""
    area = (
        when(_is_in_zone(borough, exclude), "zone")
        .when(col("borough") == borough, "border")
        .otherwise("other")
    )
    return lookup.withColumn("area", area)


def filter_zone_pickups(trips: DataFrame, zone: DataFrame) -> DataFrame:
    """Keep trips picked up in the zone, regardless of dropoff location."""
    return _join_locations(trips, "pickup_loc", zone, "left_semi")


def filter_dropoffs_in(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Keep trips whose dropoff is in ``locations``, regardless of pickup location."""
    return _join_locations(trips, "dropoff_loc", locations, "left_semi")


def filter_dropoffs_outside(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Keep trips whose dropoff is not in ``locations``."""
    return _join_locations(trips, "dropoff_loc", locations, "left_anti")


def filter_zone_entries(
    trips: DataFrame, zone: DataFrame, min_year: int | None = None
) -> DataFrame:
    """Keep trips that start outside the zone and end inside it, optionally from pickup year ``min_year`` onward."""
    if min_year is not None:
        trips = trips.filter(col("pickup_time") >= year_start(min_year))
    return _join_locations(
        filter_dropoffs_in(trips, zone), "pickup_loc", zone, "left_anti"
    )


def add_inside_flags(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Add non-null ``pickup_inside`` and ``dropoff_inside`` flags for whether each endpoint is in ``locations``."""
    location_ids = locations.select("locationid").distinct()
    for endpoint in ("pickup", "dropoff"):
        joined = _join_locations(trips, f"{endpoint}_loc", location_ids, "left")
        trips = joined.withColumn(
            f"{endpoint}_inside", col("locationid").isNotNull()
        ).drop("locationid")
    return trips


def _is_in_zone(borough: str, exclude: Sequence[str]) -> Column:
    zone_name = col("zone_name")
    is_inside = (col("borough") == borough) & (zone_name != "")
    for substring in exclude:
        is_inside &= ~zone_name.contains(substring)
    return is_inside


def _join_locations(
    trips: DataFrame, join_key: str, locations: DataFrame, how: str
) -> DataFrame:
    return trips.join(
        broadcast_if_small(locations), col(join_key) == col("locationid"), how
    )
