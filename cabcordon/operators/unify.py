"""Normalize fleet-specific trip columns to a unified schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cabcordon.config import GREEN, YELLOW, Fleet
from cabcordon.schemas import conform_to_schema, get_trip_fields


def normalize_trips(
    raw_trips: DataFrame, fleet: Fleet, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Map a fleet's trips to the ten unified columns, followed by ``extra_columns``. Values are not changed."""
    return add_taxi_type(
        conform_to_schema(
            raw_trips,
            get_trip_fields(fleet, extra_columns),
            f"the {fleet.file_prefix} trip data",
        ),
        fleet,
    )


def add_taxi_type(trips: DataFrame, fleet: Fleet) -> DataFrame:
    """Add the fleet's ``taxi_type`` as the first column."""
    return trips.select(lit(fleet.taxi_type).alias("taxi_type"), "*")


def unified_trips(
    yellow: DataFrame, green: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Union both fleets' raw trips under the unified schema. There is no trip key, so rows are not deduplicated."""
    return normalize_trips(yellow, YELLOW, extra_columns).unionByName(
        normalize_trips(green, GREEN, extra_columns)
    )
