"""Daily demand and its sensitivity to rain. ``weather`` has one ``precipitation`` value per ``trip_date``."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    lag,
    lit,
    sequence,
    stddev_pop,
    try_divide,
    var_pop,
    when,
    year,
)

from cabcordon.config import DEFAULTS, FLEETS
from cabcordon.functions.arithmetic import has_multiple_values
from cabcordon.functions.clock import date_of
from cabcordon.operators.joins import broadcast_if_small
from cabcordon.session import create_small_df

# A 52-week lag aligns weekdays in year-over-year comparisons.
_DAYS_IN_52_WEEKS = 364


def count_daily_trips(clean: DataFrame, *keys: str) -> DataFrame:
    """Return ``trip_count`` per pickup ``trip_date`` and any extra grouping keys. Days without trips are omitted."""
    return clean.groupBy(date_of("pickup_time").alias("trip_date"), *keys).agg(
        count("*").alias("trip_count")
    )


def rain_demand(daily_counts: DataFrame, weather: DataFrame) -> DataFrame:
    """Add a ``rainy`` flag: 1 on days with any precipitation, otherwise 0, including when weather data is missing."""
    rainy = when(col("precipitation") > 0, 1).otherwise(0)
    joined = daily_counts.join(broadcast_if_small(weather), "trip_date", "left")
    return joined.select(
        *daily_counts.drop("trip_count").columns, rainy.alias("rainy"), "trip_count"
    )


def compute_rain_elasticity(
    daily_fleet_counts: DataFrame, weather: DataFrame
) -> DataFrame:
    """Compare rainy and dry days per fleet and year, with the correlation and slope of trips on rainfall in mm."""
    trips = col("trip_count")
    rain = col("precipitation")
    covariance = when(has_multiple_values(rain), covar_pop(trips, rain))
    correlation = when(
        has_multiple_values(trips),
        try_divide(covariance, stddev_pop(trips) * stddev_pop(rain)),
    )
    return (
        daily_fleet_counts.join(
            broadcast_if_small(weather.filter(rain.isNotNull())), "trip_date"
        )
        .groupBy("taxi_type", year("trip_date").cast("bigint").alias("year"))
        .agg(
            count("*").alias("days"),
            count_if(rain > 0).alias("rainy_days"),
            avg(when(rain > 0, trips)).alias("avg_trips_rainy"),
            avg(when(rain <= 0, trips)).alias("avg_trips_dry"),
            correlation.alias("correlation"),
            try_divide(covariance, var_pop(rain)).alias("trips_per_mm"),
        )
    )


def compute_demand_trend(
    daily_fleet_counts: DataFrame,
    first_year: int = DEFAULTS.first_year,
    last_year: int = DEFAULTS.years.after,
) -> DataFrame:
    """Return zero-filled daily trip counts per fleet, with a trailing 7-day average and a 52-week lag."""
    dates = sequence(lit(date(first_year, 1, 1)), lit(date(last_year, 12, 31)))
    fleets = create_small_df(
        daily_fleet_counts.sparkSession,
        [(fleet.taxi_type,) for fleet in FLEETS],
        "taxi_type string",
    )
    fleet_window = Window.partitionBy("taxi_type").orderBy("trip_date")
    return (
        fleets.withColumn("trip_date", explode(dates))
        .join(daily_fleet_counts, ["taxi_type", "trip_date"], "left")
        .fillna({"trip_count": 0})
        .withColumn(
            "avg_7_days",
            avg("trip_count").over(fleet_window.rowsBetween(-6, Window.currentRow)),
        )
        .withColumn(
            "trips_year_before", lag("trip_count", _DAYS_IN_52_WEEKS).over(fleet_window)
        )
    )
