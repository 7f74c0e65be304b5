"""Traffic speed metrics. Averages are unweighted means of trip speeds, not total distance over total time."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    month,
    sqrt,
    try_divide,
    var_samp,
    when,
    window,
)

from cabcordon.config import DEFAULTS, PolicyYears
from cabcordon.functions.clock import hour_of, in_years, month_of, weekday_of
from cabcordon.functions.trips import has_duration
from cabcordon.operators.zones import add_inside_flags


def add_speed_features(clean_trips: DataFrame) -> DataFrame:
    """Add pickup ``weekday`` and ``hour``, and ``speed_mph``, which is null unless the duration is positive."""
    return clean_trips.withColumns(
        {
            "weekday": weekday_of("pickup_time"),
            "hour": hour_of("pickup_time"),
            "speed_mph": when(has_duration(), col("avg_speed_mph")),
        }
    )


def velocity_heatmap(features: DataFrame) -> DataFrame:
    """Compute the mean speed per weekday and hour across all years."""
    return (
        features.dropna(subset="speed_mph")
        .groupBy("weekday", "hour")
        .agg(avg("speed_mph").alias("avg_speed"))
    )


def aggregate_tumbling_speed(
    features: DataFrame, window_duration: str = "15 minutes"
) -> DataFrame:
    """Count trips and sum their speeds in tumbling windows of pickup time, keyed by ``step_start``."""
    windows = features.dropna(subset="speed_mph").groupBy(
        window("pickup_time", window_duration)
    )
    aggregated = windows.agg(
        count("*").alias("trips"), F.sum("speed_mph").alias("speed_sum")
    )
    return aggregated.select(
        col("window.start").alias("step_start"), "trips", "speed_sum"
    )


def aggregate_sliding_speed(
    partials: DataFrame,
    window_duration: str = "60 minutes",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Roll up the output of ``aggregate_tumbling_speed`` into a trip count and mean speed per sliding window."""
    windows = partials.groupBy(window("step_start", window_duration, slide_duration))
    aggregated = windows.agg(
        F.sum("trips").alias("trips"),
        (F.sum("speed_sum") / F.sum("trips")).alias("avg_speed"),
    )
    return aggregated.select(
        col("window.start").alias("window_start"), "trips", "avg_speed"
    )


def compare_velocity_by_year(
    features: DataFrame, years: PolicyYears = DEFAULTS.years
) -> DataFrame:
    """Compute each policy year's trip count and mean speed, and the speed change, per weekday and hour."""
    speed_by_year = {
        year: when(in_years("pickup_time", year), col("speed_mph")) for year in years
    }
    return (
        features.filter(in_years("pickup_time", *years))
        .dropna(subset="speed_mph")
        .groupBy("weekday", "hour")
        .agg(
            *(
                count(speed).alias(f"trips_{year}")
                for year, speed in speed_by_year.items()
            ),
            *(
                avg(speed).alias(f"speed_{year}")
                for year, speed in speed_by_year.items()
            ),
        )
        .withColumn(
            "speed_change", col(f"speed_{years.after}") - col(f"speed_{years.before}")
        )
    )


def compute_difference_in_differences(
    features: DataFrame, zone: DataFrame, years: PolicyYears = DEFAULTS.years
) -> DataFrame:
    """Compute, per hour, the speed change of zone pickups minus that of trips starting and ending outside the zone."""
    is_treated = col("pickup_inside")
    periods = [in_years("pickup_time", year) for year in years]
    speeds = [
        when(group & period, col("speed_mph"))
        for group in (is_treated, ~is_treated)
        for period in periods
    ]
    zone_before, zone_after, control_before, control_after = map(avg, speeds)
    zone_change = zone_after - zone_before
    control_change = control_after - control_before
    variance = reduce(add, map(_variance_of_mean, speeds))
    return (
        _filter_treatment_and_control(
            features.filter(in_years("pickup_time", *years)), zone
        )
        .groupBy("hour")
        .agg(
            zone_change.alias("zone_change"),
            control_change.alias("control_change"),
            (zone_change - control_change).alias("effect"),
            sqrt(variance).alias("std_error"),
        )
    )


def compute_event_study(features: DataFrame, zone: DataFrame) -> DataFrame:
    """Compute the monthly speed ``gap`` between zone and control trips, and its year-over-year change as ``effect``.

    Difference-in-differences assumes parallel trends in the treatment and control groups. If that holds, the effect
    is near 0 in every month before pricing, and shifts when pricing begins.
    """
    is_treated = col("pickup_inside")
    zone_speed, control_speed = (
        when(group, col("speed_mph")) for group in (is_treated, ~is_treated)
    )
    monthly_stats = (
        _filter_treatment_and_control(features, zone)
        .groupBy(month_of("pickup_time").alias("month"))
        .agg(
            avg(zone_speed).alias("zone_speed"),
            avg(control_speed).alias("control_speed"),
            (avg(zone_speed) - avg(control_speed)).alias("gap"),
            (_variance_of_mean(zone_speed) + _variance_of_mean(control_speed)).alias(
                "variance"
            ),
        )
    )
    prior_year_window = (
        Window.partitionBy(month("month")).orderBy(F.year("month")).rangeBetween(-1, -1)
    )
    return monthly_stats.withColumns(
        {
            "effect": col("gap") - F.max("gap").over(prior_year_window),
            "std_error": sqrt(
                col("variance") + F.max("variance").over(prior_year_window)
            ),
        }
    ).drop("variance")


def _filter_treatment_and_control(features: DataFrame, zone: DataFrame) -> DataFrame:
    """Keep trips with a speed that either start in the zone (``pickup_inside``) or start and end outside it."""
    flagged = add_inside_flags(features.dropna(subset="speed_mph"), zone)
    return flagged.filter(col("pickup_inside") | ~col("dropoff_inside"))


def _variance_of_mean(value: Column) -> Column:
    return try_divide(var_samp(value), count(value))
