"""Route-level metrics. A route is an ordered pair of pickup and dropoff locations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from cabcordon.functions.arithmetic import to_cents
from cabcordon.functions.clock import year_of
from cabcordon.functions.trips import has_duration, has_route
from cabcordon.operators.joins import broadcast_if_small
from cabcordon.operators.quantiles import compute_exact_quantiles
from cabcordon.workspace import materialize

ROUTE_KEYS = ["pickup_loc", "dropoff_loc"]

# Use coarse histogram buckets because there are many routes and most have few trips.
_BUCKET_RESOLUTION = 16


def build_route_matrix(clean_df: DataFrame) -> DataFrame:
    """Compute trips, revenue, and the exact median and 90th percentile of positive durations per year and route."""
    return compute_exact_quantiles(
        clean_df.withColumn("year", year_of("pickup_time")),
        ["year", *ROUTE_KEYS],
        when(has_duration(), col("duration_minutes")),
        {"median_minutes": 0.5, "p90_minutes": 0.9},
        sums={"trips": lit(1), "revenue": col("total_amount")},
        resolution=_BUCKET_RESOLUTION,
    ).drop("value_count")


def find_fare_outliers(clean_df: DataFrame, factor: float = 3) -> DataFrame:
    """Return trips whose fare exceeds ``factor`` times the lower median of their route's positive fares."""
    charged_df = clean_df.filter((col("fare") > 0) & has_route())
    medians_df = compute_exact_quantiles(
        charged_df,
        ROUTE_KEYS,
        col("fare"),
        {"median_fare": 0.5},
        interpolate=False,
        resolution=_BUCKET_RESOLUTION,
    )
    # Materialize the thresholds so their size is known and they can usually be broadcast, avoiding a trip shuffle.
    thresholds_df = materialize(
        medians_df.withColumn("max_cents", factor * to_cents(col("median_fare"))),
        "route-fares",
    )
    return (
        charged_df.join(broadcast_if_small(thresholds_df), ROUTE_KEYS)
        .filter(to_cents(col("fare")) > col("max_cents"))
        .select(
            "taxi_type",
            "pickup_time",
            *ROUTE_KEYS,
            "fare",
            col("value_count").alias("route_trips"),
            "median_fare"
        )
    )
