"""Trip and revenue KPIs by month and location."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    grouping_id,
    try_divide,
    zeroifnull,
)

from cabcordon.functions.clock import month_of, year_of
from cabcordon.operators.joins import broadcast_if_small

_ADDITIVE_COLUMNS = (
    "trip_count",
    "revenue",
    "congestion_revenue",
    "distance_sum",
    "distance_count",
)


def monthly_kpis(clean_df: DataFrame) -> DataFrame:
    """Aggregate trips, revenue, surcharges and mean distance and duration by pickup month. Batch output is sorted."""
    monthly_df = clean_df.groupBy(month_of("pickup_time").alias("month")).agg(
        count("*").alias("total_trips"),
        F.sum("total_amount").alias("total_revenue"),
        F.sum("congestion_surcharge").alias("congestion_revenue"),
        avg("trip_distance").alias("avg_distance"),
        avg("duration_minutes").alias("avg_duration_minutes"),
    )
    return monthly_df if clean_df.isStreaming else monthly_df.orderBy("month")


def compare_monthly_kpis(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare trips, revenue and surcharges between two ``monthly_kpis`` results, filling missing values with 0."""
    measures = {
        "trips": "total_trips",
        "revenue": "total_revenue",
        "surcharge": "congestion_revenue",
    }
    comparison_cols = (
        zeroifnull(f"{side}.{column}").alias(f"{name}_{side}")
        for name, column in measures.items()
        for side in ("before", "after")
    )
    return (
        before_df.alias("before")
        .join(after_df.alias("after"), "month", "full")
        .select("month", *comparison_cols)
    )


def count_trips_by_zone(clean_df: DataFrame) -> DataFrame:
    """Aggregate trips and revenue by pickup location, busiest first. Null locations form their own group."""
    counts_df = clean_df.groupBy("pickup_loc").agg(
        count("*").alias("trip_count"), F.sum("total_amount").alias("revenue")
    )
    return counts_df.orderBy(desc("trip_count"), asc_nulls_last("pickup_loc"))


def compute_location_totals(clean_df: DataFrame) -> DataFrame:
    """Compute counts and sums by month and pickup location. Unlike means, these can be merged incrementally."""
    return _aggregate_totals(
        clean_df, month_of("pickup_time").alias("month"), "pickup_loc"
    )


def merge_location_totals(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Upsert location totals by month and location, inserting new keys and adding to existing ones."""
    return (
        existing_df.unionByName(incoming_df)
        .groupBy("month", "pickup_loc")
        .agg(*_sum_additive_columns())
    )


def compute_location_kpis(totals_df: DataFrame) -> DataFrame:
    """Derive the reported KPIs, including mean distance, from location totals."""
    return totals_df.select(
        "month",
        "pickup_loc",
        "trip_count",
        "revenue",
        "congestion_revenue",
        _avg_distance(),
    )


def build_borough_cube(clean_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Build a KPI cube over fleet, year and pickup borough.

    ``totals`` is the grouping ID, a bitmask of the rolled-up dimensions (4 = fleet, 2 = year, 1 = borough) that
    distinguishes a subtotal from an unknown borough. Trips are pre-aggregated by location so that neither the join
    nor the cube's eight grouping sets process trip-level rows.
    """
    location_totals_df = _aggregate_totals(
        clean_df, "taxi_type", year_of("pickup_time").alias("year"), "pickup_loc"
    )
    return (
        location_totals_df.join(
            broadcast_if_small(lookup_df),
            col("pickup_loc") == col("locationid"),
            "left",
        )
        .cube("taxi_type", "year", "borough")
        .agg(grouping_id().cast("int").alias("totals"), *_sum_additive_columns())
        .withColumnRenamed("trip_count", "trips")
        .select(
            "totals",
            "taxi_type",
            "year",
            "borough",
            "trips",
            "revenue",
            "congestion_revenue",
            _avg_distance(),
        )
    )


def _aggregate_totals(clean_df: DataFrame, *group_keys: Column | str) -> DataFrame:
    return clean_df.groupBy(*group_keys).agg(
        count("*").alias("trip_count"),
        F.sum("total_amount").alias("revenue"),
        F.sum("congestion_surcharge").alias("congestion_revenue"),
        F.sum("trip_distance").alias("distance_sum"),
        count("trip_distance").alias("distance_count"),
    )


def _sum_additive_columns() -> list[Column]:
    return [F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS]


def _avg_distance() -> Column:
    return try_divide("distance_sum", "distance_count").alias("avg_distance")
