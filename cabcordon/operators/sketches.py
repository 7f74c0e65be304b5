"""Approximate aggregations using fixed-size, mergeable sketches: one scan, shuffle size independent of trip count."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    split,
    struct,
    when,
    xxhash64,
)

from cabcordon.functions.clock import month_of, period_of, time_slot_index, year_of
from cabcordon.functions.trips import has_route

_SPEED_QUANTILES = {"p10_speed": 0.1, "p50_speed": 0.5, "p90_speed": 0.9}

# This many counters per possible heavy hitter keeps the frequent-items sketch error below a quarter of the threshold.
_COUNTERS_PER_HEAVY_ROUTE = 12


def estimate_speed_quantiles(features: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p10, p50 and p90 speeds per weekday and hour, with a rank error of at most ``1 / accuracy``."""

    def aggregate_weekday(weekday: int) -> Column:
        speed = when(col("weekday") == weekday, col("speed_mph"))
        estimates = percentile_approx(speed, list(_SPEED_QUANTILES.values()), accuracy)
        return struct(count(speed).alias("trips"), estimates.alias("estimates"))

    quantile_columns = (
        col("cell.estimates")[index].alias(name)
        for index, name in enumerate(_SPEED_QUANTILES)
    )
    # Spark falls back to sort-based aggregation beyond 128 groups, so use 24 groups of 7 sketches instead of 168 of 1.
    return (
        features.groupBy("hour")
        .agg(array(*map(aggregate_weekday, range(7))).alias("week"))
        .select("hour", posexplode("week").alias("weekday", "cell"))
        .filter(col("cell.trips") > 0)
        .select(col("weekday").cast("bigint"), "hour", "cell.trips", *quantile_columns)
    )


def estimate_distinct_routes(clean_trips: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct routes and route-hours per fleet and ``period`` (each month and each year).

    Yearly estimates union the monthly HyperLogLog sketches. Each sketch has ``2 ** precision`` registers, giving a
    standard error of 0.8% by default.
    """
    key_hashes = {
        "routes": xxhash64("pickup_loc", "dropoff_loc"),
        "route_hours": xxhash64(
            "pickup_loc", "dropoff_loc", time_slot_index("pickup_time", minutes=60)
        ),
    }
    sketches = (
        hll_sketch_agg(key_hash, precision).alias(name)
        for name, key_hash in key_hashes.items()
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in key_hashes
    )
    return (
        clean_trips.filter(has_route())
        .groupBy("taxi_type", month_of("pickup_time").alias("month"))
        .agg(count("*").alias("trips"), *sketches)
        .withColumn(
            "period",
            explode(array(period_of("month"), year_of("month").cast("string"))),
        )
        .groupBy("taxi_type", "period")
        .agg(F.sum("trips").alias("trips"), *estimates)
    )


def find_heavy_hitter_routes(leaks: DataFrame, min_share: float = 0.003) -> DataFrame:
    """Return routes estimated to account for at least ``min_share`` of leaks, with the exact total as ``all_leaks``.

    Partial sketches are merged by month first, so that no single task has to merge them all.
    """
    max_heavy_hitters = math.ceil(1 / min_share)
    num_counters = lit(max_heavy_hitters * _COUNTERS_PER_HEAVY_ROUTE)
    route = array_join(array("pickup_loc", "dropoff_loc"), ">", null_replacement="")
    monthly_sketches = leaks.groupBy(month_of("pickup_time")).agg(
        call_function("approx_top_k_accumulate", route, num_counters).alias("sketch"),
        count("*").alias("leaks"),
    )
    # Group by a constant so empty input yields no rows; a global aggregation fails when there is no sketch to merge.
    merged = monthly_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", "sketch", num_counters).alias("sketch"),
        F.sum("leaks").alias("all_leaks"),
    )
    endpoints = split("item", ">")
    return (
        merged.select(
            inline(call_function("approx_top_k_estimate", "sketch", num_counters)),
            "all_leaks",
        )
        .filter(col("count") >= col("all_leaks") * min_share)
        .select(
            endpoints[0].try_cast("bigint").alias("pickup_loc"),
            endpoints[1].try_cast("bigint").alias("dropoff_loc"),
            col("count").alias("estimated_leaks"),
            "all_leaks",
        )
    )
