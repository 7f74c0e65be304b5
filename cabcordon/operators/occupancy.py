"""Peak trip concurrency metrics."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from cabcordon.functions.clock import date_of, time_slot_index
from cabcordon.functions.trips import has_duration
from cabcordon.operators.zones import add_inside_flags


def compute_zone_peak_concurrency(clean_df: DataFrame, zone_df: DataFrame) -> DataFrame:
    """Compute daily peak concurrency for trips that start or end in the zone."""
    return compute_daily_peak_concurrency(
        add_inside_flags(clean_df, zone_df).filter(
            col("pickup_inside") | col("dropoff_inside")
        )
    )


def compute_daily_peak_concurrency(trips_df: DataFrame) -> DataFrame:
    """Compute each date's pickup count, peak concurrency at any pickup, and the time that peak is first reached.

    A trip is active from pickup (inclusive) to dropoff (exclusive). Concurrency is a running sum of +1 and -1 events,
    aggregated hierarchically from timestamps to minutes to days so that no task processes all events. Each time span
    stores its ``net`` change and its ``peak`` relative to the concurrency at its ``start``.
    """
    pickup_event = struct(col("pickup_time").alias("start"), lit(1).alias("change"))
    dropoff_event = struct(col("dropoff_time").alias("start"), lit(-1).alias("change"))
    deltas_df = (
        trips_df.filter(has_duration())
        .select(inline(array(pickup_event, dropoff_event)))
        .groupBy("start")
        .agg(F.sum("change").alias("net"), count_if(col("change") > 0).alias("pickups"))
        .withColumns(
            {"peak": when(col("pickups") > 0, col("net")), "peak_time": col("start")}
        )
    )
    daily_df = _merge_spans(
        _merge_spans(deltas_df, time_slot_index("start", minutes=1)), date_of("start")
    )
    # This is the only unpartitioned window, and it processes just one row per calendar day.
    return (
        daily_df.withColumn(
            "peak_trips",
            col("peak") + _concurrent_trips_before(Window.orderBy("start")),
        )
        .filter(col("pickups") > 0)
        .select(col("span").alias("trip_date"), "pickups", "peak_trips", "peak_time")
    )


def _concurrent_trips_before(window: WindowSpec) -> Column:
    return F.sum("net").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col("net")


def _merge_spans(spans_df: DataFrame, parent_span: Column) -> DataFrame:
    peak = col("peak")
    return (
        spans_df.withColumn("span", parent_span)
        .withColumn(
            "peak",
            peak
            + _concurrent_trips_before(Window.partitionBy("span").orderBy("start")),
        )
        .groupBy("span")
        .agg(
            F.min("start").alias("start"),
            F.sum("net").alias("net"),
            F.sum("pickups").alias("pickups"),
            F.max(peak).alias("peak"),
            min_by(
                "peak_time", when(peak.isNotNull(), struct(-peak, "peak_time"))
            ).alias("peak_time"),
        )
    )
