"""Detect distribution drift between consecutive files, such as meter or tariff changes that row-level checks miss."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    lag,
    lead,
    lit,
    sqrt,
    struct,
    try_divide,
)

from cabcordon.functions.arithmetic import log_bucket
from cabcordon.functions.clock import seconds_between
from cabcordon.operators.joins import broadcast_if_small
from cabcordon.workspace import materialize

# Critical value of the two-sample Kolmogorov-Smirnov test at the 0.1% significance level.
_KS_CRITICAL_VALUE = 1.95
_BUCKET_RESOLUTION = 256
_SAMPLE_KEYS = ["taxi_type", "source_file", "measure"]


def compute_distribution_drift(trips: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance per file and measure against the fleet's previous file by name.

    Rows are counted per distinct value. The difference between the two empirical CDFs is accumulated within narrow
    value buckets and then across buckets, so that no task sorts a whole file.
    """
    counts = materialize(_count_values(trips), "readings")
    file_window = Window.partitionBy("taxi_type", "measure").orderBy("source_file")
    adjacent_file_cols = {
        f"{prefix}_{name}": offset_func(column).over(file_window)
        for prefix, offset_func in (("previous", lag), ("next", lead))
        for name, column in (("file", "source_file"), ("readings", "readings"))
    }
    sample_sizes = counts.groupBy(*_SAMPLE_KEYS).agg(F.sum("rows").alias("readings"))
    samples = materialize(sample_sizes.withColumns(adjacent_file_cols), "samples")

    # Store CDF steps as integer multiples of 1 / (readings * previous_readings) to keep their sums exact.
    row_count = col("rows").cast("decimal(18)")
    comparison_steps = array(
        struct(
            col("source_file").alias("file"),
            (row_count * col("previous_readings")).alias("step"),
        ),
        struct(
            col("next_file").alias("file"),
            (-row_count * col("next_readings")).alias("step"),
        ),
    )
    cdf_steps = (
        counts.join(broadcast_if_small(samples), _SAMPLE_KEYS)
        .select(
            "taxi_type",
            "measure",
            "value",
            inline(comparison_steps).alias("source_file", "step"),
        )
        .dropna()
        .withColumn("band", log_bucket(col("value"), _BUCKET_RESOLUTION))
    )
    buckets = (
        cdf_steps.withColumn(
            "gap",
            F.sum("step").over(
                Window.partitionBy(*_SAMPLE_KEYS, "band").orderBy("value")
            ),
        )
        .groupBy(*_SAMPLE_KEYS, "band")
        .agg(
            F.sum("step").alias("step"),
            F.min("gap").alias("least"),
            F.max("gap").alias("most"),
        )
        .withColumn(
            "start",
            F.sum("step").over(Window.partitionBy(*_SAMPLE_KEYS).orderBy("band"))
            - col("step"),
        )
    )
    max_gap = F.max(
        greatest(
            *(F.abs(col("start") + col(extremum)) for extremum in ("least", "most"))
        )
    )
    cdf_gaps = buckets.groupBy(*_SAMPLE_KEYS).agg(max_gap.cast("double").alias("gap"))

    size = col("readings").cast("double")
    prev_size = col("previous_readings").cast("double")
    distance = try_divide("gap", size * prev_size)
    threshold = _KS_CRITICAL_VALUE * sqrt(
        try_divide(lit(1), size) + try_divide(lit(1), prev_size)
    )
    comparisons = samples.dropna(subset="previous_file").join(
        cdf_gaps, _SAMPLE_KEYS, "left"
    )
    result_cols = (
        distance.alias("ks_distance"),
        coalesce(distance > threshold, lit(False)).alias("shifted"),
    )
    return comparisons.select(
        *_SAMPLE_KEYS, "previous_file", "readings", "previous_readings", *result_cols
    )


def _count_values(trips: DataFrame) -> DataFrame:
    """Count ``rows`` per file, measure and value. Nulls get a count of 0, so files with only nulls are retained."""
    measures = {
        "trip_distance": col("trip_distance"),
        "fare_amount": col("fare"),
        "tip_amount": col("tip_amount"),
        "total_amount": col("total_amount"),
        "congestion_surcharge": col("congestion_surcharge"),
        "duration": seconds_between("pickup_time", "dropoff_time"),
    }
    unpivoted = trips.withColumns(measures).unpivot(
        ["taxi_type", "source_file"], list(measures), "measure", "value"
    )
    return unpivoted.groupBy(*_SAMPLE_KEYS, "value").agg(count("value").alias("rows"))
