"""Root-cause analysis of surcharge leakage. A missing surcharge is not always evasion, and remedies vary by cause."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, log, try_divide, when

from cabcordon.functions.clock import date_of, month_of
from cabcordon.functions.trips import paid_surcharge, unitemised_cents
from cabcordon.schemas import TRIP_COLUMNS


def count_leaks_by_cause(leaks: DataFrame) -> DataFrame:
    """Count leaks and their duplicates (``repeats``) per fleet, month and first matching ``cause``.

    A negative fare is a ``refund``. A total above the itemised charges is ``billed``, as the passenger may have
    paid. The rest are ``unrecorded`` if the surcharge is null, and ``unpaid`` otherwise.
    """
    cause = (
        when(col("fare") < 0, "refund")
        .when(unitemised_cents() > 0, "billed")
        .when(isnull("congestion_surcharge"), "unrecorded")
        .otherwise("unpaid")
    )
    row_count = col("count")
    return (
        leaks.groupBy(*TRIP_COLUMNS, cause.alias("cause"))
        .count()
        .groupBy("taxi_type", month_of("pickup_time").alias("month"), "cause")
        .agg(F.sum(row_count).alias("leaks"), F.sum(row_count - 1).alias("repeats"))
        .withColumn(
            "share",
            col("leaks")
            / F.sum("leaks").over(Window.partitionBy("taxi_type", "month")),
        )
    )


def detect_surcharge_outages(
    entries: DataFrame, min_rate: float = 0.9, min_evidence: float = 10.0
) -> DataFrame:
    """Find runs of days where a vendor's daily leak rate is at least ``min_rate``, e.g. after a bad meter update.

    Days without entries do not interrupt a run. ``evidence`` is the log-likelihood ratio of the run's leak rate
    against the vendor's ``overall_rate``; ``min_evidence`` filters out chance runs from low-volume vendors.
    """
    entry_count = col("entries")
    leak_count = col("leaks")
    daily_counts = entries.groupBy(
        "vendor_id", date_of("pickup_time").alias("day")
    ).agg(count("*").alias("entries"), count_if(~paid_surcharge()).alias("leaks"))
    vendor_window = Window.partitionBy("vendor_id")
    is_outage = leak_count / entry_count >= min_rate
    runs = (
        daily_counts.withColumn(
            "run", count_if(~is_outage).over(vendor_window.orderBy("day"))
        )
        .withColumn(
            "overall_rate",
            F.sum(leak_count).over(vendor_window)
            / F.sum(entry_count).over(vendor_window),
        )
        .filter(is_outage)
        .groupBy("vendor_id", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum(entry_count).alias("entries"),
            F.sum(leak_count).alias("leaks"),
            F.max("overall_rate").alias("overall_rate"),
        )
    )
    expected_leaks = entry_count * col("overall_rate")
    leak_term, paid_term = (
        when(observed > 0, observed * log(try_divide(observed, expected))).otherwise(
            0.0
        )
        for observed, expected in (
            (leak_count, expected_leaks),
            (entry_count - leak_count, entry_count - expected_leaks),
        )
    )
    return (
        runs.withColumn("evidence", leak_term + paid_term)
        .filter(col("evidence") >= min_evidence)
        .drop("run")
    )
