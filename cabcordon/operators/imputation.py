"""Impute a month whose files have not landed, using the same month of earlier years as donors.

Donor rows are selected by file: every raw row is included, without cleaning or filtering on pickup time. ``trips``
must therefore have a ``source_file`` column.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    count,
    inline,
    lit,
    split,
    struct,
    try_divide,
    when,
)

from cabcordon.config import DEFAULTS, FLEETS, AuditConfig
from cabcordon.functions.arithmetic import percent_change, sum_or_zero
from cabcordon.functions.clock import in_years, month_of
from cabcordon.functions.filenames import extract_file_period
from cabcordon.operators.manifest import is_period_missing

DonorWeights = Sequence[tuple[str, float]]

_MEANS = {
    "avg_distance": "trip_distance",
    "avg_fare": "fare",
    "avg_total": "total_amount",
    "avg_surcharge": "congestion_surcharge",
}
_STATISTICS = ("trips", *_MEANS)


class MissingDonorError(FileNotFoundError):
    """Raised when a period needs imputation but a required donor file is missing."""


def is_imputation_needed(
    landed_files: DataFrame, config: AuditConfig = DEFAULTS
) -> bool:
    """Return whether the period to impute is missing. Raise ``MissingDonorError`` if a donor file is also missing."""
    if not is_period_missing(landed_files, config.imputed_period):
        return False
    available = {
        row.filename
        for row in landed_files.filter(
            F.col("filename").isin(config.donor_files)
        ).collect()
    }
    if missing := [name for name in config.donor_files if name not in available]:
        raise MissingDonorError(
            f"cannot impute {config.imputed_period} without {', '.join(missing)}"
        )
    return True


def compute_period_stats(trips: DataFrame) -> DataFrame:
    """Compute row count and mean distance, fare, total and surcharge per ``source_file`` period, across fleets."""
    # Pre-aggregate by file so that the period is parsed once per file rather than once per trip.
    by_file = trips.groupBy("source_file").agg(
        count("*").alias("trips"),
        *(F.sum(column).alias(f"{column}_sum") for column in _MEANS.values()),
        *(count(column).alias(f"{column}_count") for column in _MEANS.values()),
    )
    means = (
        try_divide(F.sum(f"{col}_sum"), F.sum(f"{col}_count")).alias(name)
        for name, col in _MEANS.items()
    )
    return by_file.groupBy(extract_file_period("source_file").alias("period")).agg(
        F.sum("trips").alias("trips"), *means
    )


def impute_period(
    trips: DataFrame, weights: DonorWeights = DEFAULTS.donor_weights
) -> DataFrame:
    """Return one row with the weighted sum of the donor periods' statistics. A mean is null if any donor lacks it."""
    donors = compute_period_stats(_filter_donor_rows(trips, weights))
    return donors.agg(
        _weighted_sum_of_totals("trips", weights),
        *(_weighted_sum(name, weights).alias(name) for name in _MEANS),
    )


def impute_by_location(
    trips: DataFrame, weights: DonorWeights = DEFAULTS.donor_weights
) -> DataFrame:
    """Estimate trips, revenue and surcharge revenue per fleet and pickup location."""
    totals = {
        "trips": count("*"),
        "revenue": F.sum("total_amount"),
        "congestion_revenue": F.sum("congestion_surcharge"),
    }
    return (
        _filter_donor_rows(trips, weights)
        .groupBy("taxi_type", "pickup_loc", "source_file")
        .agg(*(total.alias(name) for name, total in totals.items()))
        .withColumn("period", extract_file_period("source_file"))
        .groupBy("taxi_type", "pickup_loc")
        .agg(*(_weighted_sum_of_totals(name, weights) for name in totals))
    )


def backtest_imputation(
    stats: DataFrame,
    period: str = DEFAULTS.imputed_period,
    weights: DonorWeights = DEFAULTS.donor_weights,
) -> DataFrame:
    """Apply the same imputation to the available months of the period's year and compare estimates with actuals."""
    year = _get_period_year(period)
    year_weights = [(_get_period_year(donor), weight) for donor, weight in weights]
    years = {year, *(donor_year for donor_year, _ in year_weights)}
    period_parts = split("period", "-")
    actual = F.max(when(F.col("year") == year, F.col("value")))
    estimated = _weighted_sum("value", year_weights, key="year")
    return (
        stats.unpivot("period", list(_STATISTICS), "measure", "value")
        .withColumn("year", period_parts[0])
        .filter(F.col("year").isin(sorted(years)))
        .groupBy(concat_ws("-", lit(year), period_parts[1]).alias("period"), "measure")
        .agg(
            estimated.alias("estimated"),
            actual.alias("actual"),
            percent_change(actual, estimated).alias("percent_error"),
            count("*").alias("years"),
        )
        .filter(F.col("years") == len(years))
        .drop("years")
    )


def compute_imputed_annual_totals(
    clean: DataFrame, estimate: DataFrame | None, period: str = DEFAULTS.imputed_period
) -> DataFrame:
    """Compute annual trips, revenue and surcharge revenue as the sum of ``period`` and the year's other months.

    If ``estimate`` (the output of ``impute_period``) is given, it supplies the period's values (``december``) and
    any observed pickups dated in the period are ignored. Otherwise those values come from the clean trips.
    """
    in_period = F.col("in_period")
    subtotals = (
        clean.filter(in_years("pickup_time", int(_get_period_year(period))))
        .groupBy(
            (
                month_of("pickup_time") == lit(f"{period}-01").cast("timestamp_ntz")
            ).alias("in_period")
        )
        .agg(
            count("*").cast("double").alias("trips"),
            F.sum("total_amount").alias("revenue"),
            F.sum("congestion_surcharge").alias("congestion_revenue"),
        )
    )
    if estimate is not None:
        subtotals = subtotals.filter(~in_period).unionByName(
            estimate.select(
                lit(True).alias("in_period"),
                "trips",
                (F.col("trips") * F.col("avg_total")).alias("revenue"),
                (F.col("trips") * F.col("avg_surcharge")).alias("congestion_revenue"),
            )
        )
    period_sum = sum_or_zero if estimate is None else F.sum
    measures = (
        struct(
            lit(name).alias("measure"),
            sum_or_zero(when(~in_period, F.col(name))).alias("observed"),
            period_sum(when(in_period, F.col(name))).alias("december"),
        )
        for name in ("trips", "revenue", "congestion_revenue")
    )
    return (
        subtotals.agg(array(*measures).alias("measures"))
        .select(inline("measures"))
        .withColumns(
            {
                "full_year": F.col("observed") + F.col("december"),
                "imputed": lit(estimate is not None),
            }
        )
    )


def _get_period_year(period: str) -> str:
    return period.partition("-")[0]


def _filter_donor_rows(trips: DataFrame, weights: DonorWeights) -> DataFrame:
    return trips.filter(
        F.col("source_file").isin(
            [fleet.filename(donor) for donor, _ in weights for fleet in FLEETS]
        )
    )


def _weighted_sum(column: str, weights: DonorWeights, key: str = "period") -> Column:
    """Build a weighted-sum aggregate over one row per donor. The result is null if any donor has no value."""
    return reduce(
        add,
        (
            weight * F.max(when(F.col(key) == donor, F.col(column)))
            for donor, weight in weights
        ),
    )


def _weighted_sum_of_totals(column: str, weights: DonorWeights) -> Column:
    """Build a weighted-sum aggregate of per-donor totals. A donor without values contributes 0."""
    totals = (
        weight * sum_or_zero(when(F.col("period") == donor, F.col(column)))
        for donor, weight in weights
    )
    return reduce(add, totals).alias(column)
