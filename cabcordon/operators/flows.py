"""Compare trip counts into, out of and around the zone before and after congestion pricing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, isnull, lit, sqrt, try_divide, when

from cabcordon.config import DEFAULTS, PolicyYears
from cabcordon.functions.arithmetic import percent_change, sum_or_zero
from cabcordon.functions.clock import date_of, in_years, year_of
from cabcordon.operators.joins import broadcast_if_small
from cabcordon.operators.zones import (
    filter_dropoffs_in,
    filter_dropoffs_outside,
    add_inside_flags,
)
from cabcordon.workspace import materialize

# Z-score for a two-sided 95% confidence interval.
_Z_95 = 1.96


def count_quarter_entries(
    entries: DataFrame,
    months: Sequence[int] = (1, 2, 3),
    years: PolicyYears = DEFAULTS.years,
) -> DataFrame:
    """Count zone entries per fleet and year for pickups in the given months of both policy years."""
    in_quarter = entries.filter(
        in_years("pickup_time", *years) & F.month(date_of("pickup_time")).isin(*months)
    )
    return in_quarter.groupBy("taxi_type", year_of("pickup_time").alias("year")).agg(
        F.count("*").alias("trips")
    )


def get_border_dropoffs(
    clean: DataFrame, border: DataFrame, years: PolicyYears = DEFAULTS.years
) -> DataFrame:
    """Return ``dropoff_loc`` and pickup ``year`` for trips in the policy years that end at a border location."""
    dropoffs = filter_dropoffs_in(clean.filter(in_years("pickup_time", *years)), border)
    return dropoffs.select("dropoff_loc", year_of("pickup_time").alias("year"))


def count_border_dropoffs(dropoffs: DataFrame) -> DataFrame:
    """Count border dropoffs per location and year."""
    return dropoffs.groupBy("dropoff_loc", "year").agg(F.count("*").alias("trips"))


def border_effect(counts: DataFrame, years: PolicyYears = DEFAULTS.years) -> DataFrame:
    """Compare dropoffs per border location year over year. The percent change is null if the baseline is 0."""
    return _compare_year_over_year(counts, ["dropoff_loc"], years)


def compare_like_for_like_flows(
    clean: DataFrame,
    zone: DataFrame,
    covered_months: DataFrame,
    years: PolicyYears = DEFAULTS.years,
) -> DataFrame:
    """Compare each fleet's trips inside, entering, leaving and outside the zone year over year.

    Only months in ``covered_months`` (``taxi_type``, ``month_number``) are included, so that a file missing in one
    year is not mistaken for a change in demand.
    """
    from_zone = col("pickup_inside")
    to_zone = col("dropoff_inside")
    flow = (
        when(from_zone & to_zone, "inside")
        .when(to_zone, "entering")
        .when(from_zone, "leaving")
        .otherwise("outside")
    )
    counts = _count_trips_in_covered_months(
        add_inside_flags(clean, zone), flow.alias("flow"), covered_months, years
    )
    return _compare_year_over_year(counts, ["taxi_type", "flow"], years)


def compute_border_spillover(
    clean: DataFrame,
    zone: DataFrame,
    border: DataFrame,
    covered_months: DataFrame,
    years: PolicyYears = DEFAULTS.years,
) -> DataFrame:
    """Estimate excess dropoffs per border location, using growth elsewhere outside the zone as the control.

    Only ``covered_months`` are included. The excess is a percentage of expected trips. Its 95% confidence interval
    assumes independent trips and is null if any underlying count is 0.
    """
    outside = filter_dropoffs_outside(clean.dropna(subset="dropoff_loc"), zone)
    joined = outside.join(
        broadcast_if_small(border.distinct()),
        col("dropoff_loc") == col("locationid"),
        "left",
    )
    counts = _count_trips_in_covered_months(
        joined, col("locationid"), covered_months, years
    )
    counts = materialize(
        _compare_year_over_year(counts, ["locationid"], years), "dropoffs"
    )

    before, after = (col(f"trips_{year}") for year in years)
    control_counts = counts.filter(isnull("locationid")).select(
        before, after
    ).first() or (0, 0)
    control_before, control_after = map(lit, control_counts)
    expected = before * try_divide(control_after, control_before)
    log_variance = sum(
        try_divide(lit(1), count)
        for count in (before, after, control_before, control_after)
    )
    margin = exp(_Z_95 * sqrt(log_variance))
    return counts.dropna(subset="locationid").select(
        col("locationid").alias("dropoff_loc"),
        before,
        after,
        expected.alias("expected_trips"),
        percent_change(expected, after).alias("excess_pct"),
        percent_change(expected, after / margin).alias("excess_pct_low"),
        percent_change(expected, after * margin).alias("excess_pct_high"),
    )


def _count_trips_in_covered_months(
    trips: DataFrame, key: Column, covered_months: DataFrame, years: PolicyYears
) -> DataFrame:
    """Count trips per fleet, key, year and month, restricted to the covered months of both policy years."""
    year = year_of("pickup_time").alias("year")
    month = F.month(date_of("pickup_time")).alias("month_number")
    return (
        trips.filter(in_years("pickup_time", *years))
        .groupBy("taxi_type", key, year, month)
        .agg(F.count("*").alias("trips"))
        .join(covered_months, ["taxi_type", "month_number"])
    )


def _compare_year_over_year(
    counts: DataFrame, keys: Sequence[str], years: PolicyYears
) -> DataFrame:
    before, after = (
        sum_or_zero(when(col("year") == year, col("trips"))) for year in years
    )
    return counts.groupBy(*keys).agg(
        before.alias(f"trips_{years.before}"),
        after.alias(f"trips_{years.after}"),
        percent_change(before, after).alias("percent_change"),
    )
