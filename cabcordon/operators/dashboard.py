"""Dashboard metrics, computed from the small published summary tables and never from trip-level data."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, avg, col, format_string, when

from cabcordon.config import DEFAULTS, PolicyYears
from cabcordon.functions.arithmetic import percent_change, sum_or_zero, to_cents
from cabcordon.functions.clock import in_years


def compute_annual_kpis(
    monthly: DataFrame, year: int = DEFAULTS.years.after
) -> DataFrame:
    """Return one row of KPIs for the year. ``avg_distance`` is a mean of monthly means, not weighted by trip count."""
    sums = (
        sum_or_zero(name).alias(name)
        for name in ("total_trips", "total_revenue", "congestion_revenue")
    )
    return monthly.filter(in_years("month", year)).agg(
        *sums, avg("avg_distance").alias("avg_distance")
    )


def compare_annual_kpis(
    monthly: DataFrame, years: PolicyYears = DEFAULTS.years
) -> DataFrame:
    """Compare the two years' trips, revenue and mean duration in one row, or no rows if either year has no trips."""

    def agg_by_year(agg_func: Callable[[Column], Column], column: str) -> list[Column]:
        return [agg_func(when(in_years("month", year), col(column))) for year in years]

    trips_before, trips_after = agg_by_year(sum_or_zero, "total_trips")
    revenue_before, revenue_after = agg_by_year(sum_or_zero, "total_revenue")
    duration_before, duration_after = agg_by_year(avg, "avg_duration_minutes")
    comparison = monthly.agg(
        trips_before.alias(f"trips_{years.before}"),
        trips_after.alias(f"trips_{years.after}"),
        percent_change(trips_before, trips_after).alias("trips_change_pct"),
        revenue_before.alias(f"revenue_{years.before}"),
        revenue_after.alias(f"revenue_{years.after}"),
        percent_change(revenue_before, revenue_after).alias("revenue_change_pct"),
        duration_before.alias(f"duration_{years.before}"),
        duration_after.alias(f"duration_{years.after}"),
        (duration_after - duration_before).alias("duration_change"),
    )
    return comparison.filter(
        (col(f"trips_{years.before}") > 0) & (col(f"trips_{years.after}") > 0)
    )


def pivot_velocity_heatmap(heatmap: DataFrame) -> DataFrame:
    """Pivot the heatmap to one row per weekday with columns ``h00`` to ``h23``. Cells without trips are null."""
    labelled = heatmap.withColumn("label", format_string("h%02d", "hour"))
    return (
        labelled.groupBy("weekday")
        .pivot("label", [f"h{hour:02d}" for hour in range(24)])
        .max("avg_speed")
    )


def get_top_revenue_zones(zone_counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` pickup locations by revenue in whole cents, breaking ties by ascending id, nulls last."""
    by_revenue = to_cents(col("revenue")).desc_nulls_last()
    return zone_counts.orderBy(by_revenue, asc_nulls_last("pickup_loc")).limit(k)


def select_trend_series(monthly: DataFrame, metric_cols: Sequence[str]) -> DataFrame:
    """Select the given columns from a monthly summary, ordered by month."""
    return monthly.select("month", *metric_cols).orderBy("month")


def build_dashboard_trends(
    monthly: DataFrame, tipping: DataFrame, leakage: DataFrame
) -> DataFrame:
    """Join the monthly trip, revenue, surcharge, tipping and leakage series, ordered by month."""
    return select_trend_series(
        monthly.join(tipping, "month", "left").join(leakage, "month", "left"),
        [
            "total_trips",
            "total_revenue",
            "congestion_revenue",
            "avg_surcharge",
            "avg_tip_ratio",
            "leakage_revenue",
        ],
    )
