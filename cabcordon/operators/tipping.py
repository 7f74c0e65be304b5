"""Measure whether the surcharge crowds out tips. Averages are means of per-trip tip ratios, not ratios of sums."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, isnull, when

from cabcordon.config import DEFAULTS
from cabcordon.functions.clock import month_of, year_of, year_start
from cabcordon.functions.trips import paid_surcharge
from cabcordon.operators.quantiles import compute_exact_quantiles
from cabcordon.operators.regression import fit_least_squares

CARD_PAYMENT = 1


def add_tip_ratios(clean_trips: DataFrame) -> DataFrame:
    """Add the pickup ``month`` and ``tip_ratio`` (tip divided by fare; null unless the fare is positive)."""
    fare = col("fare")
    ratio = when(fare > 0, col("tip_amount") / fare)
    return clean_trips.withColumns(
        {"month": month_of("pickup_time"), "tip_ratio": ratio}
    )


def summarize_tipping(tip_ratios: DataFrame) -> DataFrame:
    """Compute the monthly mean surcharge and mean tip ratio over trips that have a tip ratio, ordered by month."""
    return (
        tip_ratios.dropna(subset="tip_ratio")
        .groupBy("month")
        .agg(
            avg("congestion_surcharge").alias("avg_surcharge"),
            avg("tip_ratio").alias("avg_tip_ratio"),
        )
        .orderBy("month")
    )


def summarize_tips_by_surcharge(tip_ratios: DataFrame) -> DataFrame:
    """Aggregate tipping statistics by year, ``payment_type`` and surcharge status (paid, none or unknown)."""
    status = (
        when(paid_surcharge(), "paid")
        .when(isnull("congestion_surcharge"), "unknown")
        .otherwise("none")
    )
    trips = tip_ratios.dropna(subset="tip_ratio").withColumns(
        {"year": year_of("pickup_time"), "surcharge": status}
    )
    group_keys = ("year", "payment_type", "surcharge")
    ratio = col("tip_ratio")
    trip_count = col("value_count")
    sums = {"tipped_share": (col("tip_amount") > 0).cast("int"), "avg_tip_ratio": ratio}
    stats = compute_exact_quantiles(
        trips, group_keys, ratio, {"median_tip_ratio": 0.5}, sums=sums, resolution=4096
    )
    means = ((col(name) / trip_count).alias(name) for name in sums)
    return stats.select(
        *group_keys, trip_count.alias("trips"), *means, "median_tip_ratio"
    )


def fit_tip_regression(
    tip_ratios: DataFrame, pricing_start_year: int = DEFAULTS.years.after
) -> DataFrame:
    """Regress the tip ratio on surcharge, distance and a post-pricing indicator, per fleet.

    Only card payments are included, because cash tips are not recorded.
    """
    regressors = {
        "surcharge_coef": col("congestion_surcharge"),
        "distance_coef": col("trip_distance"),
        "after_coef": (col("pickup_time") >= year_start(pricing_start_year)).cast(
            "double"
        ),
    }
    card_trips = tip_ratios.filter(col("payment_type") == CARD_PAYMENT)
    return fit_least_squares(
        card_trips, ["taxi_type"], col("tip_ratio"), regressors
    ).withColumnRenamed("rows", "trips")
