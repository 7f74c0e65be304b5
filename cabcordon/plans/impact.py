"""Jobs that measure the impact of congestion pricing on trip flows, speed and tips."""

from pyspark.sql import DataFrame, SparkSession

from cabcordon.config import DEFAULTS, AuditConfig
from cabcordon.operators import (
    clipping,
    flows,
    manifest,
    occupancy,
    sketches,
    speed,
    tipping,
)
from cabcordon.plans.stages import publish
from cabcordon.plans.views import open_output, open_views


def q1_fleet_entries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AuditConfig = DEFAULTS,
) -> DataFrame:
    """Publish ``q1_yellow_green``: Q1 zone entries per fleet in both policy years, including ghost trips."""
    return publish(open_output(spark, data_dir, out_dir, config), "q1_yellow_green")


def border_effect(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AuditConfig = DEFAULTS,
) -> DataFrame:
    """Publish ``border_effect``: the change in dropoffs within the zone's borough but outside the zone."""
    return publish(open_output(spark, data_dir, out_dir, config), "border_effect")


def border_spillover(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Measure dropoff growth at border locations, controlling for missing months and growth elsewhere."""
    views = open_views(spark, data_dir, config)
    common_months = manifest.find_months_in_both_years(
        views.inputs.landed_files(), config.years
    )
    return flows.compute_border_spillover(
        views.clean(), views.zone, views.border, common_months, config.years
    )


def like_for_like_flows(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Compare trips into, out of, inside and outside the zone over the months with files in both years."""
    views = open_views(spark, data_dir, config)
    common_months = manifest.find_months_in_both_years(
        views.inputs.landed_files(), config.years
    )
    return flows.compare_like_for_like_flows(
        views.clean(), views.zone, common_months, config.years
    )


def zone_trips_under_way(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Measure taxi load on the zone as the daily peak number of concurrent trips."""
    views = open_views(spark, data_dir, config)
    return occupancy.compute_zone_peak_concurrency(views.clean(), views.zone)


def velocity_heatmap(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AuditConfig = DEFAULTS,
) -> DataFrame:
    """Publish ``velocity_heatmap``: the mean speed of trips starting in the zone, by weekday and hour."""
    return publish(open_output(spark, data_dir, out_dir, config), "velocity_heatmap")


def clipped_velocity_heatmap(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Compute the speed heatmap with sigma clipping to remove outliers that the fixed ghost trip thresholds miss."""
    return clipping.compute_sigma_clipped_heatmap(
        open_views(spark, data_dir, config).zone_speeds()
    )


def approx_speed_quantiles(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Estimate p10, p50 and p90 speeds in the zone by weekday and hour."""
    return sketches.estimate_speed_quantiles(
        open_views(spark, data_dir, config).zone_speeds()
    )


def velocity_before_after(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Compare the mean speed in the zone before and after pricing, by weekday and hour."""
    return speed.compare_velocity_by_year(
        open_views(spark, data_dir, config).zone_speeds(), config.years
    )


def speed_difference_in_differences(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Estimate the difference-in-differences effect of pricing on speed for each hour, with its standard error."""
    views = open_views(spark, data_dir, config)
    return speed.compute_difference_in_differences(
        speed.add_speed_features(views.clean()), views.zone, config.years
    )


def speed_event_study(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Compare monthly zone and control speeds to check that the gap shifts only when pricing begins."""
    views = open_views(spark, data_dir, config)
    return speed.compute_event_study(
        speed.add_speed_features(views.clean()), views.zone
    )


def tip_crowding_out(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AuditConfig = DEFAULTS,
) -> DataFrame:
    """Publish ``crowding_out``: the mean surcharge and mean tip ratio per month."""
    return publish(open_output(spark, data_dir, out_dir, config), "crowding_out")


def tips_by_surcharge(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Compare tips by surcharge status and year, split by payment type because cash tips are not recorded."""
    return tipping.summarize_tips_by_surcharge(
        tipping.add_tip_ratios(
            open_views(spark, data_dir, config).clean("payment_type")
        )
    )


def tip_response_regression(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Estimate the effect of the surcharge on the tip ratio per fleet, controlling for distance and period."""
    ratios = tipping.add_tip_ratios(
        open_views(spark, data_dir, config).clean("payment_type")
    )
    return tipping.fit_tip_regression(ratios, config.years.after)
