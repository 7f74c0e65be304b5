"""Drill-down jobs that return the input rows of the published summaries, for tracing a metric back to its trips."""

from pyspark.sql import DataFrame, SparkSession

from cabcordon.config import DEFAULTS, AuditConfig
from cabcordon.operators import demand, flows, tipping
from cabcordon.plans.views import open_views


def trip_metrics(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Return the trips evaluated by the ghost trip rules, with the duration and speed those rules use."""
    return open_views(spark, data_dir, config).metrics()


def entering_zone(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Return the audited zone entries, with or without a surcharge. These rows feed the compliance metrics."""
    return open_views(spark, data_dir, config).entries()


def speed_features(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Return trips picked up in the zone with their weekday, hour and speed. These rows feed the heatmap."""
    features = open_views(spark, data_dir, config).zone_speeds()
    return features.select(
        "taxi_type", "pickup_time", "pickup_loc", "weekday", "hour", "speed_mph"
    )


def tip_ratios(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Return each clean trip's surcharge and tip ratio. These rows feed the tipping summary."""
    ratios = tipping.add_tip_ratios(open_views(spark, data_dir, config).clean())
    return ratios.select(
        "taxi_type", "pickup_time", "month", "congestion_surcharge", "tip_ratio"
    )


def border_counts(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Count dropoffs per border location and year. These rows feed the border effect analysis."""
    views = open_views(spark, data_dir, config)
    return flows.count_border_dropoffs(
        flows.get_border_dropoffs(views.clean(), views.border, config.years)
    )


def daily_trips(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Count clean trips per pickup date. These rows feed the rain analysis."""
    return demand.count_daily_trips(open_views(spark, data_dir, config).clean())
