"""Jobs that train and apply models on trip data."""

from pyspark.sql import DataFrame, SparkSession

from cabcordon.config import DEFAULTS, AuditConfig
from cabcordon.models import (
    anomalies,
    duration,
    forecast,
    leakage_risk,
    profiles,
    synthetic_control,
)
from cabcordon.operators import demand, manifest
from cabcordon.plans.views import open_views


def trip_duration_model(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Train on pre-pricing trips and predict the counterfactual duration of each post-pricing trip."""
    return duration.predict_priced_trips(
        open_views(spark, data_dir, config).clean(), config.years.after
    )


def leakage_risk_model(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Train a leakage risk model on the year before pricing and score all later zone entries for inspection."""
    entries_df = open_views(spark, data_dir, config).entries("vendor_id", "rate_code")
    return leakage_risk.score_later_entries(entries_df, config.years.before)


def demand_forecast(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Forecast daily demand in the pricing year from calendar and rain features, assuming no other changes."""
    views = open_views(spark, data_dir, config)
    return forecast.forecast_demand(
        demand.count_daily_trips(views.clean()),
        views.inputs.daily_weather(),
        config.years,
    )


def location_profile_clusters(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Group pickup locations into four clusters by their hourly pickup profile."""
    return profiles.profile_clusters(open_views(spark, data_dir, config).clean())


def learned_ghost_scores(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Compute a multivariate anomaly score for each clean trip, to detect fraud that rule-based checks miss."""
    return anomalies.anomaly_scores(open_views(spark, data_dir, config).clean())


def synthetic_control_impact(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Estimate the effect of pricing on pickups at each zone location, with outside locations as placebos.

    Each fleet is modelled over the months it has data for, so a gap in one fleet does not affect the other.
    """
    views = open_views(spark, data_dir, config)
    periods = manifest.get_delivered_periods(
        views.inputs.trips("source_file"), config.periods
    )
    return synthetic_control.pricing_impact(
        views.clean(), views.zone, periods, config.years.after
    )
