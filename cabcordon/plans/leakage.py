"""Jobs that audit whether trips into the zone paid the surcharge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cabcordon.config import DEFAULTS, AuditConfig
from cabcordon.functions.clock import year_start
from cabcordon.operators import diagnosis, leakage, sketches
from cabcordon.plans.stages import STAGES, publish
from cabcordon.plans.views import PublishedViews, open_output, open_views
from cabcordon.schemas import OTHER_CHARGES


def leakage_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AuditConfig = DEFAULTS,
) -> DataFrame:
    """Run the leakage stage and return the leakage trips, first publishing any missing or stale upstream datasets."""
    upstream_views = open_output(spark, data_dir, out_dir, config)
    views = PublishedViews(upstream_views.inputs, upstream_views.datasets)
    for dataset, build_df in (
        ("clean_trips", upstream_views.clean),
        ("congestion_zone", lambda: upstream_views.zone),
    ):
        if not views.datasets.is_current(dataset):
            views.publish(dataset, build_df())
    return STAGES["leakage"].run(views)["leakage_trips"]


def compliance_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AuditConfig = DEFAULTS,
) -> DataFrame:
    """Publish ``compliance_stats``: the number of zone entries and how many paid the surcharge."""
    return publish(open_output(spark, data_dir, out_dir, config), "compliance_stats")


def top_leakage_pickups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AuditConfig = DEFAULTS,
) -> DataFrame:
    """Publish ``top_leakage_pickups``: the three pickup locations with the most unpaid zone entries."""
    return publish(open_output(spark, data_dir, out_dir, config), "top_leakage_pickups")


def compliance_rollup(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Compute compliance rates by fleet, vendor and month, with subtotals."""
    return leakage.build_compliance_rollup(
        open_views(spark, data_dir, config).entries("vendor_id")
    )


def leakage_rate_by_pickup(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Rank pickup locations by leakage rate, so that trip volume alone does not drive the ranking."""
    views = open_views(spark, data_dir, config)
    return leakage.rank_pickups_by_leakage_rate(views.entries(), views.lookup)


def lost_surcharge_estimate(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Estimate the surcharge revenue lost to leakage per fleet and month."""
    return leakage.lost_surcharge(open_views(spark, data_dir, config).entries())


def top_leakage_routes(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Return the three routes with the most leakage trips in each month, for enforcement."""
    return leakage.get_top_leakage_routes(open_views(spark, data_dir, config).leaks())


def approx_heavy_leakage_routes(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Find heavy-hitter routes (about 0.3% or more of all leakage trips) using bounded memory."""
    return sketches.find_heavy_hitter_routes(
        open_views(spark, data_dir, config).leaks()
    )


def leakage_review_sample(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Draw a deterministic sample of 25 leakage trips per fleet and month for manual review."""
    return leakage.sample_leaks_for_review(open_views(spark, data_dir, config).leaks())


def leakage_causes(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Count leakage trips by fleet, month and cause: refunded, billed, unrecorded or unpaid surcharge."""
    return diagnosis.count_leaks_by_cause(
        open_views(spark, data_dir, config).leaks(*OTHER_CHARGES)
    )


def surcharge_outages(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Detect consecutive days on which a vendor's meters almost never charged the surcharge."""
    return diagnosis.detect_surcharge_outages(
        open_views(spark, data_dir, config).entries("vendor_id")
    )


def zone_boundary_sensitivity(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Compute how entries, leakage and compliance would change if a single location moved into or out of the zone."""
    views = open_views(spark, data_dir, config)
    audited_df = views.clean().filter(
        col("pickup_time") >= year_start(config.audit_from_year)
    )
    return leakage.compute_boundary_sensitivity(audited_df, views.zone, views.lookup)
