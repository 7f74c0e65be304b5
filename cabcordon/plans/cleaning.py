"""Jobs that separate ghost trips from clean trips and report on source data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cabcordon.config import DEFAULTS, YELLOW, AuditConfig
from cabcordon.functions.clock import period_of
from cabcordon.operators import cleaning, drift, quality, restatement
from cabcordon.plans.stages import STAGES, publish
from cabcordon.plans.views import open_output, open_views
from cabcordon.schemas import OTHER_CHARGES
from cabcordon.sources.datasets import Datasets, rebalance
from cabcordon.sources.inputs import TableSource, open_inputs

_MONTHLY_PARTITION_COLUMNS = ("taxi_type", "pickup_month")


def publish_by_month(store: Datasets, trips: DataFrame) -> DataFrame:
    """Overwrite ``trips_by_month``, partitioned by fleet and pickup month, and read it back."""
    rebalanced = rebalance(
        trips.withColumn("pickup_month", period_of("pickup_time")),
        _MONTHLY_PARTITION_COLUMNS,
    )
    return store.publish("trips_by_month", rebalanced, _MONTHLY_PARTITION_COLUMNS)


def ghost_trip_filter(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AuditConfig = DEFAULTS,
) -> DataFrame:
    """Publish ``clean_trips`` and the ghost trip ``audit_log``, and return the clean trips."""
    return STAGES["cleaning"].run(open_output(spark, data_dir, out_dir, config))[
        "clean_trips"
    ]


def ghost_audit_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AuditConfig = DEFAULTS,
) -> DataFrame:
    """Publish ``audit_log``: trips that are too fast, short but expensive, or charged for zero distance."""
    return publish(open_output(spark, data_dir, out_dir, config), "audit_log")


def write_partitioned_trips(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AuditConfig = DEFAULTS,
) -> DataFrame:
    """Publish clean trips by fleet and month to enable partition pruning, and return a summary per partition."""
    published = publish_by_month(
        Datasets(spark, out_dir), open_views(spark, data_dir, config).clean()
    )
    return published.groupBy(*_MONTHLY_PARTITION_COLUMNS).agg(
        count("*").alias("trips"),
        F.min("pickup_time").alias("first_pickup"),
        F.max("pickup_time").alias("last_pickup"),
        F.sum("total_amount").alias("total_revenue"),
    )


def cleaning_reconciliation(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Reconcile each file's raw row count by outcome: missing pickup, too early, ghost, clean or undecided."""
    return cleaning.verdict_counts(
        open_inputs(spark, data_dir).trips("source_file"),
        config.first_year,
        config.limits,
    )


def unlogged_trip_quarantine(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AuditConfig = DEFAULTS,
) -> DataFrame:
    """Publish ``quarantine``: rows excluded from both the audit log and the clean trips, with the reason."""
    trips = open_inputs(spark, data_dir).trips("source_file")
    quarantined = cleaning.unlogged_trips(trips, config.first_year, config.limits)
    return Datasets(spark, out_dir).publish("quarantine", rebalance(quarantined))


def ghost_rules_by_vendor(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Break down ghost trips by meter vendor and violated rule."""
    return cleaning.ghost_rules_by_vendor(
        open_views(spark, data_dir, config).metrics("vendor_id"), config.limits
    )


def ghost_threshold_sweep(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Measure the sensitivity of cleaning results and retained revenue to the ghost trip thresholds."""
    return cleaning.threshold_sweep(open_views(spark, data_dir, config).metrics())


def validate_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's missing, negative and unknown values, which the ghost trip rules do not catch."""
    inputs = open_inputs(spark, data_dir)
    return quality.count_quality_issues_by_file(
        inputs.trips("source_file"), inputs.zone_lookup()
    )


def late_rows_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips that arrive in another month's file, to show how far back a new file affects published months."""
    return quality.count_late_arriving_rows(
        open_inputs(spark, data_dir).trips("source_file")
    )


def repeated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trips within and across files. The audit does not deduplicate them."""
    return quality.find_duplicate_trips(
        open_inputs(spark, data_dir).trips("source_file")
    )


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match refunds to the charges they reverse. Both count as trips, and a refunded zone entry appears as leakage."""
    return quality.match_refunds(open_inputs(spark, data_dir).trips())


def total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vendors whose totals differ from the sum of their line items. All revenue metrics rely on the totals."""
    return quality.summarize_total_mismatches(
        open_inputs(spark, data_dir).trips("vendor_id", *OTHER_CHARGES)
    )


def reissue_row_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that the latest version of each reissued file would change, without applying it."""
    tables = TableSource(spark, data_dir)
    return quality.diff_reissued_files(
        tables.trips("source_file"), tables.reissues(YELLOW)
    )


def restated_audit(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Restate monthly KPIs after each correction: applying reissues, deduplicating and cancelling refunded trips."""
    tables = TableSource(spark, data_dir)
    versions = restatement.build_trip_versions(
        tables.trips("source_file"), tables.reissues(YELLOW)
    )
    return restatement.restate_monthly_kpis(
        versions, open_views(spark, data_dir, config).zone, config
    )


def trip_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in distance, amount and duration between a fleet's consecutive files, to detect meter changes."""
    return drift.compute_distribution_drift(
        open_inputs(spark, data_dir).trips("source_file")
    )
