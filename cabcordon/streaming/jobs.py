"""Streaming jobs.

Each job processes the available data in ``data_dir`` and returns its stored result. When rerun with the same
``out_dir``, on a schedule or after a failure, it resumes from its checkpoint. Late rows are never dropped, so results
match those of the batch operators these jobs reuse. Resuming a stream with different settings raises an error.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from cabcordon.config import (
    CLEANING_SETTINGS,
    DEFAULTS,
    ENTRY_SETTINGS,
    LINK_SETTINGS,
    ZONE_SETTINGS,
    AuditConfig,
)
from cabcordon.functions.clock import month_number
from cabcordon.operators import cleaning, demand, kpis, leakage, manifest, speed
from cabcordon.plans.views import Views
from cabcordon.session import map_concurrently
from cabcordon.sources.datasets import rebalance, pin_settings
from cabcordon.sources.inputs import open_inputs
from cabcordon.streaming.feeds import StreamingSource
from cabcordon.streaming.sinks import (
    append_distinct_trips,
    append_rows,
    upsert_aggregate,
)
from cabcordon.workspace import resolve_output_folder

_QUEUE_PARTS = 16

# Settings that affect each stream's stored output.
_SETTINGS: dict[str, Sequence[str]] = {
    "ghost_filter": CLEANING_SETTINGS,
    "dedup_trips": (),
    "monthly_kpis": CLEANING_SETTINGS,
    "hourly_compliance": ENTRY_SETTINGS,
    "zone_speed": (*CLEANING_SETTINGS, *ZONE_SETTINGS),
    "leakage_bursts": ENTRY_SETTINGS,
    "rain_demand": CLEANING_SETTINGS,
    "new_links": LINK_SETTINGS,
}


def stream_ghost_filter(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AuditConfig = DEFAULTS,
) -> DataFrame:
    """Append each landed trip to the clean trips or the audit log, and return their union labeled by ``verdict``."""
    views, job_dir = _open("ghost_filter", spark, data_dir, out_dir, config)
    metrics_df = views.metrics()
    outputs = {
        "audit_log": rebalance(cleaning.ghost_trips(metrics_df, config.limits)),
        "clean_trips": cleaning.clean_trips(metrics_df, config.limits),
    }
    ghost_df, clean_df = map_concurrently(
        spark, lambda name: append_rows(outputs[name], f"{job_dir}/{name}"), outputs
    )
    return ghost_df.withColumn("verdict", lit("ghost")).unionByName(
        clean_df.withColumn("verdict", lit("clean"))
    )


def stream_dedup_trips(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AuditConfig = DEFAULTS,
) -> DataFrame:
    """Deduplicate raw trips, regardless of how late a duplicate arrives."""
    views, job_dir = _open("dedup_trips", spark, data_dir, out_dir, config)
    return append_distinct_trips(views.inputs.trips(), job_dir)


def stream_monthly_kpis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AuditConfig = DEFAULTS,
) -> DataFrame:
    """Upsert monthly KPIs, updating earlier months when late rows arrive."""
    views, job_dir = _open("monthly_kpis", spark, data_dir, out_dir, config)
    return upsert_aggregate(kpis.monthly_kpis(views.clean()), ["month"], job_dir)


def stream_hourly_compliance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AuditConfig = DEFAULTS,
) -> DataFrame:
    """Upsert hourly aggregates of zone entries and leaks."""
    views, job_dir = _open("hourly_compliance", spark, data_dir, out_dir, config)
    hourly_df = leakage.hourly_compliance(views.entries())
    return upsert_aggregate(
        hourly_df, ["hour_start"], job_dir, month_number("hour_start")
    )


def stream_zone_speed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AuditConfig = DEFAULTS,
) -> DataFrame:
    """Compute the mean speed in the zone over a one-hour window that slides every 15 minutes."""
    views, job_dir = _open("zone_speed", spark, data_dir, out_dir, config)
    tumbling_df = speed.aggregate_tumbling_speed(views.zone_speeds())
    return speed.aggregate_sliding_speed(
        upsert_aggregate(
            tumbling_df, ["step_start"], job_dir, month_number("step_start")
        )
    )


def stream_leakage_bursts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AuditConfig = DEFAULTS,
) -> DataFrame:
    """Detect leakage bursts per pickup location (e.g. from a meter outage), including ongoing bursts."""
    views, job_dir = _open("leakage_bursts", spark, data_dir, out_dir, config)
    slots_df = leakage.aggregate_leaks_by_slot(views.leaks())
    return leakage.leakage_bursts(
        upsert_aggregate(
            slots_df, ["pickup_loc", "slot"], job_dir, month_number("first_pickup")
        )
    )


def stream_rain_demand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AuditConfig = DEFAULTS,
) -> DataFrame:
    """Upsert daily trip counts per fleet, with a flag for rainy days."""
    views, job_dir = _open("rain_demand", spark, data_dir, out_dir, config)
    demand_df = demand.rain_demand(
        demand.count_daily_trips(views.clean(), "taxi_type"),
        views.inputs.daily_weather(),
    )
    return upsert_aggregate(demand_df, ["trip_date", "taxi_type"], job_dir)


def stream_new_links(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AuditConfig = DEFAULTS,
) -> DataFrame:
    """Maintain a deduplicated queue of trip files linked from the listing pages, removing each once it has landed."""
    views, job_dir = _open("new_links", spark, data_dir, out_dir, config)
    links_df = manifest.summarize_link_history(
        views.inputs.listing_pages(), config.link_all_of, config.link_any_of
    )
    landed_df = views.inputs.landed_files()
    partition_expr = pmod(F.hash("filename"), lit(_QUEUE_PARTS))
    return upsert_aggregate(
        manifest.exclude_landed_files(links_df, landed_df),
        ["filename"],
        job_dir,
        partition_expr,
        stale=landed_df,
    )


def _open(
    name: str,
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    config: AuditConfig,
) -> tuple[Views, str]:
    """Return streaming views of the inputs and the directory for the named job's checkpoint and output."""
    job_dir = f"{resolve_output_folder(spark, out_dir)}/streams/{name}"
    pin_settings(spark, job_dir, config, _SETTINGS[name])
    return (
        Views(StreamingSource(open_inputs(spark, data_dir), f"{job_dir}/feed"), config),
        job_dir,
    )
