"""Post-ingestion audit stages: how each dataset is built and which datasets are published together."""

import logging
from collections.abc import Callable
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcordon.config import DEFAULTS, AuditConfig
from cabcordon.operators import (
    cleaning,
    demand,
    flows,
    kpis,
    leakage,
    speed,
    tipping,
    weather,
    zones,
)
from cabcordon.plans.views import PublishedViews
from cabcordon.schemas import DAILY_WEATHER, build_raw_schema
from cabcordon.session import map_concurrently, create_small_df
from cabcordon.sources.datasets import SettingsMismatchError, Datasets, rebalance
from cabcordon.sources.inputs import open_inputs
from cabcordon.sources.layouts import read_table

_log = logging.getLogger(__name__)

_DATASET_BUILDERS: dict[str, Callable[[PublishedViews], DataFrame]] = {
    "audit_log": lambda views: rebalance(
        cleaning.ghost_trips(views.metrics(), views.config.limits)
    ),
    "clean_trips": lambda views: cleaning.clean_trips(
        views.metrics(), views.config.limits
    ),
    "leakage_trips": lambda views: rebalance(leakage.leakage_trips(views.entries())),
    "compliance_stats": lambda views: leakage.compliance_stats(views.entries()),
    "top_leakage_pickups": lambda views: leakage.top_leakage_pickups(views.leaks()),
    "q1_yellow_green": lambda views: flows.count_quarter_entries(
        zones.filter_zone_entries(views.trips(), views.zone), years=views.config.years
    ),
    "monthly_kpis": lambda views: kpis.monthly_kpis(views.clean()),
    "border_effect": lambda views: flows.border_effect(
        flows.count_border_dropoffs(
            flows.get_border_dropoffs(views.clean(), views.border, views.config.years)
        ),
        views.config.years,
    ),
    "velocity_heatmap": lambda views: speed.velocity_heatmap(views.zone_speeds()),
    "crowding_out": lambda views: tipping.summarize_tipping(
        tipping.add_tip_ratios(views.clean())
    ),
    "rain_tax": lambda views: demand.rain_demand(
        demand.count_daily_trips(views.clean()), load_cached_weather(views)
    ),
    "dashboard_zone_counts": lambda views: kpis.count_trips_by_zone(views.clean()),
    "dashboard_leakage": lambda views: leakage.compute_monthly_leakage(views.leaks()),
}


class Stage(NamedTuple):
    """A stage's inputs (``reads``), concurrent outputs (``writes``) and outputs that depend on those (``then``)."""

    reads: tuple[str, ...]
    writes: tuple[str, ...]
    then: tuple[str, ...] = ()

    def run(self, views: PublishedViews) -> dict[str, DataFrame]:
        """Overwrite the stage's output datasets and return them keyed by name."""
        spark = views.inputs.spark
        return {
            name: df
            for names in (self.writes, self.then)
            for name, df in zip(
                names,
                map_concurrently(spark, lambda name: publish(views, name), names),
                strict=True,
            )
        }


# Listed in dependency order: each stage depends only on earlier ones.
STAGES = {
    "cleaning": Stage(("unified_trips",), ("audit_log", "clean_trips")),
    "leakage": Stage(
        ("clean_trips", "congestion_zone"),
        ("leakage_trips", "compliance_stats"),
        then=("top_leakage_pickups",),
    ),
    "quarter": Stage(("unified_trips", "congestion_zone"), ("q1_yellow_green",)),
    "kpis": Stage(("clean_trips",), ("monthly_kpis",)),
    "border": Stage(("clean_trips", "congestion_zone"), ("border_effect",)),
    "speed": Stage(("clean_trips", "congestion_zone"), ("velocity_heatmap",)),
    "tipping": Stage(("clean_trips",), ("crowding_out",)),
    "rain": Stage(("clean_trips",), ("rain_tax",)),
    "dashboard": Stage(
        ("clean_trips", "leakage_trips"), ("dashboard_zone_counts", "dashboard_leakage")
    ),
}


def publish(views: PublishedViews, name: str) -> DataFrame:
    """Build and overwrite the named stage dataset, then read it back."""
    return views.publish(name, _DATASET_BUILDERS[name](views))


def run_stage(
    spark: SparkSession,
    name: str,
    data_dir: str,
    out_dir: str,
    config: AuditConfig = DEFAULTS,
) -> dict[str, DataFrame]:
    """Run one stage on the datasets in ``out_dir``, reading at most the zone lookup and weather from ``data_dir``.

    The stage inherits the settings its input datasets were built with. Raises ``IncompleteDatasetError`` if an input is
    missing, and ``SettingsMismatchError`` if their settings conflict with each other or with an override in ``config``.
    """
    stage = STAGES[name]
    upstream_store = Datasets(spark, out_dir)
    inherited_settings = {}
    for dataset in stage.reads:
        for setting, stored in upstream_store.settings(dataset).items():
            requested = getattr(config, setting)
            default = getattr(DEFAULTS, setting)
            if (
                requested not in (stored, default)
                or inherited_settings.setdefault(setting, stored) != stored
            ):
                raise SettingsMismatchError(
                    f"{upstream_store.path(dataset)} was made with {setting}={stored}; make it again first"
                )
    datasets = Datasets(spark, out_dir, config=replace(config, **inherited_settings))
    return stage.run(PublishedViews(open_inputs(spark, data_dir), datasets))


def load_cached_weather(views: PublishedViews) -> DataFrame:
    """Load daily weather from the configured table if set, otherwise from the ``weather_cache`` dataset.

    On a cache miss, populate it from the latest valid response. If there is none, return no rows and write nothing.
    """
    spark = views.inputs.spark
    datasets = views.datasets
    config = views.config
    if config.weather_cache:
        weather_df = read_table(spark, config.weather_cache, DAILY_WEATHER)
        return weather_df.groupBy("trip_date").agg(
            F.max("precipitation").alias("precipitation")
        )
    if datasets.is_current("weather_cache"):
        return datasets.read("weather_cache")
    latest_response_df = weather.get_latest_response(
        views.inputs.weather_responses(), config.weather_site
    )
    # Collects at most one response to the driver, which avoids parsing all responses a second time.
    if response_table := latest_response_df.select("readings").toArrow():
        return datasets.publish(
            "weather_cache",
            weather.daily_weather(spark.createDataFrame(response_table)),
        )
    _log.warning(
        "no weather for site %r, so every day counts as dry", config.weather_site
    )
    return create_small_df(spark, [], build_raw_schema(DAILY_WEATHER))
