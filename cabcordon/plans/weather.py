"""Jobs that maintain daily weather data and analyse its effect on demand."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cabcordon.config import DEFAULTS, AuditConfig
from cabcordon.operators import demand, weather
from cabcordon.plans.stages import publish
from cabcordon.plans.views import open_output, open_views
from cabcordon.sources.datasets import Datasets, rebalance, pin_settings
from cabcordon.sources.inputs import open_inputs
from cabcordon.sources.snapshots import SnapshotStore
from cabcordon.workspace import materialize, resolve_output_folder


def rain_demand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AuditConfig = DEFAULTS,
) -> DataFrame:
    """Publish ``rain_tax``: daily trip counts with a rain flag."""
    return publish(open_output(spark, data_dir, out_dir, config), "rain_tax")


def rain_from_landed_cache(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AuditConfig = DEFAULTS,
    cache_path: str | None = None,
) -> DataFrame:
    """Publish ``rain_tax`` from an existing weather cache, so that no weather API response is needed.

    The order of precedence is ``cache_path``, ``config.weather_cache``, then a landed ``daily_weather.parquet``. The
    cache is used as is, even if stale or empty. Without one, this falls back to the behaviour of ``rain_demand``. The
    ``weather_source`` column records the source used: cache, response or none.
    """
    cache_path = (
        cache_path
        or config.weather_cache
        or open_inputs(spark, data_dir).landed_weather_cache()
    )
    views = open_output(
        spark, data_dir, out_dir, replace(config, weather_cache=cache_path)
    )
    daily_demand_df = publish(views, "rain_tax")
    source = (
        "cache"
        if cache_path
        else "response" if views.datasets.is_current("weather_cache") else "none"
    )
    return daily_demand_df.withColumn("weather_source", lit(source))


def flatten_daily_weather(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish and return daily ``weather_readings`` from valid responses; quarantine invalid ones with the reason."""
    parsed_df = materialize(
        weather.parse_responses(open_inputs(spark, data_dir).weather_responses()),
        "answers",
    )
    readings_df = weather.explode_daily_readings(parsed_df).select(
        "response_id", "position", "site", "trip_date", "precipitation"
    )
    outputs = {
        "weather_readings": readings_df,
        "weather_rejects": parsed_df.dropna(subset="problem").drop("readings"),
    }
    return Datasets(spark, out_dir).publish_all(outputs)["weather_readings"]


def weather_cache_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AuditConfig = DEFAULTS,
) -> DataFrame:
    """Upsert new and revised readings for all sites into the ``site_weather`` snapshots and report the changes.

    The first run seeds the cache with the input daily weather, assigned to the configured site. Later runs are
    incremental and parse only unmerged responses.
    """
    inputs = open_inputs(spark, data_dir)
    folder = f"{resolve_output_folder(spark, out_dir)}/site_weather"
    pin_settings(spark, folder, config, ["weather_site"])
    store = SnapshotStore(spark, folder)
    responses_df = inputs.weather_responses()
    if snapshot := store.latest():
        cache_df = snapshot.read("site_weather")
        merged_keys_df = snapshot.read("merged_answers")
        responses_df = weather.get_unmerged_responses(responses_df, merged_keys_df)
        merged_keys_df = rebalance(
            merged_keys_df.union(responses_df.select(*weather.RESPONSE_KEYS))
        )
    else:
        cache_df = weather.build_initial_cache(
            inputs.daily_weather(), config.weather_site
        )
        merged_keys_df = responses_df.select(*weather.RESPONSE_KEYS)
    updated_df = weather.upsert_readings(
        cache_df, weather.flatten_daily_weather(responses_df)
    )
    return store.commit({"site_weather": updated_df, "merged_answers": merged_keys_df})[
        "site_weather"
    ].drop("recency")


def rain_elasticity(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Quantify the effect of rain on daily demand per fleet and year."""
    views = open_views(spark, data_dir, config)
    return demand.compute_rain_elasticity(
        demand.count_daily_trips(views.clean(), "taxi_type"),
        views.inputs.daily_weather(),
    )


def daily_demand_trend(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Compute demand per fleet for every audit day, with a weekly average and the prior year's same-weekday value."""
    daily_trips_df = demand.count_daily_trips(
        open_views(spark, data_dir, config).clean(), "taxi_type"
    )
    return demand.compute_demand_trend(
        daily_trips_df, config.first_year, config.years.after
    )
