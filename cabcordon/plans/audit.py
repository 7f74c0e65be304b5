"""End-to-end audit job: reads raw trips, the zone lookup and weather data, and publishes every dataset."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce
from operator import add, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull
from pyspark.sql.types import NumericType

from cabcordon.config import DEFAULTS, AuditConfig
from cabcordon.operators import imputation, manifest
from cabcordon.plans.ingestion import congestion_zone, extract_trip_links, unify_trips
from cabcordon.plans.stages import STAGES, load_cached_weather, run_stage
from cabcordon.plans.views import PublishedViews, Views
from cabcordon.session import map_concurrently, run_concurrently, create_small_df
from cabcordon.sources.datasets import Datasets
from cabcordon.sources.inputs import InputSource, open_inputs

_LOCATION_COLUMNS = frozenset({"locationid", "pickup_loc", "dropoff_loc"})


def full_audit_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AuditConfig = DEFAULTS,
    run_id: str | None = None,
) -> DataFrame:
    """Publish all sixteen audit datasets and return the row count and control total of each.

    Every dataset is overwritten, so an interrupted run is safe to retry. A retry with the same ``run_id`` reuses
    the datasets that the previous attempt completed.
    """
    return compute_control_totals(
        run_audit(
            open_inputs(spark, data_dir), Datasets(spark, out_dir, run_id, config)
        )
    )


def audit_stages_from_published(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AuditConfig = DEFAULTS,
    second_max_mph: int = 55,
) -> DataFrame:
    """Run each stage separately from published datasets, in two passes, to compare two ghost trip speed limits.

    Only the cleaning stage receives the limit; downstream stages inherit it through the clean trips. Returns the
    control totals of both passes. The output directory retains the results of the second pass.
    """
    output_root = Datasets(spark, out_dir).root
    unify_trips(spark, data_dir, output_root)
    congestion_zone(spark, data_dir, output_root, config)

    def run_pass(max_mph: float) -> list[tuple]:
        published = {}
        for stage in STAGES:
            limits = (
                config.limits._replace(max_mph=max_mph)
                if stage == "cleaning"
                else DEFAULTS.limits
            )
            published |= run_stage(
                spark, stage, data_dir, output_root, replace(config, limits=limits)
            )
        return [
            (int(max_mph), *totals)
            for totals in compute_control_totals(published).collect()
        ]

    rows = run_pass(config.limits.max_mph) + run_pass(second_max_mph)
    return create_small_df(
        spark,
        rows,
        "max_mph int, dataset string, row_count bigint, control_total double",
    )


def run_audit(inputs: InputSource, store: Datasets) -> dict[str, DataFrame]:
    """Publish the audit datasets and return them keyed by name. Downstream stages read published upstream output.

    Also writes two auxiliary datasets: ``pending_downloads`` and the reusable ``weather_cache``.
    """
    spark = inputs.spark
    config = store.config
    views = PublishedViews(inputs, store)
    trips = inputs.trips("source_file")
    landed_files = inputs.landed_files()
    needs_imputation = imputation.is_imputation_needed(landed_files, config)

    def run_sequentially(stages: Sequence[str]) -> dict[str, DataFrame]:
        return reduce(or_, (STAGES[stage].run(views) for stage in stages))

    def unify_and_clean() -> dict[str, DataFrame]:
        return {
            "unified_trips": views.publish("unified_trips", trips.drop("source_file")),
            **run_sequentially(["cleaning"]),
        }

    trip_datasets, zone, imputed, _, _ = run_concurrently(
        spark,
        unify_and_clean,
        lambda: views.publish("congestion_zone", Views(inputs, config).zone),
        lambda: _publish_estimate(store, trips, needs_imputation),
        lambda: load_cached_weather(views),
        lambda: store.publish(
            "pending_downloads",
            manifest.get_pending_files(
                extract_trip_links(inputs, config), landed_files
            ),
        ),
    )
    dependent_stages = ["leakage", "dashboard"]
    independent_stages = (
        [name] for name in STAGES if name not in ("cleaning", *dependent_stages)
    )
    stage_outputs = map_concurrently(
        spark, run_sequentially, [dependent_stages, *independent_stages]
    )
    return reduce(
        or_,
        stage_outputs,
        {config.imputed_dataset: imputed, "congestion_zone": zone, **trip_datasets},
    )


def compute_control_totals(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each dataset's row count and sum of numeric columns, excluding location IDs, for reconciling runs."""
    row_totals = reduce(
        DataFrame.union,
        (_compute_row_totals(name, df) for name, df in datasets.items()),
    )
    totals = row_totals.groupBy("dataset").agg(
        count("*").alias("row_count"), F.sum("total").alias("control_total")
    )
    return (
        create_small_df(row_totals.sparkSession, zip(datasets), "dataset string")
        .join(totals, "dataset", "left")
        .fillna(0)
    )


def _publish_estimate(
    store: Datasets, trips: DataFrame, needs_imputation: bool
) -> DataFrame:
    """Publish the imputed statistics if needed; otherwise truncate the stale dataset if one exists."""
    name = store.config.imputed_dataset
    imputed = imputation.impute_period(trips, store.config.donor_weights)
    output_df = imputed if needs_imputation else imputed.limit(0)
    return (
        store.publish(name, output_df)
        if needs_imputation or store.exists(name)
        else output_df
    )


def _compute_row_totals(name: str, df: DataFrame) -> DataFrame:
    numeric_columns = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    total = reduce(
        add,
        (zeroifnull(col) for col in numeric_columns if col not in _LOCATION_COLUMNS),
        lit(0.0),
    )
    return df.select(lit(name).alias("dataset"), total.alias("total"))
