"""Jobs that discover, ingest and unify the publisher's trip files."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from cabcordon.config import DEFAULTS, FLEETS, AuditConfig
from cabcordon.operators import manifest, zones
from cabcordon.plans.views import open_views
from cabcordon.session import create_small_df
from cabcordon.sources.datasets import Datasets
from cabcordon.sources.inputs import (
    DownloadSource,
    InputSource,
    TableSource,
    open_inputs,
)
from cabcordon.sources.landing import LandingFolder
from cabcordon.sources.trip_files import TripFiles, read_trip_files
from cabcordon.workspace import materialize, new_scratch_path


def extract_trip_links(inputs: InputSource, config: AuditConfig) -> DataFrame:
    """Extract the trip file links that match the configured filters from the listing pages."""
    return manifest.extract_dataset_links(
        inputs.listing_pages(), config.link_all_of, config.link_any_of
    )


def scrape_trip_links(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Return all matching trip file links in the fetched listing pages, including duplicates."""
    return extract_trip_links(open_inputs(spark, data_dir), config)


def pending_downloads(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """List the linked files that have not landed yet, with one download link per file."""
    inputs = open_inputs(spark, data_dir)
    return manifest.get_pending_files(
        extract_trip_links(inputs, config), inputs.landed_files()
    )


def missing_periods(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Report whether the landing folder covers each audit month, and for which fleets."""
    return manifest.compute_period_coverage(
        open_inputs(spark, data_dir).landed_files(), config.periods
    )


def land_listed_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AuditConfig = DEFAULTS,
) -> DataFrame:
    """Ingest the linked files into ``out_dir``, plus the donor files if the imputed period is still missing.

    The trip tables in ``data_dir`` act as the publisher. Already landed files are skipped, so the job is idempotent and
    resumable. Returns each requested file with its request reason, landed status and row count as read back.
    """
    source = TableSource(spark, data_dir)
    source_dfs = [df for fleet in FLEETS for df in source.raw_trips(fleet)]
    folder = LandingFolder(spark, out_dir or new_scratch_path(spark, "landing"))

    listed_df = manifest.get_linked_files(extract_trip_links(source, config)).select(
        "filename", lit("listed").alias("reason")
    )
    requested_df = materialize(listed_df, "listed-files")
    _land_available_files(folder, source_dfs, requested_df)
    if manifest.is_period_missing(folder.listing(), config.imputed_period):
        donors_df = create_small_df(
            spark,
            [(name, "donor") for name in config.donor_files],
            "filename string, reason string",
        )
        _land_available_files(
            folder,
            [df.filter(df.source_file.isin(config.donor_files)) for df in source_dfs],
            donors_df,
        )
        requested_df = requested_df.unionByName(
            donors_df.join(requested_df, "filename", "left_anti")
        )

    return requested_df.join(
        folder.row_counts(requested_df), "filename", "left"
    ).select(
        "filename",
        "reason",
        isnotnull("row_count").alias("landed"),
        zeroifnull("row_count").alias("row_count"),
    )


def inspect_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each monthly file in a landing folder for required columns and profile its contents."""
    downloads = DownloadSource(spark, data_dir)
    return build_trip_file_report(
        [read_trip_files(spark, downloads.trip_path(fleet), fleet) for fleet in FLEETS]
    )


def build_trip_file_report(fleet_files: Sequence[TripFiles]) -> DataFrame:
    """Report each file's validation status and, if accepted, its trip count, distinct locations and fare total."""
    file_keys = ["taxi_type", "source_file"]
    # Pre-aggregate trips by route, because two distinct counts expand their input rows threefold.
    stats_df = (
        reduce(DataFrame.unionByName, (files.trips for files in fleet_files))
        .groupBy(*file_keys, "pickup_loc", "dropoff_loc")
        .agg(count("*").alias("trips"), F.sum("fare").alias("fare_sum"))
        .groupBy(*file_keys)
        .agg(
            F.sum("trips").alias("trips"),
            count_distinct("pickup_loc").alias("pickup_locations"),
            count_distinct("dropoff_loc").alias("dropoff_locations"),
            F.sum("fare_sum").alias("fare_sum"),
        )
    )
    count_columns = ("trips", "pickup_locations", "dropoff_locations")
    zero_if_empty = {
        name: when(col("accepted"), zeroifnull(name)) for name in count_columns
    }
    validation_df = reduce(
        DataFrame.unionByName, (files.verdicts() for files in fleet_files)
    )
    return validation_df.join(stats_df, file_keys, "left").withColumns(zero_if_empty)


def unify_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish ``unified_trips``: all rows from both fleets in a common schema."""
    return Datasets(spark, out_dir).publish(
        "unified_trips", open_inputs(spark, data_dir).trips()
    )


def congestion_zone(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AuditConfig = DEFAULTS,
) -> DataFrame:
    """Publish ``congestion_zone``: the location IDs in the congestion zone."""
    return Datasets(spark, out_dir, config=config).publish(
        "congestion_zone", open_views(spark, data_dir, config).zone
    )


def classify_locations(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Classify each location in the lookup table as zone, border or other."""
    lookup_df = open_inputs(spark, data_dir).zone_lookup()
    return zones.classify_locations(
        lookup_df, config.zone_borough, config.zone_excludes
    )


def _land_available_files(
    folder: LandingFolder, source_dfs: Sequence[DataFrame], requested_df: DataFrame
) -> None:
    """Ingest the requested files that exist in the source and have not landed yet."""
    available_df = reduce(
        DataFrame.union,
        (df.select(col("source_file").alias("filename")) for df in source_dfs),
    )
    pending_df = manifest.exclude_landed_files(
        available_df.distinct().join(requested_df, "filename", "left_semi"),
        folder.listing(),
    )
    # Collects only one name per file to be renamed into place. Unlike a join, an IN filter enables file skipping.
    if filenames := [row.filename for row in pending_df.collect()]:
        folder.land(df.filter(col("source_file").isin(filenames)) for df in source_dfs)
