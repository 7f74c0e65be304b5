"""Reconcile the publisher's file listing with the landed files."""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    format_string,
    lit,
    sort_array,
    transform,
)

from cabcordon.config import DEFAULTS, FLEETS, PolicyYears
from cabcordon.functions.arithmetic import collection_literal
from cabcordon.functions.clock import month_of, period_of
from cabcordon.functions.filenames import extract_file_period, last_segment
from cabcordon.functions.markup import decode_entities, extract_raw_hrefs, unquote
from cabcordon.operators.joins import broadcast_if_small
from cabcordon.session import create_small_df


def extract_dataset_links(
    pages_df: DataFrame,
    all_of: Sequence[str] = DEFAULTS.link_all_of,
    any_of: Sequence[str] = DEFAULTS.link_any_of,
) -> DataFrame:
    """Return ``page_id`` and ``href`` for links containing every substring in ``all_of`` and any in ``any_of``."""
    return pages_df.select(
        "page_id", explode(_extract_matching_hrefs(all_of, any_of)).alias("href")
    )


def get_linked_files(links_df: DataFrame) -> DataFrame:
    """Return each linked ``filename`` with its smallest ``href``, ignoring directory links."""
    # A string min forces a sort aggregate, so deduplicate the links with a hash aggregate first.
    files_df = (
        links_df.select("href").distinct().withColumn("filename", last_segment("href"))
    )
    return (
        files_df.filter(col("filename") != "")
        .groupBy("filename")
        .agg(F.min("href").alias("href"))
    )


def exclude_landed_files(files_df: DataFrame, landed_df: DataFrame) -> DataFrame:
    """Return rows whose ``filename`` has no exact match among the landed files."""
    return files_df.join(broadcast_if_small(landed_df), "filename", "left_anti")


def get_pending_files(links_df: DataFrame, landed_df: DataFrame) -> DataFrame:
    """Return the linked files that have not been downloaded yet."""
    return exclude_landed_files(get_linked_files(links_df), landed_df)


def summarize_link_history(
    pages_df: DataFrame,
    all_of: Sequence[str] = DEFAULTS.link_all_of,
    any_of: Sequence[str] = DEFAULTS.link_any_of,
) -> DataFrame:
    """Return the first-seen time, last-seen time and page count for each linked ``filename``."""
    filenames = array_remove(
        array_distinct(
            transform(_extract_matching_hrefs(all_of, any_of), last_segment)
        ),
        "",
    )
    return (
        pages_df.select("fetched_at", explode(filenames).alias("filename"))
        .groupBy("filename")
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            count("*").alias("page_count"),
        )
    )


def compute_period_coverage(landed_df: DataFrame, periods: Sequence[str]) -> DataFrame:
    """Count landed filenames containing each period, and flag missing periods and which fleets' files have landed."""
    filename = col("filename")
    period = col("period")
    matched_periods = F.filter(
        collection_literal(list(periods), "array<string>"),
        lambda candidate: filename.contains(candidate),
    )
    fleet_flags = (
        bool_or(filename == format_string(fleet.filename("%s"), period)).alias(
            f"has_{fleet.file_prefix}"
        )
        for fleet in FLEETS
    )
    coverage_df = (
        landed_df.withColumn("period", explode(matched_periods))
        .groupBy(period)
        .agg(
            count("*").alias("matching_files"),
            lit(False).alias("missing"),
            *fleet_flags,
        )
    )
    periods_df = create_small_df(landed_df.sparkSession, zip(periods), "period string")
    return (
        periods_df.join(coverage_df, "period", "left")
        .fillna({"matching_files": 0, "missing": True})
        .fillna(False)
    )


def find_missing_periods(
    landed_df: DataFrame, periods: Sequence[str] = (DEFAULTS.imputed_period,)
) -> DataFrame:
    """Return periods that appear in no landed filename. Any file counts, even a single fleet's file or a note."""
    return (
        compute_period_coverage(landed_df, periods).filter("missing").select("period")
    )


def is_period_missing(landed_df: DataFrame, period: str) -> bool:
    """Return True if no landed filename contains the period. Triggers a Spark job."""
    return landed_df.filter(col("filename").contains(period)).isEmpty()


def find_months_in_both_years(
    landed_df: DataFrame, years: PolicyYears = DEFAULTS.years
) -> DataFrame:
    """Return the ``taxi_type`` and ``month_number`` pairs whose files have landed for both years."""
    expected_df = create_small_df(
        landed_df.sparkSession,
        (
            (fleet.taxi_type, month, fleet.filename(f"{year}-{month:02d}"))
            for fleet in FLEETS
            for year in years
            for month in range(1, 13)
        ),
        "taxi_type string, month_number int, filename string",
    )
    counts_df = (
        expected_df.join(landed_df, "filename", "left_semi")
        .groupBy("taxi_type", "month_number")
        .count()
    )
    return counts_df.filter(col("count") == len(years)).drop("count")


def get_delivered_periods(
    trips_df: DataFrame, periods: Sequence[str]
) -> dict[str, list[str]]:
    """Map each fleet to the requested periods that its files cover. Triggers a Spark job.

    Coverage comes from the period in the filename, falling back to the file's pickup months.
    """
    files_df = trips_df.select(
        "taxi_type", "source_file", month_of("pickup_time").alias("month")
    ).distinct()
    coverage_df = files_df.select(
        "taxi_type",
        coalesce(extract_file_period("source_file"), period_of("month")).alias(
            "period"
        ),
    )
    by_fleet = coverage_df.filter(col("period").isin(*periods)).groupBy("taxi_type")
    return dict(by_fleet.agg(sort_array(collect_set("period"))).collect())


def _extract_matching_hrefs(all_of: Sequence[str], any_of: Sequence[str]) -> Column:
    def matches_filters(href: Column) -> Column:
        return reduce(
            and_,
            map(href.contains, all_of),
            reduce(or_, map(href.contains, any_of), lit(False)),
        )

    return F.filter(
        transform(transform(extract_raw_hrefs("html"), unquote), decode_entities),
        matches_filters,
    )
