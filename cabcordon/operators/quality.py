"""Raw feed quality checks for issues the ghost trip rules miss: invalid fields, late rows, duplicates and refunds."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    bool_and,
    col,
    collect_set,
    count,
    count_if,
    isnull,
    least,
    lit,
    month,
    size,
    split,
    when,
    year,
)

from cabcordon.functions.arithmetic import sum_or_zero
from cabcordon.functions.clock import month_of
from cabcordon.functions.filenames import extract_file_period
from cabcordon.functions.trips import has_duration, has_route, unitemised_cents
from cabcordon.operators.joins import broadcast_if_small, apply_bloom_filter
from cabcordon.operators.zones import add_inside_flags
from cabcordon.schemas import TRIP_COLUMNS
from cabcordon.workspace import materialize

_MEASURES = ("trip_distance", "fare", "tip_amount", "total_amount")


def count_quality_issues_by_file(
    trips_df: DataFrame, lookup_df: DataFrame
) -> DataFrame:
    """Count total rows and rows with each quality issue per fleet and ``source_file``. A row may have several."""
    unknown_location_flags = (
        col(f"{endpoint}_loc").isNotNull() & ~col(f"{endpoint}_inside")
        for endpoint in ("pickup", "dropoff")
    )
    issue_conditions = {
        "null_time": isnull("pickup_time") | isnull("dropoff_time"),
        "bad_duration": ~has_duration(),
        "null_location": ~has_route(),
        "unknown_location": reduce(or_, unknown_location_flags),
        "null_measure": reduce(or_, map(isnull, _MEASURES)),
        "negative_measure": least(*_MEASURES) < 0,
        "null_surcharge": isnull("congestion_surcharge"),
    }
    count_aggs = (
        count_if(condition).alias(name) for name, condition in issue_conditions.items()
    )
    return (
        add_inside_flags(trips_df, lookup_df)
        .groupBy("taxi_type", "source_file")
        .agg(count("*").alias("raw_rows"), *count_aggs)
    )


def summarize_total_mismatches(trips_df: DataFrame) -> DataFrame:
    """Summarize how often and by how much totals differ from their itemized sum, per fleet and ``vendor_id``."""
    diff_cents = col("gap")
    return (
        trips_df.withColumn("gap", unitemised_cents())
        .groupBy("taxi_type", "vendor_id")
        .agg(
            count(diff_cents).alias("checked"),
            count_if(diff_cents > 0).alias("overbilled"),
            count_if(diff_cents < 0).alias("underbilled"),
            (sum_or_zero(when(diff_cents > 0, diff_cents)) / 100).alias(
                "overbilled_amount"
            ),
            (sum_or_zero(when(diff_cents < 0, -diff_cents)) / 100).alias(
                "underbilled_amount"
            ),
            avg((diff_cents != 0).cast("int")).alias("mismatch_rate"),
        )
    )


def count_late_arriving_rows(trips_df: DataFrame) -> DataFrame:
    """Compute the count and share of rows by months of delay since pickup, per fleet and file period."""
    counts_df = trips_df.groupBy(
        "taxi_type", "source_file", month_of("pickup_time").alias("month")
    ).count()
    period = extract_file_period("source_file")
    file_year, file_month = (
        split(period, "-")[index].cast("bigint") for index in (0, 1)
    )
    months_late = (file_year - year("month")) * 12 + file_month - month("month")
    return (
        counts_df.groupBy(
            "taxi_type", period.alias("period"), months_late.alias("months_late")
        )
        .agg(F.sum("count").alias("trips"))
        .withColumn(
            "share",
            col("trips")
            / F.sum("trips").over(Window.partitionBy("taxi_type", "period")),
        )
    )


def find_duplicate_trips(trips_df: DataFrame) -> DataFrame:
    """Return trips duplicated across all unified columns, with their row count, file count and first source file.

    Uses a single aggregation so that duplicates are combined map-side before the shuffle.
    """
    return (
        trips_df.groupBy(*TRIP_COLUMNS)
        .agg(count("*").alias("copies"), collect_set("source_file").alias("names"))
        .filter(col("copies") > 1)
        .withColumns(
            {"files": size("names").cast("bigint"), "first_file": array_min("names")}
        )
        .drop("names")
    )


def deduplicate_incremental(
    incoming_df: DataFrame, existing_df: DataFrame, period_col: str
) -> DataFrame:
    """Return distinct incoming rows that are not in ``existing_df``. ``period_col`` must have low cardinality.

    Existing rows are read only for the incoming periods, and a Bloom filter limits the shuffle to possible matches.
    Unlike ``subtract``, which joins first, this combines duplicates map-side before the shuffle.
    """
    periods = [
        value for (value,) in incoming_df.select(period_col).distinct().collect()
    ]
    existing_df = apply_bloom_filter(
        existing_df.filter(col(period_col).isin(periods)),
        incoming_df,
        incoming_df.columns,
        (period_col, len(periods)),
    )
    combined_df = incoming_df.withColumn("is_new", lit(True)).unionByName(
        existing_df.withColumn("is_new", lit(False))
    )
    return (
        combined_df.groupBy(*incoming_df.columns)
        .agg(bool_and("is_new").alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def match_refunds(trips_df: DataFrame) -> DataFrame:
    """Count total, matched and unmatched refunds and sum the reversed fares, per fleet and month.

    A refund matches a charge with the opposite fare and the same times, locations and distance. Such rows are
    interchangeable, so counting refunds and charges gives the number of pairs without a join. Refunds are rare, so
    they are read first to build a Bloom filter that limits the shuffle to charges that may match.
    """
    fare = col("fare")
    trip_keys = (
        "taxi_type",
        "pickup_time",
        "dropoff_time",
        "pickup_loc",
        "dropoff_loc",
        "trip_distance",
    )
    billed_df = trips_df.filter(
        col("pickup_time").isNotNull() & (fare != 0)
    ).withColumn("amount", F.abs(fare))
    refunds_df = (
        apply_bloom_filter(
            billed_df, billed_df.filter(fare < 0), [*trip_keys, "amount"]
        )
        .groupBy(*trip_keys, "amount")
        .agg(count_if(fare < 0).alias("refunds"), count_if(fare > 0).alias("charges"))
        .filter(col("refunds") > 0)
    )
    matched_count = least("refunds", "charges")
    return refunds_df.groupBy("taxi_type", month_of("pickup_time").alias("month")).agg(
        F.sum("refunds").alias("refunds"),
        F.sum(matched_count).alias("matched"),
        F.sum(col("refunds") - matched_count).alias("unmatched"),
        F.sum(matched_count * col("amount")).alias("reversed_fare"),
    )


def diff_reissued_files(trips_df: DataFrame, reissues_df: DataFrame) -> DataFrame:
    """Compute the kept, removed and added row counts and the revenue change for each reissued file's latest version.

    Rows have no primary key, so the two versions are compared as multisets of unified rows: a corrected row counts
    as one removal and one addition.
    """
    file_keys = ["taxi_type", "source_file"]
    latest_df = materialize(
        reissues_df.groupBy(*file_keys).agg(F.max("issued_at").alias("issued_at")),
        "editions",
    )
    latest_df = broadcast_if_small(latest_df)
    old_df = trips_df.join(latest_df, file_keys).withColumn("is_new", lit(False))
    new_df = reissues_df.join(
        latest_df, [*file_keys, "issued_at"], "left_semi"
    ).withColumn("is_new", lit(True))
    before_count = col("before")
    after_count = col("after")
    unchanged_count = least(before_count, after_count)
    return (
        old_df.unionByName(new_df)
        .groupBy("source_file", "issued_at", *TRIP_COLUMNS)
        .agg(
            count_if(~col("is_new")).alias("before"), count_if("is_new").alias("after")
        )
        .groupBy(*file_keys, "issued_at")
        .agg(
            F.sum(unchanged_count).alias("kept"),
            F.sum(before_count - unchanged_count).alias("removed"),
            F.sum(after_count - unchanged_count).alias("added"),
            sum_or_zero((after_count - before_count) * col("total_amount")).alias(
                "revenue_change"
            ),
        )
    )
