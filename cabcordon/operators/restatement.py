"""Restate the monthly audit KPIs after each of three corrections: reissued files, deduplication and refunds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from cabcordon.config import DEFAULTS, AuditConfig
from cabcordon.functions.arithmetic import sum_or_zero
from cabcordon.functions.clock import month_of, year_start
from cabcordon.functions.trips import paid_surcharge
from cabcordon.operators import cleaning, zones
from cabcordon.operators.joins import broadcast_if_small
from cabcordon.schemas import TRIP_COLUMNS
from cabcordon.workspace import materialize

VERSIONS = ("delivered", "reissued", "deduplicated", "settled")

_AMOUNT_COLUMNS = ("fare", "tip_amount", "total_amount", "congestion_surcharge")
_TRIP_KEY_COLUMNS = [column for column in TRIP_COLUMNS if column not in _AMOUNT_COLUMNS]


def build_trip_versions(trips_df: DataFrame, reissues_df: DataFrame) -> DataFrame:
    """Return each distinct trip with its row count in each of the ``VERSIONS``.

    Versions are cumulative: the latest reissues replace their original files, duplicates are removed, and refunds
    cancel rows with the opposite amounts. A single shuffle groups each trip with its duplicates and refunds.
    """
    file_keys = ["taxi_type", "source_file"]
    max_issued_df = reissues_df.groupBy(*file_keys).agg(
        F.max("issued_at").alias("issued_at")
    )
    latest_df = broadcast_if_small(materialize(max_issued_df, "editions"))
    old_df = trips_df.join(latest_df, file_keys, "left")
    old_df = old_df.withColumns(
        {"is_delivered": lit(True), "is_current": isnull("issued_at")}
    )
    new_df = reissues_df.join(latest_df, [*file_keys, "issued_at"], "left_semi")
    combined_df = old_df.unionByName(
        new_df.withColumns({"is_delivered": lit(False), "is_current": lit(True)})
    )

    fare_sign = when(col("fare") < 0, -1).otherwise(1)
    side_structs = []
    for side in (1, -1):
        current_count, opposite_count = (
            count_if(col("is_current") & (fare_sign == sign)) for sign in (side, -side)
        )
        delivered_count = count_if(col("is_delivered") & (fare_sign == side))
        version_counts = (
            delivered_count,
            current_count,
            current_count > 0,
            (current_count > 0) & (opposite_count == 0),
        )
        count_cols = (
            count.cast("bigint").alias(version)
            for version, count in zip(VERSIONS, version_counts, strict=True)
        )
        side_structs.append(struct(lit(side).alias("side"), *count_cols))
    return (
        combined_df.groupBy(
            *_TRIP_KEY_COLUMNS,
            *(
                (fare_sign * col(column)).alias(f"charged_{column}")
                for column in _AMOUNT_COLUMNS
            ),
        )
        .agg(array(*side_structs).alias("sides"))
        .select("*", inline("sides"))
        .filter(col("delivered") + col("reissued") > 0)
        .withColumns(
            {
                column: col("side") * col(f"charged_{column}")
                for column in _AMOUNT_COLUMNS
            }
        )
        .select(*TRIP_COLUMNS, *VERSIONS)
    )


def restate_monthly_kpis(
    versions_df: DataFrame, zone_df: DataFrame, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Compute clean trips, entries, leaks and revenues per version and pickup month from ``build_trip_versions``."""
    clean_df = cleaning.clean_trips(
        cleaning.trip_metrics(versions_df, config.first_year), config.limits
    )
    is_audited = col("pickup_time") >= year_start(config.audit_from_year)
    is_entry = is_audited & col("dropoff_inside") & ~col("pickup_inside")
    measures = {
        "trips": lit(1),
        "entries": is_entry.cast("int"),
        "leaks": (is_entry & ~paid_surcharge()).cast("int"),
        "revenue": col("total_amount"),
        "congestion_revenue": col("congestion_surcharge"),
    }
    kpi_structs = (
        struct(
            lit(version).alias("version"),
            *(
                sum_or_zero(col(version) * measure).alias(name)
                for name, measure in measures.items()
            ),
        )
        for version in VERSIONS
    )
    by_month = zones.add_inside_flags(clean_df, zone_df).groupBy(
        month_of("pickup_time").alias("month")
    )
    kpis_df = by_month.agg(array(*kpi_structs).alias("figures")).select(
        "month", inline("figures")
    )
    return kpis_df.filter(col("trips") > 0).select("version", "month", *measures)
