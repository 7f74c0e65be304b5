"""Surcharge compliance metrics. Entries are trips into the zone; leaks are entries that paid no surcharge."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bit_count,
    col,
    count_if,
    desc,
    grouping_id,
    inline,
    isnotnull,
    lag,
    lit,
    make_dt_interval,
    min_by,
    rank,
    row_number,
    struct,
    try_divide,
    when,
    window,
)

from cabcordon.functions.arithmetic import sum_or_zero
from cabcordon.functions.clock import month_of, time_slot_index
from cabcordon.functions.trips import paid_surcharge
from cabcordon.operators.joins import broadcast_if_small
from cabcordon.operators.sampling import draw_stratified_sample
from cabcordon.operators.zones import add_inside_flags
from cabcordon.workspace import materialize

BURST_GAP_MINUTES = 30


def leakage_trips(entries_df: DataFrame) -> DataFrame:
    """Return entries whose surcharge is null, zero or negative."""
    return entries_df.filter(~paid_surcharge())


def compliance_stats(entries_df: DataFrame) -> DataFrame:
    """Return one row with the total and compliant entry counts, or (0, null) for empty input."""
    return entries_df.agg(
        F.count("*").alias("total_entering"),
        F.sum(paid_surcharge().cast("int")).alias("compliant_trips"),
    )


def top_leakage_pickups(leaks_df: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` pickup locations by leak count, breaking ties by ascending ID with nulls last."""
    counts_df = leaks_df.groupBy("pickup_loc").agg(F.count("*").alias("leakage_count"))
    return counts_df.orderBy(desc("leakage_count"), asc_nulls_last("pickup_loc")).limit(
        k
    )


def compute_monthly_leakage(leaks_df: DataFrame) -> DataFrame:
    """Aggregate leak counts and revenue by month, in month order. See ``lost_surcharge`` for the surcharge owed."""
    return (
        leaks_df.groupBy(month_of("pickup_time").alias("month"))
        .agg(
            F.count("*").alias("leakage_trips"),
            F.sum("total_amount").alias("leakage_revenue"),
        )
        .orderBy("month")
    )


def build_compliance_rollup(entries_df: DataFrame) -> DataFrame:
    """Roll up compliance from fleet, vendor and month (``level`` 3) to the grand total (``level`` 0)."""
    dimensions = ("taxi_type", "vendor_id", "month")
    # Pre-aggregate to the finest grain, because rollup duplicates every input row once per level.
    counts_df = (
        entries_df.withColumn("month", month_of("pickup_time"))
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("entries"), count_if(paid_surcharge()).alias("compliant")
        )
    )
    rollup_df = counts_df.rollup(*dimensions).agg(
        (len(dimensions) - bit_count(grouping_id())).alias("level"),
        F.sum("entries").alias("entries"),
        F.sum("compliant").alias("compliant"),
    )
    rate = col("compliant") / col("entries")
    return rollup_df.select(
        "level", *dimensions, "entries", "compliant", rate.alias("compliance_rate")
    )


def hourly_compliance(entries_df: DataFrame) -> DataFrame:
    """Compute entry count, leak count and compliance rate per wall-clock pickup hour."""
    hourly_df = entries_df.groupBy(window("pickup_time", "1 hour")).agg(
        F.count("*").alias("entries"), count_if(~paid_surcharge()).alias("leaks")
    )
    rate = (col("entries") - col("leaks")) / col("entries")
    return hourly_df.select(
        col("window.start").alias("hour_start"),
        "entries",
        "leaks",
        rate.alias("compliance_rate"),
    )


def rank_pickups_by_leakage_rate(
    entries_df: DataFrame, lookup_df: DataFrame
) -> DataFrame:
    """Rank pickup locations by leakage rate and add their borough and zone names. Ties share a rank."""
    counts_df = entries_df.groupBy("pickup_loc").agg(
        F.count("*").alias("entries"), count_if(~paid_surcharge()).alias("leaks")
    )
    rate = col("leaks") / col("entries")
    return (
        counts_df.join(
            broadcast_if_small(lookup_df),
            col("pickup_loc") == col("locationid"),
            "left",
        ).select(
            "pickup_loc",
            "borough",
            "zone_name",
            "entries",
            "leaks",
            rate.alias("leakage_rate"),
        )
        # The unpartitioned window is safe: it ranks one row per location regardless of trip volume.
        .withColumn(
            "rate_rank",
            rank().over(Window.orderBy(desc("leakage_rate"))).cast("bigint"),
        )
    )


def lost_surcharge(entries_df: DataFrame) -> DataFrame:
    """Estimate lost surcharge per fleet and month as leak count times the modal paid surcharge (smallest on ties)."""
    paid_amount = when(paid_surcharge(), col("congestion_surcharge"))
    counts_df = entries_df.groupBy(
        "taxi_type", month_of("pickup_time").alias("month"), paid_amount.alias("paid")
    ).count()
    amount, count = col("paid"), col("count")
    return (
        counts_df.groupBy("taxi_type", "month")
        .agg(
            sum_or_zero(when(amount.isNull(), count)).alias("leaks"),
            min_by(amount, when(amount.isNotNull(), struct(-count, amount))).alias(
                "usual_surcharge"
            ),
        )
        .withColumn("lost_surcharge", col("leaks") * col("usual_surcharge"))
    )


def get_top_leakage_routes(leaks_df: DataFrame, k: int = 3) -> DataFrame:
    """Return each month's top ``k`` routes by leak count, breaking ties by ascending IDs with nulls last."""
    counts_df = leaks_df.groupBy(
        month_of("pickup_time").alias("month"), "pickup_loc", "dropoff_loc"
    ).agg(F.count("*").alias("leakage_count"))
    rank_window = Window.partitionBy("month").orderBy(
        desc("leakage_count"),
        asc_nulls_last("pickup_loc"),
        asc_nulls_last("dropoff_loc"),
    )
    position = row_number().over(rank_window).alias("position")
    return counts_df.select(
        "month", position, "pickup_loc", "dropoff_loc", "leakage_count"
    ).filter(col("position") <= k)


def sample_leaks_for_review(
    leaks_df: DataFrame, sample_size: int = 25, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of ``sample_size`` leaks per fleet and month, with each stratum's size."""
    detail_cols = (
        "pickup_time",
        "pickup_loc",
        "dropoff_loc",
        "total_amount",
        "congestion_surcharge",
    )
    candidates_df = leaks_df.select(
        "taxi_type", month_of("pickup_time").alias("month"), *detail_cols
    )
    sample_df = draw_stratified_sample(
        candidates_df, ("taxi_type", "month"), sample_size, seed
    )
    return sample_df.select(
        "taxi_type", "month", col("stratum_rows").alias("stratum_leaks"), *detail_cols
    )


def compute_boundary_sensitivity(
    audited_df: DataFrame, zone_df: DataFrame, lookup_df: DataFrame
) -> DataFrame:
    """For each location, compute overall entries, leaks and compliance with only its zone membership flipped.

    ``audited_df`` holds the clean trips of the audited years. A flip only affects routes with exactly one endpoint at
    that location, so trips are aggregated by route once and each route's delta is attributed to its two endpoints.
    """
    count_aggs = (
        F.count("*").alias("entries"),
        count_if(~paid_surcharge()).alias("leaks"),
    )
    routes_df = materialize(
        add_inside_flags(
            audited_df.groupBy("pickup_loc", "dropoff_loc").agg(*count_aggs), zone_df
        ),
        "routes",
    )
    starts_inside = col("pickup_inside")
    ends_inside = col("dropoff_inside")
    measures = ("entries", "leaks")
    entry_routes_df = routes_df.filter(ends_inside & ~starts_inside)
    baseline = entry_routes_df.agg(
        *(sum_or_zero(name).alias(name) for name in measures)
    ).first()

    # Per endpoint: whether the other endpoint allows an entry, and whether flipping this one makes the route an entry.
    endpoint_conditions = {
        "pickup_loc": (ends_inside, starts_inside),
        "dropoff_loc": (~starts_inside, ~ends_inside),
    }
    endpoint_signs = (
        struct(
            col(endpoint).alias("locationid"),
            when(~can_be_entry, 0).when(becomes_entry, 1).otherwise(-1).alias("sign"),
        )
        for endpoint, (can_be_entry, becomes_entry) in endpoint_conditions.items()
    )
    deltas_df = (
        routes_df.filter(~col("pickup_loc").eqNullSafe(col("dropoff_loc")))
        .select(inline(array(*endpoint_signs)), *measures)
        .groupBy("locationid")
        .agg(*(F.sum(col("sign") * col(name)).alias(name) for name in measures))
    )
    membership_df = broadcast_if_small(
        zone_df.distinct().withColumn("in_zone", lit(True))
    )
    locations_df = (
        lookup_df.join(membership_df, "locationid", "left")
        .join(deltas_df, "locationid", "left")
        .fillna(0, measures)
    )
    entry_count, leak_count = (col(name) + baseline[name] for name in measures)
    return locations_df.select(
        "locationid",
        isnotnull("in_zone").alias("in_zone"),
        entry_count.alias("entries"),
        leak_count.alias("leaks"),
        *(col(name).alias(f"{name}_change") for name in measures),
        try_divide(entry_count - leak_count, entry_count).alias("compliance_rate"),
    )


def aggregate_leaks_by_slot(
    leaks_df: DataFrame, gap_minutes: int = BURST_GAP_MINUTES
) -> DataFrame:
    """Compute first pickup, last pickup and leak count per pickup location and time ``slot`` of ``gap_minutes``.

    All leaks in a slot belong to the same burst, so bursts can be built from these aggregates. Unlike a session
    window, this avoids skew by spreading a busy location across tasks, and handles late rows as ordinary updates.
    """
    return leaks_df.groupBy(
        "pickup_loc", time_slot_index("pickup_time", gap_minutes).alias("slot")
    ).agg(
        F.min("pickup_time").alias("first_pickup"),
        F.max("pickup_time").alias("last_pickup"),
        F.count("*").alias("leaks"),
    )


def leakage_bursts(
    slots_df: DataFrame, gap_minutes: int = BURST_GAP_MINUTES, min_leaks: int = 2
) -> DataFrame:
    """Sessionize each location's leaks into bursts whose consecutive pickups are at most ``gap_minutes`` apart."""
    location_window = Window.partitionBy("pickup_loc").orderBy("slot")
    session_cutoff = lag("last_pickup").over(location_window) + make_dt_interval(
        mins=lit(gap_minutes)
    )
    return (
        slots_df.withColumn("after_gap", col("first_pickup") > session_cutoff)
        .withColumn("burst", count_if("after_gap").over(location_window))
        .groupBy("pickup_loc", "burst")
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            F.sum("leaks").alias("leaks"),
        )
        .filter(col("leaks") >= min_leaks)
        .drop("burst")
    )
