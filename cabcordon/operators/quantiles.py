"""Exact quantiles of groups that are too large for one task.

``percentile`` holds all distinct values of a group in one task's memory. This module instead builds a histogram in a
first pass to find the bucket (``band``) containing each target rank. A second pass keeps only the values in those
buckets, and any bucket that is still too large to sort is subdivided.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    floor,
    lit,
    struct,
    try_divide,
    when,
)

from cabcordon.functions.arithmetic import log_bucket
from cabcordon.operators.joins import join_null_safe, apply_bloom_filter
from cabcordon.workspace import materialize

_SUBDIVISIONS = 1024


def compute_exact_quantiles(
    df: DataFrame,
    group_keys: Sequence[str],
    value_col: Column,
    quantiles: Mapping[str, float],
    *,
    sums: Mapping[str, Column] | None = None,
    interpolate: bool = True,
    resolution: int = 1024,
    max_band_rows: int = 2_000_000,
) -> DataFrame:
    """Compute each group's quantiles and ``value_count`` over non-null values, and the named ``sums`` over all rows.

    Quantile ``p`` of ``n`` sorted values is at zero-based position ``(n - 1) * p``. Fractional positions are linearly
    interpolated, or take the lower value if ``interpolate`` is False. ``resolution`` sets the bucket width and only
    affects performance: use fine buckets for a few large groups and coarse buckets for many small ones.
    """
    sums = sums or {}
    positions = {
        name: (col("value_count") - 1) * fraction
        for name, fraction in quantiles.items()
    }
    target_ranks = {
        name: (floor(position), ceil(position)) for name, position in positions.items()
    }
    first_rank, count, low, high = map(col, ("first_rank", "rows", "low", "high"))

    def contains_rank(rank: Column, margin: int = 0) -> Column:
        return (first_rank + margin <= rank) & (rank < first_rank + count - margin)

    def contains_target_rank(margin: int = 0) -> Column:
        return reduce(
            or_,
            (
                contains_rank(rank, margin)
                for pair in target_ranks.values()
                for rank in pair
            ),
        )

    def add_first_rank(
        counts_df: DataFrame, partition_keys: Sequence[str], offset: Column
    ) -> DataFrame:
        running_count = F.sum(count).over(
            Window.partitionBy(*partition_keys).orderBy(low)
        )
        return counts_df.withColumn("first_rank", offset + running_count - count)

    bucket_aggs = (
        F.count("value").alias("rows"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    values_df = df.withColumn("value", value_col).withColumn(
        "band", log_bucket(col("value"), resolution)
    )
    histogram_df = values_df.groupBy(*group_keys, "band").agg(
        *bucket_aggs, *(F.sum(expr).alias(name) for name, expr in sums.items())
    )
    totals = {
        name: F.sum(name).over(Window.partitionBy(*group_keys))
        for name in [*sums, "value_count"]
    }
    buckets_df = add_first_rank(
        histogram_df.withColumn("value_count", count).withColumns(totals),
        group_keys,
        lit(0),
    )
    buckets_df = materialize(
        buckets_df.filter(contains_target_rank() | (col("value_count") == 0)), "bands"
    )

    # A bucket's min and max are known, so it is unresolved only if a target rank lies strictly between them.
    is_unresolved = coalesce(contains_target_rank(margin=1) & (low < high), lit(False))
    group_cols = [*group_keys, *totals]
    bucket_keys = [*group_keys, "band"]
    resolved_dfs = []
    while True:
        resolved_dfs.append(buckets_df.filter(~is_unresolved))
        buckets_df = buckets_df.filter(is_unresolved)
        candidates_df = join_null_safe(
            apply_bloom_filter(
                values_df.select(*bucket_keys, "value"), buckets_df, bucket_keys
            ),
            buckets_df,
            bucket_keys,
        )
        if buckets_df.filter(count > max_band_rows).isEmpty():
            break
        # Halve the operands so that the differences cannot overflow to infinity.
        sub_bucket = floor(
            try_divide(col("value") / 2 - low / 2, high / 2 - low / 2) * _SUBDIVISIONS
        )
        values_df = materialize(
            candidates_df.withColumn("band", struct("band", sub_bucket.alias("finer"))),
            "band-values",
        )
        sub_buckets_df = add_first_rank(
            values_df.groupBy(*group_cols, "first_rank", "band").agg(*bucket_aggs),
            [*group_keys, "first_rank"],
            first_rank,
        )
        buckets_df = materialize(sub_buckets_df.filter(contains_target_rank()), "bands")

    ranked_df = add_first_rank(
        candidates_df.groupBy(*group_cols, "first_rank", "value").agg(*bucket_aggs),
        [*group_keys, "first_rank"],
        first_rank,
    )
    rank_range_dfs = (
        part_df.select(*group_cols, first_rank, count, low, high)
        for part_df in [ranked_df.filter(contains_target_rank()), *resolved_dfs]
    )

    def get_value_at_rank(rank: Column) -> Column:
        return F.max(
            when(contains_rank(rank), when(rank == first_rank, low).otherwise(high))
        )

    def compute_quantile(name: str) -> Column:
        lower, upper = map(get_value_at_rank, target_ranks[name])
        return (
            lower + (upper - lower) * (positions[name] - target_ranks[name][0])
            if interpolate
            else lower
        ).alias(name)

    return (
        reduce(DataFrame.union, rank_range_dfs)
        .groupBy(*group_cols)
        .agg(*map(compute_quantile, quantiles))
    )
