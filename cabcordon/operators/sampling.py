"""Reproducible random sampling of rows without a primary key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    log,
    row_number,
    sequence,
    xxhash64,
)

from cabcordon.functions.arithmetic import uniform_hash
from cabcordon.operators.joins import join_null_safe


def draw_stratified_sample(
    df: DataFrame, strata_cols: Sequence[str], sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample ``sample_size`` rows per stratum uniformly without replacement, adding its size as ``stratum_rows``.

    Each row gets a pseudorandom arrival time from a hash of its values, and the earliest rows are selected, so the
    sample is independent of partitioning and task retries. Duplicates are sampled independently using exponential
    order statistics: of ``n`` copies, the first arrives after an exponential delay with rate ``n``, the next after
    another with rate ``n - 1``, and so on. Only the first ``sample_size`` copies can be selected, which bounds the
    cost of heavily duplicated rows.
    """
    columns = df.columns
    copy_count = col("copies")

    def add_interarrival_time(acc: Column, copy_index: Column) -> Column:
        return acc - log(uniform_hash("fingerprint", copy_index)) / (
            copy_count - copy_index + 1
        )

    # xxhash64 skips nulls, so include null flags to distinguish (1, null) from (null, 1).
    fingerprint = xxhash64(lit(seed), *columns, *map(isnull, columns))
    distinct_df = df.groupBy(*columns).agg(count("*").alias("copies"))
    sample_df = (
        distinct_df.withColumn("fingerprint", fingerprint)
        .withColumn(
            "copy", explode(sequence(lit(1), least(copy_count, lit(sample_size))))
        )
        .withColumn(
            "arrival",
            aggregate(sequence(lit(1), "copy"), lit(0.0), add_interarrival_time),
        )
        # Spark pushes the ``row_number`` limit below the shuffle, so no task receives an entire stratum.
        .withColumn(
            "place",
            row_number().over(Window.partitionBy(*strata_cols).orderBy("arrival")),
        )
        .filter(col("place") <= sample_size)
        .select(*columns)
    )
    stratum_sizes_df = distinct_df.groupBy(*strata_cols).agg(
        F.sum(copy_count).alias("stratum_rows")
    )
    return join_null_safe(sample_df, stratum_sizes_df, strata_cols)
