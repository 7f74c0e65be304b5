"""Join helpers for handling data skew and null join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, bitwise_not, broadcast, col, expr

BROADCAST_LIMIT_SETTING = "spark.cabcordon.maxBroadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 16 * 1024 * 1024

# Maximum Bloom filter size in 64-bit words, enough for about 30 million keys.
_BLOOM_FILTER_WORDS = 1 << 22


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame's estimated size is within the broadcast limit.

    Broadcasting avoids shuffling the trips, so a hot location key causes no skew. A DataFrame that is larger or of
    unknown size falls back to a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return broadcast(df) if _is_broadcastable(df) else df


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left join on shared columns. Each join key column appears once in the result."""
    right_keys = {key: f"right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def apply_bloom_filter(
    probe_df: DataFrame,
    build_df: DataFrame,
    keys: Sequence[str],
    groups: tuple[str, int] | None = None,
) -> DataFrame:
    """Return the rows of ``probe_df`` with a null-safe key match in ``build_df``, plus some false positives.

    The Bloom filter has a bounded size and is broadcast, so ``probe_df`` is not shuffled. The false positive rate
    grows with the number of keys, so the caller must still do an exact comparison.
    ``groups`` is a column name and its cardinality. If given, the filter is partitioned by that column, so that a
    group with many keys does not raise the false positive rate of the others.
    """
    column, count = groups or ("0", 1)
    key_hash = f"xxhash64({', '.join(keys)})"
    word_id = expr(
        f"xxhash64({column}, pmod(shiftright({key_hash}, 18), {max(1, _BLOOM_FILTER_WORDS // max(count, 1))}))"
    )
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = build_df.groupBy(word_id.alias("filter_word")).agg(
        bit_or(bitmask).alias("filter_bits")
    )
    might_contain = (word_id == col("filter_word")) & (
        bitmask.bitwiseAND(bitwise_not("filter_bits")) == 0
    )
    return probe_df.join(broadcast(bloom_filter), might_contain, "left_semi")


def _is_broadcastable(df: DataFrame) -> bool:
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT))
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= max_bytes
    )
