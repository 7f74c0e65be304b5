"""Seeded global shuffle of a corpus of any size, written as shards with balanced row counts."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    lit,
    map_entries,
    octet_length,
    pmod,
    struct,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from cabcordon.llm import ragged
from cabcordon.llm.tables import locator, lookup, ensure_stored
from cabcordon.llm.workers import Batches, map_batches

# Estimated in-memory sizes in bytes: per-record overhead and one fixed-width value.
_RECORD_OVERHEAD = 256
_FIXED_WIDTH = 8
_ROWS_PER_BATCH = 1024


def write_shuffled_shards(
    documents: DataFrame,
    output_dir: str,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = 32 * 1024 * 1024,
    max_tasks: int = 100_000,
) -> DataFrame:
    """Shuffle all rows, write them to new ``output_dir/shard=N`` partitions, and return the written dataset.

    The first pass uses a seeded hash to assign rows to buckets of about ``bucket_bytes``, counting all columns. The
    second loads one bucket at a time, applies a Fisher-Yates shuffle and writes it. The concatenated buckets are split
    into shards whose row counts differ by at most one. The output has the input columns plus ``shard`` and ``slot``,
    the zero-based position within the shard. Each shard's files and rows are ordered by ``slot``. At most ``max_tasks``
    tasks process the buckets, which limits the number of shuffle blocks and files without affecting the order.

    Only ``doc_id`` is required, and every row is written exactly once regardless of its text. With unique ids, the
    order depends only on the rows and the seed. Duplicate or null ids are salted with the row's position in the input
    files to avoid bucket skew. Existing ``shard`` and ``slot`` columns are replaced. If there are fewer rows than
    shards, the empty shards have no directory.
    """
    if min(shards, bucket_bytes, max_tasks) < 1:
        raise ValueError("shards, bucket_bytes and max_tasks must be positive")
    source_df = ensure_stored(documents).rows
    record_bytes = (
        _estimate_memory_bytes(col("record"), source_df.schema) + _RECORD_OVERHEAD
    )
    total_bytes = (
        source_df.select(struct("*").alias("record"))
        .agg(F.sum(record_bytes))
        .first()[0]
        or 0
    )
    num_buckets = max(shards, math.ceil(total_bytes / bucket_bytes))
    bucketed_df = _with_shuffle_keys(source_df, seed).withColumn(
        "bucket", pmod("draw", lit(num_buckets)).cast("int")
    )

    counts_table = bucketed_df.groupBy("bucket").count().toArrow()
    bucket_counts = np.zeros(num_buckets, np.int64)
    bucket_counts[counts_table["bucket"].to_numpy()] = counts_table["count"].to_numpy()

    buckets_per_task = math.ceil(num_buckets / max_tasks)
    partitioned_df = bucketed_df.repartitionById(
        math.ceil(num_buckets / buckets_per_task),
        (col("bucket") / buckets_per_task).cast("int"),
    )
    # Sort so that a retried task sees its rows in the same order and produces the same permutation.
    sorted_df = partitioned_df.sortWithinPartitions("bucket", "draw")
    output_schema = sorted_df.select(
        "record", col("bucket").alias("shard"), col("draw").alias("slot")
    ).schema
    shuffled_df = map_batches(
        sorted_df,
        partial(
            _shuffle_buckets, ragged.lengths_to_offsets(bucket_counts), shards, seed
        ),
        output_schema,
    )
    output_df = shuffled_df.select("record.*", "shard", "slot")
    output_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
    return documents.sparkSession.read.schema(output_df.schema).parquet(output_dir)


def fisher_yates(count: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of ``range(count)``."""
    permutation = list(range(count))
    for i, j in enumerate(rng.integers(np.arange(count), count).tolist()):
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return permutation


def _with_shuffle_keys(df: DataFrame, seed: int) -> DataFrame:
    """Wrap each row in a ``record`` struct and add the shuffle key ``draw``, salted for duplicate ids."""
    key = xxhash64(lit(seed), "doc_id").alias("key")
    duplicate_keys_df = df.groupBy(key).count().filter(col("count") > 1)
    record = struct("*").dropFields("shard", "slot").alias("record")
    keyed_df = df.select(record, key, locator(df).alias("locator")).join(
        lookup(duplicate_keys_df), "key", "left"
    )
    salted_key = xxhash64(
        "key", substring_index("locator.file", "/", -1), "locator.row"
    )
    return keyed_df.select(
        "record",
        when(col("count").isNull(), col("key")).otherwise(salted_key).alias("draw"),
    )


def _estimate_memory_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size in bytes of a value of any type."""
    match data_type:
        case StringType() | BinaryType():
            size = octet_length(value)
        case StructType():
            size = sum(
                (
                    _estimate_memory_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                lit(0),
            )
        case MapType(keyType=key_type, valueType=value_type):
            entries_type = ArrayType(
                StructType().add("key", key_type).add("value", value_type)
            )
            size = _estimate_memory_bytes(map_entries(value), entries_type)
        case ArrayType(elementType=NumericType()):
            size = array_size(value).cast("long") * _FIXED_WIDTH
        case ArrayType(elementType=element_type):
            size = aggregate(
                value,
                lit(0).cast("long"),
                lambda acc, item: acc + _estimate_memory_bytes(item, element_type),
            )
        case _:
            size = lit(_FIXED_WIDTH)
    return coalesce(size.cast("long"), lit(0))


def _shuffle_buckets(
    bucket_starts: np.ndarray, shards: int, seed: int, batches: Batches
) -> Batches:
    shard_starts = np.array(
        [int(bucket_starts[-1]) * shard // shards for shard in range(shards)]
    )
    for bucket, chunks in groupby(_split_by_bucket(batches), key=itemgetter(0)):
        records = pa.concat_arrays([chunk for _, chunk in chunks])
        permutation = fisher_yates(
            len(records), np.random.default_rng([seed % 2**64, bucket])
        )

        positions = bucket_starts[bucket] + np.arange(len(records))
        shard_ids = (
            np.searchsorted(shard_starts, positions, side="right").astype(np.int32) - 1
        )
        slots = positions - shard_starts[shard_ids]
        for start in range(0, len(records), _ROWS_PER_BATCH):
            batch_slice = slice(start, start + _ROWS_PER_BATCH)
            yield pa.record_batch(
                {
                    "record": records.take(permutation[batch_slice]),
                    "shard": shard_ids[batch_slice],
                    "slot": slots[batch_slice],
                }
            )


def _split_by_bucket(batches: Batches) -> Iterator[tuple[int, pa.Array]]:
    """Split sorted batches at bucket boundaries, yielding ``(bucket, records)`` pairs."""
    for batch in batches:
        buckets, starts = np.unique(batch["bucket"].to_numpy(), return_index=True)
        for bucket, (start, stop) in zip(
            buckets.tolist(), pairwise([*starts, len(batch)]), strict=True
        ):
            yield bucket, batch["record"][start:stop]
