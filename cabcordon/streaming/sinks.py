"""Idempotent streaming sinks. Replaying a micro-batch after a failure neither loses nor duplicates rows.

Each sink processes all available files and then returns. Its checkpoint is stored in its own folder, so calling it
again with that folder resumes the stream. No sink uses a watermark: rows can arrive months late and must be included.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from cabcordon.functions.clock import month_number
from cabcordon.operators.quality import deduplicate_incremental
from cabcordon.session import create_small_df
from cabcordon.sources.datasets import rebalance, write_dataset
from cabcordon.sources.keyed_table import KeyedTable
from cabcordon.storage import Storage


def append_rows(stream_df: DataFrame, folder: str) -> DataFrame:
    """Append a stream to the Parquet dataset ``<folder>/rows`` exactly once, and return the full dataset."""
    path = f"{folder}/rows"
    _configure_available_now(stream_df.writeStream.format("parquet"), folder).start(
        path
    ).awaitTermination()
    return _read_or_empty(stream_df, path)


def upsert_aggregate(
    agg_df: DataFrame,
    keys: Sequence[str],
    folder: str,
    partition: Column | None = None,
    stale: DataFrame | None = None,
) -> DataFrame:
    """Upsert a streaming aggregate into the ``KeyedTable`` at ``<folder>/table``, and return the table's rows.

    Each micro-batch emits the latest values for its updated keys, so the upsert is idempotent. Only the affected
    partitions, as defined by ``partition``, are rewritten. Existing rows whose keys are in ``stale`` are deleted first.
    The number of state partitions is fixed by ``spark.sql.shuffle.partitions`` on the first run.
    """
    table = KeyedTable(agg_df.sparkSession, f"{folder}/table")
    table.create(agg_df.schema)
    if stale is not None:
        table.remove(stale, lit(0) if partition is None else partition)
    writer = agg_df.writeStream.outputMode("update").foreachBatch(
        lambda df, _: table.upsert(df, keys, partition)
    )
    _configure_available_now(writer, folder).start().awaitTermination()
    return table.read()


def append_distinct_trips(trips_df: DataFrame, folder: str) -> DataFrame:
    """Append deduplicated trips to the dataset ``<folder>/rows``, and return the full dataset.

    ``dropDuplicates`` would grow the streaming state without bound and send all duplicates of a trip to a single
    task. Instead, each micro-batch is deduplicated against the existing output: it scans only the pickup months it
    contains and shuffles only candidate matches. Each batch has its own folder, so a replay overwrites the earlier
    attempt.
    """
    spark = trips_df.sparkSession
    path = f"{folder}/rows"
    with_month_df = trips_df.withColumn(
        "pickup_month", zeroifnull(month_number("pickup_time"))
    )
    template_df = with_month_df.withColumn("batch", lit(None).cast("bigint"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Storage(spark).staging(folder) as staging_dir:
            write_dataset(batch_df, f"{staging_dir}/batch")
            batch_df = _read_or_empty(with_month_df, f"{staging_dir}/batch")
            existing_df = (
                _read_or_empty(template_df, path)
                .filter(col("batch") < batch_id)
                .drop("batch")
            )
            new_df = rebalance(
                deduplicate_incremental(batch_df, existing_df, "pickup_month"),
                ["pickup_month"],
            )
            write_dataset(new_df, f"{path}/batch={batch_id}", ["pickup_month"])

    _configure_available_now(
        with_month_df.writeStream.foreachBatch(write_batch), folder
    ).start().awaitTermination()
    return _read_or_empty(trips_df, path)


def _configure_available_now(writer: DataStreamWriter, folder: str) -> DataStreamWriter:
    return writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(
        availableNow=True
    )


def _read_or_empty(template_df: DataFrame, path: str) -> DataFrame:
    """Read ``path`` with the schema of ``template_df``, or return an empty DataFrame if the path does not exist."""
    spark = template_df.sparkSession
    if not Storage(spark).exists(path):
        return create_small_df(spark, [], template_df.schema.toDDL())
    return (
        spark.read.schema(template_df.schema).parquet(path).select(*template_df.columns)
    )
