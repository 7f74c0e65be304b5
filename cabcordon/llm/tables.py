"""Row locators, lookups and bounded samples, for computing on narrow projections and applying results to wide rows."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    concat_ws,
    lit,
    md5,
    pmod,
    shiftright,
    struct,
    unhex,
    xxhash64,
)

from cabcordon.llm.workers import sanitise_text
from cabcordon.operators.joins import broadcast_if_small
from cabcordon.workspace import materialize, new_scratch_path

_SAMPLE_HASH_RANGE = 1 << 40


class StoredTable(NamedTuple):
    """A Parquet-backed DataFrame and its file or directory path."""

    rows: DataFrame
    path: str


def ensure_stored(df: DataFrame) -> StoredTable:
    """Return ``df`` as a table that supports row locators, copying it only if it is not a plain Parquet scan."""
    plan = df._jdf.queryExecution().analyzed()
    if (
        plan.nodeName() == "LogicalRelation"
        and plan.relation().toString().lower() == "parquet"
    ):
        root_paths = plan.relation().location().rootPaths()
        if (
            root_paths.size() == 1
            and plan.relation().partitionSchema().isEmpty()
            and plan.relation().options().size() <= 1
        ):
            return StoredTable(df, root_paths.head().toString())
    path = new_scratch_path(df.sparkSession, "table")
    df = df.withColumns(
        {name: lit(None).cast("string") for name, dtype in df.dtypes if dtype == "void"}
    )
    df.write.parquet(path)
    return StoredTable(df.sparkSession.read.schema(df.schema).parquet(path), path)


def locator(df: DataFrame) -> Column:
    """Return each row's file path and row index in a Parquet scan: stable across reads, unique even for duplicates."""
    metadata = df.metadataColumn("_metadata")
    return struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )


def id_sort_key(*leading_cols: Column) -> Column:
    """Build a sort key that orders by ``leading_cols``, then ``doc_id`` (nulls last), then ``locator``."""
    return struct(
        *leading_cols, col("doc_id").isNull().alias("lacks_id"), "doc_id", "locator"
    )


class RowSet:
    """A set of rows identified by a DataFrame's ``locator`` column, used to filter wide tables.

    Locators are packed into 64-row bitmasks so that far more of them fit in a broadcast, which avoids shuffling the
    text. Above the broadcast threshold, the table being filtered is shuffled once.
    """

    def __init__(self, locators_df: DataFrame):
        row_locator = col("locator")
        spans = locators_df.groupBy(self._span(row_locator).alias("span"))
        self._masks = lookup(spans.agg(bit_or(self._bit(row_locator)).alias("mask")))

    def keep(self, df: DataFrame, row_locator: Column) -> DataFrame:
        """Return the rows whose ``row_locator`` is in the set."""
        return df.join(self._masks, self._holds(row_locator), "left_semi")

    def drop(self, df: DataFrame, row_locator: Column) -> DataFrame:
        """Return the rows whose ``row_locator`` is not in the set."""
        return df.join(self._masks, self._holds(row_locator), "left_anti")

    def _holds(self, row_locator: Column) -> Column:
        return (self._span(row_locator) == self._masks["span"]) & (
            self._bit(row_locator).bitwiseAND(self._masks["mask"]) != 0
        )

    @staticmethod
    def _span(row_locator: Column) -> Column:
        return unhex(
            md5(concat_ws(":", row_locator["file"], shiftright(row_locator["row"], 6)))
        )

    @staticmethod
    def _bit(row_locator: Column) -> Column:
        return call_function(
            "shiftleft", lit(1).cast("long"), (row_locator["row"] % 64).cast("int")
        )


def lookup(lookup_df: DataFrame) -> DataFrame:
    """Prepare a lookup table with one row per key for a potentially skewed join.

    Materialising it provides size statistics, so it is broadcast if it is small. It also decouples the join from the
    upstream aggregation, which would otherwise stop adaptive query execution from splitting a hot key's partition.
    """
    return broadcast_if_small(materialize(lookup_df, "lookup"))


def sample_in_seeded_order(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Sample slightly over ``fraction`` of the rows, deduplicated on ``keys`` and sorted by the seeded hash ``draw``."""
    hashed_df = df.withColumn("draw", xxhash64(lit(seed), *keys))
    sampled_df = hashed_df.filter(
        pmod("draw", lit(_SAMPLE_HASH_RANGE)) < 1.1 * fraction * _SAMPLE_HASH_RANGE
    )
    return sampled_df.dropDuplicates(["draw"]).orderBy("draw")


def sample_texts(
    documents: DataFrame, max_rows: int, max_chars: int, seed: int
) -> list[str]:
    """Collect a seeded sample of distinct texts for fitting a model on the driver.

    The sample is capped at ``max_rows`` texts and ``max_chars`` total characters. Texts that do not fit are skipped,
    never truncated.
    """
    texts_df = documents.select(sanitise_text().alias("text"))
    sampled_df = sample_in_seeded_order(
        texts_df, ["text"], max_rows / max(texts_df.count(), 1), seed
    )
    sample = []
    for row in sampled_df.toLocalIterator(prefetchPartitions=True):
        if len(sample) < max_rows and len(row.text) <= max_chars:
            sample.append(row.text)
            max_chars -= len(row.text)
    return sample
