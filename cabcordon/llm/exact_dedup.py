"""Exact deduplication with stateful streaming, using only built-in Spark operators.

Two texts are duplicates if they are identical after removing all whitespace. Each duplicate group keeps the row with
the longest original text, breaking ties by smallest ``doc_id`` and then by file order.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    current_timestamp,
    explode,
    length,
    lit,
    replace,
    sha2,
    unhex,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cabcordon.llm.tables import (
    RowSet,
    StoredTable,
    id_sort_key,
    locator,
    lookup,
    ensure_stored,
)
from cabcordon.llm.words import WHITE_SPACE
from cabcordon.operators.joins import broadcast_if_small
from cabcordon.session import UNLIMITED_FILE_AGE, session_settings
from cabcordon.storage import Storage
from cabcordon.workspace import new_scratch_path

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise every state store partition preallocates megabytes of disk space, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# Approximate size ratio of a document to its entry in the arrivals log.
_BYTES_PER_LOGGED_BYTE = 40


def remove_whitespace(text: Column) -> Column:
    """Remove all whitespace from ``text``, treating null as an empty string."""
    text = coalesce(text, lit(""))
    for character in WHITE_SPACE:
        text = replace(text, lit(character))
    return text


def sha256(text: Column) -> Column:
    """Return the binary SHA-256 digest of the UTF-8 encoded text."""
    return unhex(sha2(text, 256))


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return a deduplication decision for each document. See ``DedupStream.decisions`` for the output schema.

    Only ``doc_id`` and ``text`` are used. Null, empty and whitespace-only texts are all equal, and long texts are
    compared in full. Null IDs sort last. Of fully identical rows, exactly one is kept. Empty input gives empty output.
    """
    return _run_dedup_once(ensure_stored(documents))


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows kept by ``exact_duplicates``, preserving all input columns."""
    table = ensure_stored(documents)
    return RowSet(_run_dedup_once(table).filter(~col("kept"))).drop(
        table.rows, locator(table.rows)
    )


class DedupStream:
    """Incrementally deduplicates an append-only Parquet table, persisting state in ``work_dir`` between runs.

    State is stored in RocksDB and never expires. It maps each digest to the ID and locator of the first row seen with
    it. Later rows with that digest are duplicate candidates, confirmed only by a byte-for-byte comparison with the
    text at that locator. The choice of ``digest`` therefore affects performance but never the duplicate groups. Input
    files must be immutable. Each micro-batch reads about ``batch_bytes`` of input.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_path: str,
        work_dir: str,
        schema: StructType | str = "doc_id long, text string",
        digest: Callable[[Column], Column] = sha256,
        batch_bytes: int = 32 * 1024**3,
    ):
        self._spark = spark
        self._table = table_path
        self._work_dir = work_dir
        self._schema = schema
        self._digest = digest
        self._batch_bytes = batch_bytes
        self._storage = Storage(spark)

    def catch_up(self) -> None:
        """Process all files added since the last call. Safe to retry after a failure."""
        # The streaming file source rejects a single file path, but accepts a glob that matches only that file.
        source = (
            f"{self._table[:-1]}[{self._table[-1]}]"
            if self._storage.is_file(self._table)
            else self._table
        )
        arrivals = self._arrivals(self._watch(source, self._schema, self._batch_bytes))
        self._run(
            arrivals.writeStream.format("parquet").option(
                "path", self._path("arrivals")
            ),
            "arrivals",
        )

        arrivals = self._watch(
            self._path("arrivals"),
            arrivals.schema,
            self._batch_bytes // _BYTES_PER_LOGGED_BYTE + 1,
        )
        state = arrivals.groupBy("digest").agg(
            F.min(id_sort_key(col("arrived_at"))).alias("first")
        )
        # The sink receives each micro-batch's new rows along with the state entries for their digests.
        arrivals_with_state = arrivals.unionByName(state, allowMissingColumns=True)
        self._run(
            arrivals_with_state.writeStream.outputMode("update").foreachBatch(
                self._settle
            ),
            "state",
        )

    def decisions(self) -> DataFrame:
        """Return a deduplication decision for each row ingested so far.

        The columns are ``doc_id``, ``keep_id`` (the ID of the retained row), ``group_size``, ``kept``, the ``digest``
        of the text with whitespace removed, and the row's ``locator``.
        """
        committed_rows = self._settled()
        sort_key = id_sort_key((-col("characters")).alias("shortness"))
        groups = committed_rows.groupBy("digest", "variant").agg(
            F.min(sort_key).alias("keeper"), count("*").alias("size")
        )
        duplicate_groups = groups.filter(col("size") > 1).select(
            "digest",
            "variant",
            "size",
            col("keeper.doc_id").alias("keep_id"),
            col("keeper.locator").alias("keeper"),
        )
        is_unique = col("size").isNull()
        return committed_rows.join(
            lookup(duplicate_groups), ["digest", "variant"], "left"
        ).select(
            "doc_id",
            when(is_unique, col("doc_id")).otherwise(col("keep_id")).alias("keep_id"),
            coalesce("size", lit(1)).alias("group_size"),
            (is_unique | (col("keeper") == col("locator"))).alias("kept"),
            "digest",
            "locator",
        )

    def _arrivals(self, documents: DataFrame) -> DataFrame:
        return documents.select(
            self._digest(remove_whitespace(col("text"))).alias("digest"),
            "doc_id",
            coalesce(length("text"), lit(0)).alias("characters"),
            locator(documents).alias("locator"),
            current_timestamp().alias("arrived_at"),
        )

    def _settle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Verify a micro-batch's duplicate candidates and commit its rows with one rename, so replays are idempotent.

        ``variant`` is empty if the text matches the first text seen with its digest. Otherwise it contains the text
        itself, so rows are still grouped by exact content when hashes collide.
        """
        with self._storage.staging(self._work_dir) as staging_dir:
            batch_df = self._written(batch_df, f"{staging_dir}/batch")
            if self._storage.exists(target_path := self._path(f"settled-{batch_id}")):
                return
            state = batch_df.filter(col("first").isNotNull()).select(
                "digest", col("first.locator").alias("original")
            )
            arrivals = batch_df.filter(col("first").isNull()).drop(
                "first", "arrived_at"
            )
            candidates = arrivals.join(state, "digest").filter(
                col("locator") != col("original")
            )
            candidates = self._written(
                candidates.select("digest", "locator", "original"),
                f"{staging_dir}/hits",
            )
            verified_rows = arrivals.join(
                self._collisions(candidates, staging_dir), "locator", "left"
            )
            verified_rows.fillna({"variant": ""}).write.parquet(
                f"{staging_dir}/settled"
            )
            self._storage.rename(f"{staging_dir}/settled", target_path)

    def _collisions(self, candidates: DataFrame, staging_dir: str) -> DataFrame:
        """Return the ``locator`` and ``variant`` of each candidate whose text differs from its digest's first text."""
        colliding_digests = self._ambiguous_digests(candidates, staging_dir)
        if colliding_digests.isEmpty():
            return candidates.select("locator", lit("").alias("variant")).limit(0)
        candidates = candidates.join(
            broadcast_if_small(colliding_digests), "digest", "left_semi"
        )
        texts = self._written(
            self._fetch(candidates).withColumn("digest", self._digest(col("text"))),
            f"{staging_dir}/texts",
        )
        candidate_set = RowSet(candidates)
        originals = candidate_set.drop(texts, col("locator")).select(
            "digest", col("text").alias("original_text")
        )
        text_pairs = candidate_set.keep(texts, col("locator")).join(
            originals.hint("merge"), "digest"
        )
        mismatches = text_pairs.filter(col("text") != col("original_text"))
        return mismatches.select("locator", concat(lit("="), "text").alias("variant"))

    def _ambiguous_digests(self, candidates: DataFrame, staging_dir: str) -> DataFrame:
        """Return digests with hash collisions, where the candidate and first-seen texts are not all byte-identical.

        Texts are compared by grouping on the full text. Map-side partial aggregation shuffles each distinct text at
        most once per task, regardless of how many duplicates it has.
        """
        text_counts = self._fetch(candidates).groupBy("text").count()
        by_digest = text_counts.groupBy(self._digest(col("text")).alias("digest"))
        actual_counts = by_digest.agg(
            count("*").alias("texts"), F.sum("count").alias("found")
        )
        expected_counts = candidates.groupBy("digest").agg(
            (count("*") + 1).alias("expected")
        )
        is_incomplete = ~col("found").eqNullSafe(col("expected"))
        mismatches = expected_counts.join(actual_counts, "digest", "left").filter(
            is_incomplete | (col("texts") > 1)
        )
        mismatches = self._written(mismatches, f"{staging_dir}/doubtful")
        if not mismatches.filter(is_incomplete).isEmpty():
            raise FileNotFoundError(
                f"cannot check every hit: files of {self._table} have changed or gone"
            )
        return mismatches.select("digest")

    def _fetch(self, candidates: DataFrame) -> DataFrame:
        """Read the candidate and first-seen texts with whitespace removed, scanning only files that contain them."""
        locators = candidates.select(
            explode(array("locator", "original")).alias("locator")
        )
        files = [
            row.file for row in locators.select("locator.file").distinct().collect()
        ]
        documents = self._spark.read.schema(self._schema).parquet(self._table)
        texts = documents.select(locator(documents).alias("locator"), "text").filter(
            col("locator.file").isin(files)
        )
        return (
            RowSet(locators)
            .keep(texts, col("locator"))
            .withColumn("text", remove_whitespace(col("text")))
        )

    def _settled(self) -> DataFrame:
        arrivals = self._arrivals(
            self._spark.read.schema(self._schema).parquet(self._table)
        )
        template_df = arrivals.drop("arrived_at").withColumn("variant", lit(""))
        batch_paths = [
            entry.path for entry in self._storage.glob(self._path("settled-*"))
        ]
        return (
            self._spark.read.schema(template_df.schema).parquet(*batch_paths)
            if batch_paths
            else template_df.limit(0)
        )

    def _written(self, df: DataFrame, path: str) -> DataFrame:
        """Write ``df`` to Parquet and read it back in the caller's session.

        The streaming query's own session has no adaptive query execution (AQE) to handle skewed digests.
        """
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def _watch(
        self, path: str, schema: StructType | str, batch_bytes: int
    ) -> DataFrame:
        options = {"maxBytesPerTrigger": batch_bytes, "maxFileAge": UNLIMITED_FILE_AGE}
        return self._spark.readStream.schema(schema).options(**options).parquet(path)

    def _run(self, writer: DataStreamWriter, name: str) -> None:
        writer = writer.option(
            "checkpointLocation", self._path(f"checkpoints/{name}")
        ).trigger(availableNow=True)
        with session_settings(self._spark, _ROCKSDB_STATE_CONF):
            query = writer.start()
        query.awaitTermination()

    def _path(self, name: str) -> str:
        return f"{self._work_dir}/{name}"


def _run_dedup_once(table: StoredTable) -> DataFrame:
    spark = table.rows.sparkSession
    stream = DedupStream(
        spark,
        table.path,
        new_scratch_path(spark, "dedup"),
        table.rows.select("doc_id", "text").schema,
    )
    stream.catch_up()
    return stream.decisions()
