"""An aggregate table that supports upserts by key and rewrites only the affected partitions."""

import json
from collections import deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct, zeroifnull
from pyspark.sql.types import StructType

from cabcordon.operators.joins import broadcast_if_small
from cabcordon.session import create_small_df
from cabcordon.sources.datasets import rebalance, write_dataset
from cabcordon.sources.snapshots import RETAINED_VERSIONS, VersionStore
from cabcordon.storage import Storage

_MANIFEST = "_MANIFEST.json"


class KeyedTable:
    """A copy-on-write table. Each version stores its rewritten partitions and a manifest of all current partitions.

    Commits are atomic: an interrupted write leaves either the old or the new version. Concurrent writers are not
    supported. A writer deletes its own versions once no retained version references them, and never deletes versions
    from previous runs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._storage = Storage(spark)
        self._versions = VersionStore(self._storage, root)
        self._written: set[str] = set()
        self._recently_used: deque[set[str]] = deque(maxlen=RETAINED_VERSIONS)

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self._versions.latest():
            self._commit(self._versions.begin(), schema, {})

    def read(self, partition_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the current version, optionally limited to the given partitions."""
        schema, versions = self._manifest()
        partitions = (
            versions.keys()
            if partition_ids is None
            else versions.keys() & map(_folder, partition_ids)
        )
        paths = [
            f"{self._root}/{versions[partition]}/{partition}"
            for partition in sorted(partitions)
        ]
        if not paths:
            return create_small_df(self._spark, [], schema.toDDL())
        return (
            self._spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def upsert(
        self, updates_df: DataFrame, keys: Sequence[str], part: Column | None = None
    ) -> None:
        """Insert rows, replacing existing rows with the same keys. ``updates_df`` is evaluated only once.

        ``part`` is an integer partition expression derived from the keys. If omitted, the table has one partition.
        """

        def merge_updates(new_df: DataFrame, partition_ids: list[int]) -> DataFrame:
            existing_df = self.read(partition_ids).withColumn("is_new", lit(False))
            union_df = new_df.withColumn("is_new", lit(True)).unionByName(existing_df)
            return (
                union_df.groupBy(*keys)
                .agg(max_by(struct(*new_df.columns), "is_new").alias("row"))
                .select("row.*")
            )

        if part is None:
            self._replace(
                [0], merge_updates(updates_df, [0]).withColumn("part", lit(0))
            )
            return
        with self._storage.staging(self._root) as staging_dir:
            write_dataset(updates_df, f"{staging_dir}/changes")
            updates_df = self._spark.read.schema(updates_df.schema).parquet(
                f"{staging_dir}/changes"
            )
            if partition_ids := _collect_partition_ids(updates_df, part):
                self._replace(
                    partition_ids,
                    _rebalance_by_partition(
                        merge_updates(updates_df, partition_ids), part
                    ),
                )

    def remove(self, deletes_df: DataFrame, part: Column) -> None:
        """Delete rows that match ``deletes_df``, using all of its columns as join keys."""
        keys = deletes_df.columns
        deletes_df = broadcast_if_small(deletes_df)
        if partition_ids := _collect_partition_ids(
            self.read().join(deletes_df, keys, "left_semi"), part
        ):
            df = self.read(partition_ids)
            self._replace(
                partition_ids,
                _rebalance_by_partition(
                    df.join(deletes_df, keys, "left_anti").select(*df.columns), part
                ),
            )

    def _replace(self, partition_ids: Sequence[int], df: DataFrame) -> None:
        schema, versions = self._manifest()
        version_dir = self._versions.begin()
        df.write.mode("append").partitionBy("part").parquet(version_dir)
        replaced = set(map(_folder, partition_ids))
        unchanged = {
            partition: version
            for partition, version in versions.items()
            if partition not in replaced
        }
        written = (entry.name for entry in self._storage.glob(f"{version_dir}/part=*"))
        self._commit(
            version_dir,
            schema,
            unchanged | dict.fromkeys(written, version_dir.rpartition("/")[2]),
        )

    def _commit(
        self, version_dir: str, schema: StructType, versions: dict[str, str]
    ) -> None:
        manifest = {"schema": schema.toNullable().jsonValue(), "parts": versions}
        self._storage.write_bytes(
            f"{version_dir}/{_MANIFEST}", json.dumps(manifest).encode()
        )
        self._versions.commit(version_dir)

        self._written.add(version_dir)
        self._recently_used.append(
            {version_dir, *(f"{self._root}/{version}" for version in versions.values())}
        )
        for unreferenced_dir in self._written.difference(*self._recently_used):
            self._storage.discard(unreferenced_dir)
            self._written.remove(unreferenced_dir)

    def _manifest(self) -> tuple[StructType, dict[str, str]]:
        if not (version_dir := self._versions.latest()):
            raise FileNotFoundError(f"{self._root} holds no table")
        manifest = json.loads(self._storage.read_bytes(f"{version_dir}/{_MANIFEST}"))
        return StructType.fromJson(manifest["schema"]), manifest["parts"]


def _folder(part: int) -> str:
    return f"part={part}"


def _collect_partition_ids(df: DataFrame, part: Column) -> list[int]:
    return [
        partition_id
        for (partition_id,) in df.select(zeroifnull(part)).distinct().collect()
    ]


def _rebalance_by_partition(df: DataFrame, part: Column) -> DataFrame:
    return rebalance(df.withColumn("part", zeroifnull(part)), ["part"])
