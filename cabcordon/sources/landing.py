"""The landing directory, where a trip file appears under its final name only after it is fully written.

Special path characters are percent-encoded in stored names and decoded on read.
"""

import logging
import re
from collections.abc import Collection, Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabcordon.functions.filenames import source_path_name
from cabcordon.session import create_small_df
from cabcordon.storage import FileEntry, Storage

_log = logging.getLogger(__name__)

_PARTITION_PREFIX = "source_file="
_HIDDEN_PREFIX = re.compile(r"^[._]")


def landed_name(file: FileEntry) -> str:
    """Return the original, percent-decoded name of a stored file."""
    return unquote(file.name)


def with_source_file(scan_df: DataFrame, files: Collection[FileEntry]) -> DataFrame:
    """Add each row's filename as ``source_file``. ``files`` must be all regular files or all part-file directories."""
    df = scan_df.withColumn(
        "source_file", source_path_name(all(file.is_folder for file in files))
    )
    decoded_names = {
        file.name: landed_name(file) for file in files if file.name != landed_name(file)
    }
    return df.replace(decoded_names, subset="source_file") if decoded_names else df


class LandingFolder:
    """Stores each trip file as a directory of Parquet part files so that multiple tasks can write it in parallel."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._storage = Storage(spark)

    def files(self) -> dict[str, FileEntry]:
        """Return all landed files, keyed by original name."""
        visible_entries = (
            entry
            for entry in self._storage.children(self._root)
            if not _HIDDEN_PREFIX.match(entry.name)
        )
        return {landed_name(entry): entry for entry in visible_entries}

    def listing(self) -> DataFrame:
        """Return a DataFrame with the ``filename`` of each landed file."""
        return create_small_df(self._spark, zip(self.files()), "filename string")

    def land(self, dfs: Iterable[DataFrame]) -> None:
        """Write one trip file per ``source_file`` value, leaving the other columns unchanged.

        All files are written to a staging directory and then renamed into place. Existing files are not overwritten.
        No shuffle is needed because rows from the same file are already colocated.
        """
        with self._storage.staging(self._root) as staging_dir:
            for df in dfs:
                df.write.mode("append").partitionBy("source_file").parquet(staging_dir)
            existing_files = self.files()
            for entry in self._storage.children(staging_dir):
                name = entry.name.removeprefix(_PARTITION_PREFIX)
                if entry.is_folder and unquote(name) not in existing_files:
                    visible_name = _HIDDEN_PREFIX.sub(
                        lambda match: f"%{ord(match[0]):02X}", name
                    )
                    self._storage.rename(entry.path, f"{self._root}/{visible_name}")
                    _log.info("landed %s", unquote(name))

    def row_counts(self, filenames_df: DataFrame) -> DataFrame:
        """Read each landed file listed in ``filenames_df.filename`` and return its ``row_count``."""
        files = self.files()
        # Safe to collect: the result is a subset of the directory listing.
        names = [
            row.filename
            for row in self.listing()
            .join(filenames_df, "filename", "left_semi")
            .collect()
        ]
        counts_df = create_small_df(
            self._spark, [(name, 0) for name in names], "filename string, rows bigint"
        )
        for is_folder in {files[name].is_folder for name in names}:
            file_group = [
                files[name] for name in names if files[name].is_folder == is_folder
            ]
            scan_df = self._spark.read.schema(StructType()).parquet(
                *(file.path for file in file_group)
            )
            counts_df = counts_df.union(
                with_source_file(scan_df, file_group).groupBy("source_file").count()
            )
        return counts_df.groupBy("filename").agg(F.sum("rows").alias("row_count"))
