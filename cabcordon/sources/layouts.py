"""Read Parquet files whose schemas may differ from file to file.

Spark infers a table's schema from a single footer. It cannot merge different numeric types or distinguish a missing
column from a null one. This module therefore reads every footer, then validates and scans the files grouped by schema.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cabcordon.schemas import Field, conform_to_schema, build_raw_schema
from cabcordon.session import map_concurrently, create_small_df
from cabcordon.storage import Storage

# Up to this many files, reading footers on the driver is faster than launching a Spark job.
_FILE_COUNT_THRESHOLD = 32
_GLOB_CHARACTER_PATTERN = re.compile(r"[\\*?\[\]{}]")


class SchemaGroup(NamedTuple):
    """Files that share a schema, and the DataFrame that reads them."""

    files: list[str]
    rows: DataFrame

    def conformed(self, fields: Sequence[Field]) -> DataFrame:
        """Conform the rows to ``fields``. Raise ``MissingColumnsError`` with a file path if a column is missing."""
        return conform_to_schema(self.rows, fields, unquote(self.files[0]))


def list_files(spark: SparkSession, *patterns: str) -> list[str]:
    """Recursively list data files under the matching paths without opening them. URIs use the ``file_path`` format."""
    storage = Storage(spark)
    reader = spark.read.schema(StructType()).option("recursiveFileLookup", True)
    scan_df = reader.parquet(*filter(storage.matches, patterns))
    return sorted(uri.replace(":///", ":/", 1) for uri in scan_df.inputFiles())


def group_files_by_schema(
    spark: SparkSession,
    files: Sequence[str],
    base_path: str | None = None,
    apart: Callable[[str], Hashable] = bool,
) -> list[SchemaGroup]:
    """Group files by footer schema and by the additional grouping key that ``apart`` returns for each URI.

    If the table's ``base_path`` is given, its partition columns are also read.
    """
    groups = defaultdict(list)
    for file, fingerprint in zip(
        files, _read_schema_fingerprints(spark, files), strict=True
    ):
        groups[fingerprint, apart(file)].append(file)

    def read_group(uris: list[str]) -> SchemaGroup:
        reader = spark.read.option("basePath", base_path) if base_path else spark.read
        return SchemaGroup(
            uris,
            reader.parquet(
                *(_GLOB_CHARACTER_PATTERN.sub(r"\\\g<0>", unquote(uri)) for uri in uris)
            ),
        )

    return map_concurrently(spark, read_group, groups.values())


def read_table(
    spark: SparkSession,
    path: str,
    fields: Sequence[Field],
    files: Sequence[str] | None = None,
) -> DataFrame:
    """Read ``fields`` from a table stored as a file or directory, optionally from the given ``files`` only."""
    storage = Storage(spark)
    if storage.is_file(path) and files != []:
        return conform_to_schema(spark.read.parquet(path), fields, path)
    if not storage.exists(path):
        raise FileNotFoundError(path)
    groups = group_files_by_schema(
        spark, list_files(spark, path) if files is None else files, path
    )
    fallback_dfs = (
        []
        if groups
        else [
            conform_to_schema(
                create_small_df(spark, [], build_raw_schema(fields)), fields, path
            )
        ]
    )
    return reduce(
        DataFrame.unionByName,
        [group.conformed(fields) for group in groups] + fallback_dfs,
    )


def _read_schema_fingerprints(spark: SparkSession, files: Sequence[str]) -> list[str]:
    """Return a string fingerprint of each file's schema.

    For large file lists, footers are read in a single pass on the executors. Files that Arrow cannot read there (e.g.
    on a Hadoop-only file system) fall back to the driver, which also reports corrupt files by name.
    """

    def read_with_arrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read_fingerprint(uri: str) -> str | None:
            try:
                return pq.read_schema(uri).to_string(
                    show_field_metadata=False, show_schema_metadata=False
                )
            except (OSError, pa.ArrowException):
                return None

        for batch in batches:
            yield batch.append_column(
                "footer",
                pa.array(map(read_fingerprint, batch["uri"].to_pylist()), pa.string()),
            )

    fingerprints = {}
    if len(files) > _FILE_COUNT_THRESHOLD:
        uris_df = create_small_df(spark, zip(files), "uri string")
        fingerprints = dict(
            uris_df.mapInArrow(read_with_arrow, "uri string, footer string")
            .dropna()
            .collect()
        )
    storage = Storage(spark)
    remaining = [file for file in files if file not in fingerprints]
    fingerprints.update(
        zip(
            remaining,
            map_concurrently(spark, storage.parquet_columns, map(unquote, remaining)),
            strict=True,
        )
    )
    return [fingerprints[file] for file in files]
