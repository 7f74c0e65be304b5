"""Read the incremental inputs (trips and listing pages) as file streams."""

import json
import math
from collections.abc import Collection, Sequence
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, format_string, raise_error, when

from cabcordon.config import GREEN, YELLOW, Fleet
from cabcordon.operators.unify import unified_trips
from cabcordon.schemas import LISTING_PAGES, Field, build_raw_schema, get_trip_fields
from cabcordon.session import UNLIMITED_FILE_AGE, map_concurrently
from cabcordon.sources.datasets import write_dataset
from cabcordon.sources.inputs import InputSource
from cabcordon.sources.layouts import SchemaGroup, group_files_by_schema, list_files
from cabcordon.storage import Storage

# Process a backlog in roughly this many micro-batches to limit the work lost to an interruption.
_BACKLOG_BATCHES = 3
_MAX_FILES_PER_BATCH = 1000
_MANIFEST_FILE = "_FILES.json"
# Types that the Parquet reader automatically widens to the declared type.
_WIDENED_TYPES = {"int": "bigint", "float": "double"}


class StreamingSource(InputSource):
    """Wraps a batch source to read trips and listing pages as streams. All other inputs remain static."""

    def __init__(self, batch_source: InputSource, work_dir: str):
        super().__init__(batch_source.spark, batch_source.root)
        self._fixed = batch_source
        self._work_dir = work_dir

    def trip_path(self, fleet: Fleet) -> str:
        return self._fixed.trip_path(fleet)

    def trips(self, *extras: str) -> DataFrame:
        def read_fleet_stream(fleet: Fleet) -> DataFrame:
            return self._stream(
                fleet.file_prefix, self.trip_path(fleet), get_trip_fields(fleet, extras)
            )

        yellow_df, green_df = map_concurrently(
            self.spark, read_fleet_stream, (YELLOW, GREEN)
        )
        return unified_trips(yellow_df, green_df, extras)

    def fleet_trips(
        self,
        fleet: Fleet,
        extras: Sequence[str] = (),
        files: Sequence[str] | None = None,
    ) -> DataFrame:
        return self._fixed.fleet_trips(fleet, extras, files)

    def listing_pages(self) -> DataFrame:
        return self._stream("pages", self.table_path("listing_pages"), LISTING_PAGES)

    def zone_lookup(self) -> DataFrame:
        return self._fixed.zone_lookup()

    def landed_files(self) -> DataFrame:
        return self._fixed.landed_files()

    def weather_responses(self) -> DataFrame:
        return self._fixed.weather_responses()

    def _stream(self, name: str, path: str, fields: Sequence[Field]) -> DataFrame:
        return _FileStreamValidator(
            self.spark, path, fields, f"{self._work_dir}/{name}"
        ).stream()


class _FileStreamValidator:
    """Validates the files under a path and streams them with one declared schema, checking each footer once.

    Files with missing columns raise an error, and files that match the schema are streamed in place. Files with
    different column types or names are cast as in the batch reader and streamed from a copy under ``work_dir``.
    A single-file input cannot be monitored or split into micro-batches, so it is copied into consecutive part files.
    """

    def __init__(
        self, spark: SparkSession, path: str, fields: Sequence[Field], work_dir: str
    ):
        self._spark = spark
        self._path = path
        self._fields = fields
        self._folder = work_dir
        self._storage = Storage(spark)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over all files, using the raw column names."""
        manifests = self._records()
        copies_glob = f"{self._folder}/intake-*"
        if self._storage.is_file(self._path):
            version = [str(self._storage.modified_at(self._path))]
            if not manifests:
                df = self._cast(
                    SchemaGroup([self._path], self._spark.read.parquet(self._path))
                )
                self._admit([], version, [df], math.ceil(df.count() / _BACKLOG_BATCHES))
            elif manifests[0]["copied"] != version:
                raise ValueError(
                    f"{self._path} has changed since it was streamed; deliver new rows as new files"
                )
            return self._watch(copies_glob, _BACKLOG_BATCHES)

        seen_files = {
            file
            for manifest in manifests
            for file in (*manifest["direct"], *manifest["copied"])
        }
        groups = group_files_by_schema(
            self._spark,
            [
                file
                for file in list_files(self._spark, self._path)
                if file not in seen_files
            ],
        )
        drifted_groups = [group for group in groups if not self._is_declared(group)]
        copied_files = [file for group in drifted_groups for file in group.files]
        direct_files = [
            file for group in groups if self._is_declared(group) for file in group.files
        ]
        if groups:
            self._admit(
                direct_files,
                copied_files,
                [self._cast(group) for group in drifted_groups],
            )

        late_file_error = format_string(
            "%s landed while the stream was starting; run it again",
            "_metadata.file_path",
        )
        is_direct_file = (
            when(
                _is_from_files(
                    [
                        *direct_files,
                        *(
                            file
                            for manifest in manifests
                            for file in manifest["direct"]
                        ),
                    ]
                ),
                True,
            )
            .when(
                _is_from_files(
                    [
                        *copied_files,
                        *(
                            file
                            for manifest in manifests
                            for file in manifest["copied"]
                        ),
                    ]
                ),
                False,
            )
            .otherwise(raise_error(late_file_error))
        )
        direct_df = self._watch(
            self._path, len(direct_files) + len(copied_files)
        ).filter(is_direct_file)
        return direct_df.select(*(field.raw_name for field in self._fields)).union(
            self._watch(copies_glob, len(copied_files))
        )

    def _is_declared(self, group: SchemaGroup) -> bool:
        columns = {
            (name.lower(), read_type)
            for name, dtype in group.rows.dtypes
            for read_type in (dtype, _WIDENED_TYPES.get(dtype))
        }
        return all(
            (field.raw_name.lower(), field.type) in columns for field in self._fields
        )

    def _cast(self, group: SchemaGroup) -> DataFrame:
        return group.conformed(self._fields).toDF(
            *(field.raw_name for field in self._fields)
        )

    def _admit(
        self,
        direct_files: list[str],
        copied_files: list[str],
        cast_dfs: list[DataFrame],
        rows_per_file: int = 0,
    ) -> None:
        """Stage the cast copies and the file manifest, then publish them atomically with a single rename."""
        with self._storage.staging(self._folder) as staging_dir:
            intake_dir = f"{staging_dir}/intake"
            if cast_dfs:
                write_dataset(
                    reduce(DataFrame.union, cast_dfs),
                    intake_dir,
                    maxRecordsPerFile=rows_per_file,
                )
            self._storage.write_bytes(
                f"{intake_dir}/{_MANIFEST_FILE}",
                json.dumps({"direct": direct_files, "copied": copied_files}).encode(),
            )
            self._storage.rename(intake_dir, f"{self._folder}/intake-{uuid4().hex}")

    def _records(self) -> list[dict[str, list[str]]]:
        entries = self._storage.glob(f"{self._folder}/intake-*/{_MANIFEST_FILE}")
        return [json.loads(self._storage.read_bytes(entry.path)) for entry in entries]

    def _watch(self, path: str, backlog_size: int) -> DataFrame:
        files_per_batch = min(
            math.ceil(backlog_size / _BACKLOG_BATCHES) or math.inf, _MAX_FILES_PER_BATCH
        )
        reader = self._spark.readStream.schema(build_raw_schema(self._fields))
        return reader.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
        ).parquet(path)


def _is_from_files(files: Collection[str]) -> Column:
    """Build a predicate matching rows from ``files``. Spark uses it to prune the listing before opening any file."""
    # Use a SQL expression because ``isin`` makes one JVM call per value.
    return expr(f"_metadata.file_path IN ({', '.join(map(json.dumps, ['', *files]))})")
