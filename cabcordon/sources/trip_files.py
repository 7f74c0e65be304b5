"""Read monthly trip files, handling schema drift in column order, name casing and numeric types."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cabcordon.config import Fleet
from cabcordon.operators.unify import normalize_trips
from cabcordon.schemas import (
    MissingColumnsError,
    find_missing_columns,
    build_raw_schema,
    get_trip_fields,
)
from cabcordon.session import create_small_df
from cabcordon.sources.landing import landed_name, with_source_file
from cabcordon.sources.layouts import group_files_by_schema, list_files
from cabcordon.storage import FileEntry, Storage

_GLOB_CHARACTERS = frozenset("*?[{")


@dataclass(frozen=True)
class TripFiles:
    """Unified trips from the accepted files, plus each file's missing required columns."""

    fleet: Fleet
    trips: DataFrame
    missing: dict[str, list[str]]

    def require_all(self) -> DataFrame:
        """Return the trips, or raise ``MissingColumnsError`` if any file was rejected."""
        for name, missing_columns in self.missing.items():
            if missing_columns:
                raise MissingColumnsError(name, missing_columns)
        return self.trips

    def verdicts(self) -> DataFrame:
        """Return one row per file indicating whether it passed schema validation."""
        rows = [
            (self.fleet.taxi_type, name, not missing_columns)
            for name, missing_columns in self.missing.items()
        ]
        return create_small_df(
            self.trips.sparkSession,
            rows,
            "taxi_type string, source_file string, accepted boolean",
        )


def read_trip_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    fleet: Fleet,
    extras: Sequence[str] = ("source_file",),
    part_uris: Sequence[str] | None = None,
) -> TripFiles:
    """Read a fleet's files from a glob pattern, a path or a list of paths. A "file" may be a directory of part files.

    The entire file is rejected if any part is missing a required column. ``part_uris`` restricts the read to a subset
    of the URIs that ``list_files`` returns for the paths.
    """
    paths = [paths] if isinstance(paths, str) else paths
    files_by_path = {file.path: file for file in _expand_paths(spark, paths)}
    fields = get_trip_fields(fleet, extras)

    def find_source_file(uri: str) -> FileEntry:
        path = unquote(uri)
        while path not in files_by_path:
            path = path[: path.rindex("/")]
        return files_by_path[path]

    part_uris = list_files(spark, *paths) if part_uris is None else part_uris
    groups = group_files_by_schema(
        spark, part_uris, apart=lambda uri: find_source_file(uri).is_folder
    )
    missing_by_file = defaultdict(list)
    for group in groups:
        missing_columns = find_missing_columns(
            [*group.rows.columns, "source_file"], fields
        )
        for file in set(map(find_source_file, group.files)):
            missing_by_file[landed_name(file)] += missing_columns

    valid_dfs = []
    for group in groups:
        files = set(map(find_source_file, group.files))
        rejected_names = [
            name for name in map(landed_name, files) if missing_by_file[name]
        ]
        if len(rejected_names) < len(files):
            valid_dfs.append(
                with_source_file(group.rows, files).filter(
                    ~col("source_file").isin(rejected_names)
                )
            )
    valid_dfs = valid_dfs or [create_small_df(spark, [], build_raw_schema(fields))]
    trips_df = reduce(
        DataFrame.unionByName, (normalize_trips(df, fleet, extras) for df in valid_dfs)
    )
    return TripFiles(fleet, trips_df, dict(missing_by_file))


def _expand_paths(spark: SparkSession, paths: Sequence[str]) -> list[FileEntry]:
    """Expand paths into a deduplicated file list. A glob may match nothing, but a literal path must exist."""
    storage = Storage(spark)
    files = set()
    for path in paths:
        matches = storage.glob(path)
        if not matches and _GLOB_CHARACTERS.isdisjoint(path):
            raise FileNotFoundError(path)
        files.update(matches)
    return sorted(files)
