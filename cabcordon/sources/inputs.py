"""Input sources for an audit, backed by a directory of either Parquet tables or raw downloads."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timezone,
    substring_index,
    to_utc_timestamp,
    xxhash64,
)

from cabcordon import schemas
from cabcordon.config import FLEETS, Fleet
from cabcordon.functions.filenames import source_path_name
from cabcordon.operators.unify import add_taxi_type
from cabcordon.schemas import Field
from cabcordon.session import map_concurrently, create_small_df
from cabcordon.sources.landing import LandingFolder
from cabcordon.sources.layouts import group_files_by_schema, list_files, read_table
from cabcordon.sources.trip_files import read_trip_files
from cabcordon.sources.zone_csv import read_zone_lookup
from cabcordon.storage import Storage


class InputSource(ABC):
    """Reads each input on demand, validates its required columns and conforms it to the canonical schema."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def trip_path(self, fleet: Fleet) -> str:
        """Return the path or glob pattern of a fleet's trip data."""

    @abstractmethod
    def fleet_trips(
        self,
        fleet: Fleet,
        extras: Sequence[str] = (),
        files: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read a fleet's trips with the unified schema plus ``extras``, optionally from the given ``files`` only."""

    @abstractmethod
    def zone_lookup(self) -> DataFrame:
        """Return ``locationid``, ``borough`` and ``zone_name`` for each location."""

    @abstractmethod
    def landed_files(self) -> DataFrame:
        """Return the ``filename`` of each entry in the landing directory."""

    @abstractmethod
    def listing_pages(self) -> DataFrame:
        """Return ``page_id``, ``fetched_at`` and ``html`` for each fetch of the publisher's download page."""

    @abstractmethod
    def weather_responses(self) -> DataFrame:
        """Return ``response_id``, ``site``, ``fetched_at`` and ``body`` for each weather archive response."""

    def trips(self, *extras: str) -> DataFrame:
        """Return the union of both fleets' trips with the unified schema, followed by the given extra columns."""
        fleet_dfs = map_concurrently(
            self.spark, lambda fleet: self.fleet_trips(fleet, extras), FLEETS
        )
        return reduce(DataFrame.unionByName, fleet_dfs)

    def daily_weather(self) -> DataFrame:
        """Read the weather cache (``precipitation`` by ``trip_date``) written by a previous run."""
        return self._table("daily_weather", schemas.DAILY_WEATHER)

    def landed_weather_cache(self) -> str | None:
        """Return the weather cache path, or None if it is not among the landed files. Triggers a Spark job."""
        is_missing = (
            self.landed_files()
            .filter(col("filename") == "daily_weather.parquet")
            .isEmpty()
        )
        return None if is_missing else self.table_path("daily_weather")

    def table_path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.root}/{name}.parquet"

    def _table(self, name: str, fields: Sequence[Field]) -> DataFrame:
        return read_table(self.spark, self.table_path(name), fields)


class TableSource(InputSource):
    """A directory with one Parquet table per input. Trips record their original monthly file in ``source_file``."""

    NAMES = (
        "yellow_trips",
        "green_trips",
        "zone_lookup",
        "landed_files",
        "listing_pages",
        "weather_responses",
    )

    def trip_path(self, fleet: Fleet) -> str:
        return self.table_path(f"{fleet.file_prefix}_trips")

    def raw_trips(self, fleet: Fleet) -> list[DataFrame]:
        """Read a fleet's trips with their original columns, as one DataFrame per distinct schema."""
        path = self.trip_path(fleet)
        if Storage(self.spark).is_file(path):
            return [self.spark.read.parquet(path)]
        return [
            group.rows
            for group in group_files_by_schema(
                self.spark, list_files(self.spark, path), path
            )
        ]

    def reissues(self, fleet: Fleet) -> DataFrame:
        """Read full reissues of a fleet's files as unified trips with ``source_file`` and ``issued_at``."""
        fields = schemas.get_trip_fields(fleet, ("source_file", "issued_at"))
        return add_taxi_type(
            self._table(f"{fleet.file_prefix}_reissues", fields), fleet
        )

    def fleet_trips(
        self,
        fleet: Fleet,
        extras: Sequence[str] = (),
        files: Sequence[str] | None = None,
    ) -> DataFrame:
        return add_taxi_type(
            read_table(
                self.spark,
                self.trip_path(fleet),
                schemas.get_trip_fields(fleet, extras),
                files,
            ),
            fleet,
        )

    def zone_lookup(self) -> DataFrame:
        return self._table("zone_lookup", schemas.ZONE_LOOKUP)

    def landed_files(self) -> DataFrame:
        return self._table("landed_files", schemas.LANDED_FILES)

    def listing_pages(self) -> DataFrame:
        return self._table("listing_pages", schemas.LISTING_PAGES)

    def weather_responses(self) -> DataFrame:
        return self._table("weather_responses", schemas.WEATHER_RESPONSES)


class DownloadSource(InputSource):
    """A landing directory of raw downloaded files.

    It contains ``<fleet>_*.parquet`` and ``*zone_lookup.csv``, and optionally saved listing pages (``*.html``)
    and weather responses (``<site>.json`` or ``<site>.<anything>.json``).
    """

    def trip_path(self, fleet: Fleet) -> str:
        return f"{self.root}/{fleet.file_prefix}_*.parquet"

    def trips(self, *extras: str) -> DataFrame:
        if not any(
            Storage(self.spark).matches(self.trip_path(fleet)) for fleet in FLEETS
        ):
            raise FileNotFoundError(
                f"{self.root} holds neither trip tables nor monthly trip files"
            )
        return super().trips(*extras)

    def fleet_trips(
        self,
        fleet: Fleet,
        extras: Sequence[str] = (),
        files: Sequence[str] | None = None,
    ) -> DataFrame:
        return read_trip_files(
            self.spark, self.trip_path(fleet), fleet, extras, files
        ).require_all()

    def zone_lookup(self) -> DataFrame:
        matches = Storage(self.spark).glob(f"{self.root}/*zone_lookup.csv")
        if len(matches) != 1:
            raise FileNotFoundError(
                f"{self.root} must hold exactly one *zone_lookup.csv, not {len(matches)}"
            )
        return read_zone_lookup(self.spark, matches[0].path)

    def landed_files(self) -> DataFrame:
        return LandingFolder(self.spark, self.root).listing()

    def listing_pages(self) -> DataFrame:
        return self._documents("html").select(
            xxhash64("name").alias("page_id"), "fetched_at", col("text").alias("html")
        )

    def weather_responses(self) -> DataFrame:
        return self._documents("json").select(
            xxhash64("name").alias("response_id"),
            substring_index("name", ".", 1).alias("site"),
            "fetched_at",
            col("text").alias("body"),
        )

    def _documents(self, extension: str) -> DataFrame:
        pattern = f"{self.root}/*.{extension}"
        if not Storage(self.spark).glob(pattern):
            return create_small_df(
                self.spark, [], "name string, fetched_at timestamp_ntz, text string"
            )
        modified_at = to_utc_timestamp(
            "_metadata.file_modification_time", current_timezone()
        )
        return self.spark.read.text(pattern, wholetext=True).select(
            source_path_name(in_folder=False).alias("name"),
            modified_at.cast("timestamp_ntz").alias("fetched_at"),
            col("value").alias("text"),
        )


def open_inputs(spark: SparkSession, data_dir: str) -> InputSource:
    """Return a ``TableSource`` if the directory contains any input table, otherwise a ``DownloadSource``."""
    table_source = TableSource(spark, data_dir)
    storage = Storage(spark)
    has_tables = any(
        storage.exists(table_source.table_path(name)) for name in TableSource.NAMES
    )
    return table_source if has_tables else DownloadSource(spark, data_dir)
