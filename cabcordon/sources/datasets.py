"""Publish named Parquet datasets and read back only those that were fully written."""

import json
import logging
from collections.abc import Mapping, Sequence
from typing import Any
from urllib.parse import quote
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession

from cabcordon.config import DATASET_SETTINGS, DEFAULTS, AuditConfig
from cabcordon.session import map_concurrently
from cabcordon.storage import Storage
from cabcordon.workspace import resolve_output_folder

_log = logging.getLogger(__name__)

_SUCCESS_MARKER = "_SUCCESS"
_SETTINGS_FILE = "_SETTINGS.json"


class IncompleteDatasetError(FileNotFoundError):
    """Raised when a dataset is missing or only partially written."""


class SettingsMismatchError(ValueError):
    """Raised when stored results were built with settings that differ from the requested ones."""


def pin_settings(
    spark: SparkSession, folder: str, config: AuditConfig, setting_names: Sequence[str]
) -> None:
    """Record the settings of an incrementally built folder; raise ``SettingsMismatchError`` if they have changed."""
    storage = Storage(spark)
    path = f"{folder}/{_SETTINGS_FILE}"
    requested_json = _serialize_settings(config, setting_names)
    if not (stored_json := _read_text_or_empty(storage, path)):
        storage.write_bytes(path, requested_json.encode())
    elif stored_json != requested_json:
        raise SettingsMismatchError(
            f"{folder} was built with {stored_json}; use a new output folder for {requested_json}"
        )


def write_dataset(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str | int
) -> None:
    """Write Parquet partitioned by ``partition_by``, overwriting all existing output at ``path``.

    Rows are not repartitioned before writing; see ``rebalance`` to avoid small files.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .options(**options)
        .parquet(path, partitionBy=list(partition_by))
    )


def rebalance(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Shuffle rows so that each output partition gets a few well-sized files instead of one small file per task.

    Unlike ``repartition``, rebalancing splits a skewed partition across multiple tasks.
    """
    return df.hint("rebalance", *partition_by)


class Datasets:
    """An output folder that stores each dataset as ``<name>.parquet``.

    If ``root`` is omitted, a scratch folder is used. If ``run_id`` is set, completed datasets get a run marker file and
    are not recomputed when the run is restarted with the same ID and settings.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        run_id: str | None = None,
        config: AuditConfig = DEFAULTS,
    ):
        self.spark = spark
        self.root = resolve_output_folder(spark, root)
        self.config = config
        self._stamp = (
            f"_RUN_{quote(run_id, safe='')}_{crc32(repr(config).encode()):08x}"
            if run_id
            else None
        )
        self._storage = Storage(spark)

    def path(self, name: str) -> str:
        """Return the path of a dataset."""
        return f"{self.root}/{name}.parquet"

    def exists(self, name: str) -> bool:
        """Return whether a dataset exists, even if only partially written."""
        return self._storage.exists(self.path(name))

    def is_complete(self, name: str) -> bool:
        """Return whether a dataset was fully written, based on its ``_SUCCESS`` marker."""
        return self._storage.exists(f"{self.path(name)}/{_SUCCESS_MARKER}")

    def is_current(self, name: str) -> bool:
        """Return whether a dataset is complete and was built with the current values of the settings it depends on."""
        setting_names = DATASET_SETTINGS.get(name)
        return self.is_complete(name) and (
            not setting_names
            or self._recorded(name) == _serialize_settings(self.config, setting_names)
        )

    def settings(self, name: str) -> dict[str, Any]:
        """Return the settings a dataset was built with; raise ``IncompleteDatasetError`` if it is incomplete."""
        self._require(
            name,
            self.is_complete(name)
            and (name not in DATASET_SETTINGS or bool(self._recorded(name))),
        )
        stored_settings = json.loads(self._recorded(name) or "{}")
        return {
            setting: getattr(AuditConfig.from_dict(stored_settings), setting)
            for setting in stored_settings
        }

    def read(self, name: str) -> DataFrame:
        """Read a dataset; raise ``IncompleteDatasetError`` if it is missing or incomplete."""
        self._require(name, self.is_complete(name))
        return self.spark.read.parquet(self.path(name))

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a dataset unless this run ID has already completed it, then read it back."""
        path = self.path(name)
        if (
            self._stamp
            and self._storage.exists(f"{path}/{self._stamp}")
            and self.is_current(name)
        ):
            _log.info("kept %s, which this run had already finished", path)
        else:
            write_dataset(df, path, partition_by)
            if setting_names := DATASET_SETTINGS.get(name):
                self._storage.write_bytes(
                    f"{path}/{_SETTINGS_FILE}",
                    _serialize_settings(self.config, setting_names).encode(),
                )
            if self._stamp:
                self._storage.touch(f"{path}/{self._stamp}")
            _log.info("published %s", path)
        return self.spark.read.schema(df.schema).parquet(path)

    def publish_all(self, dfs_by_name: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Publish independent datasets concurrently."""
        published_dfs = map_concurrently(
            self.spark, lambda name: self.publish(name, dfs_by_name[name]), dfs_by_name
        )
        return dict(zip(dfs_by_name, published_dfs, strict=True))

    def _recorded(self, name: str) -> str:
        return _read_text_or_empty(self._storage, f"{self.path(name)}/{_SETTINGS_FILE}")

    def _require(self, name: str, is_complete: bool) -> None:
        if not is_complete:
            raise IncompleteDatasetError(f"{self.path(name)} is absent or half-written")


def _serialize_settings(config: AuditConfig, setting_names: Sequence[str]) -> str:
    return json.dumps(config.to_dict(setting_names))


def _read_text_or_empty(storage: Storage, path: str) -> str:
    return storage.read_bytes(path).decode() if storage.exists(path) else ""
