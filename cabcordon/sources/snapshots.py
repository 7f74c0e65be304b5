"""Versioned snapshots for updating summary tables atomically."""

import re
from collections import deque
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cabcordon.sources.datasets import Datasets
from cabcordon.storage import Storage

RETAINED_VERSIONS = 3

_COMMIT_MARKER = "_COMMITTED"
_VERSION_NAME_PATTERN = re.compile(r"v(\d+)-[0-9a-f]+")


class VersionStore:
    """Manages numbered version directories. A version becomes visible only once its commit marker is written."""

    def __init__(self, storage: Storage, root: str):
        self._storage = storage
        self._root = root

    def latest(self) -> str | None:
        """Return the directory of the latest committed version, or None if there is none."""
        version_dirs = (path for _, path in reversed(self._numbered_folders()))
        return next(
            (
                path
                for path in version_dirs
                if self._storage.exists(f"{path}/{_COMMIT_MARKER}")
            ),
            None,
        )

    def begin(self) -> str:
        """Create the next version directory and return its path."""
        next_version = (
            max((version for version, _ in self._numbered_folders()), default=0) + 1
        )
        return self._storage.new_folder(self._root, f"v{next_version:08d}-")

    def commit(self, version_dir: str) -> None:
        """Commit a version by writing its marker file."""
        self._storage.touch(f"{version_dir}/{_COMMIT_MARKER}")

    def _numbered_folders(self) -> list[tuple[int, str]]:
        matches = (
            (_VERSION_NAME_PATTERN.fullmatch(entry.name), entry.path)
            for entry in self._storage.children(self._root)
        )
        return sorted((int(match[1]), path) for match, path in matches if match)


class SnapshotStore:
    """A directory of versioned snapshots, each containing one or more datasets that are committed together.

    Each update writes a full snapshot before committing it, so an interrupted write leaves either the old or the new
    state. Full rewrites suit aggregates, not trip-level data. Concurrent writers are not supported. A writer prunes
    its own older snapshots and never deletes those from previous runs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._storage = Storage(spark)
        self._versions = VersionStore(self._storage, root)
        self._written: deque[str] = deque()

    def latest(self) -> Datasets | None:
        """Return the latest committed snapshot, or None if there is none."""
        version_dir = self._versions.latest()
        return Datasets(self._spark, version_dir) if version_dir else None

    def commit(self, datasets: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Commit a new snapshot and return its datasets as read back. They may derive from the latest snapshot."""
        version_dir = self._versions.begin()
        stored_datasets = Datasets(self._spark, version_dir).publish_all(datasets)
        self._versions.commit(version_dir)

        self._written.append(version_dir)
        if len(self._written) > RETAINED_VERSIONS:
            self._storage.discard(self._written.popleft())
        return stored_datasets
