"""File and directory operations using the Hadoop FileSystem API, so paths resolve as they do in ``spark.read``."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or directory in a listing."""

    path: str
    is_folder: bool

    @property
    def name(self) -> str:
        """The last segment of the path."""
        return self.path.rpartition("/")[2]


class Storage:
    """Provides file system access using a Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._own_folders: set[str] = set()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        """Return whether the path is a single existing file, as opposed to a directory or glob pattern."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()

    def modified_at(self, path: str) -> int:
        """Return a file's modification time in epoch milliseconds."""
        fs, hadoop_path = self._resolve(path)
        return fs.getFileStatus(hadoop_path).getModificationTime()

    def children(self, directory: str) -> list[FileEntry]:
        """List a directory's immediate children, sorted by name. Return an empty list if it does not exist."""
        fs, hadoop_path = self._resolve(directory)
        return (
            _to_file_entries(fs.listStatus(hadoop_path))
            if fs.exists(hadoop_path)
            else []
        )

    def glob(self, pattern: str) -> list[FileEntry]:
        """List the files and directories that match a glob pattern, sorted by path."""
        fs, hadoop_path = self._resolve(pattern)
        return _to_file_entries(fs.globStatus(hadoop_path) or [])

    def matches(self, pattern: str) -> bool:
        """Return whether any file or directory matches a glob pattern."""
        fs, hadoop_path = self._resolve(pattern)
        return bool(fs.globStatus(hadoop_path))

    def touch(self, path: str) -> None:
        """Create an empty marker file if it does not exist."""
        fs, hadoop_path = self._resolve(path)
        fs.createNewFile(hadoop_path)

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create or overwrite a small file."""
        fs, hadoop_path = self._resolve(path)
        with closing(fs.create(hadoop_path, True)) as stream:
            stream.write(content)

    def read_bytes(self, path: str) -> bytes:
        """Read the contents of a small file."""
        fs, hadoop_path = self._resolve(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes())

    def parquet_columns(self, path: str) -> str:
        """Return the column names and types from a Parquet file's footer as a string."""
        parquet = self._jvm.org.apache.parquet
        metadata_filter = (
            parquet.format.converter.ParquetMetadataConverter.SKIP_ROW_GROUPS
        )
        footer = parquet.hadoop.ParquetFileReader.readFooter(
            self._hadoop_conf, self._path_class(path), metadata_filter
        )
        return footer.getFileMetaData().getSchema().getFields().toString()

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        fs, hadoop_path = self._resolve(source)
        if self.exists(target) or not fs.rename(hadoop_path, self._path_class(target)):
            raise OSError(f"cannot rename {source} to {target}")

    def new_folder(self, parent: str, prefix: str, until_exit: bool = False) -> str:
        """Create a uniquely named directory and return its path. If ``until_exit``, delete it on application exit."""
        directory = f"{parent}/{prefix}{uuid4().hex}"
        fs, hadoop_path = self._resolve(directory)
        if not fs.mkdirs(hadoop_path):
            raise OSError(f"cannot create {directory}")
        if until_exit:
            fs.deleteOnExit(hadoop_path)
        self._own_folders.add(directory)
        return directory

    def discard(self, directory: str) -> None:
        """Delete a directory created by this instance's ``new_folder``. Raise ``PermissionError`` for other paths."""
        if directory not in self._own_folders:
            raise PermissionError(f"{directory} was not created by this run")
        fs, hadoop_path = self._resolve(directory)
        fs.delete(hadoop_path, True)
        self._own_folders.remove(directory)

    @contextmanager
    def staging(self, parent: str) -> Iterator[str]:
        """Yield a staging directory under ``parent`` that Spark readers ignore, and delete it when the block exits."""
        staging_dir = self.new_folder(parent, "_staging_")
        try:
            yield staging_dir
        finally:
            self.discard(staging_dir)

    def _resolve(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._hadoop_conf), hadoop_path


def _to_file_entries(statuses: list[JavaObject]) -> list[FileEntry]:
    return sorted(
        FileEntry(status.getPath().toString(), status.isDirectory())
        for status in statuses
    )
