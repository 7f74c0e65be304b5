"""Checkpoint stage outputs so that an interrupted job can resume after its last completed stage."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from cabcordon.storage import Storage

_INPUTS_FILE = "_INPUTS"


class ChangedInputError(ValueError):
    """Raised when the input files differ from those used to create the existing checkpoints."""


class StageCheckpointStore:
    """A directory with one Parquet table per completed stage, all derived from the same input files.

    ``inputs`` maps names to untransformed scans of those files. If any file is later added, removed or rewritten,
    reopening the directory raises ``ChangedInputError``. Existing checkpoints are never overwritten.
    """

    def __init__(
        self, spark: SparkSession, checkpoint_dir: str, inputs: Mapping[str, DataFrame]
    ):
        self._spark = spark
        self._folder = checkpoint_dir
        self._storage = Storage(spark)

        manifest_path = f"{checkpoint_dir}/{_INPUTS_FILE}"
        current_manifest = "".join(
            f"{name} {_hash_input_files(df)}\n" for name, df in sorted(inputs.items())
        ).encode()
        if not (
            stored_manifest := self._storage.exists(manifest_path)
            and self._storage.read_bytes(manifest_path)
        ):
            self._storage.write_bytes(manifest_path, current_manifest)
        elif stored_manifest != current_manifest:
            raise ChangedInputError(
                f"{checkpoint_dir} was made from other input files; use a new output folder"
            )

    def table(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read a stage's checkpoint, computing it first if missing. A completed write is committed by a single rename."""
        table_path = f"{self._folder}/{name}.parquet"
        if not self._storage.exists(table_path):
            with self._storage.staging(self._folder) as staging_dir:
                compute().write.parquet(f"{staging_dir}/rows")
                self._storage.rename(f"{staging_dir}/rows", table_path)
        return self._spark.read.parquet(table_path)


def _hash_input_files(df: DataFrame) -> int | None:
    """Hash the path, size and modification time of every input file that has rows, without reading data columns."""
    metadata = df.metadataColumn("_metadata")
    hashes_df = df.select(
        xxhash64(
            metadata["file_path"],
            metadata["file_size"],
            metadata["file_modification_time"],
        ).alias("hash")
    )
    return hashes_df.distinct().agg(bit_xor("hash")).first()[0]
