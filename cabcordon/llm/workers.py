"""Helpers for running this package's Python code on executors in size-bounded batches."""

import gc
import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType

from cabcordon.storage import Storage
from cabcordon.workspace import new_scratch_path

Batches = Iterator[pa.RecordBatch]
Rows = TypeVar("Rows", pa.Array, pa.RecordBatch, Sequence)

_SLICE_BYTES = 4 * 1024 * 1024


def sanitise_text(column: str = "text") -> Column:
    """Cast a column to string, converting nulls to empty strings and invalid UTF-8 to replacement characters."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def make_batch_udf(
    spark: SparkSession, transform: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``transform`` to slices of a string, binary or array column.

    ``transform`` is broadcast, so it must have a fixed size, like a model or a vocabulary. Each worker process
    deserialises it once and reuses any state it builds or caches across tasks.
    """
    ship_library(spark)
    broadcast_transform = spark.sparkContext.broadcast(transform)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # A reused worker may still hold memory from a previous UDF's caches.
        gc.collect()
        pa.default_memory_pool().release_unused()
        for batch in batches:
            yield from map(broadcast_transform.value, iter_slices(batch))

    return arrow_udf(apply, return_type)


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Ship this package to the executors and apply ``transform`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(transform, schema)


def iter_slices(values: Rows, sizes: np.ndarray | None = None) -> Iterator[Rows]:
    """Split rows into slices of a few megabytes to keep working memory independent of the batch size.

    Values are never split, so a slice can exceed the target by one value. ``sizes`` is optional only for Arrow arrays.
    """
    if sizes is None:
        is_list = pa.types.is_list(values.type)
        sizes = (
            pc.multiply(pc.list_value_length(values), 4)
            if is_list
            else pc.binary_length(values)
        )
        sizes = sizes.fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // _SLICE_BYTES
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(values)]
    ):
        yield values[start:stop]


@cache
def ship_library(spark: SparkSession) -> None:
    """Distribute the package to the executors so that it only needs to be installed on the driver."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return  # Imported from an archive, which is how spark-submit distributes it.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'library')}.zip"
    Storage(spark).write_bytes(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
