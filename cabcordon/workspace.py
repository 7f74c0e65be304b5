"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cabcordon.storage import Storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder configured by ``spark.checkpoint.dir``, which may be unset only in local mode."""
    if (
        folder := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return folder
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder. Its contents persist until the application exits."""
    return (
        f"{_create_app_folder(spark, get_shared_folder(spark))}/{prefix}-{uuid4().hex}"
    )


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if provided, otherwise a new scratch path."""
    return out_dir or new_scratch_path(spark, "output")


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back.

    This truncates its lineage in a way that survives executor loss, and gives the optimiser accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@cache
def _create_app_folder(spark: SparkSession, shared: str) -> str:
    return Storage(spark).new_folder(shared, "cabcordon-", until_exit=True)
