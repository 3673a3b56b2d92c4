"""Temporary storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from lakemart.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Storage path of each DataFrame materialized by this process.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakemart-"))
    return sc.getCheckpointDir()


def unique_name(label: str) -> str:
    """Generate a directory, table or schema name that is unique across runs."""
    return f"{label}_{uuid.uuid4().hex}"


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/lakemart/{unique_name(label)}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back.

    This truncates the lineage, freezes partition-dependent values, and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_temp_path(spark, label)
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the files of DataFrames that are no longer needed, ignoring any not returned by :func:`materialize`."""
    for df in dfs:
        if df in _materialized_paths:
            files.remove(df.sparkSession, _materialized_paths.pop(df))


def supersede(old: DataFrame, rows: DataFrame, label: str) -> DataFrame:
    """Materialize the current iteration's result, then drop the previous one."""
    materialized_df = materialize(rows, label)
    drop_materialized(old)
    return materialized_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions and unpersist it on exit. Lost blocks are recomputed."""
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()
