"""Compaction of small files in a table's daily partitions, leaving the rows unchanged.

New files are staged in a hidden folder under the table, verified against the originals, and then swapped in. Nothing
is deleted: the original files remain under ``_compaction/<run>/old`` until a retention rule expires them.
No other job may write to the table during compaction.
"""

import logging
import math
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.sources import files, lake
from lakemart.sources.csv_columns import column
from lakemart.sources.tables import empty_dataframe
from lakemart.sources.workspace import unique_name

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20
_RUNS, _FINISHED = "_compaction", "finished"


def get_daily_file_stats(spark: SparkSession, table: str) -> DataFrame:
    """Return ``n_files`` and ``n_bytes`` for each daily partition, using only the file listing."""
    listing = spark.read.format("binaryFile").load(table)
    if "day" not in listing.columns:
        listing = empty_dataframe(spark, f"length bigint, {lake.DAY_SCHEMA}")
    return listing.groupBy(*lake.DAY_COLUMNS).agg(
        F.count("*").alias("n_files"), F.sum("length").alias("n_bytes")
    )


def compact(
    spark: SparkSession, table: str, target_bytes: int = TARGET_FILE_BYTES
) -> list[date]:
    """Compact partitions whose files average under half the target size, and return their dates. Idempotent.

    Merged files compress better, so a partition may shrink enough to need another pass within the same call.
    """
    _restore_interrupted(spark, table)
    compacted_days = set()
    while n_files := _get_target_file_counts(spark, table, target_bytes):
        run_dir = f"{table}/{_RUNS}/{unique_name('run')}"
        source_df = _read(spark, table, n_files)
        _rewrite(source_df, f"{run_dir}/new", n_files)
        if _checksums(source_df) != _checksums(_read(spark, f"{run_dir}/new", n_files)):
            raise RuntimeError(
                f"the files in {run_dir}/new do not hold the rows of {table}, which is unchanged"
            )
        try:
            for day in n_files:
                files.move(
                    spark,
                    lake.day_partition_path(table, day),
                    lake.day_partition_path(f"{run_dir}/old", day),
                )
                files.move(
                    spark,
                    lake.day_partition_path(f"{run_dir}/new", day),
                    lake.day_partition_path(table, day),
                )
        finally:
            _restore_interrupted(spark, table)
        compacted_days.update(n_files)
    log.info("%s: %d days compacted", table, len(compacted_days))
    return sorted(compacted_days)


def _get_target_file_counts(
    spark: SparkSession, table: str, target_bytes: int
) -> dict[date, int]:
    fragmented = get_daily_file_stats(spark, table).where(
        F.col("n_files") > F.ceil(2 * F.col("n_bytes") / target_bytes)
    )
    return {
        date(row.year, row.month, row.day): math.ceil(row.n_bytes / target_bytes)
        for row in fragmented.collect()
    }


def _read(spark: SparkSession, table: str, days) -> DataFrame:
    """Read the given daily partitions, merging schemas so that no columns are lost to schema drift."""
    return spark.read.options(basePath=table, mergeSchema=True).parquet(
        *(lake.day_partition_path(table, day) for day in days)
    )


def _rewrite(rows: DataFrame, folder: str, n_files: dict[date, int]) -> None:
    """Rewrite all days in one job, one task per output file. Hashing source row positions keeps retries stable."""
    offsets = accumulate(n_files.values(), initial=0)
    task_ranges = [
        (day.year, day.month, day.day, offset, n)
        for (day, n), offset in zip(n_files.items(), offsets)
    ]
    ranges_df = rows.sparkSession.createDataFrame(
        task_ranges, f"{lake.DAY_SCHEMA}, _first int, _n_files int"
    )
    hashed = rows.withColumn(
        "_place", F.xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    partition_id = (F.col("_first") + F.pmod("_place", "_n_files")).cast("int")
    repartitioned = hashed.join(
        F.broadcast(ranges_df), list(lake.DAY_COLUMNS)
    ).repartitionById(sum(n_files.values()), partition_id)
    lake.replace_days(
        repartitioned.drop("_place", "_first", "_n_files"),
        folder,
        F.make_date(*lake.DAY_COLUMNS),
        list(n_files),
    )


def _checksums(rows: DataFrame) -> set[tuple]:
    """Return each day's row count and sum of row hashes, which are order-independent but sensitive to duplicates."""
    columns = [column(name) for name in sorted(rows.columns)]
    row_hash = F.xxhash64(*columns, *(col.isNull() for col in columns)).cast(
        "decimal(38, 0)"
    )
    return set(
        rows.groupBy(*lake.DAY_COLUMNS).agg(F.count("*"), F.sum(row_hash)).collect()
    )


def _restore_interrupted(spark: SparkSession, table: str) -> None:
    """Restore partitions that an interrupted run moved out of the table but did not replace."""
    for run_dir in files.glob_paths(spark, f"{table}/{_RUNS}/*"):
        if not files.exists(spark, f"{run_dir}/{_FINISHED}"):
            for day in set(lake.list_stored_days(spark, f"{run_dir}/old")) - set(
                lake.list_stored_days(spark, table)
            ):
                files.move(
                    spark,
                    lake.day_partition_path(f"{run_dir}/old", day),
                    lake.day_partition_path(table, day),
                )
            files.touch(spark, f"{run_dir}/{_FINISHED}")
