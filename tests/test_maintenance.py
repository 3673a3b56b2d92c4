"""Tests that table maintenance preserves unaffected data, is idempotent and recovers from interruptions."""

from datetime import date

import pytest

from lakemart.maintenance import compaction
from lakemart.maintenance.compaction import compact, get_daily_file_stats
from lakemart.sources import files, lake
from tests.support import (
    read_data_files,
    make_jobseeker_row,
    frame,
    collect_sorted_rows,
)

FIRST, SECOND, THIRD = (date(2024, 1, day) for day in (1, 2, 3))


@pytest.fixture
def table(spark, tmp_path):
    """Create three daily partitions: a single file, five small files with mixed schemas, and twenty larger files."""
    path = str(tmp_path / "table")
    for day, n_rows, n_files in ((FIRST, 5, 1), (SECOND, 8, 4), (THIRD, 4_000, 20)):
        lake.replace_day(
            spark.range(0, n_rows, 1, n_files).selectExpr(
                "md5(string(id DIV 2)) AS text"
            ),
            path,
            day,
        )
    spark.range(0, 1, 1, 1).write.parquet(
        lake.day_partition_path(path, SECOND), "append"
    )
    return path


@pytest.fixture
def series(spark):
    return frame(spark, "jobseeker_series", [make_jobseeker_row()] * 30)


def read_table_rows(spark, table: str) -> list[tuple]:
    return collect_sorted_rows(
        spark.read.option("mergeSchema", True).parquet(table), "day", "text", "id"
    )


def fail_on_call(monkeypatch, module, name: str, failing_calls: set[int]) -> None:
    original, calls = getattr(module, name), []

    def failing_wrapper(*args):
        calls.append(args)
        if len(calls) in failing_calls:
            raise OSError("stopped")
        return original(*args)

    monkeypatch.setattr(module, name, failing_wrapper)


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(spark, table):
    original_rows = read_table_rows(spark, table)
    unfragmented_files = read_data_files(table, "*/*/day=01")
    assert compact(spark, table, target_bytes=40_000) == [SECOND, THIRD]
    n_files = dict(
        collect_sorted_rows(get_daily_file_stats(spark, table), "day", "n_files")
    )
    assert (
        n_files[2] == 1
        and 1 < n_files[3] <= 4
        and read_table_rows(spark, table) == original_rows
    )
    compacted_files = read_data_files(table)
    assert compact(spark, table, target_bytes=40_000) == []
    assert (
        read_data_files(table) == compacted_files
        and unfragmented_files.items() <= compacted_files.items()
    )


def test_compaction_aborts_when_rewrite_loses_rows(spark, table, monkeypatch):
    rewrite = compaction._rewrite
    original_files = read_data_files(table, "year=*/*/*")
    monkeypatch.setattr(
        compaction, "_rewrite", lambda df, *args: rewrite(df.where("id IS NULL"), *args)
    )
    with pytest.raises(RuntimeError, match="unchanged"):
        compact(spark, table)
    assert read_data_files(table, "year=*/*/*") == original_files


@pytest.mark.parametrize(
    "failing_calls",
    [{2}, {3}, {2, 3}],
    ids=["within_a_day", "between_days", "and_undoing"],
)
def test_interrupted_partition_swap_does_not_lose_or_duplicate_rows(
    spark, table, monkeypatch, failing_calls
):
    original_rows = read_table_rows(spark, table)
    fail_on_call(monkeypatch, files, "move", failing_calls)
    with pytest.raises(OSError):
        compact(spark, table)
    assert len(failing_calls) > 1 or read_table_rows(spark, table) == original_rows
    compact(spark, table)
    assert (
        read_table_rows(spark, table) == original_rows
        and get_daily_file_stats(spark, table).where("n_files > 1").isEmpty()
    )
