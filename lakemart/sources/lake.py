"""Parquet tables partitioned by day, in directories such as ``year=2025/month=01/day=15``.

The writers differ in what they overwrite: the whole table, the partitions present in the data, or a single given day.
Partitions are staged and swapped in on commit, so a failed partition write leaves the existing data intact.
"""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakemart.sources import files
from lakemart.sources.counting import write_and_count
from lakemart.sources.tables import empty_dataframe

DAY_COLUMNS = ("year", "month", "day")
DAY_SCHEMA = "year int, month int, day int"


def day_partition_path(table: str, day: date) -> str:
    """Return the path of the table's partition for the given day."""
    return f"{table}/year={day.year}/month={day.month:02d}/day={day.day:02d}"


def with_day(df: DataFrame, date_col: Column | str) -> DataFrame:
    """Add partition columns derived from a date or timestamp column. They are read back as integers."""
    return df.withColumns(
        {
            "year": F.year(date_col).cast("string"),
            "month": F.lpad(F.month(date_col).cast("string"), 2, "0"),
            "day": F.lpad(F.dayofmonth(date_col).cast("string"), 2, "0"),
        }
    )


def collect_distinct_days(df: DataFrame, date_col: Column | str) -> list[date]:
    """Return the sorted distinct dates in a column."""
    return sorted(df.agg(F.collect_set(date_col)).first()[0])


def list_stored_days(spark: SparkSession, table: str) -> list[date]:
    """Return the table's sorted partition dates without opening any files."""
    paths = files.glob_paths(spark, f"{table}/year=*/month=*/day=*")
    return sorted(
        date(*(int(part.split("=")[1]) for part in path.split("/")[-3:]))
        for path in paths
    )


def replace_table(df: DataFrame, table: str, day: date) -> int:
    """Overwrite the whole table with a single day partition and return the row count."""
    row_count = _overwrite(with_day(df, F.lit(day)), table, DAY_COLUMNS, "static")
    if not row_count:
        _write_empty_partition(df.drop(*DAY_COLUMNS), day_partition_path(table, day))
    return row_count


def replace_days(
    df: DataFrame,
    table: str,
    date_col: Column | str | None,
    expected_days: Iterable[date] = (),
    options: Mapping[str, str] | None = None,
) -> int:
    """Overwrite only the day partitions present in ``df`` and return the row count.

    Pass None for ``date_col`` if :func:`with_day` has already been applied. Partitions in ``expected_days`` that
    receive no rows are truncated. ``options`` are passed to the Parquet writer.
    """
    dated_df = df if date_col is None else with_day(df, date_col)
    observation = Observation()
    observed_df = (
        dated_df.observe(
            observation, F.collect_set(F.make_date(*DAY_COLUMNS)).alias("days")
        )
        if expected_days
        else dated_df
    )
    row_count = _overwrite(observed_df, table, DAY_COLUMNS, "dynamic", options)
    for empty_day in set(expected_days).difference(
        observation.get["days"] if expected_days and row_count else ()
    ):
        _write_empty_partition(
            df.drop(*DAY_COLUMNS), day_partition_path(table, empty_day)
        )
    return row_count


def replace_day(
    df: DataFrame, table: str, day: date, options: Mapping[str, str] | None = None
) -> int:
    """Overwrite only the given day's partition, even if ``df`` is empty, and return the row count."""
    return replace_partition(
        df,
        table,
        dict(part.split("=") for part in day_partition_path("", day).split("/")[1:]),
        options,
    )


def replace_partition(
    df: DataFrame,
    table: str,
    partition_spec: Mapping[str, str],
    options: Mapping[str, str] | None = None,
) -> int:
    """Overwrite the single partition identified by ``partition_spec`` and return the row count."""
    row_count = _overwrite(
        df, table, partition_spec, "dynamic", options, constants=partition_spec
    )
    if not row_count:
        _write_empty_partition(
            df.drop(*partition_spec),
            "/".join(
                [table, *(f"{name}={value}" for name, value in partition_spec.items())]
            ),
        )
    return row_count


def read_days(
    spark: SparkSession,
    table: str,
    schema: str | None = None,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Read a table, optionally pruning partitions outside the inclusive range ``since`` to ``until``.

    ``schema`` declares the non-partition columns. If omitted, it is inferred from the files.
    """
    df = _reader(spark, schema).parquet(table)
    partition_date = F.make_date(*DAY_COLUMNS)
    if since:
        df = df.where(partition_date >= F.lit(since))
    if until:
        df = df.where(partition_date <= F.lit(until))
    return df


def read_days_or_empty(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """Read a table with :func:`read_days`, or return an empty DataFrame if it does not exist."""
    return (
        read_days(spark, table, schema)
        if files.exists(spark, table)
        else empty_dataframe(spark, f"{schema}, {DAY_SCHEMA}")
    )


def read_day_partitions(
    spark: SparkSession, table: str, days: Iterable[date], schema: str | None = None
) -> DataFrame:
    """Read one or more existing day partitions without listing or opening others, even for schema inference."""
    return (
        _reader(spark, schema)
        .option("basePath", table)
        .parquet(*(day_partition_path(table, day) for day in days))
    )


def _reader(spark: SparkSession, schema: str | None):
    return spark.read.schema(f"{schema}, {DAY_SCHEMA}") if schema else spark.read


def _overwrite(
    df: DataFrame,
    table: str,
    partition_cols: Iterable[str],
    overwrite_mode: str,
    options: Mapping[str, str] | None = None,
    constants: Mapping[str, str] | None = None,
) -> int:
    write_options = {"partitionOverwriteMode": overwrite_mode, **(options or {})}
    return write_and_count(
        df,
        lambda writer: writer.options(**write_options).parquet(
            table, "overwrite", list(partition_cols)
        ),
        constants,
    )


def _write_empty_partition(df: DataFrame, folder: str) -> None:
    """Overwrite a partition with a schema-only Parquet file.

    A partitioned write of an empty DataFrame overwrites nothing and leaves no schema for downstream readers.
    """
    df.sparkSession.createDataFrame([], df.schema).limit(0).write.parquet(
        folder, "overwrite"
    )
