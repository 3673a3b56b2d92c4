"""Test data builders and assertion helpers."""

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.sources.tables import SCHEMAS, table_path

START = datetime(2024, 1, 1)
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Exercise the large-data code paths on small inputs by lowering the hot-key threshold and disabling broadcasts.
LARGE_DATA_CONF = {
    "spark.lakemart.hotKeyRows": "10",
    "spark.lakemart.broadcastBytes": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_timestamp(days: float = 0, **kwargs: float) -> datetime:
    """Return a timestamp offset from ``START``, which is a Monday."""
    return START + timedelta(days=days, **kwargs)


def make_posting(job_id: int = 1, **changes) -> dict:
    """Build a valid job posting row, with optional field overrides."""
    return {
        "job_id": job_id,
        "collected_at": START,
        "ingest_date": date(2024, 2, 1),
        "job_posting_date": "2024-01-01",
        "job_title": "Nurse",
        "country": "Valdoria",
        "work_type": "Full-Time",
        "salary_range": "$40K-$50K",
        "location": "Remote",
        "company": "Acme",
        **changes,
    }


def make_jobseeker_row(count: str | None = "100", **changes) -> dict:
    """Build a valid jobseeker series row, with optional field overrides."""
    series_key = {
        "date_periode": "2024-T1",
        "champ": "Valdoria",
        "categorie": "A",
        "sexe": "Total",
        "tranche_age": "Total",
    }
    return {**series_key, "nb_demandeurs": count, **changes}


def make_release(
    release_id: int, published_at: datetime, count: str | None = "100", **changes
) -> dict:
    """Build a release row with the same default series key as :func:`make_jobseeker_row`."""
    return make_jobseeker_row(
        count, release_id=release_id, published_at=published_at, **changes
    )


def make_delivery(file_name: str, content: str, delivered_at: datetime = START) -> dict:
    """Build a ``posting_files`` row for a delivered file."""
    return {"file_name": file_name, "delivered_at": delivered_at, "content": content}


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table. ``schema`` is an input table name or comma-separated ``name type`` pairs."""
    columns = dict(column.split() for column in SCHEMAS.get(schema, schema).split(","))
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Build a DataFrame from the schema and rows accepted by :func:`make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def with_failing_task(df: DataFrame) -> DataFrame:
    """Append a partition whose task fails when the DataFrame is evaluated."""
    error_columns = (
        F.raise_error(F.lit("failed on purpose")).cast(field.dataType)
        for field in df.schema
    )
    return df.union(df.sparkSession.range(0, 1, 1, 1).select(*error_columns))


def read_data_files(folder: Path | str, pattern: str = "**") -> dict[Path, bytes]:
    """Return the contents of the Parquet files in subfolders matching a glob pattern, keyed by path."""
    return {
        path: path.read_bytes() for path in Path(folder).glob(f"{pattern}/*.parquet")
    }


@contextmanager
def unreadable(contents: dict[Path, bytes]) -> Iterator[None]:
    """Temporarily corrupt files so that any job reading them fails. Assert on exit that they were not modified."""
    assert contents
    for path in contents:
        path.write_text("spoiled")
    yield
    for path, content in contents.items():
        assert path.read_text() == "spoiled"
        path.write_bytes(content)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to a folder as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over a folder of input tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(folder, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, comparing rounded doubles so that floating-point error does not affect the order."""

    def sort_key(value):
        return (
            value is not None,
            round(value, 6) if isinstance(value, float) else value,
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def assert_results_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert [(field.name, field.type) for field in actual_table.schema] == [
        (field.name, field.type) for field in expected_table.schema
    ]
    assert actual_table.num_rows == expected_table.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual_table), collect_sorted_rows(expected_table)
    ):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_approx_if_float, expected_row))


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12) if isinstance(value, float) else value
    )


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def get_write_operators(spark: SparkSession, table: str) -> list[str]:
    """Return the physical operators of the latest write to a table, from the writer down to the scans."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .reverseIterator()
    )
    while executions.hasNext():
        plan = executions.next().physicalPlanDescription()
        if f"Arguments: file:{table}," in plan:
            return re.findall(
                r"- (?:\* )?(\w+)", plan.split("\n\n")[0].split("== Initial Plan ==")[0]
            )
    raise LookupError(f"nothing was written to {table}")


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
