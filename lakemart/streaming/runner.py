"""Helpers for running streaming jobs and replaying stored tables as streams."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lakemart.sources import files
from lakemart.sources.tables import SCHEMAS, table_path

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# The arrival time column of each table. Its values are never null.
ARRIVAL_TIME_COLUMNS = {"job_postings": "ingest_date", "posting_files": "delivered_at"}
DEFAULT_RESTART = date(2024, 1, 1)
# Spark ignores data files whose names start with an underscore, so this glob matches nothing.
_NO_FILES = "_"

# A streaming job takes an input stream and returns the writers to start, each with its own checkpoint.
StreamingJob = Callable[[DataFrame], Sequence[DataStreamWriter]]


def read_stream(
    spark: SparkSession, folder: str, name: str, **options: str
) -> DataFrame:
    """Stream an input table's existing and new files. Use ``maxBytesPerTrigger`` to limit the micro-batch size."""
    path = table_path(folder, name)
    # The file stream source accepts a directory or a glob, but not the path of a single file.
    pattern = table_path(folder, f"{{{name}}}") if files.is_file(spark, path) else path
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(pattern)


def run(spark: SparkSession, writers: Sequence[DataStreamWriter]) -> None:
    """Run the writers concurrently until all available data is processed. An error stops all queries."""
    with ExitStack() as stack:
        queries = []
        with _use_rocksdb_state_store(spark):
            for writer in writers:
                queries.append(writer.trigger(availableNow=True).start())
                stack.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()


def replay(
    spark: SparkSession,
    folder: str,
    name: str,
    job: StreamingJob,
    restart_date: date = DEFAULT_RESTART,
) -> None:
    """Replay a table through a job: first the rows that arrived before ``restart_date``, then the rest after a restart.

    No data is copied. Both streams read the table directly, and the second matches no files until the restart.
    """
    is_after_restart = F.col(ARRIVAL_TIME_COLUMNS[name]) >= F.lit(restart_date)
    before_restart_df = read_stream(spark, folder, name).where(~is_after_restart)
    for glob_filter in (_NO_FILES, "*"):
        after_restart_df = read_stream(
            spark, folder, name, pathGlobFilter=glob_filter
        ).where(is_after_restart)
        run(spark, job(before_restart_df.union(after_restart_df)))


def checkpointed_writer(df: DataFrame, root: str, name: str) -> DataStreamWriter:
    """Create a stream writer that checkpoints to ``root/checkpoints/name``."""
    return df.writeStream.option("checkpointLocation", f"{root}/checkpoints/{name}")


def parquet_append_writer(df: DataFrame, root: str, name: str) -> DataStreamWriter:
    """Create a stream writer that appends to the Parquet table ``root/name`` with exactly-once semantics."""
    return (
        checkpointed_writer(df, root, name)
        .format("parquet")
        .option("path", f"{root}/{name}")
    )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily use RocksDB if no state store is configured, since unbounded state would outgrow the heap."""
    with ExitStack() as stack:
        if spark.conf.get(STATE_STORE_SETTING, None) is None:
            spark.conf.set(STATE_STORE_SETTING, ROCKSDB)
            stack.callback(spark.conf.unset, STATE_STORE_SETTING)
        yield
