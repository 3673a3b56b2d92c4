"""Streaming ingestion: CSV parsing, deduplication, and routing by validation outcome."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lakemart.functions.parsing import leading_date
from lakemart.functions.text import upper_key
from lakemart.history.current import (
    CAPTURE_KEY,
    append_new_captures,
    open_capture_ledger,
)
from lakemart.operators.validation import with_outcome
from lakemart.plans.bronze import FEED_SCHEMA
from lakemart.plans.rules import QUARANTINE, posting_rules
from lakemart.sources import lake
from lakemart.sources.csv_files import parse_deliveries
from lakemart.sources.tables import SCHEMAS, load, repartition_small_table
from lakemart.sources.versions import VersionedTable
from lakemart.sources.workspace import new_temp_path
from lakemart.streaming.runner import parquet_append_writer, checkpointed_writer, replay

BRONZE = "bronze"
CAPTURES = "captures"
SILVER = "silver"
ROUTED = "routed"
_OUTCOME_SCHEMA = "first_rule int, outcome string, n_failed int"


def ingest_deliveries(deliveries: DataFrame, root: str) -> list[DataStreamWriter]:
    """Append the records of incoming CSV files to ``root/bronze``, partitioned by delivery date."""
    records = parse_deliveries(
        deliveries, FEED_SCHEMA, keep=["file_name", "delivered_at"]
    )
    bronze_df = lake.with_day(records, "delivered_at").drop("delivered_at")
    return [
        parquet_append_writer(bronze_df, root, BRONZE).partitionBy(*lake.DAY_COLUMNS)
    ]


def remove_copies(postings: DataFrame, root: str) -> list[DataStreamWriter]:
    """Append deduplicated captures to ``root/captures``, no matter how late duplicates arrive.

    Batches are deduplicated against the target table. A state store would have to retain every key indefinitely and
    would send all duplicates of a capture to one task; here each task deduplicates locally before the shuffle.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_new_captures(
            _captures_table(batch_df.sparkSession, root), batch_df, batch_id
        )

    return [checkpointed_writer(postings, root, CAPTURES).foreachBatch(append_batch)]


def read_captures(spark: SparkSession, root: str) -> DataFrame:
    """Read the captures written by :func:`remove_copies`. Columns missing from the stream are null."""
    return _captures_table(spark, root).all()


def _captures_table(spark: SparkSession, root: str) -> VersionedTable:
    return open_capture_ledger(spark, f"{root}/{CAPTURES}", SCHEMAS["job_postings"])


def route_postings(postings: DataFrame, root: str) -> list[DataStreamWriter]:
    """Append valid postings to silver, and quarantine invalid ones with their raw values and validation outcome.

    The two tables are the partitions ``route=silver`` and ``route=quarantine`` of ``root/routed``, so each batch is
    read and validated once and committed to both atomically.
    """
    is_valid = F.col("first_rule").isNull()
    routed_df = with_outcome(postings, posting_rules()).withColumns(
        {
            "posting_date": F.when(is_valid, leading_date("job_posting_date")),
            "route": F.when(is_valid, SILVER).otherwise(QUARANTINE),
        }
    )
    return [parquet_append_writer(routed_df, root, ROUTED).partitionBy("route")]


def read_silver(spark: SparkSession, root: str) -> DataFrame:
    """Read the valid postings written by :func:`route_postings`, with a parsed posting date and ``join_country``."""
    silver_df = _read_route(spark, root, SILVER, "posting_date date")
    parsed_df = silver_df.withColumns(
        {
            "job_posting_date": F.col("posting_date"),
            "join_country": upper_key("country"),
        }
    )
    return parsed_df.drop("posting_date")


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Read the quarantined postings with their raw values and validation failures."""
    return _read_route(spark, root, QUARANTINE, _OUTCOME_SCHEMA)


def _read_route(
    spark: SparkSession, root: str, route: str, extra_schema: str
) -> DataFrame:
    routed_df = spark.read.schema(
        f"{SCHEMAS['job_postings']}, {extra_schema}, route string"
    ).parquet(f"{root}/{ROUTED}")
    return routed_df.where(F.col("route") == route).drop("route")


def count_ingested(spark: SparkSession, root: str) -> DataFrame:
    """Count the records and description characters written by :func:`ingest_deliveries` for each file."""
    records = lake.read_days(
        spark, f"{root}/{BRONZE}", "file_name string, job_description string"
    )
    return records.groupBy("file_name", *lake.DAY_COLUMNS).agg(
        F.count("*").alias("n_rows"),
        F.sum(F.coalesce(F.length("job_description"), F.lit(0))).alias(
            "description_chars"
        ),
    )


def count_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Count the rows written by :func:`route_postings` per ingest date and outcome."""
    valid_df = read_silver(spark, root).select(
        "ingest_date", F.lit("valid").alias("outcome")
    )
    rejected_df = read_quarantine(spark, root).select("ingest_date", "outcome")
    return (
        valid_df.union(rejected_df)
        .groupBy("ingest_date", "outcome")
        .agg(F.count("*").alias("n_rows"))
    )


def stream_csv_to_bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the delivered files into bronze, across a restart, and return per-file counts."""
    root = new_temp_path(spark, "stream")
    static_df = load(spark, sf_dir, "posting_files")
    replay(
        spark,
        sf_dir,
        "posting_files",
        lambda deliveries: ingest_deliveries(
            repartition_small_table(deliveries, scan=static_df), root
        ),
    )
    return count_ingested(spark, root)


def stream_dedup_captures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the postings stream, across a restart, and return the stored captures."""
    root = new_temp_path(spark, "stream")
    columns = [*CAPTURE_KEY, "ingest_date", "job_title", "country", "work_type"]
    replay(
        spark,
        sf_dir,
        "job_postings",
        lambda postings: remove_copies(postings.select(columns), root),
    )
    return read_captures(spark, root).select(columns)


def stream_validate_and_route(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route the postings stream to silver or quarantine, across a restart, and count by ingest date and outcome."""
    root = new_temp_path(spark, "stream")
    replay(spark, sf_dir, "job_postings", partial(route_postings, root=root))
    return count_outcomes(spark, root)
