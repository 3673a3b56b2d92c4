"""Schemas and readers for the Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession

_SERIES_COLUMNS = "date_periode string, champ string, categorie string, sexe string, tranche_age string, nb_demandeurs string"

SCHEMAS = {
    "job_postings": (
        "job_id bigint, collected_at timestamp_ntz, ingest_date date, job_posting_date string, job_title string, "
        "country string, work_type string, salary_range string, experience string, qualifications string, "
        "location string, company string, company_size int, company_profile string, job_portal string, "
        "skills string, job_description string"
    ),
    "posting_files": "file_name string, delivered_at timestamp_ntz, content string",
    "jobseeker_series": _SERIES_COLUMNS,
    "series_releases": f"release_id bigint, published_at timestamp_ntz, {_SERIES_COLUMNS}",
    "towns": "town_id bigint, town string, region string, country string",
    "page_requests": "request_id bigint, requested_at timestamp_ntz, page int, page_size int, country string",
}


def table_path(folder: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the planner eliminate joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)


def repartition_small_table(
    df: DataFrame, *partition_cols: str, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition a small table across all cores, round-robin or by columns, before expensive per-row work.

    A Parquet row group is read by one task, so a table of a few small files would leave most cores idle. A table
    with enough files or splits for the cluster is returned unchanged, so large tables are never shuffled here. For a
    streaming DataFrame, pass a batch ``scan`` of the same files so that its files and splits can be counted.
    """
    scan = df if scan is None else scan
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        scan.rdd.getNumPartitions() <= parallelism
        and len(scan.inputFiles()) < parallelism
    ):
        return df.repartition(parallelism, *partition_cols)
    return df
