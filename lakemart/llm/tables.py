"""Schemas and a Parquet loader for the text tables."""

from pyspark.sql import DataFrame, SparkSession

from lakemart.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def load(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a text table from ``folder`` using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(folder, table_name)
    )
