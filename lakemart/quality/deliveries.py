"""Data quality checks to run on delivered CSV files before ingestion."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.functions import csv_text
from lakemart.functions.parsing import evaluate_once
from lakemart.sources.csv_columns import INFERRED_TYPES, narrowest_type_index
from lakemart.sources.csv_files import delivery_records
from lakemart.sources.tables import load, repartition_small_table


def audit_headers(deliveries: DataFrame) -> DataFrame:
    """Return the raw and cleaned name of each header field, flagging name collisions within a file."""
    fields = F.posexplode(csv_text.fields(csv_text.first_record("content"))).alias(
        "offset", "field"
    )
    raw_names = deliveries.select("file_name", fields).select(
        "file_name",
        (F.col("offset") + 1).alias("field_no"),
        csv_text.unquote(F.col("field")).alias("raw_name"),
    )
    name_window = Window.partitionBy("file_name", F.lower("clean_name"))
    cleaned = raw_names.withColumn("clean_name", csv_text.clean_header("raw_name"))
    return cleaned.withColumn("collides", F.count("*").over(name_window) > 1)


def infer_types(deliveries: DataFrame) -> DataFrame:
    """Count the non-empty values of each header field in each file and infer the narrowest type that fits them."""
    fields = delivery_records(deliveries).select(
        "file_name",
        "record_no",
        F.posexplode(csv_text.fields("record")).alias("offset", "field"),
    )
    is_header = F.col("record_no") == 0
    values = fields.withColumn(
        "value", F.when(~is_header, csv_text.value(F.col("field")))
    )
    value_types = values.withColumn("width", narrowest_type_index(F.col("value")))
    column_stats = value_types.groupBy("file_name", "offset").agg(
        F.bool_or(is_header).alias("is_named"),
        F.count("width").alias("n_values"),
        F.max("width").alias("width"),
    )
    type_index = F.coalesce("width", F.lit(INFERRED_TYPES.index("string")))
    return column_stats.where("is_named").select(
        "file_name",
        (F.col("offset") + 1).alias("field_no"),
        "n_values",
        F.get(F.lit(list(INFERRED_TYPES)), type_index).alias("inferred_type"),
    )


def malformed_records(deliveries: DataFrame) -> DataFrame:
    """Return records that ingestion would pad or truncate because their field count differs from the header's."""
    n_expected = evaluate_once(
        F.size(csv_text.fields(csv_text.first_record("content")))
    )
    records = delivery_records(deliveries.withColumn("n_expected", n_expected))
    parsed = records.withColumn("fields", evaluate_once(csv_text.fields("record")))
    return parsed.where(F.size("fields") != F.col("n_expected")).select(
        "file_name",
        F.col("record_no").cast("long"),
        F.size("fields").alias("n_fields"),
        "n_expected",
        csv_text.value(F.col("fields")[0]).alias("first_field"),
    )


def csv_header_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the cleaned header names of each delivered file and flag column name collisions."""
    return audit_headers(load(spark, sf_dir, "posting_files"))


def csv_schema_inference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the column types of each delivered file to detect schema drift before ingestion."""
    return infer_types(repartition_small_table(load(spark, sf_dir, "posting_files")))


def csv_malformed_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report delivered records whose field count differs from the header's."""
    return malformed_records(
        repartition_small_table(load(spark, sf_dir, "posting_files"))
    )
