"""Exact profiling of string columns, used to choose validation rules and column widths."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.sources.tables import load, repartition_small_table


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Compute null, blank and distinct counts, maximum length and mode for every string column in a single scan."""
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    unpivoted = df.select(
        F.posexplode(F.array(*string_columns)).alias("column_no", "value")
    )
    value_counts = unpivoted.groupBy("column_no", "value").count()
    # Seed each column with a null count of zero so that an empty table still gets a profile.
    seed_counts = df.sparkSession.range(0, len(string_columns), numPartitions=1).select(
        "id", F.lit(None), F.lit(0)
    )
    value, n_rows = F.col("value"), F.col("count")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-n_rows).alias("negated_count"), value))
    )
    return (
        value_counts.union(seed_counts)
        .groupBy("column_no")
        .agg(
            F.get(F.lit(string_columns), F.col("column_no").cast("int")).alias(
                "column_name"
            ),
            F.sum(F.when(value.isNull(), n_rows)).alias("n_null"),
            F.sum(F.when(F.trim(value) == "", n_rows).otherwise(0)).alias("n_blank"),
            F.count(value).alias("n_distinct"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            (-most_frequent["negated_count"]).alias("top_count"),
        )
        .drop("column_no")
    )


def bronze_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile every string column of the raw postings."""
    return profile_text_columns(
        repartition_small_table(load(spark, sf_dir, "job_postings"))
    )
