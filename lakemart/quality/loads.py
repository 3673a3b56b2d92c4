"""Data quality checks for each postings load and for the join between postings and series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.parsing import leading_date
from lakemart.functions.text import not_blank, upper_key
from lakemart.operators.validation import first_failure
from lakemart.plans.aggregates import summarize_series
from lakemart.plans.rules import posting_rules, valid_postings
from lakemart.sources.tables import load

LATE_AFTER_DAYS = 45
MAX_REJECT_RATE = 0.5


def check_load_quality(
    postings: DataFrame,
    late_after_days: int = LATE_AFTER_DAYS,
    max_reject_rate: float = MAX_REJECT_RATE,
) -> DataFrame:
    """Count rejected, late and duplicate rows per load and portal, setting ``failed`` above ``max_reject_rate``."""
    is_rejected = first_failure(posting_rules()).isNotNull()
    age_days = F.when(
        ~is_rejected, F.datediff("ingest_date", leading_date("job_posting_date"))
    )
    # Duplicates match on every column, so adding age to the grouping keys keeps them in the same group.
    record_counts = postings.groupBy(
        "ingest_date", "job_portal", "job_id", "collected_at", age_days.alias("age")
    ).count()
    n_rows = F.col("count")
    delivery_stats = record_counts.groupBy("ingest_date", "job_portal").agg(
        F.sum(n_rows).alias("n_rows"),
        F.sum(F.when(F.col("age").isNull(), n_rows).otherwise(0)).alias("n_rejected"),
        F.sum(F.when(F.col("age") > late_after_days, n_rows).otherwise(0)).alias(
            "n_late"
        ),
        F.sum(n_rows - 1).alias("n_copies"),
    )
    reject_rate = F.col("n_rejected") / F.col("n_rows")
    return delivery_stats.withColumns(
        {"reject_rate": reject_rate, "failed": reject_rate > max_reject_rate}
    )


def audit_fanout(postings: DataFrame, series: DataFrame) -> DataFrame:
    """Count valid postings, series rows and joined rows for each country on either side of the join."""
    spelling_counts = valid_postings(postings).groupBy("country").count()
    posting_counts = spelling_counts.groupBy(
        upper_key("country").alias("join_country")
    ).agg(F.sum("count").alias("n_postings"), F.count("*").alias("n_spellings"))
    series_counts = (
        summarize_series(series).where(not_blank("join_country")).drop("sum_numeric")
    )
    joined = posting_counts.join(series_counts, "join_country", "full").fillna(0)
    return joined.withColumn(
        "n_joined", F.col("n_postings") * F.greatest("n_series", F.lit(1))
    )


def load_quality_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report rejected, duplicate and late rows per load and portal, flagging failed deliveries."""
    return check_load_quality(load(spark, sf_dir, "job_postings"))


def join_fanout_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report join coverage and fan-out between postings and series for each country."""
    return audit_fanout(
        load(spark, sf_dir, "job_postings"), load(spark, sf_dir, "jobseeker_series")
    )
