"""Recovery of postings rejected only for the formatting of their date or work type."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.parsing import leading_date, parse_slash_date
from lakemart.functions.text import lower_key
from lakemart.operators.joins import join_summary
from lakemart.operators.validation import filter_rejected
from lakemart.plans.rules import (
    CHECKED_COLUMNS,
    WORK_TYPES,
    posting_rules,
    valid_postings,
)
from lakemart.sources.tables import load
from lakemart.sources.workspace import materialize


def repair_rejects(rejected: DataFrame) -> DataFrame:
    """Return the quarantined rows that pass all rules after their date and work type are normalized.

    ``date_repaired`` and ``work_type_repaired`` flag what changed. Blank values are not imputed and remain invalid.
    """
    original_date = leading_date("job_posting_date")
    normalized = _repair_slashed_dates(rejected).withColumns(
        {
            "job_posting_date": F.coalesce(original_date, "slashed_date").cast(
                "string"
            ),
            "work_type": canonical_work_type(),
            "date_repaired": original_date.isNull(),
            "work_type_repaired": ~F.col("work_type").isin(*WORK_TYPES),
        }
    )
    return valid_postings(normalized.drop("slashed_date"))


def _repair_slashed_dates(postings: DataFrame) -> DataFrame:
    """Parse dates like ``04/05/2023`` as day-first or month-first, whichever yields more valid dates for the portal.

    On a tie, only dates that parse to the same value in both formats are accepted.
    """
    day_first, month_first = (
        parse_slash_date("job_posting_date", day_first=flag) for flag in (True, False)
    )
    portal_stats = postings.groupBy("job_portal").agg(
        (F.count(day_first) - F.count(month_first)).alias("_lead")
    )
    count_diff = F.col("_lead")
    parsed_date = F.when((count_diff > 0) | (day_first == month_first), day_first).when(
        count_diff < 0, month_first
    )
    return (
        join_summary(postings, portal_stats, ["job_portal"])
        .withColumn("slashed_date", parsed_date)
        .drop("_lead")
    )


def canonical_work_type() -> Column:
    """Return the matching canonical work type, ignoring case and padding, or null if none matches."""
    return F.coalesce(
        *(F.when(lower_key("work_type") == name.lower(), name) for name in WORK_TYPES)
    )


def quarantine_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return rejected postings that qualify for silver once their date is parsed and their work type normalized."""
    postings = load(spark, sf_dir, "job_postings").select(
        *CHECKED_COLUMNS, "job_portal"
    )
    rejected = materialize(filter_rejected(postings, posting_rules()), "rejects")
    return repair_rejects(rejected).select(
        *CHECKED_COLUMNS, "date_repaired", "work_type_repaired"
    )
