"""Validation rules for postings and the jobseeker series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.parsing import decimal_number, leading_date
from lakemart.functions.text import not_blank, upper_key
from lakemart.operators.validation import (
    Rule,
    compute_funnel,
    filter_valid,
    filter_rejected,
)
from lakemart.sources.stores import ParquetStore, TableStore
from lakemart.sources.tables import load
from lakemart.sources.workspace import new_temp_path

# Allowed contract types for a posting; values must match exactly.
WORK_TYPES = ("Full-Time", "Part-Time", "Contract", "Temporary", "Intern")
# The subset of the series that is used: fully unemployed jobseekers, both sexes combined.
JOBSEEKER_CATEGORY = "A"
TOTAL = "Total"

QUARANTINE = "quarantine"
# A capture's key columns and the columns that the rules validate.
CHECKED_COLUMNS = (
    "job_id",
    "collected_at",
    "job_posting_date",
    "job_title",
    "country",
    "work_type",
    "salary_range",
)


def posting_rules() -> list[Rule]:
    """Return the five validation rules for postings, in the order used to attribute failures."""
    return [
        Rule("salary", not_blank("salary_range")),
        Rule("date", leading_date("job_posting_date").isNotNull()),
        Rule("country", not_blank("country")),
        Rule("work_type", F.col("work_type").isin(*WORK_TYPES)),
        Rule("title", not_blank("job_title")),
    ]


def series_rules() -> list[Rule]:
    """Return the three validation rules for the jobseeker series and its releases."""
    return [
        Rule("count", not_blank("nb_demandeurs")),
        Rule("category", F.col("categorie") == JOBSEEKER_CATEGORY),
        Rule("sex", F.col("sexe") == TOTAL),
    ]


def valid_postings(postings: DataFrame) -> DataFrame:
    """Return the postings that pass all rules, with the date parsed and the ``join_country`` join key added."""
    return filter_valid(postings, posting_rules()).withColumns(
        {
            "job_posting_date": leading_date("job_posting_date"),
            "join_country": upper_key("country"),
        }
    )


def valid_series(series: DataFrame) -> DataFrame:
    """Return the series rows that pass all rules, with ``join_country`` added. Non-numeric counts become null."""
    return filter_valid(series, series_rules()).withColumns(
        {
            "nb_demandeurs": decimal_number("nb_demandeurs"),
            "join_country": upper_key("champ"),
        }
    )


def all_ages_figures(series: DataFrame) -> DataFrame:
    """Return the valid all-ages series rows that have a period, a territory and a numeric count."""
    all_ages_df = valid_series(series).where(
        (F.col("tranche_age") == TOTAL) & not_blank("champ")
    )
    return all_ages_df.dropna(subset=["date_periode", "nb_demandeurs"])


def write_quarantine(postings: DataFrame, store: TableStore) -> int:
    """Overwrite the quarantine table with the raw rejected postings and their failure reasons. Return the row count."""
    return store.replace(QUARANTINE, filter_rejected(postings, posting_rules()))


def validate_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the postings that pass all five rules, with the posting date parsed."""
    return valid_postings(load(spark, sf_dir, "job_postings")).select(*CHECKED_COLUMNS)


def validation_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the postings remaining after each successive rule."""
    return compute_funnel(load(spark, sf_dir, "job_postings"), posting_rules())


def quarantine_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine the rejected postings and read them back, each with its first failed rule and failure count."""
    store = ParquetStore(spark, new_temp_path(spark, "rejects"))
    write_quarantine(load(spark, sf_dir, "job_postings"), store)
    return store.read(QUARANTINE).select(*CHECKED_COLUMNS, "first_rule", "n_failed")


def validate_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the valid jobseeker counts for every period and age band."""
    series = valid_series(load(spark, sf_dir, "jobseeker_series"))
    return series.select("join_country", "date_periode", "tranche_age", "nb_demandeurs")
