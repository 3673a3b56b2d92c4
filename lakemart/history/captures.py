"""Posting version history and repost detection, derived from time-ordered captures."""

import operator
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.periods import to_interval
from lakemart.functions.text import not_blank, upper_key
from lakemart.history.current import CAPTURE_KEY, TRACKED_COLUMNS
from lakemart.operators.ordered import (
    lead_struct,
    order_within_keys,
    key_row_count,
    row_number_in_key,
    lag_struct,
    running_max,
)
from lakemart.operators.ranking import least_per_key
from lakemart.sources.tables import load
from lakemart.sources.workspace import materialize

# Postings that match on these columns, ignoring case and surrounding spaces, advertise the same vacancy.
VACANCY_KEY = ("company", "job_title", "country", "location")
REPOST_WINDOW = timedelta(days=30)


def build_version_history(postings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, collapsing a posting's consecutive captures with equal tracked values into one row."""
    version_starts = (
        order_within_keys(
            postings.select(*CAPTURE_KEY, *TRACKED_COLUMNS),
            ["job_id"],
            ["collected_at"],
            distinct=True,
        )
        .scan(
            earlier=lag_struct(*TRACKED_COLUMNS),
            capture_no=row_number_in_key(),
            n_in_posting=key_row_count(),
        )
        .where(~F.struct(*TRACKED_COLUMNS).eqNullSafe(F.col("earlier")))
        .scan(
            version_no=row_number_in_key(),
            successor=lead_struct("collected_at", "capture_no"),
        )
    )
    end_capture_no = F.coalesce("successor.capture_no", F.col("n_in_posting") + 1)
    return version_starts.rows().select(
        "job_id",
        F.col("version_no").cast("int"),
        *TRACKED_COLUMNS,
        F.col("collected_at").alias("valid_from"),
        F.col("successor.collected_at").alias("valid_to"),
        (end_capture_no - F.col("capture_no")).alias("n_captures"),
    )


def find_reposts(postings: DataFrame, max_gap: timedelta = REPOST_WINDOW) -> DataFrame:
    """Find postings first captured within ``max_gap`` of the previous posting for the same vacancy.

    Each repost is linked to that previous posting and to the original posting in the chain.
    """
    keyed = postings.select(*CAPTURE_KEY, _vacancy_key().alias("vacancy"))
    first_captures = materialize(
        least_per_key(keyed, ["job_id"], ["collected_at"]).dropna(), "first_captures"
    )
    is_repost = F.coalesce(
        F.col("collected_at") <= F.col("earlier.collected_at") + to_interval(max_gap),
        F.lit(False),
    )
    repost_chains = (
        order_within_keys(first_captures, ["vacancy"], ["collected_at", "job_id"])
        .scan(earlier=lag_struct("collected_at", "job_id"))
        .scan(
            original=running_max(F.when(~is_repost, F.struct("collected_at", "job_id")))
        )
    )
    link_cols = (
        F.col("earlier.job_id").alias("repost_of"),
        F.col("original.job_id").alias("original_id"),
    )
    return repost_chains.rows().where(is_repost).select("job_id", *link_cols)


def _vacancy_key() -> Column:
    """Build a composite vacancy key, or null if any component is blank. One string sorts faster than four columns."""
    is_complete = reduce(operator.and_, map(not_blank, VACANCY_KEY))
    # A lowercase "x" is a safe delimiter because the components are uppercased.
    return F.when(is_complete, F.concat_ws("x", *map(upper_key, VACANCY_KEY)))


def posting_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the versions of every posting, with contiguous, non-overlapping validity periods."""
    return build_version_history(load(spark, sf_dir, "job_postings"))


def repost_detection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the postings that re-advertise a vacancy under a new id within thirty days."""
    return find_reposts(load(spark, sf_dir, "job_postings"))
