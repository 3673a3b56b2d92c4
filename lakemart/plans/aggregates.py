"""Join postings to the jobseeker series and compute ranked counts over that join.

A country has many series rows, one per quarter and age band, so the join fans out each of its postings to that many
rows. ``nb_offres`` counts the joined rows, while ``n_postings`` counts each posting once. Both give the same ranks,
because all postings in a country have the same fan-out.

The counts are computed without building the full join: each side is pre-aggregated and the results are multiplied.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.text import upper_key
from lakemart.operators.joins import join_summary, fits_broadcast, join_lookup
from lakemart.operators.ranking import rank_within, top_ranks
from lakemart.plans.rules import valid_postings, valid_series

# A job is identified by the posting's title, country and contract type, without normalization.
JOB_KEYS = ("job_title", "country", "work_type")
RANK = "rank_in_country"
RANKED_COLUMNS = (*JOB_KEYS, "nb_offres", "avg_demandeurs", RANK)
# Total ordering of ranked jobs: the remaining key columns break ties in rank.
JOB_ORDER = ("country", RANK, "job_title", "work_type")

JOB_SCHEMA = "job_title string, country string, work_type string"
AGGREGATES_SCHEMA = (
    f"{JOB_SCHEMA}, n_postings bigint, rank_in_country int, "
    "nb_offres bigint, avg_demandeurs double, n_figures bigint, sum_figures double"
)


def join_postings_to_series(
    postings: DataFrame,
    series: DataFrame,
    extra_keys: Sequence[str] = (),
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Left-join valid postings to the valid series rows for their country.

    Here and in the functions below, ``extra_keys`` are additional join keys that keep series snapshots separate.

    A writer sorts rows by its partition columns, ``partition_by``, unless they are already sorted, and it is far
    cheaper to sort the postings before the join fans them out. A broadcast join preserves their order. A shuffle join
    orders its output by the join keys, which therefore start with ``extra_keys``.
    """
    valid_df = valid_postings(postings)
    series_lookup = valid_series(series).select(
        *extra_keys, "join_country", "nb_demandeurs", "date_periode", "tranche_age"
    )
    if partition_by and fits_broadcast(series_lookup):
        # Spark optimizes away a sort that feeds a join unless there is an observe() between them.
        valid_df = valid_df.sortWithinPartitions(*partition_by).observe(
            "sorted_postings", F.count("*").alias("n_rows")
        )
    return join_lookup(valid_df, series_lookup, [*extra_keys, "join_country"])


def count_jobs(postings: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Count valid postings as ``n_postings``, grouped by job and the ``per`` columns. Also supports streaming input."""
    return (
        valid_postings(postings)
        .groupBy(*per, *JOB_KEYS)
        .agg(F.count("*").alias("n_postings"))
    )


def summarize_series(series: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate valid series rows by ``join_country`` into a row count and the count and sum of numeric values."""
    return (
        valid_series(series)
        .groupBy("join_country", *extra_keys)
        .agg(
            F.count("*").alias("n_series"),
            F.count("nb_demandeurs").alias("n_numeric"),
            F.sum("nb_demandeurs").alias("sum_numeric"),
        )
    )


def with_series_measures(
    job_counts: DataFrame, series: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Add to the job counts the measures that aggregating the full join would produce.

    ``nb_offres`` is the number of joined rows and ``avg_demandeurs`` their mean jobseeker count. ``n_figures`` and
    ``sum_figures`` are the denominator and numerator of that mean, and are additive across jobs and days.
    """
    keyed_df = job_counts.withColumn("join_country", upper_key("country"))
    n_postings = F.col("n_postings")
    return join_summary(
        keyed_df, summarize_series(series, extra_keys), ["join_country", *extra_keys]
    ).select(
        *job_counts.columns,
        (n_postings * F.coalesce("n_series", F.lit(1))).alias("nb_offres"),
        F.try_divide("sum_numeric", "n_numeric").alias("avg_demandeurs"),
        (n_postings * F.coalesce("n_numeric", F.lit(0))).alias("n_figures"),
        (n_postings * F.col("sum_numeric")).alias("sum_figures"),
    )


def rank_jobs(
    job_counts: DataFrame,
    series: DataFrame,
    per: Sequence[str] = (),
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Rank all jobs by posting count within their country and add the series measures."""
    return with_series_measures(
        rank_within(job_counts, [*per, "country"], "n_postings", RANK),
        series,
        extra_keys,
    )


def job_aggregates(
    postings: DataFrame, series: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Build the silver aggregates from raw postings, counting and ranking every job within each ``per`` group."""
    return rank_jobs(count_jobs(postings, per), series, per)


def rank_top_jobs(job_counts: DataFrame, series: DataFrame, max_rank: int) -> DataFrame:
    """Like :func:`rank_jobs`, but return only jobs ranked ``max_rank`` or better, which is cheaper than ranking all."""
    return with_series_measures(
        top_ranks(job_counts, ["country"], "n_postings", max_rank, RANK), series
    )
