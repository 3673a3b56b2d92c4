"""Incrementally refresh the ranked aggregates, and diff the top-jobs mart between loads."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.plans import marts
from lakemart.plans.aggregates import (
    AGGREGATES_SCHEMA,
    JOB_KEYS,
    RANK,
    RANKED_COLUMNS,
    count_jobs,
    rank_top_jobs,
    rank_jobs,
)
from lakemart.plans.runs import DEFAULT_RUN_DATE
from lakemart.sources.tables import load
from lakemart.sources.versions import VersionedTable
from lakemart.sources.workspace import new_temp_path

log = logging.getLogger(__name__)


class IncrementalAggregates:
    """Cumulative ranked aggregates. Each version number is the ordinal of the last load date it covers."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = VersionedTable(
            spark, root, f"{AGGREGATES_SCHEMA}, nb_added bigint"
        )

    def merge(self, postings: DataFrame, series: DataFrame, load_date: date) -> bool:
        """Merge the postings loaded since the last merge, through ``load_date``. Return False if already merged.

        Only the stored counts and the new postings are read. The series is reapplied on every merge, so the result
        matches a full rebuild even if the series was revised.
        """
        version = load_date.toordinal()
        merged_versions = self._table.versions()
        if version in merged_versions:
            log.info("the load of %s is already merged", load_date)
            return False
        if merged_versions and version < merged_versions[-1]:
            raise ValueError(
                f"loads are merged in order, and {load_date} is before {date.fromordinal(merged_versions[-1])}"
            )
        existing_counts = self._table.read(merged_versions[-1:]).select(
            *JOB_KEYS, "n_postings", F.lit(0).alias("n_added")
        )
        new_counts = count_jobs(postings).withColumn("n_added", F.col("n_postings"))
        job_counts = (
            existing_counts.unionByName(new_counts)
            .groupBy(*JOB_KEYS)
            .agg(
                F.sum("n_postings").alias("n_postings"),
                F.sum("n_added").alias("n_added"),
            )
        )
        ranked = rank_jobs(job_counts, series).withColumn(
            "nb_added", F.expr("nb_offres div n_postings * n_added")
        )
        n_rows = self._table.write(ranked.drop("n_added"), version)
        log.info("%d jobs after the load of %s", n_rows, load_date)
        return True

    def read(self) -> DataFrame:
        """Return the latest aggregates. ``nb_added`` is the last merge's contribution to ``nb_offres``."""
        return self._table.latest()


def diff_marts(old_mart: DataFrame, new_mart: DataFrame) -> DataFrame:
    """Compare two top-jobs marts and return the jobs that ``entered``, ``left`` or ``changed`` count or rank."""
    before = old_mart.select(
        *JOB_KEYS, F.col("nb_offres").alias("old_offres"), F.col(RANK).alias("old_rank")
    )
    after = new_mart.select(
        *JOB_KEYS, F.col("nb_offres").alias("new_offres"), F.col(RANK).alias("new_rank")
    )
    change_type = (
        F.when(F.col("old_rank").isNull(), "entered")
        .when(F.col("new_rank").isNull(), "left")
        .when(
            (F.col("old_offres") != F.col("new_offres"))
            | (F.col("old_rank") != F.col("new_rank")),
            "changed",
        )
    )
    changes = (
        before.join(after, list(JOB_KEYS), "full")
        .withColumn("change", change_type)
        .dropna(subset="change")
    )
    return changes.select(
        *JOB_KEYS, "change", "old_offres", "old_rank", "new_offres", "new_rank"
    )


def diff_latest_load(postings: DataFrame, series: DataFrame) -> DataFrame:
    """Apply :func:`diff_marts` to the mart before and after the latest load. Jobs are counted only once."""
    is_prior_load = F.col("ingest_date") < postings.agg(F.max("ingest_date")).scalar()
    grouped_jobs = count_jobs(
        postings.withColumn("is_earlier", is_prior_load), per=["is_earlier"]
    ).groupBy(*JOB_KEYS)
    old_mart, new_mart = (
        marts.top_jobs(
            rank_top_jobs(
                grouped_jobs.agg(F.sum(count_col).alias("n_postings")).dropna(),
                series,
                marts.MAX_RANK,
            )
        )
        for count_col in (
            F.when(F.col("is_earlier"), F.col("n_postings")),
            F.col("n_postings"),
        )
    )
    return diff_marts(old_mart, new_mart)


def get_latest_ingest_date(postings: DataFrame) -> date:
    """Return the latest ``ingest_date``, or the default run date if there are no postings."""
    return postings.agg(F.max("ingest_date")).first()[0] or DEFAULT_RUN_DATE


def aggregates_incremental_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the aggregates for all prior loads, merge the latest load incrementally, and return the result."""
    postings = load(spark, sf_dir, "job_postings")
    series = load(spark, sf_dir, "jobseeker_series")
    latest_date = get_latest_ingest_date(postings)
    aggregates = IncrementalAggregates(spark, new_temp_path(spark, "aggregates"))
    aggregates.merge(
        postings.where(F.col("ingest_date") < F.lit(latest_date)),
        series,
        latest_date - timedelta(days=1),
    )
    aggregates.merge(
        postings.where(F.col("ingest_date") == F.lit(latest_date)), series, latest_date
    )
    return aggregates.read().select(*RANKED_COLUMNS, "nb_added")


def top_jobs_mart_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the jobs that the latest load adds to, removes from or updates in the top-jobs mart."""
    return diff_latest_load(
        load(spark, sf_dir, "job_postings"), load(spark, sf_dir, "jobseeker_series")
    )
