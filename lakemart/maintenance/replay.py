"""Replay repairable postings from the quarantine table into their silver day partitions, exactly once.

A replay first commits its rows, with their old and new values, as one journal version. It then merges them into the
aggregate partitions not yet tagged with that version, and deletes them from the quarantine. Both steps are
idempotent, and the next replay retries them if this one did not finish.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.operators.validation import first_failure, filter_rejected
from lakemart.plans.aggregates import (
    AGGREGATES_SCHEMA,
    JOB_KEYS,
    JOB_SCHEMA,
    RANK,
    rank_jobs,
)
from lakemart.plans.bronze import ingest_loads
from lakemart.plans.rules import posting_rules
from lakemart.plans.runs import step
from lakemart.plans.silver import SilverTables, backfill_aggregates
from lakemart.quality.repair import canonical_work_type
from lakemart.sources import files, lake
from lakemart.sources.tables import SCHEMAS, load
from lakemart.sources.versions import VersionedTable
from lakemart.sources.workspace import new_temp_path

log = logging.getLogger(__name__)

_DAY_FIRST_DATE = r"^ *(\d\d)/(\d\d)/(\d{4}) *\z"
_REPAIRED_COLUMNS = ("job_posting_date", "work_type")
_JOURNAL_SCHEMA = (
    f"job_id bigint, collected_at timestamp_ntz, ingest_date date, {JOB_SCHEMA}, job_posting_date string, "
    "old_work_type string, old_job_posting_date string"
)
_REPLAYED_SCHEMA = f"{AGGREGATES_SCHEMA}, n_recovered bigint, replay_no int"


class Quarantine:
    """Manages rejected postings by ingest date, along with the silver aggregates of the accepted postings."""

    def __init__(self, spark: SparkSession, root: str, silver: SilverTables):
        self._spark = spark
        self._root = root
        self._silver = silver
        self._table = f"{root}/rejects"
        self._journal = VersionedTable(spark, f"{root}/recovered", _JOURNAL_SCHEMA)

    def store(self, postings: DataFrame, series: DataFrame) -> None:
        """Overwrite the aggregate and quarantine partitions for the ingest dates in ``postings``."""
        backfill_aggregates(postings, series, self._silver)
        ingest_loads(
            filter_rejected(postings, posting_rules()),
            self._table,
            lake.collect_distinct_days(postings, "ingest_date"),
        )

    def replay(self, series: DataFrame) -> int:
        """Recover postings rejected only for a ``dd/MM/yyyy`` date or a non-canonical ``work_type`` spelling.

        Returns the number recovered by this call. Does not read accepted postings or rewrite unaffected partitions.
        """
        with step("quarantine replay"):
            version = self._journal.next_version()
            if version and not files.exists(self._spark, self._marker(version - 1)):
                self._apply(version - 1, series)
            recoverable = _repair_postings(self.rejected()).where(
                first_failure(posting_rules()).isNull()
            )
            n_recovered = self._journal.write(
                recoverable.select(self._journal.read([]).columns), version
            )
            self._apply(version, series)
            log.info("%d postings recovered", n_recovered)
        return n_recovered

    def rejected(self) -> DataFrame:
        """Return the quarantined postings with their original values."""
        return lake.read_days_or_empty(
            self._spark, self._table, SCHEMAS["job_postings"]
        ).drop(*lake.DAY_COLUMNS)

    def recovered(self) -> DataFrame:
        """Return the postings recovered from quarantine, with their original and repaired values."""
        return self._journal.all()

    def aggregates(self) -> DataFrame:
        """Return the stored aggregates by ``ingest_date``. ``n_recovered`` counts postings replayed from quarantine."""
        stored = lake.read_days_or_empty(
            self._spark, self._silver.aggregates, _REPLAYED_SCHEMA
        )
        with_date = stored.withColumn(
            "ingest_date", F.make_date(*lake.DAY_COLUMNS)
        ).drop(*lake.DAY_COLUMNS)
        return with_date.fillna({"n_recovered": 0, "replay_no": -1})

    def _apply(self, version: int, series: DataFrame) -> None:
        recovered = self._journal.read([version])
        if days := lake.collect_distinct_days(recovered, "ingest_date"):
            affected = self.aggregates().where(F.col("ingest_date").isin(days))
            is_pending = ~F.col("ingest_date").isin(
                lake.collect_distinct_days(
                    affected.where(f"replay_no = {version}"), "ingest_date"
                )
            )
            self._add(
                affected.where(is_pending), recovered.where(is_pending), series, version
            )
            raw = lake.read_day_partitions(self._spark, self._table, days).select(
                "*", F.struct("*").alias("raw")
            )
            still_invalid = (
                _repair_postings(raw)
                .where(first_failure(posting_rules()).isNotNull())
                .select("raw.*")
            )
            lake.replace_days(still_invalid, self._table, "ingest_date", days)
        files.touch(self._spark, self._marker(version))

    def _add(
        self, stored: DataFrame, recovered: DataFrame, series: DataFrame, version: int
    ) -> None:
        keys = ["ingest_date", *JOB_KEYS]
        count_cols = ["n_postings", "n_recovered"]
        jobs = (
            stored.select(*keys, *count_cols)
            .union(recovered.select(*keys, F.lit(1), F.lit(1)))
            .groupBy(*keys)
        )
        ranked = rank_jobs(
            jobs.agg(*(F.sum(name).alias(name) for name in count_cols)),
            series,
            ["ingest_date"],
        )
        versioned = lake.with_day(
            ranked.withColumn("replay_no", F.lit(version)), "ingest_date"
        ).drop("ingest_date")
        lake.replace_days(
            versioned.hint("rebalance", *lake.DAY_COLUMNS),
            self._silver.aggregates,
            None,
        )

    def _marker(self, version: int) -> str:
        return f"{self._root}/applied/{version}"


def _repair_postings(postings: DataFrame) -> DataFrame:
    return postings.withColumns(
        {
            **{f"old_{name}": F.col(name) for name in _REPAIRED_COLUMNS},
            "job_posting_date": F.regexp_replace(
                "job_posting_date", _DAY_FIRST_DATE, "$3-$2-$1"
            ),
            "work_type": F.coalesce(canonical_work_type(), "work_type"),
        }
    )


def quarantine_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store each load's aggregates and rejects, replay the rejects, and return the corrected aggregates."""
    root = new_temp_path(spark, "lakehouse")
    series = load(spark, sf_dir, "jobseeker_series")
    quarantine = Quarantine(
        spark, f"{root}/quarantine", SilverTables.under(f"{root}/silver")
    )
    quarantine.store(load(spark, sf_dir, "job_postings"), series)
    quarantine.replay(series)
    recovered = F.expr("nb_offres DIV n_postings * n_recovered").alias("nb_recovered")
    return quarantine.aggregates().select(
        "ingest_date", *JOB_KEYS, "nb_offres", RANK, recovered
    )
