"""A deduplicated capture ledger and a current-state postings table maintained by upserts."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.operators.ranking import least_per_key
from lakemart.sources.tables import load
from lakemart.sources.versions import VersionedTable
from lakemart.sources.workspace import new_temp_path

log = logging.getLogger(__name__)

# Deduplication key: rows that match on these columns are the same capture.
CAPTURE_KEY = ("job_id", "collected_at")
# Columns that can change between captures of a posting.
TRACKED_COLUMNS = ("job_title", "country", "work_type", "salary_range")
# Tables keyed by ``job_id`` assign id ranges of this size to partitions round-robin. Ids increase over time, so
# a batch touches few partitions.
IDS_PER_RANGE = 1 << 22
N_ID_PARTITIONS = 256

_CAPTURE_SCHEMA = "job_id bigint, collected_at timestamp_ntz, " + ", ".join(
    f"{name} string" for name in TRACKED_COLUMNS
)


def id_partition(
    ids_per_run: int = IDS_PER_RANGE, n_partitions: int = N_ID_PARTITIONS
) -> Column:
    """Return the storage partition for a row's ``job_id``. The mapping must stay fixed for the life of the table."""
    return F.pmod(F.expr(f"job_id DIV {ids_per_run}"), F.lit(n_partitions))


def open_capture_ledger(spark: SparkSession, root: str, schema: str) -> VersionedTable:
    """Open a ledger table for :func:`append_new_captures`, partitioned by ``ingest_date``."""
    return VersionedTable(spark, root, schema, part=F.unix_date("ingest_date"))


def append_new_captures(ledger: VersionedTable, batch: DataFrame, version: int) -> int:
    """Deduplicate a batch, write the captures not in any earlier version as one version, and return their count.

    Duplicates share an ``ingest_date``, so only the partitions for the batch's ingest dates are scanned, regardless
    of the ledger's size.
    """
    new_captures = least_per_key(batch, CAPTURE_KEY, ["ingest_date"])
    if version:
        new_captures = new_captures.join(
            ledger.read(range(version), ledger.parts_of(batch)),
            list(CAPTURE_KEY),
            "left_anti",
        )
    return ledger.write(new_captures, version)


class CurrentPostings:
    """A current-state table keyed by ``job_id``, backed by a ledger of ingested captures.

    The ledger keeps ``n_captures`` exact however batches are split, ordered or replayed, without storing a list of
    timestamps per row. All ledger versions must be retained; the table needs only the latest version of each partition.

    Every ``rewrite_every`` batches, only the affected table partitions are rewritten. Between rewrites,
    :meth:`read` merges pending captures at read time.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rewrite_every: int = 1,
        part: Column | None = None,
    ):
        table_schema = f"{_CAPTURE_SCHEMA}, first_ingest_date date, n_captures bigint"
        self._table = VersionedTable(
            spark,
            f"{root}/current",
            table_schema,
            part=id_partition() if part is None else part,
        )
        self._ledger = open_capture_ledger(
            spark, f"{root}/captures", f"{_CAPTURE_SCHEMA}, ingest_date date"
        )
        self._rewrite_every = rewrite_every

    def upsert(self, batch: DataFrame) -> int:
        """Upsert raw postings and return the number of new captures. Older captures never overwrite newer ones."""
        version = self._ledger.next_version()
        n_new = append_new_captures(
            self._ledger,
            batch.select(*CAPTURE_KEY, *TRACKED_COLUMNS, "ingest_date"),
            version,
        )
        if n_new and len(pending_versions := self._waiting()) >= self._rewrite_every:
            captures = self._ledger.read(pending_versions)
            self._table.write(
                _upsert_captures(
                    self._table.newest_parts(self._table.parts_of(captures)), captures
                ),
                version,
            )
        log.info("%d new captures upserted", n_new)
        return n_new

    def read(self) -> DataFrame:
        """Return one row per posting, reflecting all upserts so far."""
        snapshot = self._table.newest_parts()
        pending_versions = self._waiting()
        return (
            _upsert_captures(snapshot, self._ledger.read(pending_versions))
            if pending_versions
            else snapshot
        )

    def _waiting(self) -> range:
        """Return the ledger versions not yet merged into the table. Table version N covers ledger versions through N."""
        return range(self._table.next_version(), self._ledger.next_version())


def _upsert_captures(target: DataFrame, captures: DataFrame) -> DataFrame:
    updates = captures.withColumnRenamed("ingest_date", "first_ingest_date").withColumn(
        "n_captures", F.lit(1)
    )
    merged = (
        target.unionByName(updates)
        .groupBy("job_id")
        .agg(
            F.max_by(F.struct("collected_at", *TRACKED_COLUMNS), "collected_at").alias(
                "newest"
            ),
            F.min("first_ingest_date").alias("first_ingest_date"),
            F.sum("n_captures").alias("n_captures"),
        )
    )
    return merged.select("job_id", "newest.*", "first_ingest_date", "n_captures")


def postings_upsert_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert postings into an empty table, one batch per ingest year, and return the final state."""
    postings = load(spark, sf_dir, "job_postings")
    current = CurrentPostings(spark, new_temp_path(spark, "postings"))
    for year in sorted(postings.agg(F.collect_set(F.year("ingest_date"))).first()[0]):
        current.upsert(
            postings.where(
                F.col("ingest_date").between(date(year, 1, 1), date(year, 12, 31))
            )
        )
    return current.read()
