"""Upserts and point-in-time lookups for published revisions of the jobseeker series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.text import upper_key
from lakemart.history.current import CAPTURE_KEY
from lakemart.operators.asof import join_as_of
from lakemart.operators.joins import join_summary
from lakemart.operators.ranking import greatest_per_key
from lakemart.plans.rules import all_ages_figures
from lakemart.sources.tables import load
from lakemart.sources.versions import VersionedTable
from lakemart.sources.workspace import new_temp_path

CELL_KEY = ("date_periode", "join_country", "categorie", "sexe", "tranche_age")
# Among releases with the same cell key, the one that sorts last on these columns takes precedence.
PRECEDENCE_COLUMNS = ("published_at", "release_id")

_REVISION_COLUMNS = (*PRECEDENCE_COLUMNS, "nb_demandeurs", "action")
_SCHEMA = ", ".join(f"{name} string" for name in CELL_KEY) + (
    ", nb_demandeurs string, release_id bigint, action string, published_at timestamp_ntz"
)


class RevisedSeries:
    """The stored jobseeker series. Each row records its source release, so duplicate or older releases are ignored."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = VersionedTable(spark, root, _SCHEMA)

    def store(self, series: DataFrame) -> None:
        """Reinitialise the table from a raw series, marking every row as ``kept``."""
        revision_defaults = {
            "release_id": F.lit(None).cast("bigint"),
            "action": F.lit("kept"),
            "published_at": F.lit(None).cast("timestamp_ntz"),
        }
        self._commit(_select_with_cell_key(series).withColumns(revision_defaults))

    def merge(self, releases: DataFrame) -> None:
        """Upsert the figure from the latest release for each cell key."""
        self._commit(merge_releases(self.read(), releases))

    def read(self) -> DataFrame:
        """Return the current rows. ``action`` records whether each was ``kept``, ``updated`` or ``inserted``."""
        return self._table.latest()

    def _commit(self, df: DataFrame) -> None:
        self._table.write(df, self._table.next_version())


def merge_releases(target: DataFrame, releases: DataFrame) -> DataFrame:
    """Upsert raw releases into the rows of a :class:`RevisedSeries`, ignoring releases with a null in the cell key."""
    latest_releases = greatest_per_key(
        _select_with_cell_key(releases, *PRECEDENCE_COLUMNS).dropna(
            subset=list(CELL_KEY)
        ),
        CELL_KEY,
        PRECEDENCE_COLUMNS,
    )
    updates = latest_releases.withColumn("action", F.lit("updated")).select(
        *CELL_KEY, F.struct(*_REVISION_COLUMNS).alias("update")
    )
    is_newer = F.struct(*(f"update.{name}" for name in PRECEDENCE_COLUMNS)) > F.struct(
        *PRECEDENCE_COLUMNS
    )
    revised = F.when(is_newer, F.col("update")).otherwise(F.struct(*_REVISION_COLUMNS))
    existing = (
        join_summary(target, updates, CELL_KEY)
        .withColumn("revised", revised)
        .select(*CELL_KEY, "revised.*")
    )
    inserts = latest_releases.join(
        target.select(*CELL_KEY).distinct(), list(CELL_KEY), "left_anti"
    )
    return existing.unionByName(inserts.withColumn("action", F.lit("inserted")))


def join_figures_asof(postings: DataFrame, releases: DataFrame) -> DataFrame:
    """Join each capture to its country's figure for the latest quarter published as of the capture time.

    The latest revision of that quarter is used; a later revision of an older quarter does not override it.
    """
    figure = F.struct("date_periode", *PRECEDENCE_COLUMNS, "nb_demandeurs").alias(
        "figure"
    )
    published_figures = all_ages_figures(releases).select(
        "join_country", F.col("published_at").alias("collected_at"), figure
    )
    captures = postings.select(
        *CAPTURE_KEY, upper_key("country").alias("join_country")
    ).distinct()
    joined = join_as_of(
        captures, published_figures, "join_country", "collected_at", "figure"
    )
    return joined.select(
        *CAPTURE_KEY, "figure.release_id", "figure.date_periode", "figure.nb_demandeurs"
    )


def _select_with_cell_key(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.withColumn("join_country", upper_key("champ")).select(
        *CELL_KEY, "nb_demandeurs", *extra_cols
    )


def series_release_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the series, merge in all published revisions and new quarters, and return the result."""
    series = RevisedSeries(spark, new_temp_path(spark, "series"))
    series.store(load(spark, sf_dir, "jobseeker_series"))
    series.merge(load(spark, sf_dir, "series_releases"))
    return series.read().drop("published_at")


def postings_asof_indicator(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each capture with the latest jobseeker figure published as of its capture time, avoiding look-ahead bias."""
    return join_figures_asof(
        load(spark, sf_dir, "job_postings"), load(spark, sf_dir, "series_releases")
    )
