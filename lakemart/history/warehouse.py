"""Star schema of valid job postings, with surrogate keys that stay stable across loads.

All four tables are append-only. Dimensions are loaded before facts, so an interrupted load leaves at worst
unreferenced dimension members and is safe to rerun.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.text import upper_key
from lakemart.history.current import (
    CAPTURE_KEY,
    append_new_captures,
    open_capture_ledger,
)
from lakemart.operators.joins import join_lookup
from lakemart.operators.ordered import numbered
from lakemart.plans.rules import valid_postings
from lakemart.plans.runs import step
from lakemart.sources.tables import load
from lakemart.sources.versions import VersionedTable
from lakemart.sources.workspace import materialize, new_temp_path, drop_materialized

log = logging.getLogger(__name__)

# Maps each dimension's surrogate key to {dimension column: source column in the postings}.
DIMENSIONS = {
    "title_key": {"title": "job_title"},
    "employer_key": {"employer": "company"},
    "place_key": {"join_country": "country", "town": "location"},
}
_MEASURES_SCHEMA = "job_id bigint, collected_at timestamp_ntz, ingest_date date, posting_date date, work_type string"


class Warehouse:
    """A fact table with one row per capture, plus title, employer and place dimensions that store blanks as null."""

    def __init__(self, spark: SparkSession, root: str):
        keys_schema = ", ".join(f"{key} bigint" for key in DIMENSIONS)
        self.facts = open_capture_ledger(
            spark, f"{root}/facts", f"{_MEASURES_SCHEMA}, {keys_schema}"
        )
        self.dimensions = {}
        for key, columns in DIMENSIONS.items():
            schema = ", ".join(
                [f"{key} bigint", *(f"{name} string" for name in columns)]
            )
            self.dimensions[key] = VersionedTable(
                spark, f"{root}/{key.removesuffix('_key')}", schema
            )

    def load(self, postings: DataFrame) -> int:
        """Append new valid captures and any new dimension members. Return the number of fact rows added."""
        with step("warehouse load"):
            source_cols = {
                name: source
                for columns in DIMENSIONS.values()
                for name, source in columns.items()
            }
            dim_cols = (
                F.nullif(upper_key(source), F.lit("")).alias(name)
                for name, source in source_cols.items()
            )
            measures = (
                *CAPTURE_KEY,
                "ingest_date",
                F.col("job_posting_date").alias("posting_date"),
                "work_type",
            )
            facts = staged = materialize(
                valid_postings(postings).select(*measures, *dim_cols), "load"
            )
            for key, columns in DIMENSIONS.items():
                self._add_members(key, staged.select(*columns))
                # A struct join key makes the join null-safe.
                lookup = (
                    self.dimensions[key]
                    .all()
                    .select(key, F.struct(*columns).alias("member"))
                )
                facts = join_lookup(
                    facts.withColumn("member", F.struct(*columns)), lookup, ["member"]
                )
                facts = facts.drop("member", *columns)
            n_new = append_new_captures(self.facts, facts, self.facts.next_version())
            drop_materialized(staged)
            log.info("%d new facts", n_new)
        return n_new

    def check(self) -> None:
        """Check referential integrity: raise unless every fact matches exactly one row in each dimension."""
        key_rows = (
            self.facts.all()
            .unpivot([], list(DIMENSIONS), "dimension", "key")
            .withColumn("n_members", F.lit(0))
        )
        for key, table in self.dimensions.items():
            key_rows = key_rows.union(table.all().select(F.lit(key), key, F.lit(1)))
        violation = (
            key_rows.groupBy("dimension", "key")
            .agg(F.sum("n_members").alias("n"))
            .where("n != 1")
            .first()
        )
        if violation:
            raise RuntimeError(
                f"{violation.dimension} {violation.key} has {violation.n} members"
            )

    def read(self) -> DataFrame:
        """Return the facts with the keys and attributes of each dimension."""
        df = self.facts.all()
        for key, table in self.dimensions.items():
            df = join_lookup(df, table.all(), [key], "inner")
        dim_cols = (
            name for key, columns in DIMENSIONS.items() for name in (key, *columns)
        )
        return df.select(*CAPTURE_KEY, "posting_date", "work_type", *dim_cols)

    def _add_members(self, key: str, members: DataFrame) -> None:
        table = self.dimensions[key]
        existing = table.all()
        new_df = materialize(members.distinct().subtract(existing.drop(key)), "members")
        max_key = F.coalesce(existing.agg(F.max(key)).scalar(), F.lit(0))
        table.write(
            numbered(new_df, new_df.columns, key).withColumn(key, F.col(key) + max_key),
            table.next_version(),
        )
        drop_materialized(new_df)


def warehouse_star_load(
    spark: SparkSession, sf_dir: str, second_load: date = date(2024, 1, 1)
) -> DataFrame:
    """Load postings in two batches split at ``second_load``, validate the keys, and return the denormalised facts."""
    postings = load(spark, sf_dir, "job_postings")
    warehouse = Warehouse(spark, new_temp_path(spark, "warehouse"))
    is_first_batch = F.col("ingest_date") < F.lit(second_load)
    warehouse.load(postings.where(is_first_batch))
    warehouse.load(postings.where(~is_first_batch))
    warehouse.check()
    return warehouse.read()
