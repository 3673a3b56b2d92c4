"""Shared model utilities: the time-based train/test split, and bounded-size MLlib vectors built in the JVM."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakemart.history.current import CAPTURE_KEY
from lakemart.operators.joins import fits_broadcast
from lakemart.operators.ranking import greatest_per_key
from lakemart.sources.tables import repartition_small_table
from lakemart.sources.workspace import materialize

# The built-in queries train on rows collected before this date and are evaluated on the rest.
DEFAULT_CUTOFF = date(2024, 7, 1)
SEED = 7


def latest_captures(postings: DataFrame, columns: Sequence[Column | str]) -> DataFrame:
    """Deduplicate postings to their latest capture and select ``columns``. The result is cheap to read repeatedly.

    Few postings have duplicates. These are detected from ``job_id`` alone, and if their ids can be broadcast, only
    their rows are shuffled and materialized.
    """
    captures = repartition_small_table(postings.select(*CAPTURE_KEY, *columns))
    dup_ids = materialize(
        postings.groupBy("job_id").count().where("count > 1").select("job_id"),
        "repeated",
    )
    if not fits_broadcast(dup_ids):
        return materialize(
            greatest_per_key(captures, ["job_id"], ["collected_at"]), "latest"
        )
    unique, duplicates = (
        captures.join(F.broadcast(dup_ids), "job_id", how)
        for how in ("left_anti", "left_semi")
    )
    return unique.union(
        materialize(
            greatest_per_key(duplicates, ["job_id"], ["collected_at"]), "latest"
        )
    )


def collected_before(cutoff: date) -> Column:
    """Return whether a row was collected before the start of the cutoff date."""
    return F.col("collected_at") < F.lit(cutoff).cast("timestamp_ntz")


def collect_sparse_vector(index: Column, value: Column, size: int) -> Column:
    """Aggregate a group's entries into a sparse vector. Expects at most ``size`` entries, with unique indices."""
    entries = F.sort_array(
        F.collect_list(F.struct(index.alias("index"), value.alias("value")))
    )
    return to_sparse_vector(entries["index"], entries["value"], size)


def to_sparse_vector(indices: Column, values: Column, size: int) -> Column:
    """Build a sparse vector from an array of ascending indices and a matching array of values."""
    # No built-in function creates a sparse vector, but Spark can parse one from JSON in the VectorUDT storage layout.
    header = (F.lit(0).alias("type"), F.lit(size).alias("size"))
    layout = F.struct(*header, indices.alias("indices"), values.alias("values"))
    return F.from_json(
        F.to_json(F.struct(layout.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]
