"""Row counts that ride on a write instead of costing a job of their own."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, DataFrameWriter, Observation
from pyspark.sql import functions as F


def write_and_count(
    rows: DataFrame,
    save: Callable[[DataFrameWriter], None],
    constants: Mapping[str, str] | None = None,
) -> int:
    """Call ``save`` with a writer of the rows and return how many rows it wrote.

    ``constants`` are columns to set to one value in all rows. They are set after the count, as only there does the
    planner see that they are constant. Otherwise a writer that partitions by them would sort all its rows first.
    """
    seen = Observation()
    counted = rows.observe(seen, F.count("*").alias("n_rows"))
    for name, value in (constants or {}).items():
        counted = counted.withColumn(name, F.lit(value))
    save(counted.write)
    return seen.get["n_rows"]
