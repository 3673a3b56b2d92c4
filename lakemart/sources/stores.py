"""Storage backends for publishing and serving the marts. Each write overwrites a named table in full."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.sources import files
from lakemart.sources.lake import replace_partition


class TableStore(Protocol):
    """Common interface of :class:`ParquetStore` and :class:`lakemart.sources.jdbc.Database`."""

    def replace(self, name: str, df: DataFrame) -> int:
        """Overwrite the table and return the row count. A failed write leaves the existing data intact."""

    def read(self, name: str) -> DataFrame:
        """Read the whole table."""

    def read_matching(self, name: str, column: str, value: str) -> DataFrame:
        """Read the rows where ``column`` exactly matches ``value``."""

    def holds(self, name: str) -> bool:
        """Return whether the table exists."""


@dataclass(frozen=True)
class ParquetStore:
    """Table store with one Parquet directory per table under a common root.

    Data is written to the single partition ``edition=current``, because Spark swaps in an overwritten partition on
    commit, whereas a full table overwrite deletes the existing data first.
    """

    spark: SparkSession
    root: str

    def replace(self, name: str, df: DataFrame) -> int:
        """Overwrite the table and return the row count. A failed write leaves the existing data intact."""
        return replace_partition(df, f"{self.root}/{name}", {"edition": "current"})

    def read(self, name: str) -> DataFrame:
        """Read the whole table."""
        return self.spark.read.parquet(self._folder(name))

    def read_matching(self, name: str, column: str, value: str) -> DataFrame:
        """Read the rows where ``column`` exactly matches ``value``."""
        return self.read(name).where(F.col(column) == value)

    def holds(self, name: str) -> bool:
        """Return whether the table exists."""
        return files.exists(self.spark, self._folder(name))

    def _folder(self, name: str) -> str:
        return f"{self.root}/{name}/edition=current"
