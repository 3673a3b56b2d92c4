"""Day-partitioned tables registered in the session's catalog."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.sources.lake import DAY_COLUMNS


def publish_day(
    df: DataFrame, table_name: str, day: date, location: str | None = None
) -> None:
    """Write the DataFrame to one daily partition of a catalog table, overwriting the partition if it exists.

    The table is created on first use, at ``location`` if given and otherwise in the session's warehouse directory.
    """
    spark = df.sparkSession
    df = df.drop(*DAY_COLUMNS)
    if not spark.catalog.tableExists(table_name):
        empty_df = df.limit(0).withColumns({column: F.lit(0) for column in DAY_COLUMNS})
        options = {"path": location} if location else {}
        empty_df.write.saveAsTable(
            table_name, format="parquet", partitionBy=list(DAY_COLUMNS), **options
        )
    partition_spec = f"year = {day.year}, month = {day.month}, day = {day.day}"
    spark.sql(
        f"INSERT OVERWRITE IDENTIFIER(:name) PARTITION ({partition_spec}) BY NAME SELECT * FROM {{rows}}",
        args={"name": table_name},
        rows=df,
    )
