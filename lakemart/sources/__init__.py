"""Readers and writers: input tables, CSV, JDBC, day-partitioned Parquet, the catalog and intermediate storage."""
