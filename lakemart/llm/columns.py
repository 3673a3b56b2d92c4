"""Helpers for adding result columns to a DataFrame while handling column name collisions and nulls."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.operators.joins import join_lookup
from lakemart.sources.workspace import unique_name


def sanitized_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string, and invalid UTF-8 with the Unicode replacement character."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def document_key() -> Column:
    """Build a document key that tolerates null or duplicate ids. Rows share a key only if both id and text match."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(sanitized_text()).alias("version"),
    )


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    temp_col = unique_name("fields")
    return _flatten_struct(df.withColumn(temp_col, fields), temp_col)


def unpack_row(df: DataFrame, fields: Column) -> DataFrame:
    """Restore the original columns from the ``row`` struct and add each field of ``fields`` as a column."""
    temp_col = unique_name("fields")
    return _flatten_struct(
        df.withColumn(temp_col, fields).select("row.*", temp_col), temp_col
    )


def with_lookup(
    df: DataFrame, key: Column, lookup: DataFrame, fields: Column
) -> DataFrame:
    """Left-join a lookup table on its ``key`` column and add each field of ``fields`` as a column.

    ``fields`` can reference lookup columns by name and input columns as ``row.<name>``. The input is not shuffled
    if the lookup is small enough to broadcast.
    """
    return unpack_row(
        join_lookup(
            df.select(F.struct("*").alias("row"), key.alias("key")), lookup, ["key"]
        ),
        fields,
    )


def filter_by_verdict(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter documents by a ``condition`` on the output of ``operator``, returning only their original columns."""
    return (
        operator(docs.select("doc_id", "text", F.struct("*").alias("row")))
        .where(condition)
        .select("row.*")
    )


def _flatten_struct(df: DataFrame, column: str) -> DataFrame:
    return df.withColumns(
        {field: F.col(column)[field] for field in df.schema[column].dataType.names}
    ).drop(column)
