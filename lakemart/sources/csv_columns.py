"""Parsing of CSV records into columns, by position or by each file's header, with type inference."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructType

from lakemart.functions import csv_text
from lakemart.functions.parsing import (
    DECIMAL_PATTERN,
    evaluate_once,
    is_full_match,
    parse_integer,
)
from lakemart.operators.joins import join_summary, join_lookup
from lakemart.sources.workspace import materialize

log = logging.getLogger(__name__)

# Ordered from narrowest to widest: each type can hold every value of the preceding types.
INFERRED_TYPES = ("int", "bigint", "double", "string")
INT_RANGE = (-(2**31), 2**31 - 1)
# Above this many distinct column names, the files are assumed to have no headers and are rejected.
MAX_COLUMNS = 20_000


class DiscoveredColumn(NamedTuple):
    """A column found in the CSV headers, identified by ``key`` and ``occurrence`` regardless of its position."""

    # The lowercase cleaned name, and the 1-based index among fields with that name in the same header.
    key: str
    occurrence: int
    # The unique column name in the output table.
    name: str


def parse_by_position(
    records: DataFrame, schema: str, passthrough: Sequence[str] = ()
) -> DataFrame:
    """Parse ``record`` into the schema's columns by position, retaining the ``passthrough`` columns.

    Missing, empty and uncastable fields become null. Extra fields are dropped, but records never are.
    """
    parsed = records.select(
        evaluate_once(csv_text.fields("record")).alias("fields"), *passthrough
    )
    columns = enumerate(StructType.fromDDL(schema))
    return parsed.select(
        *(_cast_text(_field(F.lit(i)), c.dataType).alias(c.name) for i, c in columns),
        *passthrough,
    )


def parse_by_header(
    records: DataFrame,
    headers: DataFrame,
    passthrough: Sequence[str] = (),
    reserved: Sequence[str] = (),
) -> tuple[DataFrame, list[DiscoveredColumn]]:
    """Parse ``record`` into a string column for each name in any header; return the DataFrame and those columns.

    ``headers`` holds the ``header`` of each ``file_name``. Columns missing from a file are null, and extra fields
    are dropped. Names that collide within a header, or with ``passthrough`` or ``reserved``, get a numeric suffix
    and are logged.
    """
    headers = materialize(headers.select("file_name", "header").dropna(), "headers")
    distinct_headers = headers.groupBy("header").agg(
        F.min("file_name").alias("file_name"), F.count("*").alias("n_files")
    )
    named_fields = materialize(header_fields(distinct_headers), "header_fields")
    columns = _name_columns(named_fields, [*passthrough, *reserved])
    position_map = F.map_from_entries(
        F.collect_list(F.struct(F.concat_ws(":", "occurrence", "key"), "place"))
    )
    positions = named_fields.groupBy("header").agg(position_map.alias("place_of"))
    position_exprs = (
        F.try_element_at("place_of", F.lit(f"{c.occurrence}:{c.key}")) for c in columns
    )
    positions = positions.select(
        "header", F.array(*position_exprs).cast("array<int>").alias("places")
    )
    if len(layouts := positions.select("places").distinct().take(2)) == 1:
        with_positions = records.withColumn("places", F.lit(layouts[0].places))
    else:
        positions_by_file = materialize(
            join_summary(headers, positions, ["header"]).drop("header"), "places"
        )
        with_positions = join_lookup(records, positions_by_file, ["file_name"])
    parsed = with_positions.select(
        evaluate_once(csv_text.fields("record")).alias("fields"), "places", *passthrough
    )
    return (
        parsed.select(
            *passthrough,
            *(_field(F.col("places")[i]).alias(c.name) for i, c in enumerate(columns)),
        ),
        columns,
    )


def header_fields(headers: DataFrame) -> DataFrame:
    """Explode each ``header`` into one row per field, with ``place``, ``clean_name``, ``key`` and ``occurrence``."""
    fields = headers.select(
        "*", F.posexplode(csv_text.fields("header")).alias("place", "field")
    )
    cleaned = fields.withColumn(
        "clean_name", csv_text.clean_header(csv_text.unquote(F.col("field")))
    ).drop("field")
    name_window = Window.partitionBy("file_name", "key").orderBy("place")
    return cleaned.withColumn("key", F.lower("clean_name")).withColumn(
        "occurrence", F.row_number().over(name_window)
    )


def narrowest_type_index(text: Column) -> Column:
    """Return the ``INFERRED_TYPES`` index of the narrowest type that fits the string, or null for null input."""
    integer = parse_integer(text)
    return (
        F.when(~is_full_match(text, DECIMAL_PATTERN), INFERRED_TYPES.index("string"))
        .when(integer.between(*INT_RANGE), INFERRED_TYPES.index("int"))
        .when(integer.isNotNull(), INFERRED_TYPES.index("bigint"))
        .when(text.isNotNull(), INFERRED_TYPES.index("double"))
    )


def with_inferred_types(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Cast each named string column to the narrowest type that fits all its values, inferred in a single pass."""
    type_indices = (
        df.agg(*(F.max(narrowest_type_index(column(name))) for name in names)).first()
        if names
        else ()
    )
    types = {
        name: INFERRED_TYPES[index]
        for name, index in zip(names, type_indices)
        if index is not None
    }
    return df.withColumns(
        {name: column(name).cast(data_type) for name, data_type in types.items()}
    )


def with_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast string columns to the schema, matching names case-insensitively. Missing columns are null."""
    by_name = {name.lower(): column(name) for name in df.columns}
    null_col = F.lit(None).cast("string")
    target_schema = StructType.fromDDL(schema)
    return df.select(
        *(
            _cast_text(by_name.get(c.name.lower(), null_col), c.dataType).alias(c.name)
            for c in target_schema
        )
    )


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def _field(position: Column) -> Column:
    return csv_text.value(F.get("fields", position))


def _cast_text(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return parse_integer(text, data_type.simpleString())
    return text.try_cast(data_type)


def _name_columns(
    named_fields: DataFrame, reserved: Sequence[str]
) -> list[DiscoveredColumn]:
    aggs = (
        F.min("place").alias("place"),
        F.min("clean_name"),
        F.min("file_name"),
        F.sum("n_files"),
    )
    rows = (
        named_fields.groupBy("key", "occurrence")
        .agg(*aggs)
        .orderBy("occurrence", "place", "key")
        .take(MAX_COLUMNS + 1)
    )
    if len(rows) > MAX_COLUMNS:
        raise ValueError(f"the headers hold more than {MAX_COLUMNS} different names")
    columns = []
    used_names = {name.lower() for name in reserved}
    for key, occurrence, _, clean_name, file_name, n_files in rows:
        # Removing special characters can leave leading or trailing whitespace, which column names must not have.
        name = base_name = clean_name.strip() or "unnamed"
        suffix = max(occurrence, 2)
        while name.lower() in used_names:
            name, suffix = f"{base_name}_{suffix}", suffix + 1
        if name != clean_name:
            log.warning(
                "%r clashes in %d files, such as %s, and is stored as %s",
                clean_name,
                n_files,
                file_name,
                name,
            )
        used_names.add(name.lower())
        columns.append(DiscoveredColumn(key, occurrence, name))
    return columns
