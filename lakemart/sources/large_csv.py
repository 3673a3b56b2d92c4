"""Parallel reader for CSV files whose quoted fields contain line breaks.

A file block starts either between records or inside a quoted field, and the block alone does not reveal which. The
first pass parses each block speculatively from both states, recording the end state and the lines before the first
record boundary. Chaining these summaries resolves each block's actual start state and the text that completes its
last record. The second pass then splits the blocks independently. Only those boundary lines are shuffled or stored.
"""

import sys
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.operators.joins import fits_broadcast
from lakemart.sources.csv_columns import parse_by_header, with_schema
from lakemart.sources.lake import DAY_COLUMNS
from lakemart.sources.workspace import materialize, supersede

# Maximum size of the leading lines buffered per block in the first pass. If required lines exceed it, the pass is
# retried with a 16x larger limit.
FIRST_RECORD_BYTES = 1 << 18

_FIRST_RECORD_ARROW_TYPE = pa.struct(
    {"text": pa.binary(), "is_closed": pa.bool_(), "ends_inside": pa.bool_()}
)
_FIRST_RECORD_SPARK_TYPE = (
    "struct<text: binary, is_closed: boolean, ends_inside: boolean>"
)
_BLOCK_SUMMARY_SCHEMA = f"file_name string, start bigint, first_line bigint, outside {_FIRST_RECORD_SPARK_TYPE}, inside {_FIRST_RECORD_SPARK_TYPE}"
_PLAN_COLUMNS = ("starts_inside", "skips_opening", "completion")
_QUOTE, _COMMA, _CARRIAGE_RETURN, _LINE_FEED = b'",\r\n'

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_large_csv(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read CSV files with one task per block, parsing each file against its own header.

    Columns are strings, as returned by :func:`lakemart.sources.csv_columns.parse_by_header`. If given, ``schema``
    selects columns by name and casts them.
    """
    df, _ = parse_by_header(*split_files(spark, path), reserved=DAY_COLUMNS)
    return with_schema(df, schema) if schema else df


def split_files(
    spark: SparkSession, path: str, opening_bytes: int = FIRST_RECORD_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Split CSV files into non-empty data records ``(file_name, record)`` and headers ``(file_name, header)``.

    An opening quote is only recognised at the start of a field. Raises ValueError if a file ends inside quotes.
    """
    lines = _read_lines(spark, path)
    blocks = _plan_blocks(lines, opening_bytes)
    # Blocks omitted from the plan start on a record boundary, with the header if they are first in their file.
    non_default_blocks = blocks.where(
        "starts_inside OR completion IS NOT NULL OR skips_opening != (start = 0)"
    )
    plan = non_default_blocks.selectExpr(
        "file_name AS file", "start AS block", "first_line", *_PLAN_COLUMNS
    )
    join_condition = F.expr(
        "file_name = file AND start = block AND line_no <= first_line"
    )
    if fits_broadcast(plan):
        joined_df = lines.join(F.broadcast(plan), join_condition, "left")
    else:
        joined_df = lines.join(plan, join_condition, "left").sortWithinPartitions(
            "line_no"
        )
    records = joined_df.select(*lines.columns, *_PLAN_COLUMNS).mapInArrow(
        _split_blocks, "file_name string, record binary"
    )
    record, header = (
        _strip_line_ending(F.col(name)).alias(name) for name in ("record", "header")
    )
    return (
        records.select("file_name", record).where("record != ''"),
        blocks.select("file_name", header).dropna(),
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line_no"),
        F.concat(F.col("value").cast("binary"), F.lit(b"\n")).alias("text"),
    )
    # Pin the input splits via the JVM RDD. Otherwise each query recomputes them from the current config and executors.
    return DataFrame(
        spark._jsparkSession.createDataFrame(lines._jdf.rdd(), lines._jdf.schema()),
        spark,
    )


def _strip_line_ending(data: Column) -> Column:
    is_crlf = F.endswith(data, F.lit(b"\r\n"))
    return F.substring(data, 1, F.length(data) - F.when(is_crlf, 2).otherwise(1)).cast(
        "string"
    )


def _plan_blocks(lines: DataFrame, opening_bytes: int) -> DataFrame:
    summaries = materialize(
        lines.mapInArrow(
            partial(_summarize_blocks, room=opening_bytes), _BLOCK_SUMMARY_SCHEMA
        ),
        "notes",
    )
    blocks = supersede(summaries, _resolve_block_states(summaries), "blocks")
    unterminated_file, exceeds_limit = blocks.selectExpr(
        "min(file_name) FILTER (WHERE is_unclosed)", "any(lacks_text)"
    ).first()
    if unterminated_file:
        raise ValueError(f"{unterminated_file} ends inside a quoted field")
    return _plan_blocks(lines, 16 * opening_bytes) if exceeds_limit else blocks


def _resolve_block_states(summaries: DataFrame) -> DataFrame:
    """Resolve each block's start state, the ``completion`` of its last record, and any ``header`` starting in it."""
    file_window = Window.partitionBy("file_name").orderBy("start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    # A block preserves the quote state, toggles it, or resets it to a value independent of the start state.
    toggles = F.col("outside.ends_inside").cast("int")
    is_reset = F.col("outside.ends_inside") == F.col("inside.ends_inside")
    toggle_counts = summaries.withColumn(
        "n_flips", F.coalesce(F.sum(toggles).over(preceding_window), F.lit(0))
    )
    count_at_reset = F.coalesce(
        F.last(F.when(is_reset, F.col("n_flips")), ignorenulls=True).over(
            preceding_window
        ),
        F.lit(0),
    )
    states = toggle_counts.withColumn(
        "starts_inside", (F.col("n_flips") - count_at_reset) % 2 == 1
    )
    resolved_df = states.withColumn(
        "own",
        F.when(F.col("starts_inside"), F.col("inside")).otherwise(F.col("outside")),
    )
    has_record = F.col("own.text").isNull() | (F.length("own.text") > 0)
    blocks = resolved_df.select(
        "file_name",
        "start",
        "first_line",
        "starts_inside",
        "own.*",
        has_record.alias("has_record"),
    )

    # Consecutive blocks that continue the same record form a run, whose text completes the preceding block.
    is_run_start = ~F.col("starts_inside") | F.lag(
        F.col("is_closed") | ~F.col("starts_inside"), 1, True
    ).over(file_window)
    flagged_df = blocks.withColumns(
        {
            "opens_run": is_run_start,
            "has_header": F.col("has_record")
            & (F.count_if("has_record").over(file_window) == 1),
        }
    )
    runs = flagged_df.withColumn("run", F.count_if("opens_run").over(file_window))
    run_window = Window.partitionBy("file_name", "run").orderBy("start")
    full_run_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    fragments = F.collect_list(F.col("text").cast("string")).over(full_run_window)
    concatenated_df = runs.withColumn(
        "rest",
        F.when(
            F.col("opens_run") & F.col("starts_inside"), F.array_join(fragments, "")
        ),
    )
    completion = F.lead(F.col("rest").cast("binary")).over(file_window)
    header = F.when(F.col("is_closed"), F.col("text")).otherwise(
        F.concat("text", completion)
    )
    skip_first_record = F.col("starts_inside") | F.col("has_header")
    return concatenated_df.select(
        "file_name",
        "start",
        "first_line",
        "starts_inside",
        skip_first_record.alias("skips_opening"),
        completion.alias("completion"),
        F.when(F.col("has_header"), header).alias("header"),
        (skip_first_record & F.col("text").isNull()).alias("lacks_text"),
        (F.col("ends_inside") & F.lead("start").over(file_window).isNull()).alias(
            "is_unclosed"
        ),
    )


def _group_by_block(batches: Iterator[pa.RecordBatch]):
    """Group consecutive lines by ``(file_name, start)``."""

    def iter_chunks():
        for batch in batches:
            file_ids = batch["file_name"].dictionary_encode().indices.to_numpy()
            starts = batch["start"].to_numpy()
            boundaries = [
                0,
                *(np.flatnonzero(np.diff(file_ids) | np.diff(starts)) + 1),
                len(batch),
            ]
            yield from (
                batch[begin:end] for begin, end in zip(boundaries, boundaries[1:])
            )

    return groupby(
        iter_chunks(),
        lambda chunk: (chunk["file_name"][0].as_py(), chunk["start"][0].as_py()),
    )


def _get_bytes_and_offsets(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines = lines.cast(pa.large_binary())
    offsets = np.frombuffer(
        lines.buffers()[1], np.int64, len(lines) + 1, 8 * lines.offset
    )
    return (
        np.frombuffer(lines.buffers()[2], np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _ends_in_quotes(
    data: np.ndarray, offsets: np.ndarray, starts_in_quotes: bool
) -> np.ndarray:
    """Return a boolean mask of the lines that end inside a quoted field.

    Only odd-length runs of quotes affect the state. At the start of a field, such a run toggles it. Anywhere else the
    run either closes the field or is literal text, so the resulting state is always unquoted.
    """
    quote_positions = np.flatnonzero(data == _QUOTE)
    run_starts = np.flatnonzero(np.diff(quote_positions, prepend=-2) != 1)
    odd_runs = quote_positions[
        run_starts[np.diff(run_starts, append=len(quote_positions)) % 2 == 1]
    ]
    toggles = (data[odd_runs - 1] == _COMMA) | (data[odd_runs - 1] == _LINE_FEED)
    toggle_counts = np.cumsum(np.append(starts_in_quotes, toggles))
    count_at_reset = np.maximum.accumulate(
        np.where(np.append(True, toggles), 0, toggle_counts)
    )
    return ((toggle_counts - count_at_reset) % 2 == 1)[
        np.searchsorted(odd_runs, offsets[1:])
    ]


def _summarize_blocks(
    batches: Iterator[pa.RecordBatch], room: int
) -> Iterator[pa.RecordBatch]:
    for (file_name, start), chunks in _group_by_block(batches):
        first_line, states = None, [
            {"text": b"", "is_closed": False, "ends_inside": in_quotes}
            for in_quotes in (False, True)
        ]
        for chunk in chunks:
            first_line = (
                chunk["line_no"][0].as_py() if first_line is None else first_line
            )
            for state in states:
                _advance_parse_state(
                    state, *_get_bytes_and_offsets(chunk["text"]), room
                )
        columns = [
            [file_name],
            [start],
            [first_line],
            *(pa.array([state], _FIRST_RECORD_ARROW_TYPE) for state in states),
        ]
        yield pa.record_batch(
            columns, ["file_name", "start", "first_line", "outside", "inside"]
        )


def _advance_parse_state(
    state: dict, data: np.ndarray, offsets: np.ndarray, room: int
) -> None:
    """Update one speculative parse state in place, skipping empty lines before the block's first record."""
    ends_in_quotes = _ends_in_quotes(data, offsets, state["ends_inside"])
    for i in range(len(ends_in_quotes)):
        if state["is_closed"] or state["text"] is None:
            break
        line = data[offsets[i] : offsets[i + 1]].tobytes()
        if ends_in_quotes[i] or line not in (b"\n", b"\r\n"):
            state["text"] = (
                state["text"] + line if len(state["text"]) + len(line) <= room else None
            )
            state["is_closed"] = not ends_in_quotes[i]
    state["ends_inside"] = bool(ends_in_quotes[-1])


def _split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (file_name, start), chunks in _group_by_block(batches):
        for records in _split_block(chunks, start):
            yield pa.record_batch(
                [pa.repeat(file_name, len(records)), records], ["file_name", "record"]
            )


def _split_block(chunks: Iterator[pa.RecordBatch], start: int) -> Iterator[pa.Array]:
    """Yield the records that start in a block. The block's plan, if any, is read from its first row."""
    pending, completion = [], None
    for chunk_index, chunk in enumerate(chunks):
        if not chunk_index:
            plan = chunk[:1].to_pylist()[0]
            in_quotes = bool(plan["starts_inside"])
            completion = plan["completion"]
            skip_first_record = (
                start == 0 if plan["skips_opening"] is None else plan["skips_opening"]
            )
        data, offsets = _get_bytes_and_offsets(chunk["text"])
        ends_in_quotes = _ends_in_quotes(data, offsets, in_quotes)
        is_empty = np.diff(offsets) == 1 + (data[offsets[:-1]] == _CARRIAGE_RETURN)
        precedes_header = skip_first_record & np.logical_and.accumulate(is_empty)
        record_ends = offsets[1:][~ends_in_quotes & ~precedes_header].astype(np.int32)
        in_quotes = ends_in_quotes[-1]
        if len(record_ends):
            if not skip_first_record:
                yield pa.array([b"".join([*pending, data[: record_ends[0]]])])
            yield pa.Array.from_buffers(
                pa.binary(),
                len(record_ends) - 1,
                [None, pa.py_buffer(record_ends), pa.py_buffer(data)],
            )
            pending = []
            skip_first_record = False
            data = data[record_ends[-1] :]
        pending.append(data.tobytes())
    if in_quotes and not skip_first_record:
        yield pa.array([b"".join([*pending, completion])])
