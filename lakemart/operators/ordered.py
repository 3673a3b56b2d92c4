"""Window functions (lag, lead, row number, running max) that support keys too large for a single task.

Non-hot keys use a regular window. Rows with hot keys are range-partitioned into consecutive slices, and the window
runs within each slice. The state carried between slices is computed from one summary row per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lakemart.operators.joins import join_summary
from lakemart.operators.skew import find_hot_keys
from lakemart.sources.workspace import materialize

SLICE = "_slice"


class RunningWindow(NamedTuple):
    """A window function decomposed so that it can be evaluated across slices."""

    # Computes the slice-local value, given the window over the slice's rows.
    within: Callable[[WindowSpec], Column]
    # Aggregates a slice into its summary, given the sort key of its rows.
    summary: Callable[[Column], Column]
    # Computes the value carried into a slice, given the summaries and the window over them.
    carry: Callable[[Column, WindowSpec], Column]
    # Combines the slice-local value with the carried value, which may be null.
    combine: Callable[[Column, Column], Column]


def lag_struct(*columns: Column | str) -> RunningWindow:
    """Return the previous row's columns as a struct, or null for a key's first row."""
    value = F.struct(*columns)
    return RunningWindow(
        within=F.lag(value).over,
        summary=lambda sort_key: F.max_by(value, sort_key),
        carry=lambda summary, window: F.lag(summary).over(window),
        combine=F.coalesce,
    )


def lead_struct(*columns: Column | str) -> RunningWindow:
    """Return the next row's columns as a struct, or null for a key's last row."""
    value = F.struct(*columns)
    return RunningWindow(
        within=F.lead(value).over,
        summary=lambda sort_key: F.min_by(value, sort_key),
        carry=lambda summary, window: F.lead(summary).over(window),
        combine=F.coalesce,
    )


def row_number_in_key() -> RunningWindow:
    """Return the 1-based row number within each key."""
    return RunningWindow(
        within=lambda window: F.row_number().over(window).cast("long"),
        summary=lambda _: F.count("*"),
        carry=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        combine=lambda local_row_no, offset: local_row_no
        + F.coalesce(offset, F.lit(0)),
    )


def key_row_count() -> RunningWindow:
    """Return the total row count for each key."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return RunningWindow(
        within=lambda window: F.count("*").over(window.rowsBetween(*unbounded_frame)),
        summary=lambda _: F.count("*"),
        carry=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*unbounded_frame)
        ),
        combine=lambda local_count, total_count: F.coalesce(total_count, local_count),
    )


def running_max(value: Column) -> RunningWindow:
    """Return the maximum non-null value up to and including the current row."""
    return RunningWindow(
        within=lambda window: F.max(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        summary=lambda _: F.max(value),
        carry=lambda summary, window: F.max(summary).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        combine=F.greatest,
    )


@dataclass(frozen=True)
class OrderedRows:
    """Rows grouped by key, in ascending order of the ``order`` columns. Created by :func:`order_within_keys`."""

    keys: Sequence[str]
    order: Sequence[str]
    # Rows with non-hot keys.
    whole: DataFrame
    # Rows with hot keys, each tagged with its ``SLICE``.
    sliced: DataFrame | None = None

    def scan(self, **window_funcs: RunningWindow) -> "OrderedRows":
        """Add a column for each window function."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        non_hot_df = self.whole.withColumns(
            {name: func.within(window) for name, func in window_funcs.items()}
        )
        return replace(
            self,
            whole=non_hot_df,
            sliced=None if self.sliced is None else self._scan_slices(window_funcs),
        )

    def where(self, condition: Column) -> "OrderedRows":
        """Filter the rows. Later scans see only the matching rows and need no additional shuffle."""
        sliced_df = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, whole=self.whole.where(condition), sliced=sliced_df)

    def rows(self) -> DataFrame:
        """Return all rows as one DataFrame, including the columns added so far."""
        return (
            self.whole
            if self.sliced is None
            else self.whole.unionByName(self.sliced.drop(SLICE))
        )

    def _scan_slices(self, window_funcs: dict[str, RunningWindow]) -> DataFrame:
        slice_key = [*self.keys, SLICE]
        sort_key = F.struct(*self.order)
        slices = self.sliced.groupBy(*slice_key)
        summaries = slices.agg(
            *(func.summary(sort_key).alias(name) for name, func in window_funcs.items())
        )
        summary_window = Window.partitionBy(*self.keys).orderBy(SLICE)
        carry_df = summaries.withColumns(
            {
                name: func.carry(F.col(name), summary_window)
                for name, func in window_funcs.items()
            }
        )
        # Safe to broadcast at any data size: slices are ranges, so the row count is at most slices plus hot keys.
        joined_df = join_summary(self.sliced, F.broadcast(carry_df), slice_key)
        slice_window = Window.partitionBy(*slice_key).orderBy(*self.order)
        return joined_df.withColumns(
            {
                name: func.combine(func.within(slice_window), F.col(name))
                for name, func in window_funcs.items()
            }
        )


def order_within_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], distinct: bool = False
) -> OrderedRows:
    """Prepare ``df`` for per-key window scans sorted by ``order_by``, deduplicating rows if ``distinct`` is set.

    The input is read several times, so materialize it first if it is expensive to compute.
    """
    hot_keys = find_hot_keys(df, keys)
    non_hot_df = df if hot_keys is None else df.where(~hot_keys.condition)
    if distinct:
        # Repartition by key so that deduplication and the window scans share one shuffle.
        non_hot_df = non_hot_df.repartition(*keys).distinct()
    if hot_keys is None:
        return OrderedRows(keys, order_by, non_hot_df)
    hot_df = df.where(hot_keys.condition)
    partitioned_df = (hot_df.distinct() if distinct else hot_df).repartitionByRange(
        hot_keys.n_pieces, *keys, *order_by
    )
    # Range boundaries are sampled, so materialize the slices: every reader and retry must see the same ones.
    sliced_df = materialize(
        partitioned_df.withColumn(SLICE, F.spark_partition_id()).coalesce(
            hot_keys.n_tasks
        ),
        "slices",
    )
    return OrderedRows(keys, order_by, non_hot_df, sliced_df)


def numbered(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number in ascending order, without sorting a large table in a single task."""
    keyed_df = df.withColumns({"_all": F.lit(0), "_order": F.struct(*order_by)})
    return (
        order_within_keys(keyed_df, ["_all"], ["_order"])
        .scan(**{output_col: row_number_in_key()})
        .rows()
        .drop("_all", "_order")
    )
