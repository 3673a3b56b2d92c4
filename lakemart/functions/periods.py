"""Intervals, and consecutive month and quarter indexes that reduce gaps and lags to integer arithmetic."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_interval(duration: timedelta) -> Column:
    """Convert a timedelta to a fixed-length interval that can be added to a timestamp."""
    return F.expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def month_index(date_col: Column | str) -> Column:
    """Return the number of whole months from January of year 0 to the date."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_start(index: Column) -> Column:
    """Convert a :func:`month_index` to the first day of that month."""
    return F.make_date(F.floor(index / 12), index % 12 + 1, F.lit(1))


def quarter_index(date_col: Column | str) -> Column:
    """Return the number of whole quarters from January of year 0 to the date."""
    return F.year(date_col) * 4 + F.quarter(date_col) - 1


def quarter_label(index: Column) -> Column:
    """Format a :func:`quarter_index` as a jobseeker series label, such as ``2023-T2``."""
    return F.format_string("%d-T%d", F.floor(index / 4), index % 4 + 1)
