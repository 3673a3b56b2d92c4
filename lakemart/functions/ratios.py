"""Ratio expressions that return null instead of raising on division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def smoothed_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / (denominator + 1)``, which is defined for a denominator of 0 and null for -1."""
    return F.try_divide(numerator, denominator + 1)
