"""Blank checks, key normalisation and tokenisation for free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def not_blank(text: Column | str) -> Column:
    """Check that a string is not null, empty or all spaces. Never returns null. Tabs do not count as blank."""
    return F.isnotnull(text) & (F.trim(text) != "")


def upper_key(text: Column | str) -> Column:
    """Trim and uppercase a string to build the join key for countries, towns and employers."""
    return F.upper(F.trim(text))


def lower_key(text: Column | str) -> Column:
    """Trim and lowercase a string to build the join key for titles, skills and websites."""
    return F.lower(F.trim(text))


def list_items(text: Column | str) -> Column:
    """Split on commas into distinct, non-empty, trimmed lowercase items. Null input returns an empty array."""
    return _extract_distinct_matches(text, "[^, ](?:[^,]*[^, ])?")


def words(text: Column | str) -> Column:
    """Tokenise text into distinct lowercase words (Unicode-aware). Null input returns an empty array."""
    return _extract_distinct_matches(text, r"(?U)\w+")


def _extract_distinct_matches(text: Column | str, pattern: str) -> Column:
    lowered = F.lower(F.coalesce(text, F.lit("")))
    return F.array_distinct(F.regexp_extract_all(lowered, F.lit(pattern), 0))
