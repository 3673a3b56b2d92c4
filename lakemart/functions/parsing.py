"""Parse raw strings into typed values. Unparseable input returns null, with ANSI mode on or off."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted input formats.
DATE_PREFIX_PATTERN = r"^ *((?!0000)\d{4}-\d{1,2}-\d{1,2})(?!\d)"
SLASH_DATE_PATTERN = r" *(\d{1,2})/(\d{1,2})/(\d{4}) *"
INTEGER_PATTERN = r"[+-]?\d++"
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
SALARY_RANGE_PATTERN = r" *\$\d{1,6}K-\$\d{1,6}K *"

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so the optimiser does not re-evaluate it in each downstream filter.

    The result is a single-row generator, so it must be selected as a top-level column.
    """
    return F.explode(F.array(expr))


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the pattern matches the entire string. Unlike ``$``, this does not ignore a trailing newline."""
    return F.regexp_like(text, F.lit(rf"^(?:{pattern})\z"))


def leading_date(text: Column | str) -> Column:
    """Parse a year-month-day date at the start of a string, ignoring any trailing text.

    Feeds send unpadded dates and dates with a time. Extracting the date with a regex keeps the result independent
    of the session's time parser policy.
    """
    return F.regexp_extract(text, DATE_PREFIX_PATTERN, 1).try_cast("date")


def parse_slash_date(text: Column | str, day_first: bool) -> Column:
    """Parse a date as day/month/year if ``day_first`` is set, otherwise as month/day/year."""
    year_first = F.regexp_replace(
        text, SLASH_DATE_PATTERN, "$3-$2-$1" if day_first else "$3-$1-$2"
    )
    return F.when(is_full_match(text, SLASH_DATE_PATTERN), leading_date(year_first))


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer, returning null if it overflows ``data_type``."""
    return F.when(is_full_match(text, INTEGER_PATTERN), text.try_cast(data_type))


def decimal_number(text: Column | str) -> Column:
    """Parse a double with optional sign, decimal point and exponent. Unlike a cast, rejects ``12d`` and ``NaN``."""
    trimmed = F.trim(text)
    return F.when(is_full_match(trimmed, DECIMAL_PATTERN), trimmed.try_cast("double"))


def salary_midpoint(text: Column | str) -> Column:
    """Return the midpoint of a range such as ``$41K-$58K``, in thousands, or null if it is reversed or open-ended."""
    low, high = (
        F.substring_index(F.substring_index(text, "K", n), "$", -1).try_cast("int")
        for n in (1, 2)
    )
    return F.when(
        is_full_match(text, SALARY_RANGE_PATTERN) & (low <= high), (low + high) / 2
    )


def extract_json_string(text: Column | str, key: str) -> Column:
    """Extract a top-level string field from a well-formed JSON object; null for any other input or value type.

    Like :func:`evaluate_once`, the result must be selected as a top-level column.
    """
    # Spark stops parsing after the first JSON value. To detect trailing content, wrap the input in an array ending in
    # a random sentinel that the input cannot forge. It is parsed as the second element only if nothing trails the object.
    sentinel = uuid.uuid4().hex
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{key}": "{sentinel}"}}]'))
    parsed = F.from_json(
        wrapped, f"array<struct<`{key}`: variant>>", STRICT_JSON_OPTIONS
    )

    def get_string_value(objects: Column) -> Column:
        value = F.get(objects, 0)[key]
        is_single_object = F.get(objects, 1)[key].cast("string") == sentinel
        return F.when(
            is_single_object & (F.schema_of_variant(value) == "STRING"),
            value.cast("string"),
        )

    return F.explode(F.transform(F.array(parsed), get_string_value))
