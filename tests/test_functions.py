"""Unit tests for column functions. The malformed dates, numbers and JSON are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from lakemart.functions import parsing, periods, text
from lakemart.functions.ratios import smoothed_ratio
from tests.support import frame, settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    def check_cases(column_fn, cases):
        with settings(spark, {"spark.sql.ansi.enabled": request.param}):
            input_df = frame(spark, "value string", [(value,) for value in cases])
            assert (
                dict(
                    input_df.select(
                        "value", column_fn(F.col("value")).alias("result")
                    ).collect()
                )
                == cases
            )

    return check_cases


def test_not_blank_trims_only_spaces(check):
    check(
        text.not_blank,
        {None: False, "": False, "  ": False, "\t": True, " ": True, " a": True},
    )


def test_upper_key_preserves_tabs_and_accents(check):
    check(text.upper_key, {" é ": "É", "\ta": "\tA", "  ": "", None: None})


def test_list_items_are_trimmed_distinct_and_not_empty(check):
    check(
        text.list_items,
        {"B, a ,,b, ": ["b", "a"], "": [], None: [], "\ta,x y": ["\ta", "x y"]},
    )


def test_words_tokenizes_unicode_text(check):
    check(
        text.words,
        {"Café, CAFÉ 2x!": ["café", "2x"], "経験\nok": ["経験", "ok"], None: []},
    )


def test_leading_date(check):
    expected_date = date(2022, 4, 4)
    valid = [
        "2022-04-04",
        "2022-4-4",
        "  2022-04-04",
        "2022-04-04 10:00:00",
        "2022-04-04xyz",
        "2022-4-4\n",
    ]
    invalid = [
        "2022-02-30",
        "2022-13-01",
        "2022-04-041",
        "04/04/2022",
        "\t2022-04-04",
        "22-4-4",
        "0000-01-01",
    ]
    edge_cases = {"2024-2-29": date(2024, 2, 29), "": None, None: None}
    check(
        parsing.leading_date,
        dict.fromkeys(valid, expected_date) | dict.fromkeys(invalid) | edge_cases,
    )


def test_parse_slash_date_supports_day_first_and_month_first(check):
    invalid = dict.fromkeys(
        ["31/02/2023", "4/5/23", "2023-04-05", "04/05/2023 x", None]
    )
    check(
        lambda col: parsing.parse_slash_date(col, True),
        {" 4/05/2023": date(2023, 5, 4), "1/13/2023": None} | invalid,
    )
    check(
        lambda col: parsing.parse_slash_date(col, False),
        {"4/05/2023": date(2023, 4, 5), "13/1/2023": None} | invalid,
    )


@pytest.mark.parametrize("policy", ["LEGACY", "CORRECTED", "EXCEPTION"])
def test_date_parsing_is_independent_of_time_parser_policy(spark, check, policy):
    with settings(spark, {"spark.sql.legacy.timeParserPolicy": policy}):
        check(parsing.leading_date, {"2022-4-4x": date(2022, 4, 4), "2022-02-30": None})


def test_decimal_number(check):
    valid = {
        "12": 12.0,
        " 12 ": 12.0,
        "-1": -1.0,
        "1.20e+03": 1200.0,
        ".5": 0.5,
        "+3.": 3.0,
    }
    invalid = [
        "1 234",
        "3,5",
        "n.d.",
        "12d",
        "NaN",
        "Infinity",
        "0x1p3",
        "1e",
        ".",
        "5\n",
        "\t5",
        "",
        None,
    ]
    check(parsing.decimal_number, valid | dict.fromkeys(invalid))


def test_parse_integer_returns_null_on_overflow_or_malformed_input(check):
    cases = {
        "-2147483648": -(2**31),
        "2147483648": None,
        "+007": 7,
        " 7": None,
        "7.0": None,
        "٧": None,
    }
    check(lambda col: parsing.parse_integer(col, "int"), cases)


def test_salary_midpoint(check):
    invalid = [
        "$58K-$41K",
        "$41K+",
        "€41K-€58K",
        "$1K-$1234567K",
        "$1K-$2K\n",
        "Negotiable",
        None,
    ]
    check(
        parsing.salary_midpoint,
        {"$41K-$58K": 49.5, " $7K-$7K ": 7.0, "$0K-$0K": 0.0} | dict.fromkeys(invalid),
    )


def test_extract_json_string_requires_valid_object_and_string_value(check):
    valid = {
        '{"k":"a\\u0026b"}': "a&b",
        ' {"x":1,"x":2,"k":""}\n': "",
        '{"k":"7"}': "7",
    }
    non_strings = [
        '{"k":7}',
        '{"k":null}',
        '{"k":["a"]}',
        '{"K":"a"}',
        '{"x":{"k":"a"}}',
    ]
    non_objects = [
        '{"k":"a"',
        '{"k":"a"} x',
        '{"k":"a"},{}',
        '{"k":"a"}]',
        "{'k':'a'}",
        '[{"k":"a"}]',
        '"a"',
        "null",
    ]
    array_fragments = ['{"k":"a"},{}] junk', '{"k":"a"},{"k":"b"}]']
    invalid = dict.fromkeys([*non_strings, *non_objects, *array_fragments, "", None])
    check(lambda col: parsing.extract_json_string(col, "k"), valid | invalid)


def test_period_arithmetic_crosses_year_boundary(check):
    check(
        lambda col: periods.quarter_label(periods.quarter_index(col.cast("date")) + 1),
        {"2023-12-31": "2024-T1"},
    )
    check(
        lambda col: periods.month_start(periods.month_index(col.cast("date")) - 1),
        {"2024-01-31": date(2023, 12, 1)},
    )


def test_smoothed_ratio(check):
    check(
        lambda col: smoothed_ratio(F.lit(6), col.cast("double")),
        {"0": 6.0, "2": 2.0, "-1": None, None: None},
    )
