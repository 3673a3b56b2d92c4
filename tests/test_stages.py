"""Pipeline stage tests covering writes, overwrites, logging and state after a failure."""

import logging
from datetime import date

import pytest
from pyspark.sql import functions as F

from lakemart.plans import marts
from lakemart.plans.aggregates import (
    JOB_KEYS,
    JOB_SCHEMA,
    job_aggregates,
    join_postings_to_series,
    with_series_measures,
)
from lakemart.sources import lake
from tests.support import (
    LARGE_DATA_CONF,
    assert_results_equal,
    make_jobseeker_row,
    frame,
    make_posting,
    collect_sorted_rows,
    settings,
    get_write_operators,
)

MONDAY = date(2025, 1, 13)
TUESDAY = date(2025, 1, 14)


@pytest.fixture
def postings(spark):
    valid = [make_posting(1)] * 10 + [
        make_posting(2, job_title="Cook"),
        make_posting(3, country=" valdoria "),
    ]
    unmatched = [make_posting(4, country="Alone", work_type="Intern")] * 30
    invalid = [make_posting(5, salary_range=" "), make_posting(6, work_type="intern")]
    return frame(spark, "job_postings", valid + unmatched + invalid)


@pytest.fixture
def series(spark):
    return frame(
        spark,
        "jobseeker_series",
        [
            make_jobseeker_row("100"),
            make_jobseeker_row("201"),
            make_jobseeker_row("n.d."),
            make_jobseeker_row("7", categorie="B"),
        ],
    )


@pytest.fixture
def odd_postings(spark, postings):
    edge_cases = [
        make_posting(None),
        make_posting(7, country=None),
        make_posting(8, job_title=None),
        make_posting(9, job_description=""),
    ]
    return postings.union(frame(spark, "job_postings", edge_cases))


@pytest.fixture
def odd_series(spark, series):
    edge_cases = [
        make_jobseeker_row("100"),
        make_jobseeker_row(None),
        make_jobseeker_row(champ=None),
        make_jobseeker_row(date_periode=None, tranche_age=""),
    ]
    return series.union(frame(spark, "jobseeker_series", edge_cases))


@pytest.fixture(params=[{}, LARGE_DATA_CONF], ids=["broadcast", "shuffled"])
def either_join(spark, request):
    with settings(spark, request.param):
        yield


def raise_connection_error(*_):
    raise ConnectionError("gone")


def has_sort_after_join(spark, table: str) -> bool:
    operators = get_write_operators(spark, table)
    (join_index,) = (
        index for index, name in enumerate(operators) if name.endswith("Join")
    )
    return "Sort" in operators[:join_index]


def test_join_fanout_affects_offer_count_but_not_posting_count(postings, series):
    aggregates = job_aggregates(postings, series)
    columns = (
        "country",
        "job_title",
        "n_postings",
        "nb_offres",
        "avg_demandeurs",
        "rank_in_country",
    )
    assert collect_sorted_rows(aggregates, *columns) == [
        (" valdoria ", "Nurse", 1, 3, 150.5, 1),
        ("Alone", "Nurse", 30, 30, None, 1),
        ("Valdoria", "Cook", 1, 3, 150.5, 2),
        ("Valdoria", "Nurse", 10, 30, 150.5, 1),
    ]
    measures = (
        F.count("*").alias("nb_offres"),
        F.avg("nb_demandeurs").alias("avg_demandeurs"),
    )
    expected_df = (
        join_postings_to_series(postings, series).groupBy(*JOB_KEYS).agg(*measures)
    )
    assert_results_equal(aggregates.select(*expected_df.columns), expected_df)


def test_jobseeker_ratio_uses_rounded_mean(spark):
    postings = frame(
        spark,
        "job_postings",
        [make_posting(country=name) for name in ("Valdoria", "Minus", "Nodata")],
    )
    series_rows = [
        make_jobseeker_row("0.005"),
        make_jobseeker_row("-1", champ="Minus"),
        make_jobseeker_row("n.d.", champ="Nodata"),
    ]
    ratio = marts.jobseeker_ratio(
        job_aggregates(postings, frame(spark, "jobseeker_series", series_rows))
    )
    assert collect_sorted_rows(ratio) == [
        ("MINUS", 1, -1.0, None),
        ("VALDORIA", 1, 0.01, 0.9901),
    ]


def test_mean_rounds_half_up_regardless_of_posting_count(spark):
    counts = [(f"t{n}", "Valdoria", "Intern", 10**12 + 7**n) for n in range(14)]
    series = frame(
        spark,
        "jobseeker_series",
        [make_jobseeker_row("3000001")] + [make_jobseeker_row("3000000")] * 7,
    )
    aggregates = with_series_measures(
        frame(spark, f"{JOB_SCHEMA}, n_postings bigint", counts), series
    )
    assert collect_sorted_rows(marts.jobseeker_ratio(aggregates), "avg_demandeurs") == [
        (3000000.13,)
    ]


def test_top_jobs_mart_includes_ties_at_rank_cutoff(spark):
    counts = [3] * 19 + [2] * 4 + [1]
    rows = [
        make_posting(job_title=f"t{n}")
        for n, count in enumerate(counts)
        for _ in range(count)
    ]
    postings = frame(spark, "job_postings", rows)
    mart = marts.top_jobs(
        job_aggregates(
            postings, frame(spark, "jobseeker_series", [make_jobseeker_row()] * 30)
        )
    )
    assert collect_sorted_rows(mart, "rank_in_country") == [(1,)] * 19 + [(20,)] * 4
