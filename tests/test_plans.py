"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest

from lakemart.analytics import demand, leaders, salaries, skills, tension
from lakemart.history.captures import build_version_history
from lakemart.operators import itemsets
from lakemart.operators.ranking import greatest_per_key, top_ranks
from lakemart.plans import rules
from lakemart.plans.aggregates import (
    count_jobs,
    job_aggregates,
    join_postings_to_series,
)
from lakemart.quality import loads, profile
from lakemart.sources.tables import load
from tests.support import get_final_plan, settings


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


@pytest.fixture
def postings(spark, messy_tables):
    return load(spark, messy_tables, "job_postings")


@pytest.fixture
def series(spark, messy_tables):
    return load(spark, messy_tables, "jobseeker_series")


def find_posting_scans(plan: str) -> list[str]:
    return re.findall(r"FileScan .*job_postings\.parquet.*", plan)


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"- Exchange .*", plan)


def test_aggregates_use_single_scan_with_column_pruning_and_predicate_pushdown(
    postings, series
):
    (scan,) = find_posting_scans(get_final_plan(job_aggregates(postings, series)))
    columns = re.findall(r"(\w+):string", scan.split("ReadSchema")[1])
    assert columns == [
        "job_posting_date",
        "job_title",
        "country",
        "work_type",
        "salary_range",
    ]
    assert "In(work_type" in scan.split("PushedFilters")[1]


def test_series_join_does_not_shuffle_postings(postings, series):
    assert (
        find_shuffles(get_final_plan(join_postings_to_series(postings, series))) == []
    )


def test_version_history_uses_single_shuffle(postings):
    assert len(find_shuffles(get_final_plan(build_version_history(postings)))) == 1


def test_top_ranks_and_latest_captures_apply_window_group_limit_before_shuffle(
    postings,
):
    latest_df = greatest_per_key(postings, ["job_id"], ["collected_at"])
    for df in (
        latest_df,
        top_ranks(count_jobs(postings), ["country"], "n_postings", 20, "rank"),
    ):
        assert re.search(
            r"- Exchange .*\n.*WindowGroupLimit .*row_number.*Partial",
            get_final_plan(df),
        )


@pytest.mark.parametrize(
    "query",
    [
        rules.validation_funnel,
        loads.load_quality_gate,
        profile.bronze_column_profile,
        demand.demand_cube,
        demand.monthly_demand_trend,
        leaders.top_sectors_per_country,
        salaries.salary_benchmarks,
        skills.top_skills_per_title,
        tension.demand_jobseeker_correlation,
    ],
    ids=lambda query: query.__name__,
)
def test_postings_are_scanned_once(spark, messy_tables, query):
    plan = get_final_plan(query(spark, messy_tables))
    assert len(find_posting_scans(plan)) == 1
    assert not re.search("CartesianProduct|NestedLoopJoin|Python", plan)


def test_frequent_itemsets_use_one_join_per_level(spark, monkeypatch):
    original_supersede = itemsets.supersede
    join_counts = []

    def count_joins(previous_df, df, label):
        join_counts.append(
            df._jdf.queryExecution().optimizedPlan().toString().count("Join")
        )
        return original_supersede(previous_df, df, label)

    monkeypatch.setattr(itemsets, "supersede", count_joins)
    assert (
        itemsets.find_frequent_itemsets(
            spark.sql("SELECT sequence(1, 6) AS items"), 1, 0
        ).count()
        == 2**6 - 1
    )
    assert join_counts[1:] == [1] * 4
