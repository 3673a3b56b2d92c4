"""Tests comparing sketch estimates with exact results, and itemset mining with brute force."""

import bisect
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from lakemart.analytics import employers, salaries, skills
from lakemart.analytics.sql import SALARY
from lakemart.sources import lake
from tests.support import frame, make_posting, collect_sorted_rows, run_sql


@pytest.fixture(params=["sample_tables", "messy_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def get_non_empty_rows(folder: str, *expressions: str) -> list[tuple]:
    """Select SQL expressions from ``job_postings``, dropping rows with any null or empty value."""
    rows = collect_sorted_rows(
        run_sql(folder, f"SELECT {', '.join(expressions)} FROM job_postings")
    )
    return [row for row in rows if None not in row and "" not in row]


def test_approx_distinct_employers_is_within_five_percent(spark, tables):
    employers_by_country = defaultdict(list, {None: []})
    for country, employer in get_non_empty_rows(
        tables, "upper(trim(country, ' '))", "upper(trim(company, ' '))"
    ):
        employers_by_country[country].append(employer)
        employers_by_country[None].append(employer)
    estimates = collect_sorted_rows(employers.approx_distinct_employers(spark, tables))
    assert {row[0]: row[1] for row in estimates} == {
        country: len(rows) for country, rows in employers_by_country.items()
    }
    for country, _, n_employers in estimates:
        assert n_employers == pytest.approx(
            len(set(employers_by_country[country])), rel=0.05, abs=2
        )


def test_high_cardinality_sketches_stay_small_and_merge_across_loads(spark, tmp_path):
    loads = [
        spark.range(start, start + 200_000).select(
            F.lit(date(2024, month, 1)).alias("ingest_date"),
            F.lit("X").alias("country"),
            F.hex("id").alias("company"),
        )
        for month, start in [(1, 0), (2, 100_000), (2, 100_000)]
    ]
    for postings_df in loads:
        employers.store_employer_sketches(postings_df, str(tmp_path))
    sketches_df = lake.read_days(spark, str(tmp_path))
    assert sketches_df.agg(F.max(F.length("employers"))).first()[0] < 17_000
    for _, n_rows, n_employers in collect_sorted_rows(
        employers.estimate_distinct_employers(sketches_df)
    ):
        assert n_rows == 400_000 and n_employers == pytest.approx(300_000, rel=0.05)


def assert_heavy_hitters(estimates: list[tuple], counts: Counter) -> None:
    total = counts.total()
    assert {name for name, _, _ in estimates} >= {
        name for name, count in counts.items() if count >= 0.005 * total
    }
    for name, n_estimate, n_total in estimates:
        assert n_total == total and counts[name] >= 0.004 * total
        assert abs(n_estimate - counts[name]) <= 0.001 * total


def test_approx_top_employers_finds_all_heavy_hitters(spark, tables):
    counts = Counter(
        name for (name,) in get_non_empty_rows(tables, "upper(trim(company, ' '))")
    )
    assert_heavy_hitters(
        collect_sorted_rows(employers.approx_top_employers(spark, tables)), counts
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    counts = Counter(
        {"HOT": 100_000, "ON THE LINE": 1_500, "BELOW": 1_199}
        | {f"F{n}": 1 for n in range(197_301)}
    )
    postings_df = frame(
        spark, "company string", [(name,) for name in counts.elements()]
    ).repartition(4)
    assert_heavy_hitters(
        collect_sorted_rows(employers.find_heavy_hitter_employers(postings_df)), counts
    )


def test_salary_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, tables
):
    salaries_by_country = defaultdict(list)
    for country, salary in get_non_empty_rows(
        tables, "upper(trim(country, ' '))", SALARY
    ):
        salaries_by_country[country].append(salary)
    estimates = collect_sorted_rows(salaries.approx_salary_quantiles(spark, tables))
    assert {row[0]: row[1] for row in estimates} == {
        country: len(rows) for country, rows in salaries_by_country.items()
    }
    for country, n, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for p, quantile in zip((0.1, 0.5, 0.9), quantiles):
            n_below = bisect.bisect_left(salaries_by_country[country], quantile)
            n_at_or_below = bisect.bisect_right(salaries_by_country[country], quantile)
            assert (
                n_below < n_at_or_below
                and n_below <= (p + 0.01) * n
                and n_at_or_below >= (p - 0.01) * n
            )


@pytest.mark.parametrize(
    "min_rows, min_support", [(7, 0.0), (1, 0.07), (1, 0.071), (200, 0.0)]
)
def test_skill_itemsets_match_brute_force(spark, min_rows, min_support):
    transactions = ["abcde"] * 7 + ["abf"] * 6 + ["cf"] * 37 + ["g"] * 50
    subsets = (
        subset
        for items in transactions
        for size in range(2, 6)
        for subset in combinations(items, size)
    )
    counts = Counter(map(",".join, subsets))
    rows = [
        make_posting(skills=" , ".join(items.upper() + items)) for items in transactions
    ] + [make_posting(skills=" ,"), make_posting()]
    itemsets_df = skills.mine_skill_itemsets(
        frame(spark, "job_postings", rows), min_rows, min_support
    )
    expected = {
        itemset: n
        for itemset, n in counts.items()
        if n >= min_rows and n / 100 >= min_support
    }
    assert dict(collect_sorted_rows(itemsets_df, "skill_set", "n_rows")) == expected
