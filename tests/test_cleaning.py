"""Tests for typo correction, reject repair and vacancy deduplication. The malformed titles and dates are synthetic."""

import random
from collections import Counter
from datetime import date

from lakemart.analytics.vacancies import top_titles_by_vacancies
from lakemart.quality.repair import repair_rejects
from lakemart.quality.spelling import map_spellings
from tests.support import make_timestamp, frame, make_posting, collect_sorted_rows


def get_title_mapping(spark, counts: dict[str, int]) -> dict[str, str]:
    postings_df = frame(
        spark,
        "job_postings",
        [make_posting(job_title=title) for title in Counter(counts).elements()],
    )
    return dict(
        collect_sorted_rows(map_spellings(postings_df), "title", "canonical_title")
    )


def is_within_one_edit(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) <= 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_title_mapping_is_limited_to_one_edit_and_not_transitive(spark):
    counts = {
        "ab": 9,
        "b": 1,
        "ba": 2,
        "abc": 5,
        "abcd": 3,
        "🙂b": 1,
        "é": 1,
        "zz": 1,
        "zy": 1,
    }
    assert get_title_mapping(spark, counts) == {
        **dict.fromkeys(["ab", "b", "abc", "🙂b"], "ab"),
        **{"ba": "ba", "abcd": "abc", "é": "b", "zz": "zy", "zy": "zy"},
    }


def test_title_mapping_matches_brute_force(spark):
    rng = random.Random(12)
    counts = Counter(
        "".join(rng.choices("ab🙂\0", k=rng.randint(1, 7))) for _ in range(600)
    )
    ranked_titles = sorted(counts, key=lambda title: (-counts[title], title))
    expected = {
        title: next(
            candidate
            for candidate in ranked_titles
            if is_within_one_edit(title, candidate)
        )
        for title in counts
    }
    assert get_title_mapping(spark, counts) == expected


def test_long_titles_are_compared_without_truncation(spark):
    long_title = "x" * 100_000
    typo = long_title + "y"
    distinct_title = long_title + "zzz"
    assert get_title_mapping(spark, {long_title: 2, typo: 1, distinct_title: 1}) == {
        long_title: long_title,
        typo: long_title,
        distinct_title: distinct_title,
    }


def test_slash_date_format_is_inferred_per_portal(spark):
    date_by_portal = {"days": "25/12/2023", None: "12/25/2023", "unclear": "03/03/2023"}
    rows = [
        make_posting(job_portal=portal, job_posting_date=raw_date)
        for portal in date_by_portal
        for raw_date in (date_by_portal[portal], "04/05/2023")
    ]
    assert collect_sorted_rows(
        repair_rejects(frame(spark, "job_postings", rows)),
        "job_portal",
        "job_posting_date",
    ) == [
        (None, date(2023, 4, 5)),
        (None, date(2023, 12, 25)),
        ("days", date(2023, 5, 4)),
        ("days", date(2023, 12, 25)),
        ("unclear", date(2023, 3, 3)),
    ]


def test_repair_rejects_fixes_only_formatting_errors(spark):
    rows = [
        make_posting(1, work_type=" intern "),
        make_posting(2, work_type="Freelance"),
        make_posting(3, work_type=None),
        make_posting(4, work_type="intern", salary_range=""),
        make_posting(5, job_posting_date="unknown"),
    ]
    repaired_df = repair_rejects(frame(spark, "job_postings", rows))
    columns = ("job_id", "work_type", "date_repaired", "work_type_repaired")
    assert collect_sorted_rows(repaired_df, *columns) == [(1, "Intern", False, True)]


def test_vacancy_counts_are_unaffected_by_duplicates_recaptures_reposts_and_typos(
    spark,
):
    same_vacancy = [
        make_posting(1),
        make_posting(1),
        make_posting(1, collected_at=make_timestamp(3)),
        make_posting(2, collected_at=make_timestamp(9)),
    ]
    other_vacancy = [
        make_posting(3, job_title="Nurxe", country=" valdoria", company="Other")
    ]
    invalidated = [
        make_posting(4, job_title="Cook"),
        make_posting(
            4, job_title="Cook", collected_at=make_timestamp(1), salary_range=None
        ),
    ]
    vacancies_df = top_titles_by_vacancies(
        frame(spark, "job_postings", same_vacancy + other_vacancy + invalidated)
    )
    assert collect_sorted_rows(vacancies_df) == [("VALDORIA", "nurse", 3, 2, 1)]
