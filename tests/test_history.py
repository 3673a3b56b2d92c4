"""Tests for history tables: idempotent and out-of-order updates, and period boundaries."""

import random
from datetime import date

import pytest

from lakemart.history.captures import find_reposts, build_version_history
from lakemart.history.current import CurrentPostings, id_partition
from lakemart.history.refresh import IncrementalAggregates, diff_latest_load
from lakemart.history.releases import RevisedSeries, join_figures_asof
from lakemart.history.sql import CURRENT_POSTINGS_SQL, WAREHOUSE_FACTS_SQL
from lakemart.history.warehouse import DIMENSIONS, Warehouse, warehouse_star_load
from lakemart.plans.aggregates import job_aggregates
from tests import messy
from tests.support import (
    assert_results_equal,
    make_timestamp,
    read_data_files,
    make_jobseeker_row,
    frame,
    make_posting,
    make_release,
    collect_sorted_rows,
    run_sql,
    unreadable,
)

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def test_incremental_merge_matches_full_rebuild_after_series_revision(spark, tmp_path):
    initial_df = frame(
        spark,
        "job_postings",
        [make_posting(), make_posting(), make_posting(job_title="Cook")],
    )
    latest_df = frame(
        spark,
        "job_postings",
        [make_posting(job_title="Cook")] * 2 + [make_posting(job_title="Host")],
    )
    revised_series_df = frame(
        spark, "jobseeker_series", [make_jobseeker_row("1"), make_jobseeker_row("2")]
    )
    aggregates = IncrementalAggregates(spark, str(tmp_path))
    assert aggregates.merge(initial_df, frame(spark, "jobseeker_series", []), JANUARY)
    assert aggregates.merge(latest_df, revised_series_df, MARCH)
    assert not aggregates.merge(latest_df, revised_series_df, MARCH)
    assert_results_equal(
        aggregates.read().drop("nb_added"),
        job_aggregates(initial_df.union(latest_df), revised_series_df),
    )
    assert collect_sorted_rows(aggregates.read(), "job_title", "nb_added") == [
        ("Cook", 4),
        ("Host", 2),
        ("Nurse", 0),
    ]
    with pytest.raises(ValueError, match="in order"):
        aggregates.merge(latest_df, revised_series_df, FEBRUARY)


def test_load_diff_reports_jobs_entering_and_leaving_mart(spark):
    top_postings = [
        make_posting(job_title=f"t{n}", ingest_date=JANUARY) for n in range(19)
    ] * 2
    borderline_postings = [
        make_posting(job_title="old", ingest_date=JANUARY),
        *[make_posting(job_title="new", ingest_date=MARCH)] * 2,
    ]
    growing_job_postings = [
        make_posting(country="Alone", ingest_date=day)
        for day in [JANUARY] * 30 + [MARCH]
    ]
    series_df = frame(spark, "jobseeker_series", [make_jobseeker_row()] * 30)
    changes_df = diff_latest_load(
        frame(
            spark,
            "job_postings",
            top_postings + borderline_postings + growing_job_postings,
        ),
        series_df,
    )
    assert collect_sorted_rows(changes_df.drop("country", "work_type")) == [
        ("Nurse", "changed", 30, 1, 31, 1),
        ("new", "entered", None, None, 60, 1),
        ("old", "left", 30, 20, None, None),
    ]


@pytest.mark.parametrize("rewrite_every", [1, 2, 10])
def test_upsert_is_idempotent_and_independent_of_batching_and_order(
    spark, messy_tables, tmp_path, rewrite_every
):
    rows = messy.tables()["job_postings"]
    random.Random(4).shuffle(rows)
    current = CurrentPostings(spark, str(tmp_path), rewrite_every)
    new_capture_counts = [
        current.upsert(frame(spark, "job_postings", batch))
        for batch in (rows[300:], rows[300:], rows[:400])
    ]
    assert (
        new_capture_counts[0] > 0
        and new_capture_counts[1] == 0
        and new_capture_counts[2] > 0
    )
    assert_results_equal(current.read(), run_sql(messy_tables, CURRENT_POSTINGS_SQL))


def test_small_upsert_does_not_read_or_rewrite_unaffected_partitions(spark, tmp_path):
    current = CurrentPostings(spark, str(tmp_path), part=id_partition(ids_per_run=10))
    for job_id, day in ((0, JANUARY), (10, FEBRUARY), (20, MARCH)):
        current.upsert(
            frame(spark, "job_postings", [make_posting(job_id, ingest_date=day)])
        )
    batch = [
        make_posting(0, ingest_date=JANUARY),
        make_posting(20, collected_at=make_timestamp(1), ingest_date=MARCH),
    ]
    february_partition = (FEBRUARY - date(1970, 1, 1)).days
    with unreadable(
        read_data_files(tmp_path, f"captures/*/part={february_partition}")
        | read_data_files(tmp_path, "current/*/part=[01]")
    ):
        assert current.upsert(frame(spark, "job_postings", batch)) == 1
    assert [
        path.parent.name for path in read_data_files(tmp_path, "current/version-3/*")
    ] == ["part=2"]
    assert collect_sorted_rows(current.read(), "job_id", "n_captures") == [
        (0, 1),
        (10, 1),
        (20, 2),
    ]


@pytest.mark.parametrize("tables", ["sample_tables", "messy_tables", "empty_tables"])
def test_warehouse_loads_all_valid_captures_with_unique_surrogate_keys(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    facts_df = warehouse_star_load(spark, folder, second_load=date(2024, 6, 1))
    assert_results_equal(
        facts_df.drop(*DIMENSIONS), run_sql(folder, WAREHOUSE_FACTS_SQL)
    )
    for surrogate_key, natural_key in DIMENSIONS.items():
        pairs = set(collect_sorted_rows(facts_df, surrogate_key, *natural_key))
        assert (
            len(pairs)
            == len({pair[0] for pair in pairs})
            == len({pair[1:] for pair in pairs})
        )


def test_warehouse_load_preserves_existing_keys_and_is_idempotent(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    first_batch = [make_posting(1, company=" "), make_posting(2, job_title="Vet")]
    second_batch_df = frame(
        spark,
        "job_postings",
        [*first_batch, make_posting(3, job_title="Cook", company=None)],
    )
    assert [
        warehouse.load(batch_df)
        for batch_df in (
            frame(spark, "job_postings", first_batch),
            second_batch_df,
            second_batch_df,
        )
    ] == [2, 1, 0]
    assert collect_sorted_rows(
        warehouse.read(), "job_id", "title_key", "employer_key"
    ) == [(1, 1, 1), (2, 2, 2), (3, 3, 1)]
    warehouse.check()
    warehouse.dimensions["title_key"].write(
        frame(spark, "title_key bigint, title string", [(2, "TWIN")]), 9
    )
    with pytest.raises(RuntimeError, match="title_key 2 has 2 members"):
        warehouse.check()


def test_reverting_to_previous_values_creates_new_version(spark):
    null_fields = dict.fromkeys(["job_title", "country", "work_type"])
    salaries = [None, None, "", None]
    rows = [
        make_posting(
            collected_at=make_timestamp(day), salary_range=salary, **null_fields
        )
        for day, salary in enumerate(salaries)
    ]
    history_df = build_version_history(frame(spark, "job_postings", rows * 2))
    assert collect_sorted_rows(
        history_df, "version_no", "salary_range", "valid_from", "valid_to", "n_captures"
    ) == [
        (1, None, make_timestamp(0), make_timestamp(2), 2),
        (2, "", make_timestamp(2), make_timestamp(3), 1),
        (3, None, make_timestamp(3), None, 1),
    ]


def test_repost_chains_allow_gaps_of_at_most_thirty_days(spark):
    timestamps = {
        2: make_timestamp(0),
        1: make_timestamp(0),
        3: make_timestamp(30),
        4: make_timestamp(60, microseconds=1),
        5: make_timestamp(61),
    }
    rows = [
        make_posting(job_id, collected_at=timestamp)
        for job_id, timestamp in timestamps.items()
    ]
    initially_blank_rows = [
        make_posting(6, collected_at=make_timestamp(62), location=" "),
        make_posting(6, collected_at=make_timestamp(63)),
    ]
    reposts_df = find_reposts(frame(spark, "job_postings", rows + initially_blank_rows))
    assert collect_sorted_rows(reposts_df) == [(2, 1, 1), (3, 2, 1), (5, 4, 4)]


def test_composite_vacancy_keys_do_not_collide_when_concatenated(spark):
    keys = [("ax", "b"), ("a", "xb"), ("axb", "x"), ("a", "bxx")]
    rows = [
        make_posting(n, company=company, job_title=title)
        for n, (company, title) in enumerate(keys)
    ]
    assert collect_sorted_rows(find_reposts(frame(spark, "job_postings", rows))) == []


def test_merge_ignores_duplicate_and_stale_releases(spark, tmp_path):
    series = RevisedSeries(spark, str(tmp_path))
    initial_rows = [
        make_jobseeker_row("1"),
        make_jobseeker_row("2", champ=" valdoria"),
        make_jobseeker_row("3", sexe=None),
    ]
    series.store(frame(spark, "jobseeker_series", initial_rows))
    first_batch = [
        make_release(2, make_timestamp(5), None),
        make_release(1, make_timestamp(5), "8"),
        make_release(3, make_timestamp(1), "9", date_periode="2024-T2"),
    ]
    for releases in (
        first_batch,
        first_batch,
        [
            make_release(9, make_timestamp(4), "stale"),
            make_release(10, make_timestamp(9), "ignored", sexe=None),
        ],
    ):
        series.merge(frame(spark, "series_releases", releases))
        assert collect_sorted_rows(
            series.read(), "action", "release_id", "nb_demandeurs"
        ) == [
            ("inserted", 3, "9"),
            ("kept", None, "3"),
            ("updated", 2, None),
            ("updated", 2, None),
        ]


def test_asof_join_prefers_latest_quarter_over_revised_older_quarter(spark):
    releases = [
        make_release(1, make_timestamp(1)),
        make_release(2, make_timestamp(2)),
        make_release(3, make_timestamp(3), date_periode="2024-T2"),
        make_release(4, make_timestamp(4)),
    ]
    postings_df = frame(
        spark,
        "job_postings",
        [make_posting(day, collected_at=make_timestamp(day)) for day in range(5)],
    )
    joined_df = join_figures_asof(
        postings_df, frame(spark, "series_releases", releases)
    )
    assert collect_sorted_rows(joined_df, "job_id", "release_id") == [
        (0, None),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 3),
    ]
