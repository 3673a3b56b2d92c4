"""Streaming tests covering incremental file ingestion, out-of-order data, restarts and micro-batch reprocessing."""

import random
from collections import Counter
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from lakemart.sources.tables import load, table_path
from lakemart.streaming import ingest, runner, sql, windows
from tests import messy
from tests.support import (
    make_arrow_table,
    assert_results_equal,
    make_timestamp,
    frame,
    make_posting,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path):
    def add_file_and_run(job, rows, table_name="job_postings"):
        landing_dir = Path(table_path(str(tmp_path), table_name))
        landing_dir.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, rows),
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
        )
        runner.run(spark, job(runner.read_stream(spark, str(tmp_path), table_name)))

    return add_file_and_run


@pytest.fixture
def deliver_with_a_crash(deliver, root):
    """Deliver the messy rows in three files, deleting the second batch's checkpoint commit to simulate a crash."""

    def run_with_crash(job, table_name="job_postings"):
        rows = messy.tables()[table_name]
        random.Random(6).shuffle(rows)
        deliver(job, rows[0::3], table_name)
        deliver(job, rows[1::3], table_name)
        commit_files = [
            path
            for pattern in ("1", ".1.crc")
            for path in Path(root).glob(f"checkpoints/*/commits/{pattern}")
        ]
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()
        deliver(job, rows[2::3], table_name)

    return run_with_crash


def test_files_are_ingested_exactly_once(
    spark, messy_tables, root, deliver_with_a_crash
):
    deliver_with_a_crash(partial(ingest.ingest_deliveries, root=root), "posting_files")
    assert_results_equal(
        ingest.count_ingested(spark, root),
        run_sql(messy_tables, sql.INGESTED_FILES_SQL),
    )


def test_rows_are_deduplicated_across_restarts(
    spark, messy_tables, root, deliver_with_a_crash
):
    deliver_with_a_crash(partial(ingest.remove_copies, root=root))
    assert_results_equal(
        ingest.read_captures(spark, root),
        run_sql(messy_tables, "SELECT DISTINCT * FROM job_postings"),
    )


def test_rows_are_routed_exactly_once(spark, messy_tables, root, deliver_with_a_crash):
    deliver_with_a_crash(partial(ingest.route_postings, root=root))
    assert_results_equal(
        ingest.count_outcomes(spark, root), run_sql(messy_tables, sql.ROUTED_COUNTS_SQL)
    )
    tables = [
        read(spark, root) for read in (ingest.read_silver, ingest.read_quarantine)
    ]
    assert [dict(table.dtypes)["job_posting_date"] for table in tables] == [
        "date",
        "string",
    ]
    assert len(list(Path(root).glob("checkpoints/*"))) == 1


@pytest.mark.parametrize("restate_every", [2, 50])
def test_rolling_windows_count_late_rows(
    spark, messy_tables, root, deliver_with_a_crash, restate_every
):
    deliver_with_a_crash(
        partial(windows.count_rolling_demand, root=root, restate_every=restate_every)
    )
    assert_results_equal(
        windows.read_rolling_demand(spark, root, restate_every),
        run_sql(messy_tables, sql.ROLLING_DEMAND_SQL),
    )


def test_window_starts_on_monday_at_midnight(spark, root, deliver):
    deliver(
        partial(windows.count_rolling_demand, root=root),
        [make_posting(), make_posting(collected_at=make_timestamp(microseconds=-1))],
    )
    counts = collect_sorted_rows(
        windows.read_rolling_demand(spark, root), "window_start", "n_rows"
    )
    assert (counts[0], counts[-1], len(counts)) == (
        (date(2023, 12, 4), 1),
        (date(2024, 1, 1), 1),
        5,
    )


@pytest.mark.parametrize("restate_every", [1, 2, 50])
def test_campaigns_count_late_rows(
    spark, messy_tables, root, deliver_with_a_crash, restate_every
):
    deliver_with_a_crash(
        partial(windows.track_campaigns, root=root, restate_every=restate_every)
    )
    assert_results_equal(
        windows.read_campaigns(spark, root, restate_every),
        run_sql(messy_tables, sql.HIRING_CAMPAIGNS_SQL),
    )


def test_late_row_merges_two_campaigns(spark, root, deliver):
    job = partial(windows.track_campaigns, root=root)
    last_ts = make_timestamp(28, microseconds=1)
    deliver(
        job,
        [
            make_posting(collected_at=time)
            for time in (make_timestamp(0), make_timestamp(14), last_ts)
        ],
    )
    assert collect_sorted_rows(windows.read_campaigns(spark, root)) == [
        ("ACME", make_timestamp(0), make_timestamp(14), 2),
        ("ACME", last_ts, last_ts, 1),
    ]
    deliver(job, [make_posting(collected_at=make_timestamp(20))])
    assert collect_sorted_rows(windows.read_campaigns(spark, root)) == [
        ("ACME", make_timestamp(0), last_ts, 4)
    ]


def test_replay_processes_rows_exactly_once_across_restart(spark, messy_tables, root):
    batch_sizes, state_store_providers = {}, set()

    def record_batch(batch_df, batch_id):
        batch_sizes[batch_id] = batch_df.count()
        state_store_providers.add(
            batch_df.sparkSession.conf.get(runner.STATE_STORE_SETTING)
        )

    def build_writers(stream_df):
        return [
            runner.checkpointed_writer(stream_df, root, "sizes").foreachBatch(
                record_batch
            )
        ]

    restart_date = date(2024, 6, 1)
    runner.replay(spark, messy_tables, "job_postings", build_writers, restart_date)
    assert len(batch_sizes) == 2
    assert batch_sizes == Counter(
        int(row["ingest_date"] >= restart_date)
        for row in messy.tables()["job_postings"]
    )
    assert (
        state_store_providers == {runner.ROCKSDB}
        and spark.conf.get(runner.STATE_STORE_SETTING, None) is None
    )
