"""End-to-end tests for the command-line interface."""

import json

import pytest

from lakemart.cli import main
from lakemart.streaming.sql import ROLLING_DEMAND_SQL
from lakemart.streaming.windows import read_rolling_demand
from tests.support import assert_results_equal, frame, run_sql

FEED_CSV = (
    "Job Id,Job Title,Country,Work Type,Salary Range,Job Posting Date,Benefits (all)\n"
    + (
        '1,Nurse,Valdoria,Intern,$1K-$2K,2024-04-24,"meals,\ntravel"\n' * 15
        + "2,Cook,Valdoria,Intern,,2024-04-24,\n"
    )
)
NURSE_ROW = {
    "job_title": "Nurse",
    "country": "Valdoria",
    "work_type": "Intern",
    "nb_offres": 30,
    "avg_demandeurs": 1.5,
}


def run_cli_json(capsys, *argv):
    capsys.readouterr()
    assert main(["serve", *argv]) == 0
    return json.loads(capsys.readouterr().out)


def test_erase_compact_and_replay_stored_loads(spark, messy_tables, tmp_path):
    path_args = ["--lake", str(tmp_path), "--tables", messy_tables]
    bronze_path = str(tmp_path / "bronze/postings")
    assert (
        main(["erase", "ACME", *path_args, "--store"])
        == main(["compact", bronze_path])
        == 0
    )
    retained_sql = "SELECT job_id FROM job_postings WHERE upper(trim(company)) IS DISTINCT FROM 'ACME'"
    assert_results_equal(
        spark.read.parquet(bronze_path).select("job_id"),
        run_sql(messy_tables, retained_sql),
    )
    assert main(["replay", *path_args, "--store"]) == 0
    assert not spark.read.parquet(
        str(tmp_path / "quarantined_loads/recovered/version-0")
    ).isEmpty()


def test_query_writes_result(spark, messy_tables, tmp_path):
    output_path = str(tmp_path / "funnel")
    assert (
        main(
            [
                "query",
                "plans.rules.validation_funnel",
                "--tables",
                messy_tables,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 6


def test_error_is_logged_and_sets_exit_code(spark, tmp_path):
    log_file = tmp_path / "logs" / "silver.log"
    assert (
        main(
            ["silver", "--lake", str(tmp_path / "nowhere"), "--log-file", str(log_file)]
        )
        == 1
    )
    assert "silver failed" in log_file.read_text()
