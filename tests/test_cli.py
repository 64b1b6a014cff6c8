"""Tests for the CLI, which reuses the test suite's active SparkSession."""

import pytest

from canvass.cli import main
from canvass.jobs.catalog import JOBS
from canvass.sources.schemas import FACT_COLUMNS
from tests.compare import assert_matches_sql, bag
from tests.made_up import read_rows


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS)


def test_writes_report_and_rejects_overwrite(spark, awkward, tmp_path):
    command = ["run", "daily_close", "--source", awkward, "--output", str(tmp_path)]
    main(command)
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/daily_close"), "daily_close", awkward
    )
    with pytest.raises(SystemExit, match="daily_close exists"):
        main(command)


def test_tables_and_calendar_can_be_overridden(spark, awkward, empty, tmp_path):
    input_args = [
        "--source",
        empty,
        "--table",
        f"vote_feed={awkward}/vote_feed.parquet",
    ]
    calendar_args = ["--opens", "2000-01-01", "--closes", "2030-01-01"]
    main(
        [
            "run",
            "feed_quality_gate",
            *input_args,
            *calendar_args,
            "--output",
            str(tmp_path),
        ]
    )
    checks_df = spark.read.parquet(f"{tmp_path}/feed_quality_gate")
    check = checks_df.filter("check_name = 'time_range'").first()
    timestamps = [row["ts"] for row in read_rows(awkward, "vote_feed")]
    assert check.examined == len(timestamps)
    assert check.violations == sum(
        not 2000 <= ts.year < 2030 for ts in timestamps if ts
    )


def test_rejects_unknown_table(capsys):
    with pytest.raises(SystemExit):
        main(
            ["run", "daily_close", "--source", "anywhere", "--table", "votes=elsewhere"]
        )
    assert "NAME=PATH" in capsys.readouterr().err


def test_job_that_writes_tables_requires_output_path():
    with pytest.raises(SystemExit, match="needs --output"):
        main(["run", "move_votes", "--source", "anywhere"])


def test_log_old_id_writes_pre_update_rows_to_audit_log(spark, awkward, tmp_path):
    main(
        [
            "run",
            "update_facts",
            "--source",
            awkward,
            "--output",
            str(tmp_path),
            "--log-old-id",
        ]
    )
    audit_rows = bag(spark.read.parquet(f"{tmp_path}/fact_audit"), FACT_COLUMNS)
    assert audit_rows and audit_rows <= bag(read_rows(awkward, "stored_facts"))
