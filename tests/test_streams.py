"""Test that streaming results match batch results across batch sizes, late data and restarts."""

import os
import random
from pathlib import Path

import pytest

from canvass.jobs import streams
from canvass.jobs.catalog import JOBS
from canvass.sources.schemas import FACT_COLUMNS, FEED_COLUMNS
from canvass.sources.tables import table_path
from canvass.streaming import monitors
from canvass.streaming.pace import Pace, run_stream
from tests.compare import assert_matches_sql, assert_same_rows, bag
from tests.made_up import november_ts, read_rows, write_table, write_tables
from tests.volumes import volume_of

STREAMING_JOBS = [
    name for name, job in JOBS.items() if job.__module__ == streams.__name__
]
ONE_FILE_PER_BATCH = Pace(batch_bytes=1)


class StreamSourceDirectory:
    """A streaming file source for one table, with paths to the static tables in ``static_dir``."""

    def __init__(self, base_dir: Path, table: str, static_dir: str = "") -> None:
        self.folder = base_dir / "inbox"
        self.table = table
        self.files = 0
        static_paths = {
            name: table_path(static_dir, name)
            for name in ("stored_facts", "stored_precincts")
        }
        self.source = static_paths | {table: str(self.folder)}

    def deliver(self, *files: list[dict]) -> None:
        for rows in files:
            self.files += 1
            write_table(self.folder / f"{self.files}.parquet", self.table, rows)


def make_feed_row(time: str, total_votes: int, locality: str = "North") -> dict:
    counts = {"totalvotes": total_votes, "amber": 0, "cobalt": 0}
    return {
        "precinct": "Alder",
        "locality": locality,
        "ts": november_ts(time),
        **counts,
    }


def test_late_record_retracts_or_updates_alert(spark, tmp_path):
    source_dir = StreamSourceDirectory(tmp_path, "vote_feed")

    def ingest_and_get_alerts(*rows):
        source_dir.deliver(list(rows))
        drops_df = streams.stream_count_drops(
            spark, source_dir.source, str(tmp_path / "out")
        )
        return set(bag(drops_df, ["ts", "prev_votes", "votes"]))

    assert ingest_and_get_alerts(make_feed_row("04 10:00", 50)) == set()
    assert ingest_and_get_alerts(make_feed_row("04 12:00", 40)) == {
        (november_ts("04 12:00"), 50, 40)
    }
    assert ingest_and_get_alerts(make_feed_row("04 13:00", 60)) == {
        (november_ts("04 12:00"), 50, 40)
    }
    assert ingest_and_get_alerts(make_feed_row("04 11:00", 30)) == {
        (november_ts("04 11:00"), 50, 30)
    }
    assert (
        ingest_and_get_alerts(
            make_feed_row("04 11:00", 50), make_feed_row("04 12:00", 55)
        )
        == set()
    )


@pytest.mark.parametrize(
    "job", ["stream_latest_results", "stream_county_standings", "stream_count_drops"]
)
def test_small_batches_have_bounded_io_and_prune_old_versions(
    spark, tmp_path, monkeypatch, job
):
    def make_snapshot(time, total_votes, precinct_ids=range(1000)):
        return [
            make_feed_row(f"04 {time}", total_votes, f"C{n % 50}")
            | {"precinct": str(n)}
            for n in precinct_ids
        ]

    full_batches = [make_snapshot(f"{hour}:00", hour) for hour in range(10, 16)]
    small_batches = [
        make_snapshot(time, 3, [7])
        for time in ("16:00", "14:30", "17:00", "15:30", "18:00")
    ]
    source_dir = StreamSourceDirectory(tmp_path, "vote_feed")
    batch_metrics = []
    source_dir.deliver(*full_batches, *small_batches)
    for file_number in range(1, source_dir.files + 1):
        os.utime(
            source_dir.folder / f"{file_number}.parquet", (file_number, file_number)
        )

    def run_stream_with_metrics(stream_df, output_mode, write_batch, *args):
        def write_batch_with_metrics(batch_df, batch_id):
            batch_metrics.append(
                volume_of(spark, tmp_path, lambda: write_batch(batch_df, batch_id))
            )

        run_stream(stream_df, output_mode, write_batch_with_metrics, *args)

    monkeypatch.setattr(monitors, "run_stream", run_stream_with_metrics)
    result_df = JOBS[job](
        spark, source_dir.source, str(tmp_path / "out"), pace=ONE_FILE_PER_BATCH
    )
    write_tables(
        tmp_path / "all",
        vote_feed=[row for rows in full_batches + small_batches for row in rows],
    )
    assert_matches_sql(result_df, job, str(tmp_path / "all"))
    assert len(batch_metrics) == source_dir.files
    assert all(
        metrics.read < 1000 and metrics.written < 100
        for metrics in batch_metrics[len(full_batches) :]
    )
    tables_with_old_batches = {
        path.parent.name for path in (tmp_path / "out").glob("*/batch=[0-4]")
    }
    assert tables_with_old_batches <= {"steps"}


def test_late_snapshot_merges_two_sessions(spark, tmp_path):
    source_dir = StreamSourceDirectory(tmp_path, "vote_feed")

    def ingest_and_get_session_sizes(*times):
        source_dir.deliver([make_feed_row(time, 1) for time in times])
        sessions_df = streams.stream_reporting_sessions(
            spark, source_dir.source, str(tmp_path / "out")
        )
        return sorted(row.row_count for row in sessions_df.collect())

    assert ingest_and_get_session_sizes("04 10:00", "04 14:00") == [1, 1]
    assert ingest_and_get_session_sizes("04 12:00") == [3]


def test_file_with_old_modification_time_is_processed(spark, tmp_path):
    source_dir = StreamSourceDirectory(tmp_path, "vote_feed")
    source_dir.deliver([make_feed_row("04 10:00", 5)])
    streams.stream_snapshot_totals(spark, source_dir.source, str(tmp_path / "out"))
    source_dir.deliver([make_feed_row("04 10:00", 7)])
    os.utime(source_dir.folder / "2.parquet", (1, 1))
    totals_df = streams.stream_snapshot_totals(
        spark, source_dir.source, str(tmp_path / "out")
    )
    assert totals_df.first().totalvotes == 12


def test_reassigned_precinct_is_removed_from_previous_county(spark, tmp_path):
    source_dir = StreamSourceDirectory(tmp_path, "vote_feed")
    source_dir.deliver(
        [make_feed_row("04 10:00", 5, "North")], [make_feed_row("04 11:00", 7, "South")]
    )
    standings_df = streams.stream_county_standings(
        spark, source_dir.source, pace=ONE_FILE_PER_BATCH
    )
    assert list(bag(standings_df, ["locality", "totalvotes"])) == [("South", 7)]


def test_every_row_is_either_passed_or_quarantined(spark, awkward, tmp_path):
    alerts_df = streams.stream_quality_alerts(spark, awkward, str(tmp_path))
    quarantined_rows = bag(alerts_df, FEED_COLUMNS)
    feed_rows = bag(read_rows(awkward, "vote_feed"))
    passed_rows = bag(spark.read.parquet(f"{tmp_path}/passed"), FEED_COLUMNS)
    assert passed_rows == {
        row: count for row, count in feed_rows.items() if row not in quarantined_rows
    }


def test_streamed_inserts_are_applied_and_audited_or_rejected(spark, awkward, tmp_path):
    accepted_df = streams.stream_fact_inserts(spark, awkward, str(tmp_path))
    facts_df, audit_df, rejected_df = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("facts", "fact_audit", "rejected")
    )
    inserted_rows = bag(accepted_df, FACT_COLUMNS)
    assert_same_rows(
        bag(facts_df, FACT_COLUMNS),
        bag(read_rows(awkward, "stored_facts")) + inserted_rows,
    )
    assert_same_rows(bag(audit_df, FACT_COLUMNS), inserted_rows)
    insert_requests = [
        row for row in read_rows(awkward, "fact_requests") if row["op"] == "insert"
    ]
    key_columns = ["request_id"]
    assert_same_rows(
        bag(accepted_df, key_columns) + bag(rejected_df, key_columns),
        bag(insert_requests, key_columns),
    )
    reasons = {row.reason for row in rejected_df.collect()}
    assert reasons == {"bad_value", "day_range", "vote_total", "foreign_key"}
