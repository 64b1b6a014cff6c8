"""Structured Streaming jobs that read from file sources.

By default a job processes all available files and stops; use ``pace`` to keep it running. A job
restarted with the same ``output_dir`` resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from canvass.election import CALENDAR, Calendar
from canvass.sources.inputs import Source
from canvass.sources.runs import RunDirectory, open_run
from canvass.streaming import ingest, monitors
from canvass.streaming.pace import AVAILABLE_NOW, Pace


def stream_clean_feed(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate the streaming feed and drop rows with a blank area."""
    with open_run(spark, "stream_clean_feed", source, output_dir) as run:
        return ingest.clean_feed(_feed(run, pace), run, pace)


def stream_quality_alerts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Quarantine readings that fail the totals or timestamp check and pass the rest through."""
    with open_run(spark, "stream_quality_alerts", source, output_dir, calendar) as run:
        return ingest.quality_alerts(_feed(run, pace), run, pace, calendar)


def stream_fact_inserts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Validate incoming insert requests and apply the valid ones to a copy of the fact table."""
    with open_run(spark, "stream_fact_inserts", source, output_dir, calendar) as run:
        requests = run.stream("fact_requests", pace.batch_bytes)
        facts = run.input("stored_facts")
        precincts = run.input("stored_precincts")
        return ingest.fact_inserts(requests, facts, precincts, run, pace, calendar)


def stream_latest_results(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of the latest result for each precinct."""
    with open_run(spark, "stream_latest_results", source, output_dir) as run:
        return monitors.maintain_latest_results(_feed(run, pace), run, pace)


def stream_county_standings(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain county totals using only the latest reading from each precinct."""
    with open_run(spark, "stream_county_standings", source, output_dir) as run:
        return monitors.maintain_county_standings(_feed(run, pace), run, pace)


def stream_snapshot_totals(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each snapshot's totals and vote gain, including arbitrarily late rows."""
    with open_run(spark, "stream_snapshot_totals", source, output_dir) as run:
        return monitors.maintain_snapshot_totals(_feed(run, pace), run, pace)


def stream_count_drops(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain alerts for count decreases, retracting any invalidated by late-arriving data."""
    with open_run(spark, "stream_count_drops", source, output_dir) as run:
        return monitors.maintain_counter_decreases(_feed(run, pace), run, pace)


def stream_county_activity(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain counts of reporting precincts and added votes per county and six-hour window."""
    with open_run(spark, "stream_county_activity", source, output_dir) as run:
        return monitors.maintain_county_activity(_feed(run, pace), run, pace)


def stream_reporting_sessions(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize each county's reporting activity to identify periods of inactivity."""
    with open_run(spark, "stream_reporting_sessions", source, output_dir) as run:
        return monitors.maintain_reporting_sessions(_feed(run, pace), run, pace)


def _feed(run: RunDirectory, pace: Pace) -> DataFrame:
    return run.stream("vote_feed", pace.batch_bytes)
