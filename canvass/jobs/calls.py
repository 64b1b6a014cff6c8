"""Jobs that process ``report_calls``: one per report type, and one that handles all types."""

from pyspark.sql import DataFrame, SparkSession

from canvass.election import CALENDAR, Calendar
from canvass.operators import calls, dispatch
from canvass.sources.inputs import Source
from canvass.sources.runs import open_run
from canvass.sources.tables import read_arranged, read_feed, read_table


def answer_report_calls(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Process calls of all report types and return the status of each call.

    Writes each report's results to ``answers/REPORT``, calls with invalid arguments to
    ``rejected`` with a reason, and the status of every call to ``receipts``.
    """
    with open_run(spark, "answer_report_calls", source, output_dir, calendar) as run:
        validated_df = dispatch.validate_calls(run.input("report_calls"), calendar)
        tables = {
            name: run.input(name, arranged=True) for name in dispatch.INPUT_TABLES
        }
        answers = run.child("answers").publish_all(
            dispatch.get_answer_builders(validated_df, tables, calendar)
        )
        outputs = {
            "rejected": dispatch.get_rejected_calls(validated_df),
            "receipts": dispatch.summarize_call_status(validated_df, answers),
        }
        return run.publish_all(outputs)["receipts"]


def winner(spark: SparkSession, source: Source) -> DataFrame:
    """Return the current precinct result for each ``winner`` call, matching names exactly."""
    return calls.winner(
        read_arranged(spark, source), _read_calls(spark, source, "winner")
    )


def lookup_winner_any_spelling(spark: SparkSession, source: Source) -> DataFrame:
    """Return the current result for each ``winner`` call, ignoring case and accents in names."""
    return calls.get_winner_by_normalized_name(
        read_feed(spark, source), _read_calls(spark, source, "winner")
    )


def precinct_series(spark: SparkSession, source: Source) -> DataFrame:
    """Return the precinct's vote count history for each ``series`` call, numbered in time order."""
    return calls.precinct_series(
        read_arranged(spark, source), _read_calls(spark, source, "series")
    )


def earliest_precinct(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first precinct to exceed each ``earliest`` call's threshold, and when it did."""
    return calls.earliest_precinct(
        read_feed(spark, source), _read_calls(spark, source, "earliest")
    )


def results_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Return the precinct's point-in-time vote counts for each ``as_of`` call."""
    return calls.results_as_of(
        read_arranged(spark, source), _read_calls(spark, source, "as_of")
    )


def snapshot_at(spark: SparkSession, source: Source) -> DataFrame:
    """Return the full snapshot requested by each ``snapshot`` call."""
    return calls.snapshot_at(
        read_arranged(spark, source), _read_calls(spark, source, "snapshot")
    )


def snapshot_before(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest full snapshot before the timestamp of each ``before`` call."""
    return calls.snapshot_before(
        read_arranged(spark, source), _read_calls(spark, source, "before")
    )


def snapshot_total(spark: SparkSession, source: Source) -> DataFrame:
    """Return the overall vote total at the timestamp of each ``total`` call."""
    return calls.snapshot_total(
        read_arranged(spark, source), _read_calls(spark, source, "total")
    )


def gain_delta(spark: SparkSession, source: Source) -> DataFrame:
    """Return the votes, seconds and votes per second since the prior snapshot per ``gain`` call."""
    return calls.gain_delta(
        read_feed(spark, source), _read_calls(spark, source, "gain")
    )


def precincts_by_votes(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the precincts in each ``by_votes`` call's snapshot by ascending vote count."""
    feed_df = read_arranged(spark, source)
    return calls.precincts_by_votes(feed_df, _read_calls(spark, source, "by_votes"))


def votes_per_day(
    spark: SparkSession, source: Source, *, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return the votes added on the day requested by each ``per_day`` call."""
    return calls.votes_per_day(
        read_feed(spark, source), _read_calls(spark, source, "per_day"), calendar
    )


def lookup_precinct(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stored precinct row for each ``precinct`` call."""
    precincts_df = read_arranged(spark, source, "stored_precincts")
    return calls.lookup_precinct(precincts_df, _read_calls(spark, source, "precinct"))


def lookup_fact(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stored readings for the precinct and timestamp of each ``fact`` call."""
    facts_df = read_arranged(spark, source, "stored_facts")
    return calls.lookup_fact(facts_df, _read_calls(spark, source, "fact"))


def _read_calls(spark: SparkSession, source: Source, report: str) -> DataFrame:
    return dispatch.filter_calls_by_report(
        read_table(spark, source, "report_calls"), report
    )
