"""Correction jobs that transfer votes between candidates based on ``move_requests``.

Jobs that apply transfers write the corrected ``vote_feed`` and the request ``outcomes``.
"""

from pyspark.sql import DataFrame, SparkSession

from canvass.changes import moves
from canvass.operators import counties
from canvass.sources.inputs import Inputs, Source
from canvass.sources.runs import RunDirectory, open_run
from canvass.sources.tables import read_feed, read_tables


def validate_moves(spark: SparkSession, source: Source) -> DataFrame:
    """Return every failed check for each transfer request, with a message for the requester."""
    return moves.get_failed_checks(
        *read_tables(spark, source, "move_requests", "vote_feed")
    )


def move_request_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run ``move_votes`` and return each request's status and reason."""
    outcomes = moves.decide(*read_tables(spark, source, "move_requests", "vote_feed"))
    return outcomes.select("request_id", "status", "reason")


def move_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each valid transfer alone would flip a winner or make later counts negative."""
    return moves.preview_transfers(
        *read_tables(spark, source, "move_requests", "vote_feed")
    )


def move_votes(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Apply the first valid transfer for each precinct and return the corrected feed."""
    with open_run(spark, "move_votes", source, output_dir) as run:
        requests = run.input("move_requests")
        feed = run.input("vote_feed")
        outcomes = run.publish("outcomes", lambda: moves.decide(requests, feed))
        return run.publish("vote_feed", moves.apply(feed, outcomes))


def move_votes_unchecked(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Apply transfers, ignoring validation warnings, and return the updated feed."""
    with open_run(spark, "move_votes_unchecked", source, output_dir) as run:
        requests = run.input("move_requests")
        feed = run.input("vote_feed")
        outcomes = run.publish("outcomes", moves.validate_leniently(requests, feed))
        return run.publish("vote_feed", lambda: moves.apply_all(feed, outcomes))


def replay_moves_in_order(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Apply transfers sequentially and return each request's status and available votes."""
    with open_run(spark, "replay_moves_in_order", source, output_dir) as run:
        return _run_sequential_transfers(run).select(
            "request_id", "status", "available"
        )


def restate_results(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Apply transfers sequentially and return each county's original and restated results.

    Also writes ``standings`` (precinct results before and after), ``counties`` and ``flipped``
    (precincts whose winner changed).
    """
    with open_run(spark, "restate_results", source, output_dir) as run:
        _run_sequential_transfers(run)
        table_paths = {"vote_feed": run.path_of("vote_feed")}
        corrected_feed = read_feed(
            spark, Inputs(tables=table_paths, collation=run.collation)
        )
        standings = run.publish(
            "standings", counties.compare_feeds(run.input("vote_feed"), corrected_feed)
        )
        outputs = {
            "counties": counties.aggregate_county_restatements(standings),
            "flipped": counties.filter_flipped_precincts(standings),
        }
        return run.publish_all(outputs)["counties"]


def _run_sequential_transfers(run: RunDirectory) -> DataFrame:
    requests = run.input("move_requests")
    feed = run.input("vote_feed")
    outcomes = run.publish(
        "outcomes", lambda: moves.validate_sequentially(requests, feed)
    )
    run.publish("vote_feed", lambda: moves.apply_all(feed, outcomes))
    return outcomes
