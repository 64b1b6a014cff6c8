"""Jobs that replay mixed change requests in order and report on the audit logs."""

from pyspark.sql import DataFrame, SparkSession

from canvass.changes import audit
from canvass.changes.replay import Replay, replay_facts
from canvass.concurrency import run_concurrently
from canvass.election import CALENDAR, Calendar
from canvass.sources.inputs import Source
from canvass.sources.runs import open_run
from canvass.sources.tables import read_tables


def replay_fact_changes(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Replay all fact requests in order and return the final table.

    Writes ``stored_facts`` and ``fact_audit``, which includes every intermediate change.
    """
    with open_run(spark, "replay_fact_changes", source, output_dir, calendar) as run:
        tables = map(run.input, ("stored_facts", "stored_precincts", "fact_requests"))
        return run.publish_all(replay_facts(*tables, calendar).of_facts())[
            "stored_facts"
        ]


def replay_precinct_changes(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Replay precinct requests in order and return the final table with each row's original name.

    Writes ``outcomes``, ``stored_precincts``, ``precinct_audit`` and ``stored_facts``. Facts that
    reference deleted precincts are detached.
    """
    with open_run(spark, "replay_precinct_changes", source, output_dir) as run:
        tables = map(
            run.input, ("stored_precincts", "stored_facts", "precinct_requests")
        )
        replay = Replay.on_precincts(*tables)
        outcomes = run.publish("outcomes", replay.decide)
        outputs = {
            **replay.precincts_after(outcomes).of_precincts(),
            "stored_facts": replay.detached_facts(outcomes),
        }
        return run.publish_all(outputs)["stored_precincts"]


def replay_all_changes(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Replay precinct and fact requests as one ordered sequence and return each request's status.

    Writes ``outcomes``, both final tables and both audit logs.
    """
    with open_run(spark, "replay_all_changes", source, output_dir, calendar) as run:
        table_names = (
            "stored_precincts",
            "stored_facts",
            "precinct_requests",
            "fact_requests",
        )
        replay = Replay(*map(run.input, table_names))
        outcomes = run.publish("outcomes", lambda: replay.decide(calendar))
        write_tasks = [
            lambda: run.publish_all(replay.precincts_after(outcomes).of_precincts()),
            lambda: run.publish_all(replay.facts_after(outcomes).of_facts()),
        ]
        run_concurrently(spark, write_tasks)
        return outcomes.select("target", "request_id", "status")


def audit_activity_by_county(spark: SparkSession, source: Source) -> DataFrame:
    """Count audit entries by county, table and operation to show where edits are concentrated."""
    tables = read_tables(
        spark, source, "precinct_audit", "fact_audit", "stored_precincts"
    )
    return audit.summarize_changes_by_county(*tables)
