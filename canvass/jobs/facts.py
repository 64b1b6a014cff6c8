"""Jobs that maintain the fact table.

Jobs that modify it write the new ``stored_facts`` and their ``fact_audit`` entries, plus
``outcomes`` if they process requests. Input tables are never modified. The audit entry for an
update records the new id, or the previous id if ``log_old_id`` is set.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from canvass.changes import entries, sync
from canvass.changes import facts as changes
from canvass.changes.batch import OUTCOME_COLUMNS, ChangeResult
from canvass.election import CALENDAR, Calendar
from canvass.functions.names import with_collation, get_collation
from canvass.functions.nulls import all_not_null
from canvass.plans.staging import stage
from canvass.sources.audit_log import AuditLog
from canvass.sources.exports import BAD_SHAPE, parse_readings
from canvass.sources.inputs import Source
from canvass.sources.runs import open_run
from canvass.sources.schemas import OPS
from canvass.sources.storage import Folder
from canvass.sources.tables import read_tables

_TABLES = ("fact_requests", "stored_facts", "stored_precincts")


def fact_request_outcomes(
    spark: SparkSession, source: Source, *, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Report whether each fact request would be applied, a no-op or rejected, and why."""
    tables = read_tables(spark, source, *_TABLES)
    outcome_dfs = [changes.decide(op, *tables, calendar) for op in OPS]
    return reduce(DataFrame.union, outcome_dfs).select(*OUTCOME_COLUMNS)


def insert_facts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Insert the requested readings that pass validation and return the updated table."""
    with open_run(spark, "insert_facts", source, output_dir, calendar) as run:
        requests_df, facts_df, precincts_df = map(run.input, _TABLES)
        outcomes_df = run.publish(
            "outcomes", changes.validate_inserts(requests_df, precincts_df, calendar)
        )
        return _store(run, changes.apply_inserts(facts_df, outcomes_df))


def update_facts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    calendar: Calendar = CALENDAR,
    log_old_id: bool = False,
) -> DataFrame:
    """Apply valid updates to readings, including key columns, and return the updated table."""
    with open_run(
        spark, "update_facts", source, output_dir, calendar, log_old_id
    ) as run:
        requests_df, facts_df, precincts_df = map(run.input, _TABLES)
        validated_df = changes.validate_updates(
            requests_df, facts_df, precincts_df, calendar
        )
        outcomes_df = run.publish("outcomes", validated_df)
        return _store(run, changes.apply_updates(facts_df, outcomes_df, log_old_id))


def delete_facts(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Delete all readings matching a request's precinct and timestamp; return the updated table."""
    with open_run(spark, "delete_facts", source, output_dir) as run:
        requests_df = run.input("fact_requests")
        facts_df = run.input("stored_facts")
        outcomes_df = run.publish(
            "outcomes", changes.validate_deletes(requests_df, facts_df)
        )
        return _store(run, changes.apply_deletes(facts_df, outcomes_df))


def apply_text_readings(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    calendar: Calendar = CALENDAR,
    log_old_id: bool = False,
) -> DataFrame:
    """Upsert readings from text exports in line order and return the outcome of each line.

    A line updates the facts matching its precinct and timestamp once earlier lines are applied,
    or is inserted if none match. A line with a malformed timestamp or count is rejected like any
    other invalid request, and processing continues. Rejected lines and lines without ten fields
    are written to ``quarantine`` with their raw text. The other tables use the line number as the
    ``request_id``.
    """
    with open_run(
        spark, "apply_text_readings", source, output_dir, calendar, log_old_id
    ) as run:
        lines_df, facts_df, precincts_df = map(run.input, ("feed_lines", *_TABLES[1:]))
        if not all(map(run.has, ("quarantine", "stored_facts", "fact_audit"))):
            readings_df = with_collation(
                parse_readings(lines_df), get_collation(facts_df)
            )
            parsed_df = stage(readings_df.withColumn("request_id", col("line_id")))
            requests_df = parsed_df.filter("whole").drop("whole")
            validate = partial(
                entries.decide, requests_df, facts_df, precincts_df, calendar
            )
            outcomes_df = run.publish("outcomes", validate)
            malformed_df = parsed_df.filter("NOT whole").select(
                *lines_df.columns, lit(BAD_SHAPE)
            )
            rejected_df = outcomes_df.filter(all_not_null("reason")).select(
                *lines_df.columns, "reason"
            )
            change = entries.apply(facts_df, outcomes_df, log_old_id)
            run.publish_all(
                {**change.of_facts(), "quarantine": rejected_df.union(malformed_df)}
            )
        return run.read("outcomes").select("line_id", "op", "reason", "message")


def resume_fact_batches(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    calendar: Calendar = CALENDAR,
    log_old_id: bool = False,
) -> DataFrame:
    """Apply inserts, updates and deletes in that order and return the final table.

    Each batch reads the previous batch's output and writes to a directory named after its
    operation. The directory is marked complete once the table, outcomes and audit log are all
    written, and a restart skips completed batches.
    """
    with open_run(
        spark, "resume_fact_batches", source, output_dir, calendar, log_old_id
    ) as run:
        requests_df, facts_df, precincts_df = map(run.input, _TABLES)
        for op in OPS:
            batch = run.child(op)
            if not batch.sealed:
                validated_df = changes.decide(
                    op, requests_df, facts_df, precincts_df, calendar
                )
                outcomes_df = batch.publish("outcomes", validated_df)
                _store(batch, changes.apply(op, facts_df, outcomes_df, log_old_id))
                batch.seal()
            facts_df = batch.read("stored_facts", facts_df.schema)
        return facts_df


def merge_feed_into_facts(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed into the fact table and return the result.

    Feed rows with no matching stored precinct are written to ``unparented``.
    """
    with open_run(spark, "merge_feed_into_facts", source, output_dir) as run:
        facts_df, feed_df, precincts_df = map(
            run.input, ("stored_facts", "vote_feed", "stored_precincts")
        )
        tables = {
            "stored_facts": sync.merge_feed(facts_df, feed_df, precincts_df),
            "unparented": sync.find_orphan_rows(feed_df, precincts_df),
        }
        merged_df = run.publish_all(tables)["stored_facts"]
        run.publish("fact_audit", sync.build_merge_audit(facts_df, merged_df))
        return merged_df


def restore_deleted_facts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Restore deleted readings from the audit log and return the outcome of each."""
    with open_run(spark, "restore_deleted_facts", source, output_dir, calendar) as run:
        facts_df = run.input("stored_facts")
        precincts_df = run.input("stored_precincts")
        validated_df = sync.validate_restores(
            run.input("fact_audit"), facts_df, precincts_df, calendar
        )
        outcomes_df = run.publish("outcomes", validated_df)
        _store(run, sync.apply_restores(facts_df, outcomes_df))
        return outcomes_df


def fact_audit_log(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    calendar: Calendar = CALENDAR,
    log_old_id: bool = False,
) -> DataFrame:
    """Write and return the existing fact audit log combined with the entries for the requests."""
    with open_run(
        spark, "fact_audit_log", source, output_dir, calendar, log_old_id
    ) as run:
        requests_df, facts_df, precincts_df = map(run.input, _TABLES)
        batches = {"earlier": run.input("fact_audit")}
        for op in OPS:
            outcomes_df = changes.decide(
                op, requests_df, facts_df, precincts_df, calendar
            )
            batches[op] = changes.apply(op, facts_df, outcomes_df, log_old_id).audit
        audit_log = AuditLog(run, "fact_audit", changes.AUDIT_COLUMNS)
        audit_log.append(batches)
        return audit_log.read()


def _store(output: Folder, change: ChangeResult) -> DataFrame:
    return output.publish_all(change.of_facts())["stored_facts"]
