"""Insert, update, delete and upsert jobs for the precinct table.

Jobs that modify the table write the updated ``stored_precincts`` and their ``precinct_audit``
entries. Request-driven jobs also write ``outcomes``. Input tables are never modified.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from canvass.changes import facts as fact_changes
from canvass.changes import precincts as changes
from canvass.changes import sync
from canvass.changes.batch import DELETE, INSERT, OUTCOME_COLUMNS, UPDATE, ChangeResult
from canvass.sources.audit_log import AuditLog
from canvass.sources.inputs import Source
from canvass.sources.runs import RunDirectory, open_run
from canvass.sources.tables import read_tables

_TABLES = ("precinct_requests", "stored_precincts", "stored_facts")


def precinct_request_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run precinct requests and return each status (applied, no-op or rejected) and reason."""
    outcomes_by_op = _validate_each_op(*read_tables(spark, source, *_TABLES))
    return reduce(DataFrame.union, outcomes_by_op.values()).select(*OUTCOME_COLUMNS)


def insert_precincts(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Insert requested precincts whose names do not already exist and return the updated table."""
    with open_run(spark, "insert_precincts", source, output_dir) as run:
        requests = run.input("precinct_requests")
        precincts = run.input("stored_precincts")
        outcomes = run.publish("outcomes", changes.decide_inserts(requests, precincts))
        return _store(run, changes.apply_inserts(precincts, outcomes))


def update_precincts(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Apply updates and renames that satisfy the key constraints and return the updated table."""
    with open_run(spark, "update_precincts", source, output_dir) as run:
        requests, precincts, facts = map(run.input, _TABLES)
        validate = partial(changes.decide_updates, requests, precincts, facts)
        return _store(
            run, changes.apply_updates(precincts, run.publish("outcomes", validate))
        )


def delete_precincts(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Delete precincts, detach their facts and return the remaining precincts with fact counts.

    Also writes the updated ``stored_facts``. Detaching a fact does not create an audit entry.
    """
    with open_run(spark, "delete_precincts", source, output_dir) as run:
        requests, precincts, facts = map(run.input, _TABLES)
        outcomes = run.publish("outcomes", changes.decide_deletes(requests, precincts))
        result = changes.apply_deletes(precincts, outcomes)
        updated_facts = fact_changes.detach_from_precincts(facts, result.audit).drop(
            "detached"
        )
        return changes.with_fact_count(
            _store(run, result, stored_facts=updated_facts), facts
        )


def detach_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Preview the fact table after the precinct deletes, with detached rows flagged."""
    requests, precincts, facts = read_tables(spark, source, *_TABLES)
    return fact_changes.detach_from_precincts(
        facts, changes.get_delete_targets(requests, precincts)
    )


def upsert_precincts_from_feed(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Upsert precincts from the feed and return the updated table."""
    with open_run(spark, "upsert_precincts_from_feed", source, output_dir) as run:
        precincts = run.input("stored_precincts")
        feed = run.input("vote_feed")
        return _store(run, sync.upsert_precincts(precincts, feed))


def precinct_audit_log(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write and return the existing precinct audit log combined with entries for the requests."""
    with open_run(spark, "precinct_audit_log", source, output_dir) as run:
        requests, precincts, facts = map(run.input, _TABLES)
        entries_by_op = {
            op: changes.APPLY_BY_OP[op](precincts, outcomes).audit
            for op, outcomes in _validate_each_op(requests, precincts, facts).items()
        }
        audit_log = AuditLog(run, "precinct_audit", changes.AUDIT_COLUMNS)
        audit_log.append({"earlier": run.input("precinct_audit"), **entries_by_op})
        return audit_log.read()


def _validate_each_op(
    requests: DataFrame, precincts: DataFrame, facts: DataFrame
) -> dict[str, DataFrame]:
    """Validate each operation type as an independent batch against the original tables."""
    return {
        op: changes.decide(op, requests, precincts, facts)
        for op in (INSERT, UPDATE, DELETE)
    }


def _store(run: RunDirectory, result: ChangeResult, **others: DataFrame) -> DataFrame:
    return run.publish_all(result.of_precincts() | others)["stored_precincts"]
