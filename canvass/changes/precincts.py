"""Batch inserts, updates and deletes on the precinct table, whose primary key is the name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, isnull, struct, when

from canvass.changes.batch import (
    CONFLICT,
    DELETE,
    INSERT,
    NOOP,
    UPDATE,
    ChangeResult,
    filter_applied,
    finalize_outcomes,
    resolve_conflicts,
    is_op,
    get_updated_columns,
)
from canvass.functions.rules import precinct_rejection_reason
from canvass.plans.joins import with_match_flag, semi_join, match
from canvass.plans.staging import stage
from canvass.sources.schemas import PRECINCT_AUDIT_COLUMNS, PRECINCT_COLUMNS

# Join key mappings from precinct columns to request columns, and the reverse.
AIMED_AT = {"precinct": "old_precinct"}
_REQUEST_KEY_MAP = {"old_precinct": "precinct"}

AUDIT_COLUMNS = (*PRECINCT_AUDIT_COLUMNS, "request_id")


def decide(
    op: str, requests: DataFrame, precincts: DataFrame, facts: DataFrame
) -> DataFrame:
    """Validate the requests for ``op`` against the current tables and add their outcomes."""
    if op == UPDATE:
        return decide_updates(requests, precincts, facts)
    return {INSERT: decide_inserts, DELETE: decide_deletes}[op](requests, precincts)


def decide_inserts(requests: DataFrame, precincts: DataFrame) -> DataFrame:
    """Return the insert requests with outcomes, accepting the first valid one per unused name."""
    reason = coalesce(
        precinct_rejection_reason(), when(_is_name_null_or_taken(), "primary_key")
    )
    inserts = _flag_name_taken(requests.filter(is_op(INSERT)), precincts).withColumn(
        "reason", reason
    )
    return finalize_outcomes(
        resolve_conflicts(inserts, ["precinct"], others=CONFLICT), requests.columns
    )


def decide_updates(
    requests: DataFrame, precincts: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return the update requests with their outcomes.

    A rename requires that the new name is unused and that no fact references the old one. If
    several valid updates share an old name or a new name, the first is applied.
    """
    updates = _flag_name_taken(
        _flag_target_exists(requests.filter(is_op(UPDATE)), precincts), precincts
    )
    updates = with_match_flag(updates, facts, _REQUEST_KEY_MAP, "_in_use")
    is_rename = ~col("precinct").eqNullSafe(col("old_precinct"))
    reason = coalesce(
        precinct_rejection_reason(),
        when(~col("_stored"), NOOP),
        when(is_rename & _is_name_null_or_taken(), "primary_key"),
        when(is_rename & col("_in_use"), "foreign_key"),
    )
    validated = stage(updates.select(*requests.columns, reason.alias("reason")))
    resolved = resolve_conflicts(
        validated, ["old_precinct"], ["precinct"], others=CONFLICT
    )
    return finalize_outcomes(resolved, requests.columns)


def decide_deletes(requests: DataFrame, precincts: DataFrame) -> DataFrame:
    """Return the delete requests with their outcomes. Referencing facts never block a delete."""
    deletes = _flag_target_exists(requests.filter(is_op(DELETE)), precincts)
    deletes = deletes.withColumn("reason", when(~col("_stored"), NOOP))
    return finalize_outcomes(
        resolve_conflicts(deletes, ["old_precinct"], others=NOOP), requests.columns
    )


def apply_inserts(precincts: DataFrame, outcomes: DataFrame) -> ChangeResult:
    """Append the accepted rows, tagged with their ``request_id``, and log their values."""
    inserts = filter_applied(outcomes)
    new_rows = inserts.select(*PRECINCT_COLUMNS, "request_id")
    table = precincts.unionByName(new_rows, allowMissingColumns=True)
    return ChangeResult(table, inserts.select(*AUDIT_COLUMNS))


def apply_updates(precincts: DataFrame, outcomes: DataFrame) -> ChangeResult:
    """Update the matched rows, tag them with their ``request_id``, and log their old values."""
    updates = filter_applied(outcomes).select(
        "old_precinct", "op", "request_id", struct(*PRECINCT_COLUMNS).alias("new")
    )
    table = match(precincts, updates, AIMED_AT).select(
        *get_updated_columns(PRECINCT_COLUMNS), "request_id"
    )
    return ChangeResult(
        table, match(precincts, updates, AIMED_AT, "inner").select(*AUDIT_COLUMNS)
    )


def apply_deletes(precincts: DataFrame, outcomes: DataFrame) -> ChangeResult:
    """Delete the matched rows and log them. Referencing facts must be detached separately."""
    deletes = filter_applied(outcomes).select("old_precinct", "op", "request_id")
    audit = match(precincts, deletes, AIMED_AT, "inner").select(*AUDIT_COLUMNS)
    return ChangeResult(match(precincts, deletes, AIMED_AT, "left_anti"), audit)


APPLY_BY_OP = {INSERT: apply_inserts, UPDATE: apply_updates, DELETE: apply_deletes}


def get_delete_targets(requests: DataFrame, precincts: DataFrame) -> DataFrame:
    """Return the precinct rows targeted by at least one delete request."""
    return semi_join(precincts, requests.filter(is_op(DELETE)), AIMED_AT)


def with_fact_count(precincts: DataFrame, facts: DataFrame) -> DataFrame:
    """Add ``fact_rows``, the number of facts that reference each precinct."""
    counts = facts.groupBy("precinct").agg(count("*").alias("fact_rows"))
    return match(precincts, counts, "precinct").fillna({"fact_rows": 0})


def _flag_target_exists(requests: DataFrame, precincts: DataFrame) -> DataFrame:
    return with_match_flag(
        requests, precincts, _REQUEST_KEY_MAP, "_stored", unique=True
    )


def _flag_name_taken(requests: DataFrame, precincts: DataFrame) -> DataFrame:
    return with_match_flag(requests, precincts, "precinct", "_taken", unique=True)


def _is_name_null_or_taken() -> Column:
    return isnull("precinct") | col("_taken")
