"""Batch inserts, updates and deletes on the fact table.

The table has no primary key: inserts may create duplicates, and updates and deletes affect every
matching row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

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
from canvass.election import CALENDAR, Calendar
from canvass.functions.nulls import all_not_null
from canvass.functions.rules import fact_rejection_reason
from canvass.plans.joins import with_match_flag, filter_groups_by_keys, match
from canvass.sources.schemas import FACT_AUDIT_COLUMNS, FACT_COLUMNS, OPS

# Join key mappings from fact columns to request columns, and the reverse.
TARGET_KEY_MAP = {"precinct": "old_precinct", "ts": "old_ts"}
_REQUEST_KEY_MAP = {
    request_col: fact_col for fact_col, request_col in TARGET_KEY_MAP.items()
}

AUDIT_COLUMNS = (*FACT_AUDIT_COLUMNS, "request_id")


def validate_rows(
    df: DataFrame, precincts: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Check rows against the fact table's constraints and add ``reason``, null for valid rows."""
    flagged = with_match_flag(df, precincts, "precinct", "_has_parent", unique=True)
    foreign_key_reason = when(
        all_not_null("precinct") & ~col("_has_parent"), "foreign_key"
    )
    reason = coalesce(fact_rejection_reason(df, calendar), foreign_key_reason)
    return flagged.withColumn("reason", reason).drop("_has_parent")


def decide(
    op: str,
    requests: DataFrame,
    facts: DataFrame,
    precincts: DataFrame,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Validate the requests for ``op`` against the current tables and add their outcomes."""
    if op == INSERT:
        return validate_inserts(requests, precincts, calendar)
    if op == UPDATE:
        return validate_updates(requests, facts, precincts, calendar)
    if op == DELETE:
        return validate_deletes(requests, facts)
    raise ValueError(f"op must be one of {OPS}, not {op!r}")


def validate_inserts(
    requests: DataFrame, precincts: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return the insert requests with their outcomes. Inserts never conflict with each other."""
    return finalize_outcomes(
        validate_rows(requests.filter(is_op(INSERT)), precincts, calendar),
        requests.columns,
    )


def validate_updates(
    requests: DataFrame,
    facts: DataFrame,
    precincts: DataFrame,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Return the update requests with their outcomes.

    Invalid values are rejected even if no row matches, but the foreign key is only enforced when a
    row would be written. If several valid updates target the same reading, the first is applied.
    """
    updates = validate_rows(
        _flag_target_exists(requests.filter(is_op(UPDATE)), facts), precincts, calendar
    )
    reason = coalesce(
        fact_rejection_reason(requests, calendar), _noop_if_unmatched(), col("reason")
    )
    resolved = resolve_conflicts(
        updates.withColumn("reason", reason), _REQUEST_KEY_MAP, others=CONFLICT
    )
    return finalize_outcomes(resolved, requests.columns)


def validate_deletes(requests: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the delete requests with outcomes. Unmatched and duplicate deletes are no-ops."""
    deletes = _flag_target_exists(requests.filter(is_op(DELETE)), facts).withColumn(
        "reason", _noop_if_unmatched()
    )
    return finalize_outcomes(
        resolve_conflicts(deletes, _REQUEST_KEY_MAP, others=NOOP), requests.columns
    )


def apply_inserts(facts: DataFrame, outcomes: DataFrame) -> ChangeResult:
    """Append the accepted rows, tagged with their ``request_id``, and log their values."""
    inserts = filter_applied(outcomes)
    table = facts.unionByName(
        inserts.select(*FACT_COLUMNS, "request_id"), allowMissingColumns=True
    )
    return ChangeResult(table, inserts.select(*AUDIT_COLUMNS))


def apply_updates(
    facts: DataFrame, outcomes: DataFrame, log_old_id: bool = False
) -> ChangeResult:
    """Update the matched rows, tag them with their ``request_id``, and log their old values.

    By convention, an update's audit entry holds the new ``id`` alongside the old values. Set
    ``log_old_id`` to log an exact before-image of the row.
    """
    updates = filter_applied(outcomes).select(
        *_REQUEST_KEY_MAP, "op", "request_id", struct(*FACT_COLUMNS).alias("new")
    )
    table = match(facts, updates, TARGET_KEY_MAP).select(
        *get_updated_columns(FACT_COLUMNS), "request_id"
    )
    audit = match(facts, updates, TARGET_KEY_MAP, "inner")
    if not log_old_id:
        audit = audit.withColumn("id", col("new.id"))
    return ChangeResult(table, audit.select(*AUDIT_COLUMNS))


def apply_deletes(facts: DataFrame, outcomes: DataFrame) -> ChangeResult:
    """Delete the matched rows and log each of them once."""
    deletes = filter_applied(outcomes).select(*_REQUEST_KEY_MAP, "op", "request_id")
    audit = match(facts, deletes, TARGET_KEY_MAP, "inner").select(*AUDIT_COLUMNS)
    return ChangeResult(match(facts, deletes, TARGET_KEY_MAP, "left_anti"), audit)


def apply(
    op: str, facts: DataFrame, outcomes: DataFrame, log_old_id: bool = False
) -> ChangeResult:
    """Apply the outcomes that ``decide`` returned for ``op``."""
    if op == UPDATE:
        return apply_updates(facts, outcomes, log_old_id)
    return {INSERT: apply_inserts, DELETE: apply_deletes}[op](facts, outcomes)


def detach_from_precincts(facts: DataFrame, deleted_precincts: DataFrame) -> DataFrame:
    """Set ``precinct`` to null on facts of deleted precincts and flag them as ``detached``."""
    flagged = with_match_flag(facts, deleted_precincts, "precinct", "detached")
    return flagged.withColumn("precinct", when(~col("detached"), col("precinct")))


def _flag_target_exists(requests: DataFrame, facts: DataFrame) -> DataFrame:
    """Flag the requests whose target key exists in the fact table."""
    target_keys = requests.select(*_REQUEST_KEY_MAP).distinct().toDF(*TARGET_KEY_MAP)
    existing_keys = filter_groups_by_keys(
        facts.select(*TARGET_KEY_MAP).distinct(), target_keys
    )
    return with_match_flag(
        requests, existing_keys, _REQUEST_KEY_MAP, "_hits", unique=True
    )


def _noop_if_unmatched() -> Column:
    return when(~col("_hits"), NOOP)
