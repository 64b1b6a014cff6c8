"""Upserts of readings into the fact table, in ``request_id`` order.

An entry updates the rows that match its precinct and timestamp at that point, or is inserted if
there are none. Entries never change a key, delete a row or cause another entry to be rejected. So
although each sees the effects of earlier entries, no sequential processing is needed, however many
share a key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, struct, when

from canvass.changes import facts as fact_changes
from canvass.changes.batch import (
    INSERT,
    UPDATE,
    ChangeResult,
    filter_applied,
    finalize_outcomes,
    is_op,
)
from canvass.election import CALENDAR, Calendar
from canvass.functions.nulls import all_not_null
from canvass.plans.joins import semi_join, match
from canvass.plans.ordered import with_running_aggregates, number_block
from canvass.plans.repeat import repeat_rows
from canvass.plans.staging import stage
from canvass.sources.schemas import FACT_COLUMNS, READING_KEY


def decide(
    entries: DataFrame,
    facts: DataFrame,
    precincts: DataFrame,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Add each entry's ``op`` and outcome, using the standard insert and update checks.

    The op is an update if the key already exists or an earlier entry inserted it. An entry with a
    null key is always an insert.
    """
    validated = stage(fact_changes.validate_rows(entries, precincts, calendar))
    accepted = validated.filter(isnull("reason")).select(*READING_KEY, "request_id")
    first_seen = (
        accepted.unionByName(facts.select(*READING_KEY), allowMissingColumns=True)
        .groupBy(*READING_KEY)
        .agg(
            bool_or(isnull("request_id")).alias("stored"),
            F.min("request_id").alias("since"),
        )
    )
    key_exists = col("stored") | (col("since") < col("request_id"))
    op = when(key_exists, UPDATE).otherwise(INSERT)
    classified = match(validated, first_seen, READING_KEY).withColumn("op", op)
    return finalize_outcomes(classified, [*entries.columns, "op"])


def apply(
    facts: DataFrame, outcomes: DataFrame, log_old_id: bool = False
) -> ChangeResult:
    """Upsert the accepted entries and return the table with an audit log of every change.

    The table reflects only the last update per key. The first update logs the rows it matched, and
    each later one logs the previous update's values, once per matched row.
    """
    insert_result = fact_changes.apply_inserts(facts, outcomes.filter(is_op(INSERT)))
    base_facts = insert_result.table.drop("request_id")
    accepted = filter_applied(outcomes).select(
        "request_id", "op", "status", *FACT_COLUMNS
    )
    updates = accepted.filter(is_op(UPDATE))
    with_previous = stage(
        with_running_aggregates(
            updates.withColumns(
                {old: col(new) for new, old in fact_changes.TARGET_KEY_MAP.items()}
            ),
            {"previous": (F.max, struct("request_id", *FACT_COLUMNS))},
            order=["request_id"],
            block=number_block("request_id"),
            within=READING_KEY,
        )
    )
    last_ids = updates.groupBy(*READING_KEY).agg(
        F.max("request_id").alias("request_id")
    )
    last_updates = semi_join(with_previous, last_ids, "request_id", unique=True)
    first_update_result = fact_changes.apply_updates(
        base_facts, with_previous.filter(isnull("previous")), log_old_id
    )

    row_counts = base_facts.groupBy(*READING_KEY).count()
    later_updates = match(
        with_previous.filter(all_not_null("previous")), row_counts, READING_KEY
    )
    old_values = {
        c: col("previous")[c] for c in FACT_COLUMNS if log_old_id or c != "id"
    }
    later_audit = later_updates.withColumns(old_values).select(
        *fact_changes.AUDIT_COLUMNS, "count"
    )
    audit = insert_result.audit.union(first_update_result.audit).union(
        repeat_rows(stage(later_audit), "count")
    )
    return ChangeResult(
        fact_changes.apply_updates(base_facts, last_updates).table.drop("request_id"),
        audit,
    )
