"""API for applying single corrections from plain arguments instead of a request table."""

from collections.abc import Callable, Mapping
from datetime import datetime
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType

from canvass.changes import facts, moves, precincts
from canvass.changes.batch import APPLIED, DELETE, INSERT, UPDATE
from canvass.changes.store import Batch, Scope, Store, in_scope
from canvass.election import CALENDAR, Calendar
from canvass.functions.times import timestamp_ntz_literal
from canvass.sources.conversion import with_typed_values
from canvass.sources.schemas import MALFORMED, SCHEMAS

# A datetime, or a string in ``yyyy-MM-dd HH:mm:ss`` format.
Time = datetime | str


class Outcome(NamedTuple):
    """The result of a correction. ``reason`` and ``message`` are set if it was rejected."""

    batch_no: int
    status: str
    reason: str | None
    message: str | None


class Desk:
    """Applies corrections to a store, validating and logging each as a single-request batch.

    A correction reads and rewrites only the affected rows. Omitted values are set to null, even
    in an update. ``ticket`` is an idempotency key: a call that reuses one changes nothing and
    returns the original outcome, so it is safe to retry after a failure.

    Timestamps and counts may be passed as strings. A malformed value does not raise: an insert or
    update is rejected with ``bad_value``, and anywhere else the value is treated as missing.
    """

    def __init__(self, store: Store, calendar: Calendar = CALENDAR) -> None:
        self._store = store
        self._calendar = calendar

    def precinct(self, precinct: str) -> DataFrame:
        """Return the stored row for a precinct."""
        return self._rows("stored_precincts", _scope(precinct=precinct))

    def facts(self, precinct: str, ts: Time | None = None) -> DataFrame:
        """Return the stored readings for a precinct, optionally filtered by timestamp."""
        ts_filter = {} if ts is None else {"ts": ts}
        return self._rows("stored_facts", _scope(precinct=precinct, **ts_filter))

    def insert_precinct(
        self, precinct: str, *, ticket: str | None = None, **values
    ) -> Outcome:
        """Insert a precinct with its ``geo``, ``locality`` and ``state``."""
        return self._change_precinct(ticket, INSERT, None, precinct, values)

    def update_precinct(
        self, old_precinct: str, precinct: str, *, ticket: str | None = None, **values
    ) -> Outcome:
        """Replace a precinct's row. Renaming is allowed only if no facts reference it."""
        return self._change_precinct(ticket, UPDATE, old_precinct, precinct, values)

    def delete_precinct(self, precinct: str, *, ticket: str | None = None) -> Outcome:
        """Delete a precinct. Its facts get a null ``precinct``; that change is not audited."""
        return self._change_precinct(ticket, DELETE, precinct, None, {})

    def insert_fact(
        self, precinct: str, ts: Time, *, ticket: str | None = None, **values
    ) -> Outcome:
        """Insert a reading with its ``id``, three vote counts and ``filestamp``."""
        values = dict(values, precinct=precinct, ts=ts)
        return self._change_facts(ticket, INSERT, None, None, values)

    def update_facts(
        self,
        old_precinct: str,
        old_ts: Time,
        precinct: str,
        ts: Time,
        *,
        log_old_id: bool = False,
        ticket: str | None = None,
        **values,
    ) -> Outcome:
        """Replace the readings for a precinct and timestamp.

        The audit log records the new id, or the old one if ``log_old_id`` is set.
        """
        values = dict(values, precinct=precinct, ts=ts)
        return self._change_facts(
            ticket, UPDATE, old_precinct, old_ts, values, log_old_id
        )

    def delete_facts(
        self, precinct: str, ts: Time, *, ticket: str | None = None
    ) -> Outcome:
        """Delete the readings for a precinct and timestamp."""
        return self._change_facts(ticket, DELETE, precinct, ts, {})

    def move_votes(
        self,
        precinct: str,
        ts: Time,
        from_candidate: str,
        vote_num: int,
        *,
        ticket: str | None = None,
    ) -> Outcome:
        """Transfer votes to the other candidate in the feed, from the given reading onward.

        The transfer is not recorded in the audit log.
        """
        scope = _scope(precinct=precinct)

        def validate(request_df: DataFrame) -> DataFrame:
            feed_df = self._rows("vote_feed", scope, _scope(ts=ts))
            return moves.decide(request_df.drop(MALFORMED), feed_df)

        def apply(batch: Batch, outcomes_df: DataFrame) -> None:
            updated_df = moves.apply(self._rows("vote_feed", scope), outcomes_df)
            self._store.patch(batch, "vote_feed", scope, updated_df)

        values = dict(
            precinct=precinct, ts=ts, from_candidate=from_candidate, vote_num=vote_num
        )
        return self._submit(ticket, "move_requests", values, validate, apply)

    def _change_precinct(
        self,
        ticket: str | None,
        op: str,
        old_name: str | None,
        new_name: str | None,
        values: Mapping,
    ) -> Outcome:
        scope = _scope(precinct=old_name)
        child_facts_df = self._rows("stored_facts", scope)

        def validate(request_df: DataFrame) -> DataFrame:
            precincts_df = self._rows(
                "stored_precincts", scope, _scope(precinct=new_name)
            )
            return precincts.decide(op, request_df, precincts_df, child_facts_df)

        def apply(batch: Batch, outcomes_df: DataFrame) -> None:
            change = precincts.APPLY_BY_OP[op](
                self._rows("stored_precincts", scope), outcomes_df
            )
            self._store.patch(batch, "stored_precincts", scope, change.table)
            self._store.append(batch, "precinct_audit", change.audit)
            if op == DELETE:
                orphaned_df = child_facts_df.withColumn(
                    "precinct", lit(None).cast("string")
                )
                self._store.patch(batch, "stored_facts", scope, orphaned_df)

        values = dict(values, op=op, old_precinct=old_name, precinct=new_name)
        return self._submit(ticket, "precinct_requests", values, validate, apply)

    def _change_facts(
        self,
        ticket: str | None,
        op: str,
        old_precinct: str | None,
        old_ts: Time | None,
        values: Mapping,
        log_old_id: bool = False,
    ) -> Outcome:
        scope = _scope(precinct=old_precinct, ts=old_ts)
        matched_df = self._rows("stored_facts", scope)

        def validate(request_df: DataFrame) -> DataFrame:
            precinct_df = self.precinct(values.get("precinct"))
            return facts.decide(op, request_df, matched_df, precinct_df, self._calendar)

        def apply(batch: Batch, outcomes_df: DataFrame) -> None:
            change = facts.apply(op, matched_df, outcomes_df, log_old_id=True)
            audit_df = change.audit
            if op == UPDATE:
                logged_id = (
                    col("id") if log_old_id else lit(values.get("id")).cast("string")
                )
                audit_df = audit_df.withColumn("old_id", col("id")).withColumn(
                    "id", logged_id
                )
            self._store.patch(batch, "stored_facts", scope, change.table)
            self._store.append(batch, "fact_audit", audit_df)

        request_values = dict(values, op=op, old_precinct=old_precinct, old_ts=old_ts)
        return self._submit(ticket, "fact_requests", request_values, validate, apply)

    def _submit(
        self,
        ticket: str | None,
        table: str,
        values: Mapping,
        validate: Callable[[DataFrame], DataFrame],
        apply: Callable[[Batch, DataFrame], None],
    ) -> Outcome:
        if unknown_columns := values.keys() - SCHEMAS[table].names:
            raise TypeError(f"no such column: {', '.join(sorted(unknown_columns))}")
        batch = self._store.begin(ticket or uuid4().hex)

        def process_request() -> list:
            request_df = self._request(table, dict(values, request_id=batch.number))
            outcomes_df = batch.publish(
                "outcomes", validate(batch.publish(table, request_df))
            )
            (outcome,) = outcomes_df.select("status", "reason", "message").collect()
            if outcome.status == APPLIED:
                apply(batch, outcomes_df)
            return list(outcome)

        outcome = Outcome(batch.number, *batch.remember("outcome", process_request))
        batch.seal()
        return outcome

    def _request(self, table: str, values: Mapping) -> DataFrame:
        literals = {
            name: _string_literal(values.get(name)) for name in SCHEMAS[table].names
        }
        raw_df = (
            self._store.spark.range(1, numPartitions=1)
            .withColumns(literals)
            .select(*literals)
        )
        cast_columns = [
            field.name for field in SCHEMAS[table] if field.dataType != StringType()
        ]
        return self._store.comparable(with_typed_values(raw_df, cast_columns))

    def _rows(
        self, table: str, scope: Scope, other_scope: Scope | None = None
    ) -> DataFrame:
        return self._store.table(table).filter(
            in_scope(scope) | in_scope(other_scope or scope)
        )


def _string_literal(value: object) -> Column:
    if isinstance(value, datetime):
        return timestamp_ntz_literal(value)
    return lit(None if value is None else str(value)).cast("string")


def _scope(**values: object) -> Scope:
    return {
        column: None if value is None else str(value)
        for column, value in values.items()
    }
