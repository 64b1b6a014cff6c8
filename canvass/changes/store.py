"""Versioned storage for the maintained tables and their audit logs, updated in batches.

A store is a folder that contains only changed data; the source tables are never modified. It
supports one writer at a time. A batch is committed when its folder is sealed, so an interrupted
batch has no effect, and resubmitting a batch under the same name is idempotent.
"""

from collections.abc import Mapping
from functools import reduce
from hashlib import sha256
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructField

from canvass.changes.replay import Replay, get_fact_outcomes, replay_facts
from canvass.concurrency import run_concurrently
from canvass.election import CALENDAR, Calendar
from canvass.functions.names import with_collation
from canvass.sources.audit_log import AuditLog
from canvass.sources.conversion import conform_to_schema
from canvass.sources.inputs import Inputs, Source
from canvass.sources.runs import RunDirectory
from canvass.sources.schemas import (
    FACT_AUDIT_COLUMNS,
    PRECINCT_AUDIT_COLUMNS,
    build_schema,
)
from canvass.sources.storage import Folder
from canvass.sources.tables import read_table

LOG_COLUMNS = {
    "fact_audit": (*FACT_AUDIT_COLUMNS, "old_id", "request_id", "batch_no"),
    "precinct_audit": (*PRECINCT_AUDIT_COLUMNS, "request_id", "batch_no"),
}

# An equality filter of column names to string values. A null or malformed value matches no rows.
Scope = Mapping[str, str | None]


def in_scope(scope: Scope) -> Column:
    """Return a predicate for the rows that match ``scope``. It never evaluates to null."""

    def matches_value(field: StructField) -> Column:
        literal = lit(scope[field.name])
        # Do not cast string literals, so that they inherit the column's collation.
        value = (
            literal
            if field.dataType == StringType()
            else literal.try_cast(field.dataType)
        )
        return col(field.name).eqNullSafe(value) & value.isNotNull()

    return reduce(and_, map(matches_value, build_schema(*scope)))


class Batch(Folder):
    """The folder for one batch. Its ``label`` combines its ``number`` and a hash of its name."""

    def __init__(self, parent: Folder, label: str) -> None:
        super().__init__(parent.spark, parent.path_of(label))
        self.label = label
        self.number = int(label.partition("-")[0])


class Store:
    """Open or create the store in ``folder`` for the tables of ``source``.

    Small changes are stored as patches. After ``max_patches`` patches, a full snapshot of the
    table is written to keep reads cheap. Similarly, an audit log is compacted once it has
    ``max_log_parts`` trailing small folders.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        folder: str,
        max_patches: int = 32,
        max_log_parts: int = 16,
    ) -> None:
        self.spark = spark
        self._collation = Inputs.of(source).collation
        self._run = RunDirectory(spark, source, folder)
        self._run.pin("job", "store")
        self._batches = self._run.child("batches")
        self._max_patches = max_patches
        self._max_log_parts = max_log_parts

    def table(self, name: str, after_batch: int | None = None) -> DataFrame:
        """Read the latest version of a table, or its version as of ``after_batch``."""
        snapshot, patches = self._versions(name, after_batch)
        df = self._read(snapshot, name, name) if snapshot else self._run.input(name)
        for batch in patches:
            df = self._patched(df, batch, name)
        return df

    def log(self, name: str, op: str | None = None) -> DataFrame:
        """Read an audit log from the source and all batches, optionally filtered by ``op``."""
        source_entries = self._run.input(name).to(build_schema(*LOG_COLUMNS[name]))
        if op is not None:
            source_entries = source_entries.filter(col("op") == op)
        return source_entries.union(
            self._log(name).read_history(self._batches.sealed_children(), op)
        )

    def submit_facts(
        self, name: str, requests: DataFrame, calendar: Calendar = CALENDAR
    ) -> DataFrame:
        """Apply fact requests in call order as the batch ``name``, and return their outcomes.

        Timestamps and counts may be passed as strings.
        """
        batch = self.begin(name)
        if not batch.sealed:
            requests = self.comparable(conform_to_schema(requests, "fact_requests"))
            precincts = self.table("stored_precincts")
            result = replay_facts(
                self.table("stored_facts"), precincts, requests, calendar
            )

            def write_audit_and_outcomes() -> None:
                entries = self.append(batch, "fact_audit", result.audit)
                batch.publish(
                    "outcomes",
                    get_fact_outcomes(requests, precincts, entries, calendar),
                )

            run_concurrently(
                self.spark,
                [
                    write_audit_and_outcomes,
                    lambda: batch.publish("stored_facts", result.table),
                ],
            )
            batch.seal()
        return batch.read("outcomes")

    def submit_precincts(self, name: str, requests: DataFrame) -> DataFrame:
        """Apply precinct requests in call order as the batch ``name`` and return their outcomes."""
        batch = self.begin(name)
        if not batch.sealed:
            stored_tables = self.table("stored_precincts"), self.table("stored_facts")
            replay = Replay.on_precincts(*stored_tables, self.comparable(requests))
            outcomes = batch.publish("outcomes", replay.decide)
            result = replay.precincts_after(outcomes)
            facts = replay.detached_facts(outcomes)
            batch.publish_all({"stored_precincts": result.table, "stored_facts": facts})
            self.append(batch, "precinct_audit", result.audit)
            batch.seal()
        return batch.read("outcomes")

    def comparable(self, requests: DataFrame) -> DataFrame:
        """Apply the store's collation, if any, to the name columns of ``requests``."""
        return (
            with_collation(requests, self._collation) if self._collation else requests
        )

    def begin(self, name: str) -> Batch:
        """Return the sealed batch with this name if it exists, or else the next batch to write."""
        digest = sha256(name.encode()).hexdigest()[:32]
        sealed_batches = self._sealed()
        matching_batches = (
            batch for batch in sealed_batches if batch.label.endswith(digest)
        )
        return next(
            matching_batches,
            Batch(self._batches, f"{len(sealed_batches) + 1:09}-{digest}"),
        )

    def append(self, batch: Batch, name: str, entries: DataFrame) -> DataFrame:
        """Append a batch's entries to an audit log, and return them as read back from storage."""
        log = self._log(name)
        log.compact(self._batches.sealed_children(), self._max_log_parts)
        log.append({batch.label: entries.withColumn("batch_no", lit(batch.number))})
        return log.read(batch=batch.label)

    def patch(self, batch: Batch, name: str, scope: Scope, df: DataFrame) -> None:
        """Write a patch to ``batch`` that replaces the table's rows in ``scope`` with ``df``."""
        batch.remember(f"{name}_scope", lambda: scope)
        batch.publish(f"{name}_patch", df)
        if len(self._versions(name)[1]) >= self._max_patches:
            batch.publish(name, self._patched(self.table(name), batch, name))

    def _sealed(self) -> list[Batch]:
        return [
            Batch(self._batches, label) for label in self._batches.sealed_children()
        ]

    def _versions(
        self, name: str, after_batch: int | None = None
    ) -> tuple[Batch | None, list[Batch]]:
        """Return the batch with a table's latest snapshot and the later batches that patched it."""
        written_paths = set(self._batches.names(f"*/{name}*"))
        patches = []
        for batch in reversed(self._sealed()[:after_batch]):
            if f"{batch.label}/{name}" in written_paths:
                return batch, patches
            if f"{batch.label}/{name}_patch" in written_paths:
                patches.insert(0, batch)
        return None, patches

    def _patched(self, df: DataFrame, batch: Batch, name: str) -> DataFrame:
        unchanged = df.filter(~in_scope(batch.recall(f"{name}_scope")))
        return unchanged.unionByName(self._read(batch, f"{name}_patch", name))

    def _read(self, batch: Batch, entry: str, name: str) -> DataFrame:
        batch_inputs = Inputs(
            tables={name: batch.path_of(entry)}, collation=self._collation
        )
        return read_table(self.spark, batch_inputs, name)

    def _log(self, name: str) -> AuditLog:
        return AuditLog(self._run, name, LOG_COLUMNS[name])
