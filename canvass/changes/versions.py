"""Derive final tables and audit logs from ordered requests without processing them sequentially.

A row has one stored version, plus one for each request that writes it. A version is current until
the next update or delete that targets its key: its end event, recorded in ``ending``. Versions
with no end event form the final table, and every ended version produces an audit entry.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when

from canvass.changes import facts as fact_changes
from canvass.changes import precincts as precinct_changes
from canvass.changes.batch import DELETE, INSERT, UPDATE, ChangeResult, is_op
from canvass.concurrency import run_concurrently
from canvass.functions.names import binary_collated_column
from canvass.functions.nulls import all_not_null
from canvass.plans.graphs import compute_subtree_sums
from canvass.plans.joins import match
from canvass.plans.ordered import with_running_aggregates, number_block
from canvass.plans.repeat import repeat_rows
from canvass.plans.staging import stage
from canvass.sources.schemas import FACT_COLUMNS, PRECINCT_COLUMNS


class _EventLookup:
    """Lookup for the earliest request that targets a row's key."""

    def __init__(
        self,
        name: str,
        requests: DataFrame,
        target_key_map: Mapping[str, str],
        *extra_columns: str
    ) -> None:
        self.name = name
        self.keys = list(target_key_map)
        self.rows = requests.filter(all_not_null(*target_key_map.values())).select(
            *[col(target).alias(key) for key, target in target_key_map.items()],
            "request_id",
            struct("request_id", *extra_columns).alias(name),
        )

    def first_for(self, stored_versions: DataFrame) -> DataFrame:
        """Add the first event for each row's key."""
        first_events = self.rows.groupBy(*self.keys).agg(
            F.min(self.name).alias(self.name)
        )
        return match(stored_versions, first_events, self.keys)

    def next_for(self, new_versions: DataFrame) -> DataFrame:
        """Add the first event for each row's key after the request that wrote the row."""
        flagged = new_versions.withColumn("_written", lit(True))
        merged = with_running_aggregates(
            flagged.unionByName(self.rows, allowMissingColumns=True),
            {self.name: (F.min, col(self.name))},
            order=["request_id", "_written"],
            block=number_block("request_id"),
            within=self.keys,
            descending=True,
        )
        return merged.filter("_written").drop("_written")


def precincts_after(precincts: DataFrame, changes: DataFrame) -> ChangeResult:
    """Return the precinct table and audit log after applying ``changes``.

    ``changes`` contains the applied requests, with ``first_name`` and ``updates`` columns.
    """
    end_events = _EventLookup(
        "ending", changes.filter(~is_op(INSERT)), precinct_changes.AIMED_AT, "op"
    )
    lineage = {
        "first_name": binary_collated_column(precincts, "precinct"),
        "updates": lit(0),
    }
    stored_versions = precincts.withColumns(lineage)
    writes = changes.filter(~is_op(DELETE)).select(
        *stored_versions.columns, "request_id"
    )
    new_versions = end_events.next_for(writes).drop("request_id")
    versions = stage(end_events.first_for(stored_versions).unionByName(new_versions))

    audit = _log(changes, versions, precinct_changes.AUDIT_COLUMNS)
    table = versions.filter(isnull("ending")).select(
        *PRECINCT_COLUMNS, "first_name", "updates"
    )
    return ChangeResult(table, audit)


def facts_after(
    facts: DataFrame, changes: DataFrame, precinct_deletes: DataFrame
) -> ChangeResult:
    """Return the fact table and audit log after applying ``changes``.

    ``changes`` contains the applied requests, with the number of rows each wrote in ``copies``. If
    a version's precinct is deleted before its end event, it is permanently detached instead.
    """
    end_events = _get_fact_end_events(changes)
    detach_events = _EventLookup(
        "orphaning", precinct_deletes, precinct_changes.AIMED_AT
    )
    is_attached = isnull("orphaning") | (
        col("ending.request_id") < col("orphaning.request_id")
    )
    detach_exprs = {
        column: when(is_attached, col(column)) for column in ("precinct", "ending")
    }

    def stage_stored_versions() -> DataFrame:
        return stage(
            detach_events.first_for(end_events.first_for(facts)).withColumns(
                detach_exprs
            )
        )

    def stage_new_versions() -> DataFrame:
        new_versions = stage(end_events.next_for(changes.filter(~is_op(DELETE))))
        return stage(detach_events.next_for(new_versions).withColumns(detach_exprs))

    return _build_fact_change(
        changes,
        *run_concurrently(
            facts.sparkSession, [stage_stored_versions, stage_new_versions]
        ),
    )


def apply_fact_chains(facts: DataFrame, accepted_requests: DataFrame) -> ChangeResult:
    """Apply accepted fact requests whose matching rows are not yet known.

    An update's output rows are consumed by at most one later update, so the updates form a forest.
    The number of rows an update rewrites is the sum of the stored and inserted rows in its subtree.
    """
    end_events = _get_fact_end_events(accepted_requests)
    stored_versions = end_events.first_for(facts)
    new_versions = stage(end_events.next_for(accepted_requests.filter(~is_op(DELETE))))

    next_update_id = when(col("ending.op") == UPDATE, col("ending.request_id"))
    initial_versions = stored_versions.select("ending").union(
        new_versions.filter(is_op(INSERT)).select("ending")
    )
    node_weights = initial_versions.groupBy(next_update_id.alias("node")).agg(
        count("*").alias("weight")
    )
    updates = (
        new_versions.filter(is_op(UPDATE))
        .select("request_id", next_update_id)
        .toDF("node", "parent")
    )
    row_counts = compute_subtree_sums(
        match(updates, node_weights, "node").fillna({"weight": 0})
    )

    with_counts = match(
        new_versions, row_counts.toDF("request_id", "copies"), "request_id"
    )
    return _build_fact_change(
        accepted_requests, stored_versions, with_counts.fillna({"copies": 1})
    )


def _get_fact_end_events(requests: DataFrame) -> _EventLookup:
    return _EventLookup(
        "ending",
        requests.filter(~is_op(INSERT)),
        fact_changes.TARGET_KEY_MAP,
        "op",
        "id",
    )


def _build_fact_change(
    requests: DataFrame, stored_versions: DataFrame, new_versions: DataFrame
) -> ChangeResult:
    new_facts = new_versions.selectExpr(
        *FACT_COLUMNS, "ending", "copies", "request_id AS last_request_id"
    )
    versions = stored_versions.unionByName(
        repeat_rows(new_facts, "copies"), allowMissingColumns=True
    )
    is_updated = col("ending.op") == UPDATE
    entries = versions.withColumn("old_id", when(is_updated, col("id"))).withColumn(
        "id", when(is_updated, col("ending.id")).otherwise(col("id"))
    )
    inserts = requests.withColumn("old_id", lit(None))
    audit = _log(inserts, entries, (*fact_changes.AUDIT_COLUMNS, "old_id"))
    table = versions.filter(isnull("ending")).select(*FACT_COLUMNS, "last_request_id")
    return ChangeResult(table, audit)


def _log(changes: DataFrame, versions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build audit entries with new values for inserts and old values for updates and deletes."""
    ended_versions = versions.filter(all_not_null("ending")).select(
        "*", "ending.op", "ending.request_id"
    )
    return (
        changes.filter(is_op(INSERT))
        .select(*columns)
        .union(ended_versions.select(*columns))
    )
