"""Shared helpers for processing batches of change requests.

A batch is processed in two steps. The validation step checks each request against the current
tables and adds its outcome. The apply step builds the new table and the audit entries from those
outcomes.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, when

from canvass.plans.joins import with_match_flag
from canvass.sources.schemas import OPS

INSERT, UPDATE, DELETE = OPS
APPLIED = "applied"
NOOP = "noop"
REJECTED = "rejected"

# Rejection reason for a valid request that conflicts with an earlier one in the same batch.
CONFLICT = "batch_conflict"

# Error messages for rejected requests, by operation. Deletes are never rejected.
REJECTION_MESSAGES = {
    INSERT: "insertion rejected due to constraint violation",
    UPDATE: "update rejected due to constraint violation",
}

OUTCOME_COLUMNS = ("request_id", "op", "status", "reason", "message")


class ChangeResult(NamedTuple):
    """A table after a change, and the audit entries that the change adds."""

    table: DataFrame
    audit: DataFrame

    def of_facts(self) -> dict[str, DataFrame]:
        """Return both DataFrames keyed by the names of the fact table and its audit log."""
        return {"stored_facts": self.table, "fact_audit": self.audit}

    def of_precincts(self) -> dict[str, DataFrame]:
        """Return both DataFrames keyed by the names of the precinct table and its audit log."""
        return {"stored_precincts": self.table, "precinct_audit": self.audit}


def is_op(*ops: str) -> Column:
    """Return a predicate matching requests or audit entries whose ``op`` is in ``ops``."""
    return col("op").isin(*ops)


def filter_applied(outcomes: DataFrame) -> DataFrame:
    """Return the requests whose status is ``APPLIED``."""
    return outcomes.filter(col("status") == APPLIED)


def resolve_conflicts(
    requests: DataFrame, *keys: Sequence[str], others: str
) -> DataFrame:
    """Resolve key conflicts among valid requests (those whose ``reason`` is still null).

    A valid request that shares any of the ``keys`` with a valid request of a lower id gets the
    reason ``others``. The earliest requests are joined back on their unique id to avoid skew on
    hot keys.
    """
    valid_requests = requests.filter(isnull("reason"))
    reason = coalesce("reason", when(~col("_first"), others))
    for key in keys:
        first_ids = valid_requests.groupBy(*key).agg(
            F.min("request_id").alias("request_id")
        )
        flagged = with_match_flag(
            requests, first_ids, "request_id", "_first", unique=True
        )
        requests = flagged.withColumn("reason", reason).drop("_first")
    return requests


def finalize_outcomes(
    requests: DataFrame, columns: Sequence[str], message: Column | None = None
) -> DataFrame:
    """Derive each request's ``status`` from its ``reason``, which may be null or ``NOOP``.

    Only rejected requests keep their reason and get a ``message``, by default the one for their op.
    """
    reason = col("reason")
    is_rejected = reason != NOOP
    if message is None:
        message = coalesce(
            *[when(is_op(op), text) for op, text in REJECTION_MESSAGES.items()]
        )
    return requests.select(
        *columns,
        when(reason.isNull(), APPLIED)
        .when(is_rejected, REJECTED)
        .otherwise(NOOP)
        .alias("status"),
        when(is_rejected, reason).alias("reason"),
        when(is_rejected, message).alias("message"),
    )


def get_updated_columns(columns: Sequence[str]) -> list[Column]:
    """Return expressions that read each column from the ``new`` struct, including null fields.

    Rows where the struct itself is null keep their existing values.
    """
    return [
        when(isnull("new"), col(column)).otherwise(col("new")[column]).alias(column)
        for column in columns
    ]
