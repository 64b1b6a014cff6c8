"""Upsert from the feed and restore from the audit log, without explicit change requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit, struct, when

from canvass.changes import facts as fact_changes
from canvass.changes import precincts as precinct_changes
from canvass.changes.batch import (
    DELETE,
    INSERT,
    REJECTED,
    UPDATE,
    ChangeResult,
    is_op,
    get_updated_columns,
)
from canvass.election import CALENDAR, VOTE_COUNT_COLUMNS, Calendar
from canvass.functions.nulls import all_not_null
from canvass.functions.rules import has_area
from canvass.plans.joins import anti_join, with_match_flag, filter_groups_by_keys, match
from canvass.plans.ordered import get_max_row_per_key
from canvass.plans.staging import stage
from canvass.sources.schemas import ATTRIBUTE_COLUMNS, FACT_COLUMNS, READING_KEY

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"
RESTORED = "restored"


def find_orphan_rows(feed: DataFrame, precincts: DataFrame) -> DataFrame:
    """Return the valid feed rows that ``merge_feed`` skips because their precinct is missing."""
    return anti_join(_filter_valid_rows(feed), precincts, "precinct", unique=True)


def merge_feed(facts: DataFrame, feed: DataFrame, precincts: DataFrame) -> DataFrame:
    """Upsert the feed into the facts: insert new readings and update those whose counts differ.

    If a reading has several feed rows, the most recently delivered one is used. Each output row
    has a ``change_type``.
    """
    incoming = _filter_valid_rows(feed).select(
        *READING_KEY, struct("filestamp", *VOTE_COUNT_COLUMNS, "id").alias("new")
    )
    # Shuffle the stored keys together with the feed to detect new keys without an extra join.
    latest_by_key = (
        incoming.unionByName(facts.select(*READING_KEY), allowMissingColumns=True)
        .groupBy("ts", "precinct")
        .agg(F.max("new").alias("new"), bool_or(isnull("new")).alias("stored"))
    )
    upserts = filter_groups_by_keys(latest_by_key, precincts.select("precinct")).filter(
        all_not_null("new")
    )
    inserts = upserts.filter(~col("stored")).select(*READING_KEY, "new.*")
    joined = match(facts, upserts.filter("stored"), READING_KEY)
    return (
        joined.withColumn("new", _new_if_changed(VOTE_COUNT_COLUMNS))
        .select(
            *READING_KEY,
            *get_updated_columns(
                [column for column in FACT_COLUMNS if column not in READING_KEY]
            ),
            when(all_not_null("new"), UPDATED).otherwise(KEPT).alias("change_type"),
        )
        .unionByName(inserts.withColumn("change_type", lit(INSERTED)))
    )


def build_merge_audit(facts: DataFrame, merged: DataFrame) -> DataFrame:
    """Build the audit entries for the merge that produced ``merged`` from ``facts``."""
    updates = _filter_by_change_type(merged, UPDATED).select(
        *READING_KEY, struct("id", *VOTE_COUNT_COLUMNS).alias("new")
    )
    overwritten = (
        match(facts, updates.distinct(), READING_KEY, "inner")
        .filter(_new_if_changed(VOTE_COUNT_COLUMNS).isNotNull())
        .withColumn("id", col("new.id"))
    )
    columns = fact_changes.AUDIT_COLUMNS
    inserts = _log(_filter_by_change_type(merged, INSERTED), INSERT, columns)
    return inserts.union(_log(overwritten, UPDATE, columns))


def upsert_precincts(precincts: DataFrame, feed: DataFrame) -> ChangeResult:
    """Update each precinct with its latest attributes from the feed, and insert new precincts."""
    valid_feed = _filter_valid_rows(feed).filter(all_not_null("precinct"))
    latest = get_max_row_per_key(valid_feed, ["precinct"], ["ts", *ATTRIBUTE_COLUMNS])
    incoming = latest.select("precinct", struct(*ATTRIBUTE_COLUMNS).alias("new"))
    change_type = (
        when(isnull("stored"), INSERTED)
        .when(_new_if_changed(ATTRIBUTE_COLUMNS).isNotNull(), UPDATED)
        .otherwise(KEPT)
    )
    # Both sides have one row per join key, so the full join cannot be skewed.
    joined = stage(
        precincts.withColumn("stored", lit(True))
        .join(incoming, "precinct", "full")
        .withColumn("change_type", change_type)
    )
    table = joined.select(
        "precinct", *get_updated_columns(ATTRIBUTE_COLUMNS), "change_type"
    )
    columns = precinct_changes.AUDIT_COLUMNS
    inserts = _log(_filter_by_change_type(table, INSERTED), INSERT, columns)
    updates = _log(_filter_by_change_type(joined, UPDATED), UPDATE, columns)
    return ChangeResult(table, inserts.union(updates))


def validate_restores(
    audit: DataFrame,
    facts: DataFrame,
    precincts: DataFrame,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Return each distinct deleted reading in the audit log with its restore ``status``.

    The status is ``no_key``, ``present`` (the precinct and timestamp already exist), ``rejected``
    (fails insert validation) or ``restored``.
    """
    deleted = audit.filter(is_op(DELETE)).select(*FACT_COLUMNS).distinct()
    existing_keys = filter_groups_by_keys(
        *[df.select(*READING_KEY).distinct() for df in (facts, deleted)]
    )
    validated = fact_changes.validate_rows(deleted, precincts, calendar)
    status = (
        when(~all_not_null(*READING_KEY), "no_key")
        .when(col("present"), "present")
        .when(all_not_null("reason"), REJECTED)
        .otherwise(RESTORED)
    )
    flagged = with_match_flag(
        validated, existing_keys, READING_KEY, "present", unique=True
    )
    return flagged.select(*FACT_COLUMNS, status.alias("status"))


def apply_restores(facts: DataFrame, outcomes: DataFrame) -> ChangeResult:
    """Add the restored readings to the facts and log them as inserts."""
    restored = outcomes.filter(col("status") == RESTORED).drop("status")
    return ChangeResult(
        facts.unionByName(restored), _log(restored, INSERT, fact_changes.AUDIT_COLUMNS)
    )


def _filter_valid_rows(feed: DataFrame) -> DataFrame:
    return feed.filter(all_not_null("ts") & has_area())


def _filter_by_change_type(df: DataFrame, change_type: str) -> DataFrame:
    return df.filter(col("change_type") == change_type)


def _new_if_changed(columns: tuple[str, ...]) -> Column:
    """Return the ``new`` struct if it differs from the row in any of ``columns``, else null."""
    is_unchanged = struct(*columns) == struct(*[f"new.{column}" for column in columns])
    return when(~is_unchanged, col("new"))


def _log(df: DataFrame, op: str, columns: tuple[str, ...]) -> DataFrame:
    """Build audit entries for changes that have no associated request."""
    audit_metadata = {"op": lit(op), "request_id": lit(None).cast("long")}
    return df.withColumns(audit_metadata).select(*columns)
