"""Streaming ingestion that routes incoming rows to output tables.

Each function writes its stream to ``output`` and returns the resulting snapshot of its main table.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from canvass.changes import facts as fact_changes
from canvass.changes.batch import REJECTED, filter_applied
from canvass.concurrency import run_concurrently
from canvass.election import Calendar
from canvass.functions.names import is_collated
from canvass.operators import quality
from canvass.operators.normalize import clean_rows
from canvass.plans.copies import deduplicate_keys
from canvass.plans.joins import match
from canvass.plans.ordered import get_max_row_per_key
from canvass.plans.skew import build_bloom_predicate
from canvass.plans.staging import stage
from canvass.sources.schemas import FACT_COLUMNS
from canvass.sources.storage import Folder
from canvass.streaming.pace import Pace, run_stream
from canvass.streaming.sinks import AppendOnlyTable


def clean_feed(feed_df: DataFrame, output: Folder, options: Pace) -> DataFrame:
    """Deduplicate rows that have an area label and append each first occurrence to ``clean``.

    ``dropDuplicates`` would keep a second copy of the table in the state store and shuffle all
    copies of a row to one task, so deduplicate against the output table instead. Duplicates share
    a capture timestamp and file name, and ``deliveries`` records those keys for each batch. A batch
    is only compared with earlier batches whose keys overlap. Usually there are none.
    """
    clean_table = AppendOnlyTable(output, "clean")
    deliveries_table = AppendOnlyTable(output, "deliveries")
    delivery_key = ["ts", "filestamp"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_keys_df = deliveries_table.append(
            deduplicate_keys(batch_df.select(*delivery_key)), batch_id
        )
        existing_df = None
        if overlapping_batches := deliveries_table.batches_sharing(
            batch_keys_df, before=batch_id
        ):
            existing_df = clean_table.read(overlapping_batches).filter(
                build_bloom_predicate(batch_keys_df, delivery_key)
            )
        clean_table.append(clean_rows(batch_df, existing_df), batch_id)

    run_stream(feed_df, "append", process_batch, output, options)
    return clean_table.read()


def quality_alerts(
    feed_df: DataFrame, output: Folder, options: Pace, calendar: Calendar
) -> DataFrame:
    """Append one alert per rule violation to ``quarantine``, and valid rows to ``passed``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tables = {
            "quarantine": quality.build_alerts(batch_df, calendar),
            "passed": quality.get_valid_rows(batch_df, calendar),
        }
        _append_all(output, batch_id, tables)

    run_stream(feed_df, "append", process_batch, output, options)
    return AppendOnlyTable(output, "quarantine").read()


def fact_inserts(
    requests_df: DataFrame,
    facts_df: DataFrame,
    precincts_df: DataFrame,
    output: Folder,
    options: Pace,
    calendar: Calendar,
) -> DataFrame:
    """Validate streaming insert requests and return the ``accepted`` ones with their counties.

    The ``facts`` table is seeded from ``facts_df`` and receives the accepted rows, ``fact_audit``
    logs them, and ``rejected`` holds the other inserts with their rejection reasons. If a collated
    precinct name matches several stored spellings, the maximum county value is used.
    """
    AppendOnlyTable(output, "facts").append(facts_df, AppendOnlyTable.INITIAL)
    counties_df = precincts_df.select("precinct", "locality")
    if is_collated(counties_df, "precinct"):
        counties_df = stage(
            get_max_row_per_key(counties_df, ["precinct"], ["locality"])
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        outcomes_df = fact_changes.validate_inserts(
            batch_df, precincts_df, calendar
        ).persist()
        accepted_df = filter_applied(outcomes_df)
        tables = {
            "facts": accepted_df.select(*FACT_COLUMNS),
            "fact_audit": accepted_df.select(*fact_changes.AUDIT_COLUMNS),
            "accepted": match(
                accepted_df.select("request_id", *FACT_COLUMNS), counties_df, "precinct"
            ),
            "rejected": outcomes_df.filter(col("status") == REJECTED),
        }
        try:
            _append_all(output, batch_id, tables)
        finally:
            outcomes_df.unpersist()

    run_stream(requests_df, "append", process_batch, output, options)
    return AppendOnlyTable(output, "accepted").read()


def _append_all(output: Folder, batch_id: int, tables: dict[str, DataFrame]) -> None:
    append_tasks = [
        partial(AppendOnlyTable(output, name).append, df, batch_id)
        for name, df in tables.items()
    ]
    run_concurrently(output.spark, append_tasks)
