"""Quarantine the fewest feed rows needed for the rest to pass every quality check."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, struct, when

from canvass.election import CALENDAR, VOTE_COUNT_COLUMNS, Calendar
from canvass.functions.names import (
    with_binary_collation,
    with_collation,
    get_collation,
    is_collated,
    binary_collated_column,
)
from canvass.functions.nulls import all_not_null
from canvass.functions.rules import row_quality_checks
from canvass.plans import TASK_ROWS
from canvass.plans.chains import IN_CHAIN, with_longest_chain
from canvass.plans.joins import match
from canvass.plans.repeat import repeat_rows
from canvass.plans.skew import build_bloom_predicate
from canvass.plans.spellings import canonicalize_spellings
from canvass.plans.staging import stage
from canvass.plans.timelines import Timelines
from canvass.sources.schemas import READING_KEY

KEPT = "kept"


class RepairResult(NamedTuple):
    """The ``kept`` rows of a feed, and the quarantined rows with their ``status``."""

    kept: DataFrame
    set_aside: DataFrame


def repair_rows(
    feed: DataFrame, calendar: Calendar = CALENDAR, task_rows: int = TASK_ROWS
) -> RepairResult:
    """Classify each feed row by the first ``status`` that applies.

    - ``incomplete``: the precinct, timestamp or a vote count is null.
    - ``totals``, ``time_range``: the row violates that rule.
    - ``superseded``: another valid row with the same precinct and timestamp takes precedence.
    - ``kept``: the row is in the longest non-decreasing subsequence of its precinct's readings that
      ends with the latest one. Ties are broken in favor of later readings.
    - ``falling``: any other reading.

    Subsequences are computed from keys and counts only. Full rows are shuffled only if they might
    be quarantined, and duplicates are counted rather than assigned row numbers.

    All spellings of a collated name form one series, and each row keeps its original spelling.
    """
    if not is_collated(feed, "precinct"):
        return _repair_rows(feed, calendar, task_rows)
    canonicalized = canonicalize_spellings(
        feed.withColumn("_written", binary_collated_column(feed, "precinct")),
        "precinct",
    )
    result = _repair_rows(with_binary_collation(canonicalized), calendar, task_rows)
    restored = (
        df.withColumn("precinct", col("_written")).drop("_written") for df in result
    )
    return RepairResult(*(with_collation(df, get_collation(feed)) for df in restored))


def _repair_rows(feed: DataFrame, calendar: Calendar, task_rows: int) -> RepairResult:
    failure_reason = when(
        ~all_not_null(*READING_KEY, *VOTE_COUNT_COLUMNS), "incomplete"
    )
    for name, is_violated in row_quality_checks(calendar).items():
        failure_reason = failure_reason.when(is_violated, name)
    timelines = Timelines.per("precinct", feed)
    irregular_keys = stage(
        _find_irregular_readings(
            feed.filter(failure_reason.isNull()), timelines, task_rows
        )
    )
    is_flagged = failure_reason.isNotNull() | build_bloom_predicate(
        irregular_keys, READING_KEY
    )
    flagged = stage(feed.filter(is_flagged).groupBy(*feed.columns).count())

    values = struct(
        *VOTE_COUNT_COLUMNS,
        *(c for c in feed.columns if c not in (*READING_KEY, *VOTE_COUNT_COLUMNS)),
    )
    selected_readings = (
        flagged.filter(failure_reason.isNull())
        .select(*READING_KEY, values.alias("reading"))
        .unionByName(irregular_keys, allowMissingColumns=True)
        .groupBy(*READING_KEY)
        .agg(F.max("reading").alias("reading"), bool_or(~col(IN_CHAIN)).alias("falls"))
    )
    is_selected = (values == col("reading")).eqNullSafe(True)
    classified = stage(
        match(flagged, selected_readings, READING_KEY).select(
            *feed.columns,
            when(is_selected, when(col("falls"), "falling").otherwise(KEPT)).alias(
                "status"
            ),
            (col("count") - is_selected.cast("long")).alias("spare"),
        )
    )
    rejected = repeat_rows(classified, "spare").withColumn(
        "status", failure_reason.otherwise("superseded")
    )
    accepted = classified.filter(col("status") == KEPT).select(*feed.columns)
    non_monotonic = classified.filter(col("status") != KEPT).drop("spare")
    return RepairResult(
        feed.filter(~is_flagged).union(accepted), non_monotonic.union(rejected)
    )


def _find_irregular_readings(
    valid_rows: DataFrame, timelines: Timelines, task_rows: int
) -> DataFrame:
    """Return the reading keys that have multiple rows or are not ``in_chain``."""
    max_counts = F.max(struct(*VOTE_COUNT_COLUMNS))
    readings = valid_rows.groupBy("ts", "precinct").agg(
        *(max_counts[counter].alias(counter) for counter in VOTE_COUNT_COLUMNS),
        (count("*") > 1).alias("contested"),
    )
    marked = with_longest_chain(readings, timelines, VOTE_COUNT_COLUMNS, task_rows)
    return marked.filter(col("contested") | ~col(IN_CHAIN)).select(
        *READING_KEY, IN_CHAIN
    )
