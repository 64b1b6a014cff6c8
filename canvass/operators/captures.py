"""Time-based pruning of a feed to the data that can contain the requested captures.

Pruning requires the feed to be read with its layout columns. A feed stored by date is pruned to the
relevant dates, and a feed stored by capture is pruned to the exact captures.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, to_date

from canvass.functions.times import epoch_seconds, timestamp_ntz_literal
from canvass.operators.snapshots import get_capture_times
from canvass.plans.joins import match
from canvass.plans.pruning import any_of, collect_distinct_if_few
from canvass.plans.staging import stage
from canvass.sources.schemas import (
    CAPTURE_DATE,
    CAPTURE_SECOND,
    LAYOUT_COLUMNS,
    NEXT_SECOND,
)


def filter_by_timestamp(feed: DataFrame, ts: datetime) -> DataFrame:
    """Return the rows captured at ``ts``."""
    for column, value in _get_time_layout_values(
        feed, timestamp_ntz_literal(ts)
    ).items():
        feed = feed.filter(col(column) == value)
    return feed.filter(col("ts") == timestamp_ntz_literal(ts)).drop(*LAYOUT_COLUMNS)


def prune_by_timestamps(feed: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Prune the feed to a superset of the rows whose ``ts`` is in ``timestamps``."""
    bounds = timestamps.agg(
        F.min("ts").cast("string"), F.max("ts").cast("string")
    ).first()
    min_ts, max_ts = (lit(bound).cast("timestamp_ntz") for bound in bounds)
    lower_bounds = _get_time_layout_values(feed, min_ts)
    upper_bounds = _get_time_layout_values(feed, max_ts)
    for column in lower_bounds:
        feed = feed.filter(
            col(column).between(lower_bounds[column], upper_bounds[column])
        )
        feed = _prune_by_layout_column(feed, timestamps, column)
    return feed.filter(col("ts").between(min_ts, max_ts)).drop(*LAYOUT_COLUMNS)


def get_candidate_prior_captures(feed: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Return capture times that include the latest capture before each of ``timestamps``.

    If the feed can only be pruned by date, earlier dates are scanned only when a timestamp has no
    preceding capture on the same date.
    """
    if NEXT_SECOND in feed.columns and (
        seconds := collect_distinct_if_few(timestamps, epoch_seconds("ts"))
    ):
        interval_predicates = [
            (col(CAPTURE_SECOND) <= s) & (col(NEXT_SECOND) >= s) for s in seconds
        ]
        return get_capture_times(feed.filter(any_of(interval_predicates)))
    if CAPTURE_DATE not in feed.columns:
        return get_capture_times(feed)
    date = to_date("ts").alias("date")
    same_date_captures = stage(
        get_capture_times(_prune_by_layout_column(feed, timestamps, CAPTURE_DATE))
    )
    daily_first_captures = same_date_captures.groupBy(date).agg(
        F.min("ts").alias("opening")
    )
    joined = match(
        timestamps.groupBy(date).agg(F.min("ts").alias("ts")),
        daily_first_captures,
        "date",
    )
    unresolved_dates = joined.filter(coalesce(col("ts") <= col("opening"), lit(True)))
    (cutoff_date,) = unresolved_dates.agg(F.max("date").cast("string")).first()
    earlier_rows = feed.filter(col(CAPTURE_DATE) < lit(cutoff_date).cast("date"))
    return same_date_captures.union(get_capture_times(earlier_rows)).distinct()


def _get_time_layout_values(feed: DataFrame, ts: Column) -> dict[str, Column]:
    """Map each of the feed's layout columns derived solely from time to its value at ``ts``."""
    values = {CAPTURE_DATE: to_date(ts), CAPTURE_SECOND: epoch_seconds(ts)}
    return {column: value for column, value in values.items() if column in feed.columns}


def _prune_by_layout_column(
    feed: DataFrame, timestamps: DataFrame, column: str
) -> DataFrame:
    """Filter on the layout column's values for ``timestamps``, unless there are too many."""
    values = collect_distinct_if_few(
        timestamps, _get_time_layout_values(feed, col("ts"))[column]
    )
    return (
        feed
        if values is None
        else feed.filter(any_of([col(column) == v for v in values]))
    )
