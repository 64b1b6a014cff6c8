"""Timestamp arithmetic that is independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``F.lit`` would apply the system time zone."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_between(start: str, end: str) -> Column:
    """Return the whole seconds elapsed between two timestamp columns."""
    return (col(end) - col(start)).cast("long")


def epoch_seconds(column: Column | str) -> Column:
    """Convert a timestamp to whole seconds since the epoch."""
    return _since_epoch(column).cast("long")


def epoch_micros(column: str) -> Column:
    """Convert a timestamp to exact epoch microseconds, which are cheaper to pass to Python."""
    return (_since_epoch(column).cast("decimal(19, 6)") * 1_000_000).cast("long")


def _since_epoch(column: Column | str) -> Column:
    ts = col(column) if isinstance(column, str) else column
    return ts - timestamp_ntz_literal(datetime(1970, 1, 1))
