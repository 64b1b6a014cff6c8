"""Row-level validation rules for the feed and the stored tables.

A violation predicate is true only for a definite violation: null values never violate a rule.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, dayofmonth, length, lit, when

from canvass.election import Calendar
from canvass.functions.nulls import all_not_null
from canvass.functions.times import timestamp_ntz_literal
from canvass.functions.votes import as_long
from canvass.sources.schemas import MALFORMED

# Maximum length, in characters, of each length-limited column in the stored tables.
MAX_LENGTHS = {"state": 2, "locality": 255, "id": 255}


def has_area() -> Column:
    """Check that the area label is non-null and non-empty. A whitespace-only label passes."""
    return all_not_null("geo") & (col("geo") != "")


def too_long(*columns: str) -> Column:
    """Check whether any of the columns exceeds its limit in ``MAX_LENGTHS``."""
    return reduce(or_, [length(column) > MAX_LENGTHS[column] for column in columns])


def other_votes() -> Column:
    """Return the number of votes cast for neither of the two candidates."""
    return as_long("totalvotes") - col("amber") - col("cobalt")


def row_quality_checks(calendar: Calendar) -> dict[str, Column]:
    """Return the row-level violation predicates, keyed by rule name."""
    return {
        "totals": other_votes() < 0,
        "time_range": ~col("ts").between(
            timestamp_ntz_literal(calendar.opens),
            timestamp_ntz_literal(calendar.closes),
        ),
    }


def fact_rejection_reason(df: DataFrame, calendar: Calendar) -> Column:
    """Return the first rejection reason for a fact row, or null if the row is valid.

    Only the day of the month is checked, so this is less strict than the feed's ``time_range``.
    """
    valid_days = [date.day for date in calendar.dates]
    is_malformed = all_not_null(MALFORMED) if MALFORMED in df.columns else lit(False)
    return (
        when(is_malformed | too_long("id"), "bad_value")
        .when(~dayofmonth("ts").isin(valid_days), "day_range")
        .when(other_votes() < 0, "vote_total")
    )


def precinct_rejection_reason() -> Column:
    """Return the rejection reason for a precinct row, or null if the row is valid."""
    return when(too_long("state", "locality"), "bad_value")
