"""Arithmetic on vote counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, try_divide, when

from canvass.election import AMBER, COBALT


def as_long(column: str) -> Column:
    """Cast a 32-bit count to 64 bits so that sums and differences cannot overflow."""
    return col(column).cast("long")


def margin(amber: str = "amber", cobalt: str = "cobalt") -> Column:
    """Return Amber's lead over Cobalt: negative if Cobalt leads, null if either count is null."""
    return as_long(amber) - as_long(cobalt)


def leader(vote_margin: Column, default: str | None = None) -> Column:
    """Return the leading candidate, or ``default`` if ``vote_margin`` is zero or null."""
    return when(vote_margin > 0, AMBER).when(vote_margin < 0, COBALT).otherwise(default)


def winning_pct() -> Column:
    """Return the larger candidate count as a percentage of total votes.

    The result is null if the total is zero or any count is null.
    """
    max_votes = when(margin().isNotNull(), greatest("amber", "cobalt"))
    return try_divide(max_votes * 100.0, col("totalvotes"))


def share(part: Column, remainder: Column) -> Column:
    """Return ``part / (part + remainder)``, or null unless the denominator is positive."""
    total = part + remainder
    return when(total > 0, part / total)


def sums(*columns: str) -> list[Column]:
    """Sum each column, keeping its name. A sum is null if there are no non-null values."""
    return [F.sum(column).alias(column) for column in columns]


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value``, returning 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def clip(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a non-null ``value`` to the given bounds."""
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))
