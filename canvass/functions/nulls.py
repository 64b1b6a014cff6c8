"""Null-check predicates."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull


def all_not_null(*columns: str) -> Column:
    """Check that no column is null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return reduce(and_, map(isnotnull, columns))
