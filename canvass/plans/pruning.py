"""Build pushdown filters from a few values of one table to prune the scan of another."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

# A filter on more values than this would cost more to plan and evaluate than it saves.
MOST_VALUES = 200


def collect_distinct_if_few(rows: DataFrame, column: Column) -> list | None:
    """Return the sorted distinct non-null values, or None if there are over ``MOST_VALUES``."""
    distinct_df = rows.select(column).filter(column.isNotNull()).distinct()
    values = distinct_df.limit(MOST_VALUES + 1).toArrow()[0].to_pylist()
    return sorted(values) if len(values) <= MOST_VALUES else None


def any_of(predicates: Sequence[Column]) -> Column:
    """Combine predicates with OR. Parquet would prune a long ``isin`` only by its min and max."""
    if len(predicates) < 2:
        return predicates[0] if predicates else lit(False)
    mid = len(predicates) // 2
    return any_of(predicates[:mid]) | any_of(predicates[mid:])
