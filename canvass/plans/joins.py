"""Joins that stay eligible for skew handling by adaptive query execution (AQE).

Spark splits a skewed join only if both inputs come directly from a shuffle. A side that was just
aggregated on the join key keeps its partitioning instead, so all rows of a hot key end up in one
task. These helpers compare keys with ``<=>``, which makes Spark shuffle on derived expressions.
Each side then gets its own shuffle, and skewed partitions can still be split.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from canvass.functions.names import is_collated
from canvass.functions.nulls import all_not_null

# Column names shared by both sides, or a mapping from left to right column names.
JoinKeys = str | Sequence[str] | Mapping[str, str]


def match(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join ``left`` to ``right``, keeping only the left side's copy of the join keys."""
    key_map = _normalize_join_keys(on)
    if not nulls_match:
        right = right.filter(all_not_null(*key_map.values()))
        if how in ("inner", "left_semi"):
            left = left.filter(all_not_null(*key_map))
    aliases = {rkey: f"_key_{rkey}" for rkey in key_map.values()}
    conditions = [
        col(lkey).eqNullSafe(col(aliases[rkey])) for lkey, rkey in key_map.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def semi_join(
    left: DataFrame, right: DataFrame, on: JoinKeys, *, unique: bool = False
) -> DataFrame:
    """Return the rows of ``left`` whose join key exists in ``right``. Null keys never match.

    The keys of ``right`` are deduplicated first, because duplicates on that side cannot be split
    across tasks. Set ``unique`` to skip this step when they are known to be unique.
    """
    return match(left, _select_join_keys(right, on, unique), on, "left_semi")


def anti_join(
    left: DataFrame, right: DataFrame, on: JoinKeys, *, unique: bool = False
) -> DataFrame:
    """Return the rows of ``left`` with no match in ``right``: the complement of ``semi_join``."""
    return match(left, _select_join_keys(right, on, unique), on, "left_anti")


def with_match_flag(
    left: DataFrame, right: DataFrame, on: JoinKeys, name: str, *, unique: bool = False
) -> DataFrame:
    """Add a boolean column ``name`` that is true for the rows ``semi_join`` would keep."""
    flagged_keys = _select_join_keys(right, on, unique).withColumn(name, lit(True))
    return match(left, flagged_keys, on).withColumn(name, isnotnull(name))


def filter_groups_by_keys(agg_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join an aggregate to the distinct keys in ``keys_df``, on all columns of ``keys_df``.

    Prefer this to filtering before aggregating. If the keys can be broadcast, Spark pushes the
    filter below the aggregate itself. Otherwise, hot keys are pre-aggregated before any shuffle.
    """
    return agg_df.join(keys_df, keys_df.columns, "left_semi").select(*agg_df.columns)


def _select_join_keys(df: DataFrame, on: JoinKeys, unique: bool) -> DataFrame:
    keys_df = df.select(*_normalize_join_keys(on).values())
    # Keys that are unique byte for byte may still be duplicates under a collation.
    needs_dedup = not unique or any(
        is_collated(keys_df, column) for column in keys_df.columns
    )
    return keys_df.distinct() if needs_dedup else keys_df


def _normalize_join_keys(on: JoinKeys) -> Mapping[str, str]:
    if isinstance(on, str):
        return {on: on}
    return on if isinstance(on, Mapping) else {name: name for name in on}
