"""Functional dependency validation and discovery. Null is treated as a regular value."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from canvass.functions.names import get_collated_columns
from canvass.plans import TASK_ROWS
from canvass.plans.copies import find_duplicate_candidates
from canvass.plans.skew import repartition_by_row_count, detect_hot_values
from canvass.plans.spellings import canonicalize_spellings
from canvass.sources.schemas import ATTRIBUTE_COLUMNS, READING_KEY

Key = tuple[str, ...]

# The feed's nearly unique column sets, and all column sets that could serve as a table key.
ROW_IDENTIFIERS = (("id",), READING_KEY)
CANDIDATE_KEYS = (
    ("ts",),
    ("locality",),
    ("precinct",),
    ("geo",),
    ("filestamp",),
    *ROW_IDENTIFIERS,
)

# Feed columns that typically have few rows per distinct value.
HIGH_CARDINALITY_COLUMNS = ("id", "precinct", "geo")


def violations(
    df: DataFrame, key: Sequence[str], dependents: Sequence[str]
) -> DataFrame:
    """Return the key values with multiple ``variants`` of the dependents, and their ``row_count``."""
    return (
        df.groupBy(*key, *dependents)
        .count()
        .groupBy(*key)
        .agg(count("*").alias("variants"), F.sum("count").alias("row_count"))
        .filter(col("variants") > 1)
    )


def find_dependency_violations(feed: DataFrame) -> DataFrame:
    """Find violations of the two functional dependencies that normalization relies on.

    A precinct should determine its location, and precinct plus timestamp the entire row.
    """
    non_key_columns = [column for column in feed.columns if column not in READING_KEY]
    reading_violations = violations(feed, READING_KEY, non_key_columns)
    precinct_violations = violations(feed, ["precinct"], ATTRIBUTE_COLUMNS)
    return reading_violations.select(
        lit("precinct_ts").alias("dependency"), "*"
    ).unionByName(
        precinct_violations.withColumn("dependency", lit("precinct")),
        allowMissingColumns=True,
    )


def discover_functional_dependencies(
    df: DataFrame,
    keys: Sequence[Key] = CANDIDATE_KEYS,
    nearly_unique: Sequence[Key] = ROW_IDENTIFIERS,
    high_cardinality: Sequence[str] = HIGH_CARDINALITY_COLUMNS,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Measure how close each key comes to functionally determining every other column.

    ``rows_to_remove`` is the number of rows to delete for the dependency to hold: for each key
    value, all rows except those with its most frequent dependent value.

    The metrics are derived from the duplicate value combinations in each grouping set made of a key
    and one more column. Sets containing a ``high_cardinality`` column gain little from partial
    aggregation, so they share one shuffle on that column, projected to the columns they need. Its
    hot values, and all other sets, are partially aggregated before the shuffle. A row whose
    ``nearly_unique`` key value occurs only once is excluded from the sets containing that key, and
    from their shuffle too if the key is the high-cardinality column. None of these optimizations
    affects the result. Spellings that are equal under a column's collation count as one value.
    """
    for column in get_collated_columns(df):
        df = canonicalize_spellings(df, column)
    bitmasks = _ColumnBitmasks(df.columns)
    row_count = df.count()
    is_hot = detect_hot_values(df, high_cardinality, row_count, task_rows)
    masks_by_column = defaultdict(set)
    for grouping_set in ({*key, column} for key in keys for column in df.columns):
        masks_by_column[
            next(
                (column for column in high_cardinality if column in grouping_set), None
            )
        ].add(bitmasks.mask(grouping_set))

    partial_agg_cases = [
        (lit(True), masks_by_column.pop(None, ())),
        *((is_hot[c], masks) for c, masks in masks_by_column.items()),
    ]
    count_dfs = [bitmasks.repeats(df, partial_agg_cases)]
    for column, masks in masks_by_column.items():
        projected = df.filter(~is_hot[column]).select(*bitmasks.columns_in(masks))
        if (column,) in nearly_unique:
            projected = find_duplicate_candidates(projected, [column])
        repartitioned = repartition_by_row_count(projected, row_count, column)
        cases = []
        for key in (
            key
            for key in nearly_unique
            if column in key and {*key} <= {*projected.columns}
        ):
            superset_masks = {
                mask for mask in masks if mask | bitmasks.mask(key) == mask
            }
            cases.append(
                (count("*").over(Window.partitionBy(*key)) > 1, superset_masks)
            )
            masks = masks - superset_masks
        count_dfs.append(
            bitmasks.repeats(
                repartitioned, [*cases, (lit(True), masks)], dealt_by=column
            )
        )
    duplicate_counts = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs
    )
    return _measure_dependencies(duplicate_counts, bitmasks, keys, row_count)


class _ColumnBitmasks:
    """Bitmask encoding of a table's grouping sets. Columns outside a row's set are null."""

    def __init__(self, columns: Sequence[str]) -> None:
        self.bits = {column: 1 << index for index, column in enumerate(columns)}

    def mask(self, columns: Iterable[str]) -> int:
        return sum(self.bits[column] for column in columns)

    def columns_in(self, masks: set[int]) -> list[str]:
        return [
            column
            for column, bit in self.bits.items()
            if any(mask & bit for mask in masks)
        ]

    def masked(self, mask_column: str, columns: Iterable[str]) -> dict[str, Column]:
        return {
            column: when(
                col(mask_column).bitwiseAND(self.bits[column]) != 0, col(column)
            )
            for column in columns
        }

    def repeats(
        self,
        df: DataFrame,
        cases: Sequence[tuple[Column, set[int]]],
        dealt_by: str | None = None,
    ) -> DataFrame:
        """Count duplicate value combinations per grouping set, over rows matching its condition."""
        mask_arrays = (
            when(condition, lit(sorted(masks))).otherwise(array())
            for condition, masks in cases
        )
        return (
            df.withColumn("_set", concat(*mask_arrays).cast("array<long>"))
            .withColumn("_set", explode("_set"))
            .withColumns(self.masked("_set", (c for c in df.columns if c != dealt_by)))
            .groupBy("_set", *df.columns)
            .agg(count("*").alias("_rows"))
            .filter(col("_rows") > 1)
        )


def _measure_dependencies(
    duplicate_counts: DataFrame,
    bitmasks: _ColumnBitmasks,
    keys: Sequence[Key],
    row_count: int,
) -> DataFrame:
    key_structs = [struct(lit(bitmasks.mask(key)), lit(",".join(key))) for key in keys]
    exploded_keys = inline(array(*key_structs)).alias("_key", "determinant")
    key_mask = col("_key")
    group_size = col("_rows")
    dependent_mask = col("_set").bitwiseXOR(key_mask)
    counts_by_key = duplicate_counts.select("*", exploded_keys).filter(
        (dependent_mask.bitwiseAND(key_mask) == 0) & (bit_count(dependent_mask) <= 1)
    )
    # A single-row group affects no metric and keeps keys without duplicates in the output.
    placeholders = duplicate_counts.sparkSession.range(1).select(
        exploded_keys, lit(1).alias("_rows")
    )
    violating_row_counts = [
        (
            F.max(group_size)
            - F.max(when(dependent_mask == bit, group_size).otherwise(1))
        ).alias(f"_surplus{bit}")
        for bit in bitmasks.bits.values()
    ]
    summaries = [
        struct(
            when(key_mask.bitwiseAND(bit) == 0, column).alias("dependent"),
            (row_count - F.sum(group_size - 1)).alias("key_count"),
            count_if(col(f"_surplus{bit}") > 0).alias("violating_keys"),
            F.sum(f"_surplus{bit}").alias("rows_to_remove"),
        )
        for column, bit in bitmasks.bits.items()
    ]
    return (
        counts_by_key.unionByName(placeholders, allowMissingColumns=True)
        .withColumns(bitmasks.masked("_key", bitmasks.bits))
        .groupBy("_key", "determinant", *bitmasks.bits)
        .agg(F.max(group_size).alias("_rows"), *violating_row_counts)
        .groupBy("_key", "determinant")
        .agg(array(*summaries).alias("summaries"))
        .select("determinant", inline("summaries"))
        .filter(isnotnull("dependent"))
        .withColumn("holds", col("violating_keys") == 0)
    )
