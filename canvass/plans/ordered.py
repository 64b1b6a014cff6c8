"""Running aggregates, ranks and max rows for groups that are too large for one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    floor,
    isnull,
    lit,
    log1p,
    signum,
    struct,
    zeroifnull,
)

from canvass.functions.names import is_collated, binary_collated_column
from canvass.functions.times import epoch_seconds
from canvass.plans.joins import match

# An aggregate function that can merge its own partial results (sum, min or max), and its input.
RunningAggregate = tuple[Callable[[str], Column], Column]

# Splits the 32-bit integer range into at most 65,536 blocks of at most 65,536 values.
_BLOCK_WIDTH = 2**16


def number_block(column: str) -> Column:
    """Bucket integers into fixed-width blocks for ``with_running_aggregates``."""
    return floor(col(column) / _BLOCK_WIDTH)


def magnitude_block(column: str) -> Column:
    """Bucket real numbers for ``with_running_aggregates``, each block 0.1% wider than the last."""
    return floor(signum(column) * log1p(F.abs(column)) * 1000)


def time_block(column: str) -> Column:
    """Bucket timestamps into one-minute blocks for ``with_running_aggregates``."""
    return floor(epoch_seconds(column) / 60)


def with_running_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    *,
    order: Sequence[Column | str],
    block: Column | None,
    within: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Add a column for each aggregate, computed over all preceding rows in the same group.

    Equivalent to a window from UNBOUNDED PRECEDING to 1 PRECEDING, but no task sorts a whole
    group. Groups are partitioned by ``block``, which must be non-decreasing in ``order``. Each
    block is aggregated to one row, and a running aggregate over those rows gives every block its
    initial value. Nulls sort lowest, and an aggregate over no rows is null.

    Pass ``block=None`` if every group is known to fit in one task.
    """
    direction = desc if descending else asc
    df = df.withColumns({name: value for name, (_, value) in aggregates.items()})
    agg_exprs = {name: agg_func(name) for name, (agg_func, _) in aggregates.items()}

    def apply_window(
        partition_cols: Sequence[str], *order_cols: Column
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {name: expr.over(preceding) for name, expr in agg_exprs.items()}

    if block is None:
        return df.withColumns(apply_window(within, *map(direction, order)))

    df = df.withColumn("_block", block)
    initial_values = (
        df.groupBy(*within, "_block")
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .withColumns(
            {**apply_window(within, direction("_block")), "_opening": lit(True)}
        )
    )
    return (
        df.unionByName(initial_values, allowMissingColumns=True)
        .withColumns(
            apply_window([*within, "_block"], desc("_opening"), *map(direction, order))
        )
        .filter(isnull("_opening"))
        .drop("_block", "_opening")
    )


def with_rank(
    df: DataFrame,
    name: str,
    *,
    by: str,
    within: Sequence[str] = (),
    descending: bool = False,
    block: Callable[[str], Column] = number_block,
) -> DataFrame:
    """Add SQL's ``rank()`` as a 64-bit column: ties share a rank, and nulls sort lowest.

    Ranks are computed on the histogram of ``by``, so ``df`` itself is never sorted.
    It is read twice, so stage it first if it is expensive to compute.
    """
    keys = [*within, by]
    running_counts = with_running_aggregates(
        df.groupBy(*keys).count(),
        {name: (F.sum, col("count"))},
        order=[by],
        block=block(by),
        within=within,
        descending=descending,
    )
    ranks = running_counts.select(*keys, (zeroifnull(name) + 1).alias(name))
    return match(df, ranks, keys, nulls_match=True)


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each key with the ``order`` columns of its highest-sorting row. Nulls sort lowest.

    Uses an aggregate rather than a window, so hot keys are pre-aggregated before the shuffle.
    Collated keys take their spelling from the selected row. If all keys are collated, rows are
    first aggregated by exact spelling, so the slow collated comparisons run on fewer rows.
    """
    collated_types = {
        key: df.schema[key].dataType for key in keys if is_collated(df, key)
    }
    max_row = F.max(
        struct(
            *order,
            *(binary_collated_column(df, key).alias(key) for key in collated_types),
        )
    )
    value_cols = [max_row[column].alias(column) for column in order]
    if not collated_types:
        return df.groupBy(*keys).agg(*value_cols)

    def aggregate_by(df: DataFrame, group_cols: Sequence[Column]) -> DataFrame:
        aliased_keys = [key.alias(f"_{name}") for name, key in zip(keys, group_cols)]
        key_cols = [
            max_row[key].cast(dtype).alias(key) for key, dtype in collated_types.items()
        ]
        agg_df = df.groupBy(*aliased_keys).agg(*key_cols, *value_cols)
        renames = {f"_{key}": key for key in keys if key not in collated_types}
        return agg_df.withColumnsRenamed(renames).select(*keys, *order)

    if len(collated_types) == len(keys):
        df = aggregate_by(df, [binary_collated_column(df, key) for key in keys])
    return aggregate_by(df, [col(key) for key in keys])
