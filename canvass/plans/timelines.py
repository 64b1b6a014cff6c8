"""Per-key running aggregates, lag/lead and as-of joins for DataFrames with a ``ts`` column."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    isnull,
    lag,
    lead,
    struct,
    when,
)

from canvass.functions.nulls import all_not_null
from canvass.plans import TASK_ROWS
from canvass.plans.joins import match
from canvass.plans.ordered import RunningAggregate, with_running_aggregates, time_block


@dataclass(frozen=True)
class Timelines:
    """Time-ordered window operations on data with one row per ``key`` and timestamp.

    The number of distinct timestamps bounds the rows per key. If it is known to be small (``few``),
    plain windows are used. Otherwise each timeline is partitioned into blocks, with equal results.
    """

    key: Sequence[str] = ()
    few: bool = False

    @classmethod
    def per(cls, key: str, *sources: DataFrame) -> "Timelines":
        """Create timelines for ``key``, eagerly counting the distinct timestamps in ``sources``."""
        timestamps = reduce(DataFrame.union, [rows.select("ts") for rows in sources])
        (count,) = timestamps.agg(approx_count_distinct("ts")).first()
        return cls([key], few=count <= TASK_ROWS)

    def earlier(
        self, rows: DataFrame, *tiebreakers: Column | str, **aggs: RunningAggregate
    ) -> DataFrame:
        """Add aggregates over each key's earlier rows. ``tiebreakers`` order equal timestamps."""
        return self._fold(rows, aggs, tiebreakers, descending=False)

    def later(self, rows: DataFrame, **aggs: RunningAggregate) -> DataFrame:
        """Add aggregates over each key's later rows."""
        return self._fold(rows, aggs, (), descending=True)

    def with_previous(
        self, rows: DataFrame, *columns: str, name: str = "previous"
    ) -> DataFrame:
        """Add the previous row's ``ts`` and ``columns`` as a struct, ignoring null timestamps."""
        row = when(all_not_null("ts"), struct("ts", *columns))
        if self.few:
            return rows.withColumn(name, self._over_key(lag(row)))
        return self.earlier(rows, **{name: (F.max, row)})

    def with_next(self, rows: DataFrame, column: str) -> DataFrame:
        """Add the next row's value as ``next_COLUMN``. The column must not decrease over time."""
        if self.few:
            return rows.withColumn(f"next_{column}", self._over_key(lead(column)))
        return self.later(rows, **{f"next_{column}": (F.min, col(column))})

    def as_of(
        self,
        probes: DataFrame,
        history: DataFrame,
        name: str,
        *,
        strictly_before: bool = False,
    ) -> DataFrame:
        """Add the latest ``history`` row at or before each probe's timestamp, as a struct.

        Probes and history are unioned and ordered by time to avoid a pairwise range join. Probes
        may contain duplicates: each distinct key and timestamp is resolved once.
        """
        join_keys = [*self.key, "ts"]
        value_cols = [column for column in history.columns if column not in join_keys]
        events = history.select(*join_keys, struct("ts", *value_cols).alias("_event"))
        merged = events.unionByName(
            probes.select(*join_keys).distinct(), allowMissingColumns=True
        )
        is_probe = isnull("_event")
        resolved = self.earlier(
            merged.filter(all_not_null(*join_keys)),
            ~is_probe if strictly_before else is_probe,
            **{name: (F.max, col("_event"))},
        )
        return match(
            probes, resolved.filter(is_probe).select(*join_keys, name), join_keys
        )

    def _fold(
        self,
        rows: DataFrame,
        aggs: dict[str, RunningAggregate],
        tiebreakers: Sequence,
        descending: bool,
    ) -> DataFrame:
        block = None if self.few else time_block("ts")
        return with_running_aggregates(
            rows,
            aggs,
            order=["ts", *tiebreakers],
            block=block,
            within=self.key,
            descending=descending,
        )

    def _over_key(self, window_func: Column) -> Column:
        return window_func.over(Window.partitionBy(*self.key).orderBy("ts"))


# Unkeyed timeline for tables with one row per timestamp. Always partitioning it into blocks is
# cheaper than counting the timestamps first.
GLOBAL_TIMELINE = Timelines()
