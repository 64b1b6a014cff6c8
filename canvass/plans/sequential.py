"""Replay requests whose outcomes depend on earlier requests."""

import inspect
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx
from pyspark.sql.pandas.types import to_arrow_schema

from canvass.plans import TASK_ROWS
from canvass.plans.joins import match
from canvass.plans.staging import stage

_ARROW_BATCH_ROWS = 10_000

# Takes one group's rows in order. Returns its requests with their outcomes, and its final state.
Step = Callable[[list[dict]], Iterable[dict]]

# Takes one part of a split group and a replay function. Returns the replayed part.
PartRunner = Callable[[DataFrame, Callable[[DataFrame], DataFrame]], DataFrame]


def replay_in_order(
    work: DataFrame,
    assign_groups: Callable[[DataFrame], DataFrame],
    step: Step,
    *,
    tie_break: Iterable[str] = (),
    run_part: PartRunner = lambda part, replay: replay(part),
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Run ``step`` over independent groups of requests, each group in ``request_id`` order.

    ``work`` holds the requests, plus the initial state in rows with a null ``request_id``. The
    result has the same layout. ``assign_groups`` adds a non-null ``group`` column such that rows
    in different groups cannot affect each other; the groups run in parallel. An existing ``group``
    column is used as is.

    A group with more than ``task_rows`` rows is split at its median request, and the final state
    of the first half becomes the initial state of the second. Each half is regrouped, which tends
    to give smaller groups because fewer requests link the rows. Splitting stops at
    ``task_rows / 4`` requests: the remaining rows are state, which further splits would not
    reduce. ``run_part`` can keep state that a part does not need out of its task.
    """
    order = ["request_id", *tie_break]
    request_id = col("request_id")

    def replay(df: DataFrame) -> DataFrame:
        grouped = df if "group" in df.columns else stage(assign_groups(df))
        row_count = col("size")
        request_count = col("requests")
        oversized = (
            grouped.groupBy("group")
            .agg(
                count("*").alias("size"),
                count(request_id).alias("requests"),
                F.min(request_id).alias("first"),
                F.max(request_id).alias("last"),
            )
            .where((row_count > task_rows) & (4 * request_count > task_rows))
            .where(col("first") < col("last"))
        )
        (max_id,) = oversized.agg(F.max("last")).first()
        if max_id is None:
            return _run_groups(grouped, step, order)

        small_results = _run_groups(
            match(grouped, oversized, "group", "left_anti"), step, order
        )
        large_df = match(grouped, oversized, "group", "left_semi").drop("group")
        mid = min(
            large_df.agg(percentile_approx(request_id, 0.5)).first()[0], max_id - 1
        )
        earlier = stage(
            run_part(large_df.where(request_id.isNull() | (request_id <= mid)), replay)
        )
        state = earlier.where(request_id.isNull())
        later = run_part(state.unionByName(large_df.where(request_id > mid)), replay)
        return small_results.unionByName(
            earlier.where(request_id.isNotNull())
        ).unionByName(later)

    return replay(work)


def _run_groups(grouped: DataFrame, step: Step, order: list[str]) -> DataFrame:
    """Stream sorted partitions through ``step``, avoiding a costly UDF call per small group."""
    schema = grouped.drop("group").schema
    arrow_schema = to_arrow_schema(schema)
    # Pickle the step's module by value so executors do not need this package installed.
    cloudpickle.register_pickle_by_value(inspect.getmodule(step))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        groups = (
            list(group_rows) for _, group_rows in groupby(rows, itemgetter("group"))
        )
        results = (row for group_rows in groups for row in step(group_rows))
        while chunk := list(islice(results, _ARROW_BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, schema=arrow_schema)

    sorted_df = grouped.repartition("group").sortWithinPartitions("group", *order)
    return sorted_df.mapInArrow(process_partition, schema)
