"""Find each timeline's longest chain: a subsequence that is non-decreasing in all value columns."""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    min_by,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from canvass.plans import TASK_ROWS, chain_search
from canvass.plans.chain_search import (
    compute_chain_lengths,
    max_dominated_weight,
    find_longest_chain,
    backtrack_chain,
)
from canvass.plans.joins import match
from canvass.plans.staging import stage
from canvass.plans.timelines import Timelines

IN_CHAIN = "in_chain"

# Pickle the search module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(chain_search)


def with_longest_chain(
    df: DataFrame,
    timelines: Timelines,
    value_columns: Sequence[str],
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Add ``in_chain``, marking the longest chain that ends with each key's latest row.

    Ties go to the chain with the latest row that the other lacks. The input must have one row per
    key and timestamp, with no nulls in the key, timestamp or ``value_columns``.

    Timelines are streamed through the search one at a time. Those longer than ``task_rows`` are
    split into chunks of that size, and no task holds more than two chunks.
    """
    (key,) = timelines.key
    if timelines.few:
        return _mark_chains_in_memory(df, key, value_columns)
    df = stage(df)
    hot_keys = stage(df.groupBy(key).count().filter(col("count") > task_rows))
    small_groups = _mark_chains_in_memory(
        match(df, hot_keys, key, "left_anti"), key, value_columns
    )
    (max_group_size,) = hot_keys.agg(F.max("count")).first()
    if max_group_size is None:
        return small_groups
    numbered = timelines.earlier(
        match(df, hot_keys, key, "left_semi"), _part=(F.sum, lit(1))
    )
    chunked = stage(
        numbered.withColumn("_part", floor(zeroifnull("_part") / task_rows))
    )
    chunks = [
        chunked.filter(col("_part") == i)
        for i in range(-(-max_group_size // task_rows))
    ]
    marked_chunks = _backtrack_parts(
        _with_chain_lengths(chunks, key, value_columns), key, value_columns
    )
    return reduce(
        DataFrame.union,
        [
            small_groups,
            *(chunk.select(*small_groups.columns) for chunk in marked_chunks),
        ],
    )


def _mark_chains_in_memory(
    df: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    def mark_batch(batch: pa.RecordBatch, group_ends: Sequence[int]) -> pa.RecordBatch:
        points = np.array(
            [batch[column].to_numpy() for column in value_columns], np.int64
        )
        bounds = np.append(0, group_ends)
        in_chain = np.ones(len(batch), bool)
        decrease_indices = np.setdiff1d(
            np.flatnonzero((np.diff(points) < 0).any(axis=0)) + 1, bounds
        )
        for i in np.unique(np.searchsorted(bounds, decrease_indices)):
            group_slice = slice(bounds[i - 1], bounds[i])
            in_chain[group_slice] = find_longest_chain(points[:, group_slice])
        return batch.append_column(IN_CHAIN, pa.array(in_chain))

    def mark_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*pending, batch])
            *group_ends, _ = pc.run_end_encode(batch[key]).run_ends.to_numpy()
            last_group_start = group_ends[-1] if group_ends else 0
            pending = [batch[last_group_start:]]
            if last_group_start:
                yield mark_batch(batch[:last_group_start], group_ends)
        yield from (mark_batch(batch, [len(batch)]) for batch in pending)

    schema = df.withColumn(IN_CHAIN, lit(True)).schema
    # Sort by hash first, because sorting keys with a common prefix is slow.
    ordered = df.repartition(key).sortWithinPartitions(xxhash64(key), key, "ts")
    return ordered.mapInArrow(mark_partition, schema)


def _with_chain_lengths(
    chunks: list[DataFrame], key: str, value_columns: Sequence[str]
) -> list[DataFrame]:
    """Add ``_length``, the length of the longest chain ending at each row, one chunk at a time.

    Each chunk is cogrouped with all earlier chunks in parallel to find the chains it can extend.
    Those chains are then extended within the chunk.
    """

    def to_points(table: pa.Table) -> np.ndarray:
        return np.array(
            [table[column].to_numpy() for column in value_columns], np.int64
        )

    def compute_prefix_lengths(earlier: pa.Table, later: pa.Table) -> pa.Table:
        prefix_lengths = max_dominated_weight(
            to_points(earlier), earlier["_length"].to_numpy(), to_points(later)
        )
        return later.drop_columns("_length").append_column(
            "_length", pa.array(prefix_lengths)
        )

    def extend_chains(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("ts")
        lengths = compute_chain_lengths(to_points(chunk), chunk["_length"].to_numpy())
        return chunk.drop_columns("_length").append_column("_length", pa.array(lengths))

    processed = []
    for chunk in chunks:
        seeded = chunk.withColumn("_length", lit(0).cast("long"))
        if processed:
            replicated = seeded.withColumn(
                "_met", explode(sequence(lit(0), col("_part") - 1))
            )
            earlier = reduce(DataFrame.union, processed).groupBy(key, "_part")
            partial_lengths = earlier.cogroup(
                replicated.groupBy(key, "_met")
            ).applyInArrow(compute_prefix_lengths, replicated.schema)
            seeded = partial_lengths.groupBy(*chunk.columns).agg(
                F.max("_length").alias("_length")
            )
        processed.append(
            stage(seeded.groupBy(key).applyInArrow(extend_chains, seeded.schema))
        )
    return processed


def _backtrack_parts(
    chunks: list[DataFrame], key: str, value_columns: Sequence[str]
) -> Iterator[DataFrame]:
    """Add ``in_chain`` to the chunks in reverse, resuming from the earliest chain row found so far."""

    def mark_chunk(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("ts")
        points = np.array(
            [chunk[column].to_numpy() for column in value_columns], np.int64
        )
        return chunk.append_column(
            IN_CHAIN, pa.array(backtrack_chain(points, chunk["_length"].to_numpy()))
        )

    boundary_rows = chunks[0].limit(0)
    schema = boundary_rows.withColumn(IN_CHAIN, lit(True)).schema
    for i, chunk in reversed(list(enumerate(chunks))):
        marked = stage(
            chunk.union(boundary_rows).groupBy(key).applyInArrow(mark_chunk, schema)
        )
        earliest_row = min_by(struct(*chunk.columns), "ts").alias("row")
        boundary_rows = (
            marked.filter(IN_CHAIN).groupBy(key).agg(earliest_row).select("row.*")
        )
        yield marked.filter(col("_part") == i)
