"""Shuffle reduction and skew handling in bounded memory, using Bloom filters and key salting."""

from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    explode,
    get,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from canvass.functions.names import is_collated
from canvass.plans.joins import match
from canvass.plans.staging import stage

# Number of salt buckets that the rows of one key are spread across.
NUM_LANES = 16

# Bloom filter bits per key, and the cap on its total size (16 MB).
_BITS_PER_KEY, _MOST_BITS = 64, 2**27

# Approximate sample size for hot value detection, and the occurrences needed to count as hot.
_SAMPLE_ROWS, _SAMPLE_HITS = 200_000, 20

# Target and maximum rows for a task that holds its whole partition in memory.
_USUAL_ROWS, _MOST_ROWS = 500_000, 2_000_000

# Above 200 partitions, shuffle writers have to buffer rows, so grow partitions before adding more.
_FEWEST_TASKS, _UNBUFFERED_TASKS = 16, 200

# Up to this input size, a full shuffle costs less than the extra jobs needed to avoid it.
SMALL_BYTES = 8 * 2**20


def build_bloom_predicate(table: DataFrame, keys: Sequence[str]) -> Column:
    """Build a Bloom filter predicate on ``keys`` that accepts every key in ``table``.

    The predicate checks one bit in a bitmap of bounded size, so it needs no shuffle. The false
    positive rate is low but rises beyond tens of millions of keys; there are no false negatives.
    Collated columns are skipped because equal values may hash differently.
    """
    if not (keys := [key for key in keys if not is_collated(table, key)]):
        return lit(True)
    num_words = min(table.count() * _BITS_PER_KEY, _MOST_BITS) // 64 + 1
    slot = pmod(xxhash64(*keys), lit(64 * num_words)).cast("int")
    word = shiftright(slot, 6)
    mask = call_function("shiftleft", lit(1).cast("long"), slot)
    word_masks = (
        table.groupBy(word.alias("word")).agg(bit_or(mask).alias("bits")).toArrow()
    )
    bitmap = np.zeros(num_words, np.int64)
    bitmap[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    bitmap_subquery = table.sparkSession.createDataFrame(
        pa.table({"bitmap": [bitmap]})
    ).scalar()
    return get(bitmap_subquery, word).bitwiseAND(mask) != 0


def look_up(
    rows: DataFrame, table: DataFrame, *keys: str, lanes: int = NUM_LANES
) -> DataFrame:
    """Left-join wide ``rows`` to a lookup ``table`` that covers some of their keys.

    If the table is too large to broadcast, rows rejected by its Bloom filter bypass the join. The
    rest are salted across ``lanes`` replicas of the table, which spreads hot keys up front.
    """
    table = stage(table)
    if _fits_broadcast(table):
        return match(rows, table, keys)
    may_match = build_bloom_predicate(table, keys)
    salted = rows.filter(may_match).withColumn(
        "_lane", pmod(F.hash(*rows.columns), lit(lanes))
    )
    replicated = table.withColumn("_lane", explode(lit(list(range(lanes))))).hint(
        "merge"
    )
    joined = match(salted, replicated, [*keys, "_lane"]).drop("_lane")
    return joined.unionByName(rows.filter(~may_match), allowMissingColumns=True)


def detect_hot_values(
    rows: DataFrame, columns: Sequence[str], row_count: int, task_rows: int
) -> dict[str, Column]:
    """Return a predicate per string column for values estimated to exceed ``task_rows`` rows.

    The estimate comes from a sample, so use it only to choose an execution strategy. It must never
    affect results.
    """
    if row_count <= task_rows:
        return dict.fromkeys(columns, lit(False))
    fraction = min(_SAMPLE_HITS / task_rows, _SAMPLE_ROWS / row_count, 1.0)
    hashes = {column: xxhash64(lit(column), column) for column in columns}
    sampled = rows.sample(fraction, seed=0).select(explode(array(*hashes.values())))
    frequent = (
        sampled.groupBy("col").count().filter(col("count") >= _SAMPLE_HITS).collect()
    )
    return {
        column: hashed.isin([row.col for row in frequent])
        for column, hashed in hashes.items()
    }


def estimate_task_count(row_count: int, max_task_rows: int = _MOST_ROWS) -> int:
    """Estimate the tasks needed for ``row_count`` rows if each holds its partition in memory."""
    target_tasks = min(ceil(row_count / _USUAL_ROWS), _UNBUFFERED_TASKS)
    return max(target_tasks, ceil(row_count / max_task_rows), _FEWEST_TASKS)


def repartition_by_row_count(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition up to ``row_count`` rows by non-skewed keys into partitions of bounded size.

    AQE would size the partitions by compressed bytes, which is a poor proxy for memory use.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(estimate_task_count(row_count), cores), *keys)


def is_small(rows: DataFrame) -> bool:
    """Return whether the planner's size estimate is at most ``SMALL_BYTES``. Reads no data."""
    return _estimate_size_bytes(rows) <= SMALL_BYTES


def scan_parts(rows: DataFrame) -> int:
    """Estimate how many files, or splits of large files, the rows are read from."""
    num_splits = (
        _estimate_size_bytes(rows) // _get_sql_conf(rows).filesMaxPartitionBytes()
    )
    num_files = len(rows._jdf.inputFiles())
    return num_files and max(num_files, num_splits)


def _fits_broadcast(staged_df: DataFrame) -> bool:
    return (
        _estimate_size_bytes(staged_df)
        <= _get_sql_conf(staged_df).autoBroadcastJoinThreshold()
    )


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_sql_conf(rows: DataFrame) -> JavaObject:
    return rows.sparkSession._jsparkSession.sessionState().conf()
