"""Nearest-neighbour search by inner product, using one vantage-point tree per shard."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from canvass.llm.vantage_trees import Best, VantageTree
from canvass.plans.joins import match
from canvass.plans.staging import stage

# Number of queries per batched tree traversal.
_SEARCH_BATCH_ROWS = 2048


def build_index(
    vectors: DataFrame,
    *,
    shard_rows: int = 8192,
    leaf_size: int = 256,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """Index all valid vectors as a table with one ``tree`` per ``dimension`` and ``shard``.

    Vectors are hash-partitioned by id, so each shard has about ``shard_rows`` rows even if many
    vectors are similar. The table can be stored and searched later. A row is skipped if its id is
    null, or its vector is null, empty, all zeros or contains a null or non-finite value. Rows with
    the same id are deduplicated by keeping the lexicographically smallest vector.
    """

    def build_shard_tree(key: tuple, table: pa.Table) -> pa.Table:
        tree = VantageTree.build(*_to_numpy(table), leaf_size).to_bytes()
        shard = {
            "dimension": key[0],
            "shard": key[1],
            "n_vectors": len(table),
            "tree": tree,
        }
        return pa.table({name: [value] for name, value in shard.items()})

    shards = _assign_hash_groups(
        _prepare_vectors(vectors, vec_id, embedding), "shard", shard_rows
    )
    schema = "dimension int, shard long, n_vectors long, tree binary"
    return stage(
        shards.groupBy("dimension", "shard").applyInArrow(build_shard_tree, schema)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    factor: float = 1.0,
    task_numbers: int = 2**23,
    min_racks: int = 8,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the inner product in double precision, and ties go to the smaller id. Self-matches
    are excluded, and a query is compared only with vectors of the same dimension. Queries that
    ``build_index`` would skip produce no rows.

    Each task searches one group of trees (a ``rack``) for one ``block`` of queries, and emits ``k``
    rows per query regardless of the number of trees. ``task_numbers`` is the approximate limit on
    the number of elements in a rack's vectors, and in a block's vectors plus their results. The
    index is shuffled once per block. A small index is still split into ``min_racks`` racks. Rack
    assignment depends only on the data and these arguments, so results are the same on any cluster.

    A ``factor`` of 1 gives an exact search. Larger values prune subtrees that could only contain
    marginally closer vectors, so each result is within ``factor`` times the true neighbour's
    distance.
    """
    if k < 1 or factor < 1:
        raise ValueError("k and factor must be at least 1")
    block_rows = task_numbers / (col("dimension") + k)
    query_blocks = _assign_hash_groups(
        _prepare_vectors(queries, vec_id, embedding), "block", block_rows
    )
    tree_groups = _assign_tree_groups(index, task_numbers, min_racks)
    task_keys = ("dimension", "rack", "block")
    candidates = (
        _replicate_per_group(tree_groups, query_blocks, "block")
        .groupBy(*task_keys)
        .cogroup(
            _replicate_per_group(query_blocks, tree_groups, "rack").groupBy(*task_keys)
        )
        .applyInArrow(
            partial(_search_trees, k, factor),
            "query_id long, vec_id long, score double",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``retrieved``, or 1 if ``exact`` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = match(
        exact.select(*join_keys),
        retrieved.select(*join_keys, lit(1).alias("hit")),
        join_keys,
    )
    return joined.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]


def _prepare_vectors(df: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return coalesce(F.abs(value) < float("inf"), lit(False))

    vectors = df.select(
        col(vec_id).cast("long").alias("id"), col(embedding).alias("vector")
    )
    is_valid = (
        isnotnull("id")
        & forall("vector", is_finite)
        & exists("vector", lambda x: x != 0)
    )
    deduplicated = (
        vectors.filter(is_valid).groupBy("id").agg(F.min("vector").alias("vector"))
    )
    return stage(deduplicated.withColumn("dimension", size("vector")))


def _assign_hash_groups(
    vectors: DataFrame, name: str, group_size: int | Column
) -> DataFrame:
    """Hash each dimension's vectors into groups of about ``group_size`` rows, numbered from 0."""
    group_counts = vectors.groupBy("dimension").agg(
        ceil(count("*") / group_size).alias(name)
    )
    group_id = pmod(xxhash64("id"), col(name))
    return match(vectors, stage(group_counts), "dimension").withColumn(name, group_id)


def _assign_tree_groups(
    index: DataFrame, max_elements: int, min_groups: int
) -> DataFrame:
    """Assign trees to zero-based groups, as few as ``max_elements`` and ``min_groups`` allow."""
    n_groups = greatest(
        ceil(F.sum("n_vectors") * col("dimension") / max_elements), lit(min_groups)
    )
    group_counts = stage(index.groupBy("dimension").agg(n_groups.alias("rack")))
    return match(index, group_counts, "dimension").withColumn(
        "rack", col("shard") % col("rack")
    )


def _replicate_per_group(df: DataFrame, other_df: DataFrame, name: str) -> DataFrame:
    """Replicate each row once per group of the same dimension in ``other_df``."""
    max_group_ids = stage(other_df.groupBy("dimension").agg(F.max(name).alias(name)))
    group_ids = explode(sequence(lit(0), col(name)))
    return match(df, max_group_ids, "dimension", "inner").withColumn(name, group_ids)


def _to_numpy(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
    return table["id"].to_numpy(), values.reshape(len(table), -1)


def _search_trees(
    k: int, factor: float, trees: pa.Table, queries: pa.Table
) -> pa.Table:
    if not len(trees) or not len(queries):
        return pa.table({})
    # Results from one tree prune the next, so sort by shard to keep task retries deterministic.
    sorted_trees = [
        VantageTree.from_bytes(tree.as_py()) for tree in trees.sort_by("shard")["tree"]
    ]
    results = []
    for start in range(0, len(queries), _SEARCH_BATCH_ROWS):
        top_k = Best(*_to_numpy(queries.slice(start, _SEARCH_BATCH_ROWS)), k)
        for tree in sorted_trees:
            tree.search(top_k, factor)
        row_idx, col_idx = np.nonzero(top_k.scores > -np.inf)
        columns = [
            top_k.query_ids[row_idx],
            top_k.ids[row_idx, col_idx],
            top_k.scores[row_idx, col_idx],
        ]
        results.append(pa.table(columns, ["query_id", "vec_id", "score"]))
    return pa.concat_tables(results)
