"""Graph algorithms that run in a logarithmic number of iterations, even on long paths."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from canvass.functions.nulls import all_not_null
from canvass.plans import TASK_ROWS
from canvass.plans.joins import match
from canvass.plans.staging import stage


def connected_components(edges: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Return ``(node, component)`` labels for the undirected edges ``(a, b)``.

    Each component is labelled with one of its nodes. Nodes with no edge to another are omitted.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020): every node merges into the neighbour with the lowest hash, which
    removes a constant fraction of the nodes per iteration. The final iterations would be mostly
    overhead, so union-find takes over once the graph has at most ``task_rows`` edges.
    """
    return _contract_graph(edges, task_rows, seed=0)


def compute_subtree_sums(forest: DataFrame) -> DataFrame:
    """Sum ``weight`` over each node and its descendants, given ``(node, parent, weight)`` rows.

    Roots have a null parent. Uses pointer jumping: in each iteration a node adds its sum to its
    parent and then points to its grandparent, doubling the distance covered.
    """
    forest = stage(forest)
    while not forest.filter(all_not_null("parent")).isEmpty():
        child_sums = forest.groupBy("parent").agg(F.sum("weight").alias("received"))
        grandparents = forest.select("node", col("parent").alias("grandparent"))
        joined = match(forest, child_sums, {"node": "parent"})
        forest = stage(
            match(joined, grandparents, {"parent": "node"}).select(
                "node",
                col("grandparent").alias("parent"),
                (col("weight") + zeroifnull("received")).alias("weight"),
            )
        )
    return forest.drop("parent")


def _contract_graph(edges: DataFrame, task_rows: int, seed: int) -> DataFrame:
    edges = stage(
        edges.filter(col("a") != col("b"))
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )
    if edges.count() <= task_rows:
        return stage(_union_find(edges))

    hashed = [
        struct(xxhash64(lit(seed), side), col(side).alias("node")) for side in "ab"
    ]
    merges = stage(
        edges.select(
            explode(array("a", "b")).alias("node"), least(*hashed).alias("lowest")
        )
        .groupBy("node")
        .agg(F.min("lowest")["node"].alias("into"))
    )
    for side in "ab":
        edges = (
            match(edges, merges, {side: "node"})
            .drop(side)
            .withColumnRenamed("into", side)
        )
    labelled = match(
        merges, _contract_graph(edges, task_rows, seed + 1), {"into": "node"}
    )
    return stage(
        labelled.select("node", coalesce("component", "into").alias("component"))
    )


def _union_find(edges: DataFrame) -> DataFrame:
    def label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(node):
            while parents.setdefault(node, node) != node:
                parents[node] = parents[parents[node]]
                node = parents[node]
            return node

        schema = None
        for batch in batches:
            schema = batch.schema
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                parents[find_root(a)] = find_root(b)
        if nodes := list(parents):
            yield pa.record_batch(
                [nodes, [find_root(node) for node in nodes]], schema=schema
            )

    return (
        edges.coalesce(1)
        .mapInArrow(label_nodes, edges.schema)
        .toDF("node", "component")
    )
