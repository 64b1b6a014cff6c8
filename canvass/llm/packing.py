"""Length-bucketed training batches that minimise padding."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from canvass.llm.rows import replicate_by_key, row_key, with_exclusive_prefix_sum
from canvass.llm.words import count_words, split_into_word_chunks, prefix_sums
from canvass.plans.joins import match
from canvass.plans.staging import stage


def pack_batches(
    docs: DataFrame,
    *,
    max_length: int = 4096,
    buckets: int = 16,
    batch_tokens: int = 65536,
    order: Column | None = None,
    doc_id: str = "doc_id",
    content: str = "text",
) -> DataFrame:
    """Split documents into sequences and batch them by padded length.

    ``content`` is a token array, or a text that is tokenised into words. Documents longer than
    ``max_length`` are split into chunks, so no token is lost and the length histogram has at most
    ``max_length`` entries. ``find_optimal_boundaries`` chooses the buckets from that histogram.
    Each batch holds as many padded sequences from one bucket as fit in ``batch_tokens``. Sequences
    are taken in ``order``, by default a deterministic shuffle, and only a bucket's last batch may
    be partial. Batches are numbered in the order of their first sequences, so buckets interleave
    and training by ``batch_id`` follows a curriculum. Ties in ``order`` fall back to Spark's read
    order, which depends on the file layout; add the id as a tiebreaker to avoid this.

    The result has one row per chunk and only these columns: the id, ``piece``, ``n_tokens``,
    ``padded_length``, ``batch_id``, ``slot`` and the chunk's ``content``. Indices are zero-based.
    A document without tokens gets one row with no batch. Each occurrence of a duplicate row is
    packed once.
    """
    if not 1 <= max_length <= batch_tokens or buckets < 1:
        raise ValueError(
            "there must be a bucket, and a sequence of max_length must fit a batch"
        )
    key = row_key(doc_id, content)
    size_expr, split_expr = _size_and_split_exprs(
        docs.schema[content].dataType, max_length
    )
    order = xxhash64(key) if order is None else order
    keyed_docs = docs.select(
        key.alias("key"), order.alias("order"), col(content).alias("content")
    )
    chunks = docs.select(key.alias("key"), col(content).alias("content")).select(
        "key", posexplode(split_expr).alias("piece", "content")
    )
    remaining_tokens = sequence(col("size"), least("size", lit(1)), lit(-max_length))
    lengths = stage(
        keyed_docs.withColumn("size", size_expr)
        .select("key", "order", posexplode(remaining_tokens).alias("piece", "n_tokens"))
        .withColumn("n_tokens", least("n_tokens", lit(max_length)))
        .withColumn("serial", monotonically_increasing_id())
    )

    histogram = sorted(
        lengths.filter(col("n_tokens") > 0).groupBy("n_tokens").count().collect()
    )
    sizes, counts = np.array(histogram, np.int64).reshape(-1, 2).T
    boundaries = find_optimal_boundaries(sizes, counts, buckets)
    upper_bounds = F.filter(
        lit([0, *boundaries]), lambda boundary: boundary >= col("n_tokens")
    )
    bucketed = lengths.withColumn("padded_length", upper_bounds[0].cast("long"))
    chunk_key = struct("key", "piece")
    assignments = _assign_batches(bucketed, batch_tokens).select(
        chunk_key.alias("key"), "n_tokens", "padded_length", "batch_id", "slot"
    )
    return replicate_by_key(chunks, chunk_key, assignments).select(
        col("key.id").alias(doc_id),
        "piece",
        "n_tokens",
        "padded_length",
        "batch_id",
        "slot",
        col("content").alias(content),
    )


def find_optimal_boundaries(
    lengths: np.ndarray, counts: np.ndarray, buckets: int
) -> list[int]:
    """Find at most ``buckets`` bucket upper bounds that minimise padding, by dynamic programming.

    ``lengths`` must be distinct and ascending. After k passes, ``cost[j]`` is the minimum token
    count, including padding, for the j shortest lengths in k buckets.
    """
    cum_counts = prefix_sums(counts)
    n_lengths = len(lengths)
    cost = cum_counts * np.concatenate([[0], lengths])
    backpointers = []
    for _ in range(min(buckets, n_lengths) - 1):
        splits = np.zeros(n_lengths + 1, np.int64)
        next_cost = cost.copy()
        for end in range(1, n_lengths + 1):
            # The costs satisfy the quadrangle inequality, so the optimal split is non-decreasing.
            search_range = slice(splits[end - 1], end)
            split_costs = (
                cost[search_range]
                + (cum_counts[end] - cum_counts[search_range]) * lengths[end - 1]
            )
            best_idx = split_costs.argmin()
            splits[end], next_cost[end] = (
                search_range.start + best_idx,
                split_costs[best_idx],
            )
        cost = next_cost
        backpointers = [splits, *backpointers]
    ends = [n_lengths]
    for splits in backpointers:
        ends.append(splits[ends[-1]])
    return [int(lengths[end - 1]) for end in reversed(ends) if end]


def _assign_batches(chunks: DataFrame, batch_tokens: int) -> DataFrame:
    """Add ``batch_id`` and ``slot`` to each chunk. Both are null for empty chunks."""
    order = ["order", "serial"]
    batch_keys = ["padded_length", "turn"]
    rank = col("rank")
    capacity = floor(try_divide(lit(batch_tokens), "padded_length"))
    ranked = with_exclusive_prefix_sum(chunks, "rank", lit(1), order, ["padded_length"])
    assigned = stage(
        ranked.withColumns({"turn": floor(rank / capacity), "slot": rank % capacity})
    )
    first_chunks = assigned.filter(col("slot") == 0).select(*batch_keys, *order)
    batch_ids = with_exclusive_prefix_sum(first_chunks, "batch_id", lit(1), order).drop(
        *order
    )
    return match(assigned, batch_ids, batch_keys)


def _size_and_split_exprs(
    data_type: DataType, max_length: int
) -> tuple[Column, Column]:
    """Return the token count and chunking expressions for a ``content`` column of ``data_type``."""
    if not isinstance(data_type, ArrayType):
        return count_words("content"), split_into_word_chunks("content", max_length)
    tokens = coalesce("content", array())
    starts = sequence(lit(1), greatest(size(tokens), lit(1)), lit(max_length))
    chunks = transform(starts, lambda start: F.slice(tokens, start, max_length))
    return size(tokens).cast("long"), chunks
