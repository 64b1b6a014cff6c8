"""Test that packing uses optimal buckets, respects the batch budget and preserves all tokens."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from canvass.llm.packing import find_optimal_boundaries, pack_batches
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents, generate_text

HISTOGRAMS = st.dictionaries(
    st.integers(1, 60), st.integers(1, 9), min_size=1, max_size=9
)


@settings(deadline=None, database=None, max_examples=300)
@given(HISTOGRAMS, st.integers(1, 5))
def test_boundaries_minimise_padding(histogram, buckets):
    def compute_cost(boundaries):
        return sum(
            n * min(b for b in boundaries if b >= size) for size, n in histogram.items()
        )

    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(shorter_lengths, min(buckets - 1, len(shorter_lengths)))
    actual = find_optimal_boundaries(*np.array(sorted(histogram.items())).T, buckets)
    assert len(actual) <= buckets and compute_cost(actual) == min(
        compute_cost([*splits, max_length]) for splits in candidates
    )


def test_batches_are_full_and_preserve_documents(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 100_000),
        *(generate_text(n, n * n % 130) for n in range(300)),
    ]
    docs = make_documents(spark, texts)
    rows = pack_batches(docs, max_length=64, buckets=4, batch_tokens=256).collect()
    restored = defaultdict(list)
    batches = defaultdict(list)
    for row in sorted(rows):
        restored[row.doc_id] += brute_force.words(row.text)
        batches[row.batch_id].append(row)
    assert list(restored.values()) == list(map(brute_force.words, texts))
    assert {row.n_tokens for row in batches.pop(None)} == {0}
    assert sorted(batches) == list(range(len(batches)))

    histogram = sorted(Counter(row.n_tokens for row in rows if row.n_tokens).items())
    boundaries = find_optimal_boundaries(*np.array(histogram).T, 4)
    partial_batch_counts = Counter()
    for batch in batches.values():
        (length,) = {row.padded_length for row in batch}
        assert all(
            length == min(b for b in boundaries if b >= row.n_tokens) for row in batch
        )
        assert sorted(row.slot for row in batch) == list(range(len(batch)))
        assert len(batch) * length <= 256
        partial_batch_counts[length] += len(batch) < 256 // length
    assert max(partial_batch_counts.values()) <= 1


def test_packs_token_arrays_in_sort_order(spark):
    rows = [(1, [1, 2], 3), (1, [1, 2], 0), (None, [3, 4, 5, 6], 1), (4, None, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, ids array<int>, turn int")
    packed = pack_batches(
        docs, max_length=2, batch_tokens=4, order=col("turn"), content="ids"
    )
    assert packed.sort("batch_id", "slot").select("batch_id", "ids").collect() == [
        (None, []),
        (0, [1, 2]),
        (0, [3, 4]),
        (1, [5, 6]),
        (1, [1, 2]),
    ]


def test_interleaves_batches_across_buckets_in_sort_order(spark):
    docs = make_documents(
        spark,
        [generate_text(n, size) for n, size in enumerate([4, 2, 4, 4, 2, 2, 2, 2, 4])],
    )
    packed = pack_batches(
        docs, max_length=4, buckets=2, batch_tokens=8, order=col("doc_id")
    )
    assert [row.batch_id for row in packed.sort("doc_id").collect()] == [
        0,
        1,
        0,
        2,
        1,
        1,
        1,
        3,
        2,
    ]


def test_sort_key_ties_preserve_input_order(spark):
    docs = spark.range(8, 0, -1, numPartitions=3).selectExpr(
        "id AS doc_id", "'a b' AS text"
    )
    packed = pack_batches(docs, max_length=2, batch_tokens=6, order=col("doc_id") % 2)
    sorted_rows = packed.sort("batch_id", "slot").collect()
    assert [row.doc_id for row in sorted_rows] == [8, 6, 4, 2, 7, 5, 3, 1]


def test_rejects_max_length_above_batch_budget(spark):
    with pytest.raises(ValueError, match="must fit"):
        pack_batches(make_documents(spark, []), max_length=10, batch_tokens=9)
