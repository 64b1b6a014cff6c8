"""Test that exactly the words in repeated windows are removed, regardless of bucketing."""

from unittest.mock import Mock

import pytest

from canvass.llm import substrings
from canvass.llm.substrings import remove_repeated_passages
from tests.compare import settings
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    generate_text,
)


def assert_matches_brute_force(spark, texts, window, **options):
    rows = collect_sorted(
        remove_repeated_passages(make_documents(spark, texts), window, **options)
    )
    assert [row["text"] for row in rows] == brute_force.remove_repeated_spans(
        texts, window
    )
    for text, row in zip(texts, rows):
        assert row["n_words"] == len(brute_force.words(text))
        assert row["n_removed"] == row["n_words"] - len(brute_force.words(row["text"]))
        assert row["n_removed"] == sum(
            span["end"] - span["start"] for span in row["removed"]
        )
    return rows


@pytest.mark.parametrize(
    ("window", "minimiser", "bucket_rows"),
    [(1, 1, 512), (9, 3, 512), (9, 1, 2), (9, 12, 2)],
)
def test_removes_frequent_random_repeats(spark, window, minimiser, bucket_rows):
    texts = [
        *EDGE_CASE_TEXTS,
        "z " * 40,
        *(generate_text(seed, 3 * seed, 3) for seed in range(50)),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_matches_brute_force(
            spark, texts, window, minimiser=minimiser, bucket_rows=bucket_rows
        )


@pytest.mark.parametrize("window", [35, 100])
def test_removes_only_passages_of_at_least_window_length(spark, window):
    passages = [generate_text(1, window), generate_text(2, window - 1)] * 20
    texts = [
        f"{generate_text(10 + i, i)} {passage} {generate_text(99 + i, 9)}"
        for i, passage in enumerate(passages)
    ]
    rows = assert_matches_brute_force(
        spark, [*texts, passages[0].upper()], window, bucket_rows=4
    )
    assert [row["n_removed"] for row in rows] == [window, 0] * 20 + [0]


def test_removes_repeat_at_both_ends_of_long_text(spark):
    (row,) = assert_matches_brute_force(
        spark,
        [f"{generate_text(1, 40)} {generate_text(2, 150_000)} {generate_text(1, 40)}"],
        35,
    )
    assert row["n_removed"] == 80


def test_distinguishes_rows_with_duplicate_or_null_ids(spark):
    texts = [
        generate_text(1, 40),
        generate_text(1, 40),
        generate_text(2, 40),
        generate_text(3, 40),
        generate_text(4, 40),
    ]
    cleaned = remove_repeated_passages(
        make_documents(spark, texts, [1, 1, 1, None, None]), 35
    )
    assert sorted(row["text"] for row in collect_sorted(cleaned)) == sorted(
        ["", "", *texts[2:]]
    )


def test_heavily_duplicated_row_is_packed_only_twice(spark, monkeypatch):
    packing_spy = Mock(wraps=substrings._packed_strings)
    monkeypatch.setattr(substrings, "_packed_strings", packing_spy)
    duplicate_text = generate_text(1, 300)
    unique_text = generate_text(2, 50)
    texts = [duplicate_text] * 300 + [
        f"{unique_text} {generate_text(1, 40)}",
        generate_text(3, 50),
    ]
    docs = make_documents(spark, texts, [None] * 300 + [1, 2])
    cleaned = remove_repeated_passages(docs, 35, bucket_rows=100)
    assert [row["text"] for row in collect_sorted(cleaned)] == [
        unique_text,
        texts[-1],
        *[""] * 300,
    ]
    assert packing_spy.call_args.args[0].count() == 4


@pytest.mark.parametrize("bucket_rows", [2, 512])
def test_handles_minimiser_shared_by_hundreds_of_windows(spark, bucket_rows):
    periodic_texts = [
        "x " * 900,
        "p q r " * 400,
        "y " * 35,
        "k " * 35,
        "k " * 35,
        "m " * 36,
        "n " * 290,
    ]
    embedded_repeat = f"{generate_text(1, 60)} {'u v ' * 300} {generate_text(2, 60)}"
    rows = assert_matches_brute_force(
        spark, [*periodic_texts, embedded_repeat], 35, bucket_rows=bucket_rows
    )
    assert [row["n_removed"] for row in rows] == [900, 1200, 0, 35, 35, 36, 290, 600]
