"""Test that near-duplicate grouping matches an all-pairs search while comparing few pairs."""

import pytest
from pyspark.sql import DataFrameWriter

from canvass.llm import near_duplicates
from canvass.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from canvass.llm.shingles import SimilarityConfig
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    mutate_text,
    generate_text,
)
from tests.test_scaling import get_operator_inputs, get_plan_operators


def assert_matches_brute_force(spark, texts, shingle_size):
    rows = collect_sorted(
        group_near_duplicates(
            make_documents(spark, texts), SimilarityConfig(shingle_size)
        )
    )
    expected = brute_force.find_near_duplicate_components(
        dict(enumerate(texts)), shingle_size
    )
    assert {row["doc_id"]: row["component_id"] for row in rows} == expected
    for text, row in zip(texts, rows, strict=True):
        assert row["n_shingles"] == len(brute_force.shingles(text, shingle_size))
        assert row["kept"] == (row["doc_id"] == row["component_id"])
    return len(set(expected.values()))


@pytest.mark.parametrize("shingle", [2, 5])
def test_grouping_above_and_below_similarity_threshold(spark, shingle):
    originals = [generate_text(seed, 40 * shingle) for seed in range(4)]
    variants = [
        mutate_text(originals[seed % 4], seed, 2 + seed % 5) for seed in range(200)
    ]
    chain = [generate_text(9, 40 * shingle)]
    for step in range(30):
        chain.append(mutate_text(chain[-1], 1000 + step, 4))
    case_variants = [originals[0], originals[0].upper(), "ONE", "É", "é"]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *variants, *chain, *case_variants]
    assert 30 < assert_matches_brute_force(spark, texts, shingle) < 200


def test_similarity_threshold_is_inclusive(spark):
    words = [generate_text(seed, 101).split() for seed in range(60)]
    truncated = [text[: 81 - seed % 2] for seed, text in enumerate(words)]
    assert (
        assert_matches_brute_force(spark, list(map(" ".join, words + truncated)), 2)
        == 90
    )


def test_large_groups_require_few_comparisons(spark, monkeypatch):
    pair_counts = []
    original_verify = near_duplicates._verify

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verify", count_and_verify)
    original = generate_text(1, 150)
    passage = generate_text(2, 90)
    texts = [original] * 400 + [
        mutate_text(original, seed, 1 + seed % 14) for seed in range(400)
    ]
    texts += [
        f"{passage} {generate_text(10 + seed, 15 + seed % 40)}" for seed in range(400)
    ]
    assert_matches_brute_force(spark, texts, 2)
    hub_pair_count, *later_pair_counts = pair_counts
    assert hub_pair_count < 5 * len(texts) and sum(later_pair_counts) < len(texts)


def test_compares_long_texts_without_truncation(spark):
    prefix = generate_text(1, 60_000)
    texts = [
        f"{prefix} {generate_text(seed, length)}"
        for seed, length in ((2, 100), (3, 100), (4, 40_000))
    ]
    assert assert_matches_brute_force(spark, texts, 5) == 2


def test_keeps_one_row_per_group(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    texts = [
        text,
        text,
        mutate_text(text, 1, 1),
        text,
        other_text,
        other_text,
        None,
        "",
    ]
    deduplicated = collect_sorted(
        drop_near_duplicates(
            make_documents(spark, texts, [5, 5, 7, None, None, None, 8, 9])
        )
    )
    assert [tuple(row.values()) for row in deduplicated] == [
        (5, text),
        (8, None),
        (9, ""),
        (None, other_text),
    ]


def test_default_config_has_low_false_negative_rate():
    assert SimilarityConfig().miss_chance < 1e-5


def test_does_not_broadcast_text_even_from_small_files(spark, tmp_path, monkeypatch):
    original = generate_text(1, 2000)
    plans = []
    write_parquet = DataFrameWriter.parquet
    variants = make_documents(
        spark, [mutate_text(original, seed, 1) for seed in range(2000)]
    )
    variants.write.parquet(f"{tmp_path}/copies", compression="zstd")
    assert sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 10**6

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_plan_operators(writer._df))
        write_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    drop_near_duplicates(spark.read.parquet(f"{tmp_path}/copies")).write.parquet(
        f"{tmp_path}/kept"
    )
    assert spark.read.parquet(f"{tmp_path}/kept").count() == 1
    for plan in plans:
        for index, (_, operator) in enumerate(plan):
            if operator.startswith("BroadcastExchange"):
                assert "text#" not in get_operator_inputs(plan, index)[0]
