"""Test that token counts match the reference tokenizers and that no text is encoded twice."""

import json
import os
from base64 import b64decode
from collections import Counter
from functools import cache, partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from canvass.llm.jobs import token_count_report
from canvass.llm.token_counts import TokenCache, count_tokens, unify_line_ends
from canvass.llm.vocabularies import BYTE_LEVEL_PATTERN, Vocabulary
from tests import compare
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    generate_text,
)
from tests.made_up import read_rows
from tests.test_stored_outputs import files
from tests.volumes import volume_of

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Fragments that cover every character class on both sides of a potential split point.
FRAGMENTS = [
    *"aZ09'.,<|> \t\r\n\x0b\x1c\x85\xa0᠎  　éàя中́😀",
    *("'s", "'re", "'ll", "  ", "\n\n", " the", "ing", "<|endoftext|>", "<|endoftext"),
]

vocabulary = cache(Vocabulary.read)
counter = cache(Vocabulary.counter)


@cache
def encoder(name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    if path.suffix == ".model":
        return SentencePieceProcessor(model_file=str(path)).encode
    if path.suffix == ".tiktoken":
        lines = map(bytes.split, path.read_bytes().splitlines())
        ranks = {b64decode(token): int(rank) for token, rank in lines}
        options = {
            "pat_str": BYTE_LEVEL_PATTERN,
            "mergeable_ranks": ranks,
            "special_tokens": {},
        }
        return Encoding(name, **options).encode_ordinary
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def expected_token_counts(texts, name=BYTE_LEVEL_TOKENIZER):
    return [len(encoder(name)(text or "")) for text in texts]


def counted(spark, texts, cache_dir, name=BYTE_LEVEL_TOKENIZER, **options):
    token_cache = TokenCache(spark, str(cache_dir))
    result = count_tokens(
        make_documents(spark, texts), vocabulary(name), token_cache, **options
    )
    return [row["n_tokens"] for row in collect_sorted(result.drop("text"))]


@pytest.mark.parametrize(
    "name",
    [
        BYTE_LEVEL_TOKENIZER,
        "word_bpe_49k.json",
        "piece_bpe_32k.model",
        "byte_bpe_50k.tiktoken",
    ],
)
def test_counts_match_reference_tokenizer(spark, tmp_path, name):
    texts = [
        *EDGE_CASE_TEXTS,
        "a  <|endoftext|>  b <s>",
        "".join(FRAGMENTS),
        generate_text(1, 80_000, 5000),
    ] * 2
    assert counted(spark, texts, tmp_path, name) == expected_token_counts(texts, name)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_chunked_counts_match_full_text_counts(texts):
    assert list(
        counter(vocabulary(BYTE_LEVEL_TOKENIZER))(pa.array(texts))
    ) == expected_token_counts(texts)


@pytest.mark.parametrize(
    "change",
    [
        lambda config: config["pre_tokenizer"].update(add_prefix_space=True),
        lambda config: config["added_tokens"][0].update(rstrip=True),
        lambda config: config["added_tokens"][0].update(content="two words"),
        lambda config: config.update(normalizer={"type": "Prepend", "prepend": "xq"}),
        lambda config: config.update(
            truncation={"max_length": 2, "strategy": "LongestFirst", "stride": 0}
        ),
    ],
    ids=[
        "prefix space",
        "greedy token",
        "token with a space",
        "normalizer",
        "truncation",
    ],
)
def test_custom_config_counts_match_full_text_counts(change):
    config = json.loads(vocabulary(BYTE_LEVEL_TOKENIZER).content)
    text = "Just two words,<|endoftext|>  \nend."
    change(config)
    tokenizer = Tokenizer.from_str(json.dumps(config))
    tokenizer.no_truncation()
    custom_vocab = Vocabulary("tokenizers", json.dumps(config).encode())
    assert list(custom_vocab.counter()(pa.array([text]))) == [
        len(tokenizer.encode(text).ids)
    ]
    assert custom_vocab.version != vocabulary(BYTE_LEVEL_TOKENIZER).version


def test_encodes_and_appends_only_distinct_cache_misses(spark, tmp_path):
    first_batch = [None, "", "hot", *["hot"] * 500, generate_text(1, 50)]
    assert counted(spark, first_batch, tmp_path) == expected_token_counts(first_batch)
    assert len(pq.read_table(tmp_path)) == 3

    cache_files = files(tmp_path)
    assert counted(spark, first_batch[::-1], tmp_path) == expected_token_counts(
        first_batch[::-1]
    )
    assert files(tmp_path) == cache_files

    second_batch = ["hot", "new text", "new text"]
    assert counted(spark, second_batch, tmp_path) == expected_token_counts(second_batch)
    assert (
        len(pq.read_table(tmp_path)) == 4
        and cache_files.items() < files(tmp_path).items()
    )

    other_tokenizer = "piece_bpe_32k.model"
    assert counted(
        spark, first_batch, tmp_path, other_tokenizer
    ) == expected_token_counts(first_batch, other_tokenizer)
    assert counted(spark, first_batch, tmp_path) == expected_token_counts(first_batch)
    assert len(pq.read_table(tmp_path)) == 7


def test_uses_cached_counts_despite_duplicate_entries(spark, tmp_path):
    # A sentinel count that no tokenizer would return proves the result comes from the cache.
    entry = spark.sql("SELECT unhex(sha2('known', 256)) AS digest, 777L AS n_tokens")
    for _ in range(2):
        TokenCache(spark, str(tmp_path)).append(
            vocabulary(BYTE_LEVEL_TOKENIZER).version, entry
        )
    assert counted(spark, ["known", "the"], tmp_path) == [777, 1]


def test_small_batch_does_not_shuffle_large_cache(spark, tmp_path):
    # Synthetic counts: the text "7" has seven tokens, and so on.
    entries = spark.range(200_000).selectExpr(
        "unhex(sha2(string(id), 256)) digest", "id n_tokens"
    )
    token_cache = TokenCache(spark, f"{tmp_path}/cache")
    vocab = vocabulary(BYTE_LEVEL_TOKENIZER)
    token_cache.append(vocab.version, entries)
    texts = ["7", "199999", "the", "7"]
    with compare.settings(spark, NO_BROADCAST_CONF):
        run_count = partial(
            count_tokens, make_documents(spark, texts), vocab, token_cache
        )
        assert volume_of(spark, tmp_path, run_count).shuffled < 200_000 / 50
    assert counted(spark, texts, tmp_path / "cache") == [7, 199_999, 1, 7]


def test_hot_key_join_uses_multiple_tasks(spark, tmp_path):
    text_expr = (
        "CASE id % 3 WHEN 0 THEN 'the' WHEN 1 THEN NULL ELSE string(id) END AS text"
    )
    docs = spark.range(3000, numPartitions=10).selectExpr(
        "id", text_expr, "id AS key", "id AS count"
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.enabled": "false",
    }
    token_cache = TokenCache(spark, str(tmp_path))
    rows = count_tokens(
        docs, vocabulary(BYTE_LEVEL_TOKENIZER), token_cache, task_rows=100
    )
    with compare.settings(spark, NO_BROADCAST_CONF | shuffle_conf):
        rows = sorted(rows.withColumn("task", spark_partition_id()).collect())
    assert [(row.id, row.key, row["count"]) for row in rows] == [
        (n, n, n) for n in range(3000)
    ]
    assert [row.n_tokens for row in rows] == expected_token_counts(
        row.text for row in rows
    )
    assert max(Counter(row.task for row in rows).values()) < 400


def test_failed_append_leaves_no_cache_entries(spark, tmp_path):
    token_cache = TokenCache(spark, str(tmp_path))
    version = vocabulary(BYTE_LEVEL_TOKENIZER).version
    failing_batch = spark.range(4, numPartitions=4).selectExpr(
        "unhex(sha2('the', 256)) AS digest",
        "if(id < 3, 777L, raise_error('lost')) AS n_tokens",
    )
    with pytest.raises(Exception, match="lost"):
        token_cache.append(version, failing_batch)
    assert not token_cache.knows(version)
    assert counted(spark, ["the"], tmp_path) == [1]


def test_identical_normalised_texts_share_cache_entry(spark, tmp_path):
    texts = ["a\r\nb", "a\rb", "a\nb"]
    assert (
        counted(spark, texts, tmp_path, normalise=unify_line_ends)
        == expected_token_counts(texts[2:]) * 3
    )
    assert len(pq.read_table(tmp_path)) == 1
    assert counted(spark, texts, tmp_path) == expected_token_counts(texts)


def test_rejects_unsupported_file_extension():
    with pytest.raises(ValueError, match="should end in"):
        Vocabulary.read("merges.txt")


def test_token_count_report_on_sample_corpus(spark, sample):
    texts = {doc["doc_id"]: doc["text"] for doc in read_rows(sample, "documents")}
    counts = zip(texts.items(), expected_token_counts(texts.values()))
    expected = [
        (doc_id, len(text.encode()), n, n > 512) for (doc_id, text), n in counts
    ]
    assert sorted(token_count_report(spark, sample).collect()) == sorted(expected)
