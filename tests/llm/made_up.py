"""Synthetic documents for the corpus tests."""

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    " lead and trail ",
    "no\u00a0break\u2003or\x1fnul\x00 here",
    "ÉCOLE İ K \U0001d416ide \U0001f600 x",
    "line\nline\n \n \nline\r\nline\r\n",
)


def generate_text(seed: int, num_words: int, vocab_size: int = 10**6) -> str:
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new ones."""
    words, rng = text.split(), Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"e{seed}x{position}"
    return " ".join(words)


def make_documents(
    spark: SparkSession,
    texts: Sequence,
    ids: Iterable | None = None,
    **columns: Sequence,
) -> DataFrame:
    """Create a documents DataFrame with three partitions. IDs start at 0 unless ``ids`` is given."""
    data = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **{name: pa.array(values, pa.string()) for name, values in columns.items()},
    }
    return spark.createDataFrame(pa.table(data)).repartition(3)


def collect_sorted(df: DataFrame, sort_column: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(sort_column).to_pylist()
