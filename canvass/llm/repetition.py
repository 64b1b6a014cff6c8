"""Quality filters that reject short or repetitive texts."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from canvass.llm.rows import with_struct_fields
from canvass.llm.suffixes import find_longest_repeats
from canvass.llm.words import Words, span_coverage_mask, text_udf

_SYMBOLS = b"#*$%&|<>"
_WINDOW = 3

_RESULT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, covered_fraction double, longest_repeat long,
    repeats array<struct<start: long, end: long>>
"""


@dataclass(frozen=True)
class RepetitionRules:
    """Quality thresholds that a text must meet. Lengths are in words.

    The base rules require at least ``min_words`` words, with at most ``max_window_percent`` percent
    of them in repeated trigrams. Maximal repeats of at least ``min_repeat`` words may cover at most
    a ``max_covered`` fraction of the text, and no repeat may be longer than ``max_repeat``.
    """

    min_words: int = 50
    max_window_percent: int = 50
    min_repeat: int = 10
    max_covered: float = 0.3
    max_repeat: int = 200


def assess_quality(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), *, text: str = "text"
) -> DataFrame:
    """Compute repetition metrics over each full text and check them against ``rules``.

    Maximal repeats, which may self-overlap, are found with a word-level suffix array. No shuffle is
    required. Adds these columns:

    - ``n_words`` and ``word_chars``: the word count and the total code points in those words;
    - ``n_symbols``: the number of ``#*$%&|<>`` characters;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words in trigrams that occur more than once;
    - ``repeats``: the union of the maximal repeats as word spans, with its ``covered_fraction``;
    - ``longest_repeat``: the length of the longest repeat, even if below ``min_repeat``;
    - ``base_failed`` and ``kept``: whether any base rule failed, and whether all rules passed.

    Null and empty texts score zero on every metric and fail the minimum length. Duplicate rows get
    the same results.
    """
    return with_struct_fields(
        docs, text_udf(partial(_compute_quality_metrics, rules), _RESULT_SCHEMA)(text)
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), *, text: str = "text"
) -> DataFrame:
    """Return the documents that pass ``assess_quality``, with the input schema."""
    return docs.filter(
        text_udf(partial(_compute_quality_metrics, rules), "kept boolean")(col(text))[
            "kept"
        ]
    )


def _compute_quality_metrics(rules: RepetitionRules, texts: pa.Array) -> dict:
    words = Words.of(texts)
    n_words = words.counts
    repeat_lengths = find_longest_repeats(words)
    # A repeat is maximal unless it is contained in the repeat that starts one word earlier.
    is_maximal = np.roll(repeat_lengths, 1) <= repeat_lengths

    def build_repeat_mask(min_length: int) -> np.ndarray:
        starts = np.flatnonzero(is_maximal & (repeat_lengths >= min_length))
        return span_coverage_mask(len(repeat_lengths), starts, repeat_lengths[starts])

    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, words.owners, repeat_lengths)
    repeat_mask = build_repeat_mask(rules.min_repeat)
    covered_fraction = words.sums(repeat_mask) / np.maximum(n_words, 1)
    n_repeat_words = words.sums(build_repeat_mask(_WINDOW))
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_window_percent * n_words
    )
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return {
        "n_words": n_words,
        "word_chars": words.sums(
            pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
        ),
        "n_symbols": [
            len(text) - len(text.translate(None, _SYMBOLS)) for text in encoded
        ],
        "n_dup_lines": list(map(_count_duplicate_lines, encoded)),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed
        & (covered_fraction <= rules.max_covered)
        & (longest_repeat <= rules.max_repeat),
        "covered_fraction": covered_fraction,
        "longest_repeat": longest_repeat,
        "repeats": words.spans(repeat_mask),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
