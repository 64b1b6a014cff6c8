"""Fill-in-the-middle (FIM) transformation of training documents.

The PSM and SPM formats follow Bavarian et al., "Efficient training of language models to fill in
the middle", 2022.
"""

from dataclasses import astuple, dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    greatest,
    lit,
    octet_length,
    sha2,
    substring,
    substring_index,
    when,
)

from canvass.llm.chunking import UNITS, ChunkedTexts, build_summary_cache
from canvass.llm.rows import unused_column_name
from canvass.llm.words import text_udf

PLAIN = "plain"

# Segment order for each FIM format.
SEGMENT_ORDERS = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}


@dataclass(frozen=True)
class SentinelTokens:
    """Tokens that start each segment. They must not overlap, so that texts can be restored."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def __post_init__(self) -> None:
        markers = astuple(self)
        has_nested = any(a in b for a, b in permutations(markers, 2))
        pairs = product(markers, repeat=2)
        if has_nested or any(
            b.startswith(a[i:]) for a, b in pairs for i in range(1, len(a))
        ):
            raise ValueError(f"the markers {markers} can overlap")


def fill_in_middle(
    docs: DataFrame,
    *,
    unit: str = "code_point",
    percent: int = 90,
    spm_percent: int = 20,
    seed: int = 1,
    markers: SentinelTokens = SentinelTokens(),
    chunk_bytes: int = 256,
    memo_bytes: int = 2**25,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Split about ``percent`` of the texts into three segments and move the middle to the end.

    Both split points fall on ``unit`` boundaries: ``code_point``, ``word`` or ``line``. The splits
    and the format are derived from the SHA-256 of ``SEED:ID``, so they are stable across reruns and
    duplicate rows; change the seed for new splits each epoch. Of the transformed texts,
    ``spm_percent`` put the suffix first. Adds ``n_units``, ``form`` and the segments ``prefix``,
    ``middle`` and ``suffix``. The segments are null for texts that stay ``plain``.

    Each task splits its texts into content-defined chunks of about ``chunk_bytes`` and keeps their
    unit counts in a cache of ``memo_bytes``. Prefix sums of the counts locate the chunk containing
    each split point. Neither size affects the result, and no shuffle is needed.

    Null texts become empty. Texts that are empty or contain a sentinel token stay plain. Rows with
    a null id hash their text instead. Very long texts are split the same way, in linear time.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {', '.join(UNITS)}, not {unit!r}")
    content = coalesce(text, lit(""))
    temp_col = unused_column_name(docs)
    hash_key = coalesce(col(doc_id).cast("string"), content)
    digest = sha2(concat(lit(f"{seed}:"), hash_key), 256)
    *split_hashes, sample_hash, form_hash = (
        conv(substring(digest, start, 8), 16, 10).cast("long")
        for start in (1, 9, 17, 25)
    )
    is_ineligible = greatest(content == "", *map(content.contains, astuple(markers)))
    form = when(is_ineligible | (sample_hash % 100 >= percent), PLAIN)
    form = form.when(form_hash % 100 < spm_percent, "spm").otherwise("psm")
    split_offsets = _compute_split_offsets(
        content, split_hashes, unit, chunk_bytes, memo_bytes
    )
    with_plan = docs.withColumn(temp_col, split_offsets.withField("form", form))
    plan = col(temp_col)

    def slice_bytes(start: Column, end: Column) -> Column:
        return substring(content.cast("binary"), start + 1, end - start).cast("string")

    segments = {
        "prefix": slice_bytes(lit(0), plan["first"]),
        "middle": slice_bytes(plan["first"], plan["second"]),
        "suffix": slice_bytes(plan["second"], octet_length(content)),
    }
    fim_text = when(plan["form"] == PLAIN, content)
    for name, order in SEGMENT_ORDERS.items():
        marked_segments = (
            concat(lit(getattr(markers, segment)), segments[segment])
            for segment in order
        )
        fim_text = fim_text.when(plan["form"] == name, concat(*marked_segments))
    output_columns = {
        text: fim_text,
        "n_units": plan["n_units"],
        "form": plan["form"],
        **{
            name: when(plan["form"] != PLAIN, segment)
            for name, segment in segments.items()
        },
    }
    return with_plan.withColumns(output_columns).drop(temp_col)


def restore_text(
    text: str = "text", form: str = "form", markers: SentinelTokens = SentinelTokens()
) -> Column:
    """Invert ``fill_in_middle`` using only the transformed text and its format."""
    original = when(col(form) == PLAIN, col(text))
    for name, order in SEGMENT_ORDERS.items():
        segments, remaining = {}, col(text)
        for segment in reversed(order):
            segments[segment] = substring_index(
                remaining, getattr(markers, segment), -1
            )
            remaining = substring_index(remaining, getattr(markers, segment), 1)
        restored = concat(segments["prefix"], segments["middle"], segments["suffix"])
        original = original.when(col(form) == name, restored)
    return original


def _compute_split_offsets(
    text: Column,
    split_hashes: list[Column],
    unit: str,
    chunk_bytes: int,
    memo_bytes: int,
) -> Column:
    """Return a struct of ``n_units`` and the byte offsets of the ``first`` and ``second`` splits."""
    boundary = UNITS[unit]
    cache = build_summary_cache(boundary, memo_bytes)

    def locate_splits(texts: pa.Array, *hash_arrays: pa.Array) -> dict:
        chunked = ChunkedTexts(texts, boundary, cache, chunk_bytes)
        unit_offsets = np.sort(
            [hashes.to_numpy() % (chunked.n_units + 1) for hashes in hash_arrays],
            axis=0,
        )
        first, second = map(chunked.bytes_of_first, unit_offsets)
        return {"n_units": chunked.n_units, "first": first, "second": second}

    return text_udf(locate_splits, "n_units long, first int, second int")(
        text, *split_hashes
    )
