"""Word tokenization on ASCII whitespace for Spark columns and Arrow batches."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    regexp_extract_all,
    translate,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Process texts in chunks of about this many bytes so the arrays fit in the CPU cache.
_CHUNK_BYTES = 2**19

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, so the result is independent of locale and Unicode version."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def split_words(text: Column | str, pattern: str = _WORD_PATTERN) -> Column:
    """Split a text into words. Null yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def count_words(text: Column | str) -> Column:
    """Count the words in a text using Arrow, which is several times faster than a regex."""

    def count_batch(texts: pa.Array) -> dict:
        return {"words": np.diff(_split_with_offsets(texts)[1])}

    return text_udf(count_batch, "words long")(text)["words"]


def split_into_word_chunks(text: Column | str, max_words: int) -> Column:
    """Split a text into one or more space-joined chunks of at most ``max_words`` words."""

    def split_batch(texts: pa.Array) -> dict:
        words, offsets = _split_with_offsets(texts)
        starts = [
            range(start, max(end, start + 1), max_words)
            for start, end in pairwise(offsets)
        ]
        chunks = _join_words(
            words, np.array([*chain.from_iterable(starts), len(words)])
        )
        return {
            "pieces": pa.ListArray.from_arrays(
                prefix_sums(list(map(len, starts))), chunks
            )
        }

    return text_udf(split_batch, "pieces array<string>")(text)["pieces"]


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of a batch of about ``chunk_bytes`` bytes each, without splitting any text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    boundaries = np.flatnonzero(np.diff(np.cumsum(lengths) // chunk_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def text_udf(func: Callable[..., Mapping], schema_ddl: str) -> Callable[..., Column]:
    """Build an Arrow UDF that maps a text column and any extra columns to a ``schema_ddl`` struct.

    ``func`` is called once per chunk, with null texts replaced by empty strings, and returns one
    array per field.
    """
    schema = DataType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def run(*columns: pa.Array) -> pa.Array:
        texts, results = columns[0].fill_null(""), []
        for chunk in iter_chunk_slices(texts):
            outputs = func(texts[chunk], *(column[chunk] for column in columns[1:]))
            arrays = [
                pa.array(outputs[field.name], field.type) for field in arrow_fields
            ]
            results.append(pa.StructArray.from_arrays(arrays, fields=arrow_fields))
        return pa.concat_arrays(results)

    return arrow_udf(run, schema)


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts, dictionary-encoded with a per-batch ``vocabulary``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize and dictionary-encode ``texts``, which must not contain nulls."""
        words, offsets = _split_with_offsets(texts)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @property
    def positions(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(len(self.ids)) - np.repeat(self.offsets[:-1], self.counts)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within one text."""
        return np.flatnonzero(
            self.positions + width <= np.repeat(self.counts, self.counts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches and processes."""
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.ids]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word ``values`` for each text."""
        return np.diff(prefix_sums(values)[self.offsets])

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Rebuild each text from the words selected by ``mask``, separated by single spaces."""
        return _join_words(
            self.vocabulary.take(self.ids[mask]), prefix_sums(mask)[self.offsets]
        )

    def spans(self, mask: np.ndarray) -> pa.Array:
        """Return each text's runs of words selected by ``mask``, as ``start`` and exclusive ``end``."""
        positions = self.positions
        continues_run = mask & np.roll(mask, 1) & (positions > 0)
        is_start = mask & ~continues_run
        is_end = mask & ~np.roll(continues_run, -1)
        runs = pa.record_batch(
            {"start": positions[is_start], "end": positions[is_end] + 1}
        )
        return pa.ListArray.from_arrays(
            prefix_sums(is_start)[self.offsets], runs.to_struct_array()
        )


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of integer or boolean ``values``, with a leading zero."""
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def span_coverage_mask(
    size: int, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by at least one span."""
    start_counts = np.bincount(starts, minlength=size + 1)
    end_counts = np.bincount(starts + lengths, minlength=size + 1)
    return np.cumsum(start_counts - end_counts)[:size] > 0


def combine_hashes(arrays: Iterator[np.ndarray] | np.ndarray) -> np.ndarray:
    """Combine equal-length unsigned integer arrays element-wise into order-sensitive hashes."""
    combined = np.uint64(0)
    for array in arrays:
        combined = (combined + array) * _HASH_MULTIPLIER
        combined ^= combined >> np.uint64(32)
    return combined


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` hashes starting at each position, zero-padding the end."""
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    return combine_hashes(padded[shift : shift + len(hashes)] for shift in range(width))


def _split_with_offsets(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words and the offsets that delimit each text's words."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    return (
        tokens.filter(non_empty),
        prefix_sums(non_empty)[token_lists.offsets.to_numpy()],
    )


def _join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, words.cast(pa.string())), " "
    )
