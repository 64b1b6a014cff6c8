"""Count and locate text units (code points, words or lines) using content-defined chunking.

A rolling hash of the preceding bytes determines chunk boundaries. A repeated passage therefore
produces the same chunks in every text, so each chunk's summary is computed only once.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa

from canvass.llm.segments import SegmentCache, TextBytes
from canvass.llm.words import prefix_sums

# Tests whether a byte starts a unit, given the previous byte. A text's first byte always does.
Boundary = Callable[[np.ndarray, np.ndarray], np.ndarray]

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))

# Words and lines include their trailing whitespace, so the units cover the entire text.
UNITS: dict[str, Boundary] = {
    "code_point": lambda prev_byte, byte: (byte & 0xC0) != 0x80,
    "word": lambda prev_byte, byte: _IS_SPACE[prev_byte] & ~_IS_SPACE[byte],
    "line": lambda prev_byte, byte: prev_byte == ord("\n"),
}

# Gear hash (Xia et al., "FastCDC", 2016): each byte's contribution is shifted out over the window.
_WINDOW = 32
_GEAR_TABLE = np.random.RandomState(0).randint(2**_WINDOW, size=256, dtype=np.uint32)


def split_content_defined_chunks(texts: TextBytes, mean_bytes: int) -> TextBytes:
    """Split texts where the rolling hash is below a threshold, about every ``mean_bytes`` bytes."""
    hashes, width = _GEAR_TABLE[texts.data], 1
    while width < _WINDOW:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    cut_points = np.flatnonzero(hashes < 2**_WINDOW // mean_bytes) + 1
    text_starts = texts.offsets[np.searchsorted(texts.offsets, cut_points) - 1]
    cut_points = cut_points[cut_points - text_starts >= _WINDOW]
    # Every offset in a run of identical bytes may qualify, so keep only the first.
    return texts.cut(cut_points[np.diff(cut_points, prepend=0) >= _WINDOW])


def build_summary_cache(boundary: Boundary, max_bytes: int) -> SegmentCache:
    """Build a cache of chunk summaries: the number of units starting after a chunk's first byte."""
    return SegmentCache(partial(_count_inner_units, boundary), max_bytes)


class ChunkedTexts:
    """A batch of texts with per-text unit counts (``n_units``) derived from chunk summaries."""

    def __init__(
        self, texts: pa.Array, boundary: Boundary, cache: SegmentCache, mean_bytes: int
    ) -> None:
        self._boundary = boundary
        self._texts = TextBytes.of(texts)
        self._chunks = split_content_defined_chunks(self._texts, mean_bytes)

        # Whether a chunk starts a new unit depends on the previous chunk, so it cannot be cached.
        data = self._texts.data
        starts = self._chunks.offsets[:-1]
        is_unit_start = boundary(data[starts - 1], data[starts])
        self._opens_unit = is_unit_start | np.isin(starts, self._texts.offsets)
        self._before_chunk = prefix_sums(
            cache.counts(self._chunks.to_arrow()) + self._opens_unit
        )
        first_chunk_ids = np.searchsorted(self._chunks.offsets, self._texts.offsets)
        self._before_text = self._before_chunk[first_chunk_ids]
        self.n_units = np.diff(self._before_text)

    def bytes_of_first(self, unit_counts: np.ndarray) -> np.ndarray:
        """Return the byte length of the first ``unit_counts[i]`` units of each text ``i``.

        Rescans at most one chunk per text.
        """
        lengths = np.diff(self._texts.offsets)
        text_ids = np.flatnonzero(unit_counts < self.n_units)
        unit_ids = self._before_text[text_ids] + unit_counts[text_ids]
        chunk_ids = np.searchsorted(self._before_chunk, unit_ids, "right") - 1

        chunks = TextBytes.of(self._chunks.to_arrow().take(chunk_ids))
        starts = chunks.offsets[:-1]
        unit_offsets = np.flatnonzero(
            _find_unit_starts(self._boundary, chunks, self._opens_unit[chunk_ids])
        )
        prefix_ends = unit_offsets[
            np.searchsorted(unit_offsets, starts)
            + unit_ids
            - self._before_chunk[chunk_ids]
        ]
        batch_offsets = self._chunks.offsets[chunk_ids] + prefix_ends - starts
        lengths[text_ids] = batch_offsets - self._texts.offsets[text_ids]
        return lengths


def _count_inner_units(boundary: Boundary, chunks: pa.Array) -> np.ndarray:
    raw = TextBytes.of(chunks)
    return np.add.reduceat(
        _find_unit_starts(boundary, raw, False), raw.offsets[:-1], dtype=np.int64
    )


def _find_unit_starts(
    boundary: Boundary, chunks: TextBytes, first_byte_mask: np.ndarray | bool
) -> np.ndarray:
    is_unit_start = boundary(np.roll(chunks.data, 1), chunks.data)
    is_unit_start[chunks.offsets[:-1]] = first_byte_mask
    return is_unit_start
