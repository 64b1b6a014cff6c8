"""Byte-level text segmentation and a cache of per-segment counts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa

# Approximate memory overhead of a Python dict entry, excluding the content of its key.
_ENTRY_BYTES = 100


@dataclass(frozen=True)
class TextBytes:
    """The concatenated UTF-8 ``data`` of several texts and the ``offsets`` of their boundaries."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TextBytes":
        """Create a view of a string or binary array, which must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def cut(self, split_offsets: np.ndarray) -> "TextBytes":
        """Split the bytes into non-empty segments at ``split_offsets`` and at text boundaries."""
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[split_offsets] = is_boundary[self.offsets] = True
        return TextBytes(self.data, np.flatnonzero(is_boundary))

    def to_arrow(self, data_type: pa.DataType = pa.large_binary()) -> pa.Array:
        """Return a zero-copy Arrow array of the texts. ``data_type`` must use 64-bit offsets."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(data_type, len(self.offsets) - 1, buffers)


class SegmentCache:
    """Caches the count that ``compute`` returns for each segment, using up to about ``max_bytes``.

    Lookups compare content as well as hashes, so collisions cannot cause false hits. The cache is
    cleared when full. It is only an optimisation, so losing an executor does not affect results.
    """

    def __init__(
        self, compute: Callable[[pa.Array], Sequence[int]], max_bytes: int
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._counts = {}
        self._bytes = 0

    def counts(self, segments: pa.Array) -> np.ndarray:
        """Return the count for each segment, computing only the distinct cache misses."""
        encoded = segments.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        counts = np.fromiter(
            map(self._counts.get, distinct, repeat(-1)), np.int64, len(distinct)
        )
        if len(miss_indices := np.flatnonzero(counts < 0)):
            uncached = encoded.dictionary.take(miss_indices)
            counts[miss_indices] = self._compute(uncached)
            required_bytes = uncached.nbytes + _ENTRY_BYTES * len(miss_indices)
            if self._bytes + required_bytes > self._max_bytes:
                self._counts, self._bytes = {}, 0
            if required_bytes <= self._max_bytes:
                self._counts.update(
                    zip(distinct[miss_indices], counts[miss_indices].tolist())
                )
                self._bytes += required_bytes
        return counts[encoded.indices.to_numpy()]
