"""Word shingle sets, their MinHash half-keys and exact Jaccard similarity."""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from canvass.llm.words import (
    Words,
    iter_chunk_slices,
    combine_hashes,
    prefix_sums,
    text_udf,
    window_hashes,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """When two texts are near duplicates, and how hard to look for them.

    They must share ``percent`` of the union of their sets of ``shingle`` consecutive words, A to Z
    lower-cased. A text of fewer words has them all as its one shingle. Shingles are held as 64-bit
    hashes.

    Each text gets ``halves`` half-keys of ``rows`` MinHashes, and every pair of half-keys is the
    key of one table. The defaults thus get 378 tables of eight rows out of 112 MinHashes, where
    independent tables would take 3,024.
    """

    shingle: int = 5
    percent: int = 80
    halves: int = 28
    rows: int = 4

    @property
    def miss_chance(self) -> float:
        """The probability that two texts exactly at the threshold share no LSH table key."""
        match_prob = (self.percent / 100) ** self.rows
        return (1 - match_prob) ** (self.halves - 1) * (
            1 - match_prob + self.halves * match_prob
        )

    def sketch(self, text: str) -> Column:
        """Return the ``size``, ``digest`` and half-keys (``halves``) of a text's shingle set."""
        return text_udf(self._sketch, "size long, digest binary, halves array<long>")(
            text
        )

    def shingles(self, text: str) -> Column:
        """Return the full set of shingle hashes for a text."""
        return text_udf(self._shingles, "shingles array<long>")(text)["shingles"]

    def holds(self, text: str, other_text: str) -> Column:
        """Whether two texts with words are near duplicates, judged on their whole sets."""
        return text_udf(self._holds, "similar boolean")(text, other_text)["similar"]

    def _sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for chunk in iter_chunk_slices(texts):
            words = Words.of(pc.ascii_lower(texts[chunk]))
            hashes = words.hashes()
            shingles = window_hashes(hashes, self.shingle)
            for start, end in pairwise(words.offsets.tolist()):
                if end - start < self.shingle:
                    yield window_hashes(hashes[start:end], self.shingle)[:1]
                else:
                    sorted_shingles = np.sort(shingles[start : end - self.shingle + 1])
                    yield sorted_shingles[
                        np.concatenate(
                            [[True], sorted_shingles[1:] != sorted_shingles[:-1]]
                        )
                    ]

    def _sketch(self, texts: pa.Array) -> dict:
        shingle_sets = list(self._sets(texts))
        sizes = np.array(list(map(len, shingle_sets)))
        shingle_hashes = np.concatenate(shingle_sets).astype(np.uint32)
        non_empty = np.flatnonzero(sizes)
        set_starts = prefix_sums(sizes)[non_empty]
        seeds = np.arange(1, self.rows * self.halves + 1, dtype=np.uint64)
        # Multiplying by an odd number permutes the 32-bit integers.
        multipliers = combine_hashes([seeds, seeds]).astype(np.uint32) | 1
        minhashes = np.zeros((len(seeds), len(shingle_sets)), np.uint64)
        for row, multiplier in zip(minhashes, multipliers):
            row[non_empty] = np.minimum.reduceat(
                shingle_hashes * multiplier, set_starts
            )
        half_keys = combine_hashes(minhashes.reshape(self.rows, self.halves, -1))
        return {
            "size": sizes,
            "digest": [
                sha256(shingles.tobytes()).digest() for shingles in shingle_sets
            ],
            "halves": list(half_keys.T.view(np.int64)),
        }

    def _shingles(self, texts: pa.Array) -> dict:
        return {"shingles": [shingles.view(np.int64) for shingles in self._sets(texts)]}

    def _holds(self, texts: pa.Array, other_texts: pa.Array) -> dict:
        similar = []
        for left, right in zip(self._sets(texts), self._sets(other_texts)):
            n_shared = len(np.intersect1d(left, right, assume_unique=True))
            similar.append(
                100 * n_shared >= self.percent * (len(left) + len(right) - n_shared)
            )
        return {"similar": similar}
