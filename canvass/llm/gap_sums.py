"""Pairwise chi-squared divergence of sparse rows, using Gustavson's row accumulation (1978).

Each sum starts by assuming that both rows equal their baselines in every column. Each stored entry
then adds a correction against the other row's baseline, so only columns present in both rows need a
further correction. An inverted index finds those columns without materializing all entry pairs.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from canvass.llm.words import prefix_sums


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Return chi-squared summands. A group's shares total about 10**9, so sums fit in 64 bits."""
    return (p - q) ** 2 // q


def sum_gaps(members: pa.Table, entries: pa.Table) -> pa.Table:
    """Compute one term shard's contribution to the distances between two blocks' ``members``.

    Returns within-block pairs if the two blocks are the same, and cross-block pairs otherwise.
    """
    baselines = members["baseline"].to_numpy()
    blocks = members["block"].to_numpy()
    (task,) = members.slice(0, 1).to_pylist()
    is_cross_block = blocks[:, None] != blocks
    pair_mask = (
        is_cross_block
        if task["low"] < task["high"]
        else ~np.eye(len(members), dtype=bool)
    )

    source_ids = pc.index_in(entries["source"], members["source"]).to_numpy()
    term_ids = entries["term"].combine_chunks().dictionary_encode().indices.to_numpy()
    shares = entries["share"].to_numpy()
    index = _TermIndex(term_ids, source_ids, shares)

    # Only shard 0 adds the baseline contribution, so that it is counted once.
    sums = gap(baselines[:, None], baselines) * (
        task["n_terms"] if task["shard"] == 0 else 0
    )
    source_order = np.argsort(source_ids)
    row_offsets = prefix_sums(np.bincount(source_ids, minlength=len(members)))
    for row, (start, end) in enumerate(pairwise(row_offsets)):
        entry_indices = source_order[start:end]
        baseline = baselines[row]
        # Compute once per distinct share: equal counts give equal shares, and few counts are distinct.
        unique_shares, counts = np.unique(shares[entry_indices], return_counts=True)
        sums[row] += counts @ (
            gap(unique_shares[:, None], baselines) - gap(baseline, baselines)
        )
        sums[:, row] += counts @ (
            gap(baselines, unique_shares[:, None]) - gap(baselines, baseline)
        )

        lengths, peers, peer_shares = index.postings(term_ids[entry_indices])
        row_shares = np.repeat(shares[entry_indices], lengths)
        peer_baselines = baselines[peers]
        prior_correction = gap(row_shares, peer_baselines) - gap(
            baseline, peer_baselines
        )
        np.add.at(
            sums[row],
            peers,
            gap(row_shares, peer_shares)
            - gap(baseline, peer_shares)
            - prior_correction,
        )

    rows, peers = np.nonzero(pair_mask)
    sources = members.select(["lang", "source"]).take(rows)
    pairs = sources.append_column("peer", members["source"].take(peers))
    return pairs.append_column("value", pa.array(sums[rows, peers]))


class _TermIndex:
    """An inverted index that stores each term's postings contiguously."""

    def __init__(
        self, term_ids: np.ndarray, source_ids: np.ndarray, shares: np.ndarray
    ) -> None:
        order = np.argsort(term_ids)
        self._owners = source_ids[order]
        self._shares = shares[order]
        self._starts = prefix_sums(np.bincount(term_ids))

    def postings(
        self, term_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the posting list lengths, source ids and shares for the distinct ``term_ids``."""
        starts = self._starts[term_ids]
        lengths = self._starts[term_ids + 1] - starts
        shifts = starts - prefix_sums(lengths)[:-1]
        indices = np.arange(lengths.sum()) + np.repeat(shifts, lengths)
        return lengths, self._owners[indices], self._shares[indices]
