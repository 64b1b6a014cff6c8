"""Word-level suffix arrays for a batch of texts, using prefix doubling (Manber and Myers, 1993)."""

import numpy as np

from canvass.llm.words import Words


def find_longest_repeats(words: Words) -> np.ndarray:
    """Return the length of the longest within-text repeat starting at each word.

    This is the depth of the innermost LCP interval containing the word's suffix: the longer of its
    common prefixes with its two neighbours in the suffix array.
    """
    symbols, word_positions = _append_sentinels(
        words, words.owners * len(words.vocabulary) + words.ids
    )
    suffix_array, ranks = _sort_suffixes(symbols, depth=2 ** len(symbols).bit_length())
    matching_pairs = np.flatnonzero(
        symbols[suffix_array[1:]] == symbols[suffix_array[:-1]]
    )
    left = suffix_array[matching_pairs]
    right = suffix_array[matching_pairs + 1]
    lcp = np.zeros(len(matching_pairs), np.int64)
    for length, rank in reversed(ranks.items()):
        lcp += length * (rank[left + lcp] == rank[right + lcp])
    max_lcp = np.zeros(len(symbols), np.int64)
    max_lcp[left] = lcp
    max_lcp[right] = np.maximum(max_lcp[right], lcp)
    return max_lcp[word_positions]


def compute_window_classes(words: Words, width: int) -> np.ndarray:
    """Return an equivalence class id for the window of ``width`` words starting at each word.

    Windows are compared exactly across all texts. One that runs past the end of its text is unique.
    """
    symbols, word_positions = _append_sentinels(words, words.ids)
    _, ranks = _sort_suffixes(symbols, depth=width)
    return ranks[max(ranks)][word_positions]


def _append_sentinels(
    words: Words, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Append a unique sentinel to each text. Return the symbols and the new word positions."""
    word_positions = np.arange(len(symbols)) + words.owners
    terminated = -1 - np.arange(len(symbols) + len(words.counts))
    terminated[word_positions] = symbols
    return terminated, word_positions


def _sort_suffixes(
    symbols: np.ndarray, depth: int
) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Return the suffixes sorted by their first ``depth`` symbols, and the ranks by prefix length.

    Suffixes with a unique rank are skipped in later passes, so typical text needs only two or
    three passes.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    unresolved = np.arange(size)
    rank = np.zeros(size, np.int64)
    keys, length, ranks = symbols, 1, {}
    while True:
        sort_order = np.argsort(keys)
        suffix_array[unresolved], keys = (
            suffix_array[unresolved][sort_order],
            keys[sort_order],
        )
        is_group_start = np.ones(len(keys), bool)
        is_group_start[1:] = keys[1:] != keys[:-1]
        rank[suffix_array[unresolved]] = np.maximum.accumulate(
            unresolved * is_group_start
        )
        ranks[length] = rank.astype(np.int32)
        unresolved = unresolved[~(is_group_start & np.roll(is_group_start, -1))]
        if length >= depth or not len(unresolved):
            return suffix_array, ranks
        tied = suffix_array[unresolved]
        step = min(length, depth - length)
        keys = rank[tied] * size + rank[tied + step]
        length += step
