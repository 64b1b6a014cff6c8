"""Brute-force reference implementations for testing the corpus operators."""

import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)

BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(tokens: Sequence[str], ngram_size: int) -> list[tuple[str, ...]]:
    return [
        tuple(tokens[start : start + ngram_size])
        for start in range(len(tokens) - ngram_size + 1)
    ]


def find_repeated_positions(
    tokens: Sequence[str], ngram_size: int, ngram_counts: Counter
) -> set[int]:
    starts = (
        start
        for start, ngram in enumerate(sliding_windows(tokens, ngram_size))
        if ngram_counts[ngram] > 1
    )
    return {
        position for start in starts for position in range(start, start + ngram_size)
    }


def find_license_phrases(text: str | None) -> tuple[int, list[tuple[int, str]]]:
    """Return the word count and the start position and label of each ``BASE_PHRASES`` match."""
    tokens = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )
    return len(tokens), sorted(
        (start, label)
        for phrase, label in BASE_PHRASES.items()
        for start, ngram in enumerate(sliding_windows(tokens, len(phrase.split())))
        if ngram == tuple(phrase.split())
    )


def compute_repetition_metrics(text: str | None, min_repeat: int = 10) -> dict:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]

    def count_repeated_tokens(ngram_size: int) -> int:
        return len(
            find_repeated_positions(
                tokens, ngram_size, Counter(sliding_windows(tokens, ngram_size))
            )
        )

    longest_repeat = 0
    while count_repeated_tokens(longest_repeat + 1):
        longest_repeat += 1
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": count_repeated_tokens(3),
        "base_failed": len(tokens) < 50 or 2 * count_repeated_tokens(3) > len(tokens),
        "covered_fraction": count_repeated_tokens(min_repeat) / max(len(tokens), 1),
        "longest_repeat": longest_repeat,
    }


def remove_repeated_spans(texts: Sequence[str | None], ngram_size: int) -> list[str]:
    tokenized = list(map(words, texts))
    ngram_counts = Counter(
        ngram for tokens in tokenized for ngram in sliding_windows(tokens, ngram_size)
    )
    repeated_positions = [
        find_repeated_positions(tokens, ngram_size, ngram_counts)
        for tokens in tokenized
    ]
    return [
        " ".join(
            word for position, word in enumerate(tokens) if position not in positions
        )
        for tokens, positions in zip(tokenized, repeated_positions)
    ]


def shingles(text: str | None, ngram_size: int) -> set[tuple[str, ...]]:
    tokens = words((text or "").translate(_LOWER))
    return (
        set(sliding_windows(tokens, min(ngram_size, len(tokens)))) if tokens else set()
    )


def find_near_duplicate_components(
    texts: Mapping[int, str | None], ngram_size: int, threshold_percent: int = 80
) -> dict[int, int]:
    """By id, the smallest id that chains of near duplicates reach."""
    shingle_sets = {
        doc_id: set(map(hash, shingles(text, ngram_size)))
        for doc_id, text in texts.items()
    }
    adjacency = defaultdict(list)
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        shingle_sets.items(), 2
    ):
        min_size, max_size = sorted([len(left_shingles), len(right_shingles)])
        if min_size and 100 * min_size >= threshold_percent * max_size:
            overlap = len(left_shingles & right_shingles)
            if 100 * overlap >= threshold_percent * (min_size + max_size - overlap):
                adjacency[left_id].append(right_id)
                adjacency[right_id].append(left_id)
    labels = {}
    for root_id in sorted(texts):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in labels:
                labels[doc_id] = root_id
                stack += adjacency[doc_id]
    return labels


def find_strict_pii(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return list(map(int, re.findall("[0-9]", value)))

    def is_valid_card_number(value: str) -> bool:
        weighted_digits = [
            digit * (1 + position % 2)
            for position, digit in enumerate(extract_digits(value)[::-1])
        ]
        return (
            16 <= len(weighted_digits) <= 19
            and sum(x - 9 * (x > 9) for x in weighted_digits) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def allocate_budget(
    sizes: Mapping, weights: Mapping, budget: float, max_epochs: float
) -> dict:
    """Allocate the budget by weight, redistributing any excess over a source's cap."""
    capped = {}
    while True:
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        uncapped_weights = {
            source: weights[source] for source in sizes if source not in capped
        }
        allocations = {
            source: remaining * w / sum(uncapped_weights.values())
            for source, w in uncapped_weights.items()
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in allocations
            if allocations[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped


def find_nearest_neighbours(
    vectors: Mapping[int, Sequence[float]], query_ids: Sequence[int], k: int
) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = {}
        for candidate_id, vector in vectors.items():
            if candidate_id != query_id and len(vector) == len(vectors[query_id]):
                scores[candidate_id] = 0.0
                for x, y in zip(vectors[query_id], vector):
                    scores[candidate_id] += x * y
        top_k = sorted(
            scores, key=lambda candidate_id: (-scores[candidate_id], candidate_id)
        )[:k]
        rows += [
            (query_id, rank, candidate_id, scores[candidate_id])
            for rank, candidate_id in enumerate(top_k, 1)
        ]
    return rows
