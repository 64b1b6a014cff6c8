"""Personal data (PII) detection and redaction, using boosted trees to classify regex candidates."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, when

from canvass.llm.boosting import BoostedTrees
from canvass.llm.logistic import fit_logistic, sigmoid
from canvass.llm.personal_spans import (
    PREFILTER_PATTERNS,
    KINDS,
    Span,
    find_base_spans,
    extract_features,
    generate_candidates,
)
from canvass.llm.rows import with_struct_fields, bounded_sample
from canvass.llm.words import text_udf

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, probability: double, base: boolean>>"

# Maximum candidates per feature extraction and scoring batch, even if a single text has more.
_SCORING_BATCH_SIZE = 4096

Candidate = tuple[str, Span]


@dataclass(frozen=True)
class SpanModel:
    """Span classifier with boosted ``trees``, Platt ``scaling`` and per-kind ``thresholds``."""

    trees: BoostedTrees
    scaling: Sequence[float]
    thresholds: Mapping[str, float]

    def probabilities(self, candidates: Sequence[Candidate]) -> np.ndarray:
        """Return the calibrated probability that each candidate span is PII of its kind."""
        margins = np.zeros(len(candidates))
        for start in range(0, len(candidates), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            margins[batch] = self.trees.margins(
                _build_feature_matrix(candidates[batch])
            )
        return sigmoid(self.scaling[0] + self.scaling[1] * margins)


def train_span_model(
    examples: DataFrame, *, max_examples: int = 20_000, miss_cost: float = 2.0
) -> SpanModel:
    """Fit a model on at most ``max_examples`` rows of short ``text`` and labelled PII ``spans``.

    Two thirds of the rows train the trees. The rest are held out to calibrate the margins and
    choose each kind's minimum-cost threshold, where a false negative costs ``miss_cost`` times as
    much as a false positive. If the examples yield no candidates, the model rejects all candidates.
    """
    sample = bounded_sample(
        examples.select("text", "spans").filter("text != ''"), max_examples
    )
    labelled = [
        ((text, span), span in map(tuple, spans or ()), row_idx % 3 == 2)
        for row_idx, (text, spans) in enumerate(sample.collect())
        for prefilter in PREFILTER_PATTERNS
        if re.search(prefilter, text)
        for span in generate_candidates(text, prefilter)
    ]
    if not labelled:
        dummy_trees = BoostedTrees.fit(np.zeros((1, 1)), np.zeros(1), trees=1)
        return SpanModel(dummy_trees, (0.0, 1.0), dict.fromkeys(KINDS, 1.0))
    candidates, labels, held_out = zip(*labelled)
    features, labels, held_out = (
        _build_feature_matrix(candidates),
        np.array(labels),
        np.array(held_out),
    )
    trees = BoostedTrees.fit(features[~held_out], labels[~held_out])

    margins = np.column_stack([np.ones(len(labels)), trees.margins(features)])
    scaling = fit_logistic(margins[held_out], labels[held_out], np.array([0, 1]))
    probabilities = sigmoid(margins @ scaling)
    kinds = np.array([span.kind for _, span in candidates])
    thresholds = {
        kind: _find_min_cost_threshold(probabilities[mask], labels[mask], miss_cost)
        for kind in KINDS
        for mask in [held_out & (kinds == kind)]
    }
    return SpanModel(trees, scaling.tolist(), thresholds)


def find_personal_data(
    docs: DataFrame, model: SpanModel, *, text: str = "text"
) -> DataFrame:
    """Scan each full text for PII and add ``personal_spans``, ordered by kind and start.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``probability``
    and a ``base`` flag. Base spans are strictly formatted emails, IP addresses, card numbers and
    phone numbers, and are always included. A candidate that meets its kind's threshold is added
    unless a base span or a higher-probability candidate already covers it. Null and empty texts
    have no spans. No shuffle is required.
    """

    def detect_spans(texts: pa.Array) -> dict:
        return {"personal_spans": _find(model, texts)}

    return with_struct_fields(
        docs, text_udf(detect_spans, f"personal_spans {_SPANS_SCHEMA}")(text)
    )


def redact_personal_data(
    docs: DataFrame, model: SpanModel, *, text: str = "text"
) -> DataFrame:
    """Replace each span from ``find_personal_data`` with its kind's placeholder, e.g. ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. No rows are dropped and null texts stay null.
    """
    redacted = text_udf(partial(_redact, model), "text string")(text)["text"]
    return docs.withColumn(text, when(isnotnull(text), redacted))


def _build_feature_matrix(candidates: Sequence[Candidate]) -> np.ndarray:
    return np.array([extract_features(*candidate) for candidate in candidates], float)


def _find_min_cost_threshold(
    probabilities: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Return the threshold with the lowest misclassification cost.

    Ties go to the threshold closest to the optimum for a perfectly calibrated model.
    """

    def compute_cost(threshold: float) -> tuple[float, float]:
        predicted = probabilities >= threshold
        error_cost = (predicted & ~labels).sum() + miss_cost * (
            labels & ~predicted
        ).sum()
        return error_cost, abs(threshold - 1 / (1 + miss_cost))

    return min((step / 20 for step in range(1, 20)), key=compute_cost)


def _find(model: SpanModel, texts: pa.Array) -> list[list[tuple]]:
    strings = texts.to_pylist()

    def find_matching_rows(pattern: str) -> list[int]:
        return pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist()

    candidates = [
        (row, span)
        for prefilter in PREFILTER_PATTERNS
        for row in find_matching_rows(prefilter)
        for span in generate_candidates(strings[row], prefilter)
    ]
    probabilities = model.probabilities(
        [(strings[row], span) for row, span in candidates]
    )
    accepted = [{} for _ in strings]
    for (row, span), probability in zip(candidates, probabilities.tolist()):
        if probability >= model.thresholds[span.kind]:
            accepted[row][span] = probability
    base_spans = {
        row: find_base_spans(strings[row]) for row in find_matching_rows("[0-9@]")
    }
    return [
        _merge_spans(base_spans.get(row, []), model_spans)
        for row, model_spans in enumerate(accepted)
    ]


def _merge_spans(base_spans: list[Span], accepted: dict[Span, float]) -> list[tuple]:
    merged = [(*span, 1.0, True) for span in base_spans]
    covered = np.zeros(max((span.end for span in accepted), default=0), bool)
    for span in base_spans:
        covered[span.start : span.end] = True
    for span in sorted(accepted, key=lambda span: (-accepted[span], span)):
        if not covered[span.start : span.end].all():
            covered[span.start : span.end] = True
            merged.append((*span, accepted[span], False))
    return sorted(merged, key=lambda span: (KINDS.index(span[0]), span))


def _redact(model: SpanModel, texts: pa.Array) -> dict:
    redacted = []
    for text, spans in zip(texts.to_pylist(), _find(model, texts)):
        parts, position = [], 0
        for kind, start, end, *_ in sorted(spans, key=lambda span: (span[1], -span[2])):
            if start >= position:
                parts += [text[position:start], f"[{kind.upper()}]"]
            position = max(position, end)
        redacted.append("".join(parts) + text[position:])
    return {"text": redacted}
