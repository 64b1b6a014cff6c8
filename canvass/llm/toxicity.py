"""Clause-level toxicity scoring with a weighted grammar and a learned insult lexicon."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    count_if,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from canvass.llm.clause_grammar import LINE_END, TAGS, Tag, build_clause_grammar
from canvass.llm.logistic import fit_logistic, sigmoid
from canvass.llm.rows import with_struct_fields, bounded_sample
from canvass.llm.transducers import Transducer
from canvass.llm.words import Words, iter_chunk_slices, text_udf, window_hashes
from canvass.plans.staging import stage

_NUM_FOLDS = 4

# Priors: the number of words per insult, and the fraction of an insult's uses that are toxic.
_WORDS_PER_INSULT, _TOXIC_USES = 500, 0.95

_RESULT_SCHEMA = """
    toxicity double, attack_weight double,
    clauses array<struct<clause: string, weight: double>>
"""


@dataclass(frozen=True)
class ToxicityModel:
    """Learned ``insults`` with weights up to 1, and the ``calibration`` of the clause scores.

    The calibration holds logistic regression coefficients for the intercept, the log of the summed
    clause scores and the log of the text length. The defaults give the untrained English grammar.
    """

    insults: Mapping[str, float] = field(default_factory=dict)
    calibration: Sequence[float] = (-1.5, 3.0, -1.5)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel(), *, text: str = "text"
) -> DataFrame:
    """Add the matched ``clauses``, their ``attack_weight`` and the ``toxicity`` of each full text.

    Toxicity is a probability that depends only on the text, so duplicates get equal scores. Null
    and empty texts have no clauses and score like any other non-toxic text. No shuffle is needed.
    """
    return with_struct_fields(
        docs,
        text_udf(partial(_score, build_clause_grammar(), model), _RESULT_SCHEMA)(text),
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 10_000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Fit the insult lexicon and calibration on at most ``max_examples`` documents.

    ``labels`` has the id and ``toxic`` (0 or 1). Null labels are dropped, and the maximum label per
    id is used. Returns the untrained model unless both classes are present. The calibration is
    fitted on out-of-fold scores. Every word with a high enough insult probability is added to the
    lexicon, so the model size is bounded only by the number of examples.
    """
    labels_df = labels.groupBy(col(doc_id).alias("id")).agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    sample_df = bounded_sample(labels_df.dropna(), max_examples)
    examples_df = stage(
        docs.select(col(doc_id).alias("id"), col(text).alias("text"))
        .join(broadcast(sample_df), "id")
        .groupBy("id", "toxic")
        .agg(F.max("text").alias("text"))
        .withColumn("fold", pmod(xxhash64("text"), lit(_NUM_FOLDS)))
    )
    if examples_df.select("toxic").distinct().count() < 2:
        return ToxicityModel()
    *by_fold, insults = _learn_insults(examples_df)

    compute_features = partial(
        _compute_out_of_fold_features, build_clause_grammar(), by_fold
    )
    features = text_udf(compute_features, "features array<double>")("text", "fold")[
        "features"
    ]
    feature_rows, targets = zip(
        *sorted(examples_df.select(features, "toxic").collect())
    )
    prior = np.array(ToxicityModel.calibration)
    return ToxicityModel(
        insults, fit_logistic(np.array(feature_rows), np.array(targets), prior).tolist()
    )


def _learn_insults(examples_df: DataFrame) -> list[dict[str, float]]:
    """Estimate per-word insult probabilities with each fold held out in turn, then on all folds.

    Words are counted once per distinct pair of neighbours, so duplicated text adds no evidence.
    """
    context_counts_df = (
        examples_df.mapInArrow(
            _extract_contexts, "word string, context long, toxic int, fold long"
        )
        .groupBy("word", "context", "toxic")
        .agg(F.min("fold").alias("fold"))
        .groupBy("word", "fold")
        .agg(F.sum("toxic").alias("toxic"), count_if(col("toxic") == 0).alias("clean"))
    )
    context_counts_df = stage(context_counts_df)
    n_toxic, n_clean = context_counts_df.agg(
        zeroifnull(F.sum("toxic")), zeroifnull(F.sum("clean"))
    ).first()
    base_rate = min((n_toxic + 1) / (n_toxic + n_clean + 2), _TOXIC_USES)
    log_likelihood_ratio = col("toxic") * log(_TOXIC_USES / base_rate) + col(
        "clean"
    ) * log((1 - _TOXIC_USES) / (1 - base_rate))

    def compute_log_odds(held_out_fold: int) -> Column:
        evidence = when(col("fold") != held_out_fold, log_likelihood_ratio).otherwise(0)
        return F.sum(evidence) - log(_WORDS_PER_INSULT)

    candidates = sorted(
        context_counts_df.groupBy("word")
        .agg(
            array(
                *(F.round(compute_log_odds(fold), 6) for fold in range(_NUM_FOLDS + 1))
            ).alias("odds")
        )
        .filter((array_max("odds") > -2) & ~col("word").isin(list(TAGS)))
        .collect()
    )
    return [
        {
            word: float(sigmoid(log_odds[fold]))
            for word, log_odds in candidates
            if log_odds[fold] > -2
        }
        for fold in range(_NUM_FOLDS + 1)
    ]


def _extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            tokens = _tokenize(batch["text"][chunk].fill_null(""))
            yield pa.record_batch(
                {
                    "word": tokens.vocabulary.take(tokens.ids),
                    "context": np.roll(window_hashes(tokens.hashes(), 3), 1).view(
                        np.int64
                    ),
                    **{
                        name: batch[name][chunk].take(tokens.owners)
                        for name in ("toxic", "fold")
                    },
                }
            ).filter(~pc.field("word").isin([".", ",", LINE_END]))


def _tokenize(texts: pa.Array) -> Words:
    """Split texts into lower-case words and grammar punctuation, with ``LINE_END`` at both ends."""
    texts = pc.replace_substring(pc.utf8_lower(texts), "’", "'")
    for pattern, replacement in (
        (r"""[^\pL\pM\pN'"“”,.!?;\n ]+""", " "),
        (r"\B'+|'+\B", " "),
        (r"[.!?;]+", " . "),
        (r'["“”]', ' " '),
        (r",+", " , "),
        (r"\n+", f" {LINE_END} "),
    ):
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    line_end = pa.scalar(LINE_END, texts.type)
    space = pa.scalar(" ", texts.type)
    return Words.of(pc.binary_join_element_wise(line_end, texts, line_end, space))


def _in_quotation(
    positions: np.ndarray, quotes: np.ndarray, line_ends: np.ndarray
) -> np.ndarray:
    """Check whether the token after each position is inside a pair of quotes on the same line."""
    line = np.searchsorted(line_ends, positions, "right")
    start, current, end = np.searchsorted(
        quotes, [line_ends[line - 1], positions, line_ends[line]]
    )
    return ((current - start) % 2 == 1) & (current < end)


def _find_attack_clauses(
    grammar: Transducer, insults: Mapping[str, float], tokens: Words
) -> list[list[dict]]:
    """Return the clauses of each text that the grammar tags as attacks, with their weights."""
    lexicon = pa.array([*TAGS, *insults], tokens.vocabulary.type)
    lexicon_ids = (
        pc.index_in(tokens.vocabulary, lexicon).fill_null(-1).to_numpy()[tokens.ids]
    )
    tags = np.array([*TAGS.values(), *[Tag.INSULT] * len(insults), Tag.OTHER], np.int8)[
        lexicon_ids
    ]
    lexicon_weights = np.array([*[1.0] * len(TAGS), *insults.values(), 1.0])
    clause_ends = np.flatnonzero(tags == Tag.END)
    # Only clauses with an insult or violence token can match an attack.
    triggers = np.flatnonzero((tags == Tag.INSULT) | (tags == Tag.VIOLENCE))

    clause_ids = np.unique(np.searchsorted(clause_ends, triggers))
    line_ends = np.flatnonzero(lexicon_ids == list(TAGS).index(LINE_END))
    quoted = _in_quotation(
        clause_ends[clause_ids - 1], np.flatnonzero(tags == Tag.QUOTE), line_ends
    )

    clauses_by_text = [[] for _ in tokens.counts]
    text_indices = tokens.owners
    for clause_id, is_quoted in zip(clause_ids, quoted):
        start = clause_ends[clause_id - 1] + 1
        end = clause_ends[clause_id]
        start_tag = Tag.QUOTE if is_quoted else Tag.END
        _, *arcs, (_, final_weight) = grammar.run(
            [start_tag, *tags[start : end + 1].tolist()]
        )
        weighted_arcs = zip(arcs, lexicon_weights[lexicon_ids[start:end]].tolist())
        if total := sum(
            w * word_weight
            for (tag, w), word_weight in weighted_arcs
            if tag == Tag.ATTACK
        ):
            clause = " ".join(tokens.vocabulary.take(tokens.ids[start:end]).to_pylist())
            clauses_by_text[text_indices[end]].append(
                {"clause": clause.strip('" '), "weight": total * final_weight}
            )
    return clauses_by_text


def _sum_attack_weights(clauses_by_text: list[list[dict]]) -> np.ndarray:
    return np.array(
        [sum(clause["weight"] for clause in clauses) for clauses in clauses_by_text],
        float,
    )


def _build_feature_matrix(weights: np.ndarray, tokens: Words) -> np.ndarray:
    log_length = np.log1p(tokens.counts / 100)
    return np.column_stack([np.ones(len(weights)), np.log(weights + 0.25), log_length])


def _score(grammar: Transducer, model: ToxicityModel, texts: pa.Array) -> dict:
    tokens = _tokenize(texts)
    clauses = _find_attack_clauses(grammar, model.insults, tokens)
    weights = _sum_attack_weights(clauses)
    toxicity = sigmoid(
        (_build_feature_matrix(weights, tokens) * model.calibration).sum(axis=1)
    )
    return {"toxicity": toxicity, "attack_weight": weights, "clauses": clauses}


def _compute_out_of_fold_features(
    grammar: Transducer,
    by_fold: list[dict[str, float]],
    texts: pa.Array,
    folds: pa.Array,
) -> dict:
    features = np.zeros((len(texts), len(ToxicityModel.calibration)))
    for fold, insults in enumerate(by_fold):
        held_out = np.flatnonzero(folds.to_numpy() == fold)
        tokens = _tokenize(texts.take(held_out))
        features[held_out] = _build_feature_matrix(
            _sum_attack_weights(_find_attack_clauses(grammar, insults, tokens)), tokens
        )
    return {"features": list(features)}
