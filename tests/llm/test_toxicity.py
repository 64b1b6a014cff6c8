"""Tests for context-aware toxicity scoring of clauses. All abusive text is synthetic."""

from random import Random

import pytest

from canvass.llm.clause_grammar import TAGS, Tag
from canvass.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from canvass.llm.transducers import Transducer
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    generate_text,
)

WEIGHTS = {
    "What an idiot.": 1,
    "You are an IDIOT!": 2,
    "You total idiot": 3,
    "Idiot, that is what you are.": 2,
    "You are not an idiot.": 0.2,
    "You aren’t an idiot but you are a clown.": 2.2,
    "It is not. You idiot.": 2,
    "The witness said you are an idiot.": 0.4,
    '"You idiot." You moron.': 2.4,
    "I will really kill you.": 4,
    "I will never hurt you.": 0.4,
    "I will kill the process for you.": 0,
    "Smoking can kill you.": 0,
    "I will. Kill you.": 0,
    "No, you idiot!": 2,
    "No, I will kill you.": 4,
    "You are an 'idiot'.": 2,
    'He wrote: "Go away. You stupid idiot."': 0.8,
    'A 12" nail. You idiot.': 2,
    'It ends in "\nYou idiot. It begins with "': 2,
}


def make_labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


def plain_weight(words):
    """Compute the reference attack weight of one line from token context, without transducers."""
    tags = [Tag.END, *(TAGS.get(word, Tag.OTHER) for word in words), Tag.END]
    total = 0

    def get_tags_since(index, *stop_tags):
        return tags[max(i for i in range(index) if tags[i] in stop_tags) + 1 : index]

    def is_threat(index):
        is_targeted_violence = tags[index - 1 : index + 1] == [Tag.VIOLENCE, Tag.TARGET]
        return (
            is_targeted_violence
            and Tag.INTENT in get_tags_since(index - 1, Tag.END, Tag.VIOLENCE)[-4:]
        )

    for index, tag in enumerate(tags):
        if tag != Tag.INSULT and not (index and is_threat(index)):
            continue
        start, end = index - len(get_tags_since(index, Tag.END)), tags.index(
            Tag.END, index
        )
        starts_in_quote = (
            tags[:start].count(Tag.QUOTE) % 2 and Tag.QUOTE in tags[start:]
        )
        is_quoted = (starts_in_quote + tags[start:index].count(Tag.QUOTE)) % 2
        weight = (
            4 if tag == Tag.TARGET else 1.5 if tags[index - 1] == Tag.INTENSIFIER else 1
        )
        weight *= (
            0.1 if Tag.NEGATION in get_tags_since(index, Tag.END, Tag.COMMA)[-4:] else 1
        )
        weight *= (
            0.2
            if is_quoted or Tag.REPORT in get_tags_since(index, Tag.END, Tag.QUOTE)
            else 1
        )
        has_target = any(
            tags[i] == Tag.TARGET and not is_threat(i) for i in range(start, end)
        )
        total += weight * (2 if has_target else 1)
    return total


def test_random_clause_weights_match_reference_scorer(spark):
    words = '. , " but idiot so will kill you not said a the will kill you'.split()
    rng = Random(0)
    texts = [
        [rng.choices(words, k=rng.randrange(25)) for _ in range(3)] for _ in range(1500)
    ]
    docs_df = make_documents(
        spark, ["\n".join(map(" ".join, lines)) for lines in texts]
    )
    expected = [sum(map(plain_weight, lines)) for lines in texts]
    assert [
        row["attack_weight"] for row in collect_sorted(score_toxicity(docs_df))
    ] == pytest.approx(expected)


def test_large_insult_vocabulary_is_not_truncated(spark):
    insults = [f"zorp{i}" for i in range(3000)]
    rng = Random(0)
    texts = [" ".join(rng.sample(insults, 3000)) for _ in range(12)]
    docs_df = make_documents(
        spark, texts + [generate_text(seed, 3000) for seed in range(60)]
    )
    model = train_toxicity(docs_df, make_labels(spark, enumerate([1] * 12 + [0] * 60)))
    assert model.insults.keys() == set(insults)


def test_transducer_composition_matches_sequential_runs():
    rng = Random(0)

    def make_transducer():
        return Transducer(
            [[rng.choices(range(4), k=3) for _ in range(4)] for _ in range(4)]
        )

    first = make_transducer()
    second = make_transducer()
    symbols = rng.choices(range(4), k=300)
    intermediate, weights = zip(*first.run(symbols))
    expected = [
        (output, w * weight)
        for (output, w), weight in zip(second.run(intermediate), weights)
    ]
    assert list(first.compose(second).run(symbols)) == expected


def test_grammar_assigns_expected_clause_weights(spark):
    rows = collect_sorted(score_toxicity(make_documents(spark, list(WEIGHTS))))
    assert {row["text"]: row["attack_weight"] for row in rows} == pytest.approx(WEIGHTS)
    assert all((row["toxicity"] >= 0.5) == (row["attack_weight"] >= 2) for row in rows)
    assert [match["clause"] for match in rows[6]["clauses"]] == ["you idiot"]


def test_scores_edge_case_and_very_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 200_000) + ". You idiot"]
    *edge_case_rows, long_text_row = collect_sorted(
        score_toxicity(make_documents(spark, texts)).drop("text")
    )
    assert all(
        0 < row["toxicity"] < 0.1 and row["clauses"] == [] for row in edge_case_rows
    )
    assert long_text_row["attack_weight"] == 2


def test_learns_insults_from_labels_without_overfitting_to_duplicates(spark):
    rng = Random(0)
    insults = ["zorp", "glarb", "snerk"]
    labels = [int(doc_id % 6 == 0) for doc_id in range(600)]
    texts = []
    for doc_id, is_toxic in enumerate(labels):
        words = generate_text(doc_id, 80, 3000).split() + rng.choices(
            insults, k=3 * is_toxic
        )
        texts.append(" ".join(rng.sample(words, len(words))))
    docs_df = make_documents(spark, texts + [f"a bystander here {texts[0]}"] * 100)
    train_labels = [
        *enumerate(labels[:400]),
        *((doc_id, 1) for doc_id in range(600, 700)),
    ]
    model = train_toxicity(
        docs_df,
        make_labels(spark, [*train_labels, (0, 0), (None, 1), (1, None), (999, 1)]),
    )
    assert {word for word, weight in model.insults.items() if weight > 0.999} == set(
        insults
    )
    assert "bystander" not in model.insults
    held_out = collect_sorted(score_toxicity(docs_df, model))[400:600]
    assert (
        sum((row["toxicity"] >= 0.5) != labels[row["doc_id"]] for row in held_out) <= 2
    )


@pytest.mark.parametrize("rows", [[], [(0, 1)], [(0, 0), (7, 1)]])
def test_training_without_both_classes_returns_default_model(spark, rows):
    assert (
        train_toxicity(make_documents(spark, ["a b"]), make_labels(spark, rows))
        == ToxicityModel()
    )


def test_training_accepts_null_and_empty_texts(spark):
    model = train_toxicity(
        make_documents(spark, [None, ""]), make_labels(spark, [(0, 0), (1, 1)])
    )
    assert model.insults == {}
