"""Test that the PII model adds to strict matches and never drops them. All data is synthetic."""

from random import Random

import numpy as np

from canvass.llm.boosting import BoostedTrees
from canvass.llm.personal_data import (
    find_personal_data,
    redact_personal_data,
    train_span_model,
)
from canvass.llm.personal_examples import generate_synthetic_examples
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, collect_sorted, make_documents

REDACTION_CASES = {
    "\U0001f600 write to jo.99@mail.example today": "\U0001f600 write to [EMAIL] today",
    "or use jo [at] mail [dot] example": "or use [EMAIL]",
    "seen from 192.0.2.17 and 2001:db8::ff00:42": "seen from [IP] and [IP]",
    "paid with 4111 1111 1111 1111, then 4111111111111112": "paid with [CARD], then [CARD]",
    "+1 (202) 555-0143 198.51.100.204": "[PHONE] [IP]",
    "please call 2025550143": "please call [PHONE]",
    "their SSN is 000-12-3456": "their SSN is [NATIONAL_ID]",
    "born 1984-02-11": "born [BIRTH_DATE]",
    "Dear Robin Sample, hello": "Dear [NAME], hello",
    f'token = "{"0a1b2c3d4e" * 4}"': 'token = "[SECRET]"',
    "password: hunter2pass": "password: [SECRET]",
    "password: correcthorsebatterystaple": "password: [SECRET]",
    "export DB_PASSWD=tulip; then log in": "export DB_PASSWD=[SECRET]; then log in",
    "my wifi passphrase is Maple77!": "my wifi passphrase is [SECRET]",
    "Dear José García, hello": "Dear [NAME], hello",
    "signed Мария Иванова": "signed [NAME]",
    "the patient Zoë O'Neil-Smith left": "the patient [NAME] left",
}

NON_PII_TEXTS = (
    "your order number 4111111111111112 has shipped",
    "the bridge opened on 1984-02-11 in New Town",
    f"fixed in commit {'0a1b2c3d4e' * 4}",
    "pi is about 3.1415926535897932 and the count is 2025550143",
    "at 12:30:45 we reached 300.900.1.2",
    "a password is required, and the key is patience",
    "set password: ${PASSWORD} in the file",
    "we flew to São Paulo",
)


def test_base_spans_match_strict_patterns(spark, span_model):
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        " ",
        "-",
        "é",
        "+1",
        "(",
        "255",
        "256",
        "0",
        "1.2",
    ]
    fragments += ["4111" * 2, "4111111111111111", "0001.2.3.4"]
    random = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(random.choices(fragments, k=40)) for _ in range(400)),
    ]
    kinds = set()
    for text, row in zip(
        texts,
        collect_sorted(find_personal_data(make_documents(spark, texts), span_model)),
    ):
        base_spans = [
            tuple(span.values())[:3] for span in row["personal_spans"] if span["base"]
        ]
        assert base_spans == brute_force.find_strict_pii(text)
        kinds |= {kind for kind, *_ in base_spans}
    assert len(kinds) == 4


def test_redacts_based_on_format_and_context(spark, span_model):
    texts = [*REDACTION_CASES, *NON_PII_TEXTS, *EDGE_CASE_TEXTS]
    rows = collect_sorted(
        redact_personal_data(make_documents(spark, texts), span_model)
    )
    assert [row["text"] for row in rows] == [
        *REDACTION_CASES.values(),
        *NON_PII_TEXTS,
        *EDGE_CASE_TEXTS,
    ]


def test_precision_and_recall_on_unseen_examples(spark, span_model):
    unseen = generate_synthetic_examples(spark, 4000).subtract(
        generate_synthetic_examples(spark)
    )
    false_negatives = false_positives = total = 0
    for row in find_personal_data(unseen, span_model).collect():
        predicted = {tuple(span)[:3]: span.base for span in row.personal_spans}
        expected = set(map(tuple, row.spans))
        false_negatives += len(expected - predicted.keys())
        false_positives += sum(
            not predicted[span] for span in predicted.keys() - expected
        )
        total += len(expected)
    assert (
        total > 500
        and false_negatives < 0.05 * total
        and false_positives < 0.05 * total
    )


def test_scans_long_repetitive_texts_in_linear_time(spark, span_model):
    fragments = (
        "a",
        "1",
        "1.",
        "a.",
        "a@",
        "+1 ",
        "Aa ",
        "a dot ",
        "a-",
        "a/",
        "1:",
        "key=",
        "Éé",
    )
    texts = [fragment * 50_000 + " , jo@mail.example" for fragment in fragments]
    for text, row in zip(
        texts,
        collect_sorted(find_personal_data(make_documents(spark, texts), span_model)),
    ):
        assert len(text) in [
            span["end"] for span in row["personal_spans"] if span["base"]
        ]


def test_empty_training_set_yields_only_base_spans(spark):
    model = train_span_model(generate_synthetic_examples(spark, 0))
    (row,) = collect_sorted(
        redact_personal_data(make_documents(spark, ["a@b.example 000-12-3456"]), model)
    )
    assert row["text"] == "[EMAIL] 000-12-3456"


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).uniform(-1, 1, (3000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > -0.2)
    model = BoostedTrees.fit(features[:2000], labels[:2000])
    assert ((model.margins(features[2000:]) > 0) == labels[2000:]).mean() > 0.95
