"""Test exact matching of license names and fuzzy matching of license notices."""

import time
from difflib import SequenceMatcher
from random import Random

from canvass.llm import licenses
from canvass.llm.license_templates import BASE_NAMES, NOTICES, Template
from canvass.llm.licenses import scan_licenses
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    generate_text,
)

NOTICE_TEXT_BY_LABEL = {template.label: template.text for template in NOTICES}


def detect_licenses(spark, *texts, **options):
    return [
        row["licenses"]
        for row in collect_sorted(
            scan_licenses(make_documents(spark, texts), **options)
        )
    ]


def test_detects_base_names_at_any_position(spark):
    fragments = [
        "GNU General Public",
        "gnu",
        "License",
        "LICENSE,",
        "Apache",
        "CC-BY",
        "cc",
        "by",
    ]
    random = Random(1)
    texts = [
        " ".join(random.choices([*fragments, "MIT", "é"], k=60)) for _ in range(30)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "cc by",
        "mİt license",
        "mit licenseé",
        "cc by " * 20_000,
    ]
    names = {template.name for template in BASE_NAMES}
    for text, row in zip(
        texts, collect_sorted(scan_licenses(make_documents(spark, texts))), strict=True
    ):
        base_matches = [
            (m["start"], m["label"]) for m in row["licenses"] if m["template"] in names
        ]
        assert (row["n_words"], base_matches) == brute_force.find_license_phrases(text)


def test_notice_with_insertions_and_deletions_matches_as_one_span(spark):
    edited = NOTICE_TEXT_BY_LABEL["mit"].replace(
        "any person", "any natural or legal person"
    )
    edited = edited.replace("without limitation ", "")
    (exact,), (merged,), truncated_matches = detect_licenses(
        spark,
        f"{generate_text(1, 7)} {NOTICE_TEXT_BY_LABEL['mit']} end",
        edited,
        NOTICE_TEXT_BY_LABEL["mit"][:150],
    )
    assert (exact["label"], exact["start"], exact["end"], exact["score"]) == (
        "mit",
        7,
        56,
        1.0,
    )
    assert (merged["start"], merged["end"]) == (0, 50) and 0.9 < merged["score"] < 1
    assert truncated_matches == []
    assert detect_licenses(spark, edited, max_shift=0) == [[]]


def test_out_of_order_shingles_do_not_match(spark):
    words = generate_text(2, 16).split()
    shuffled = words[4:8] + words[:4] + words[12:] + words[8:12]
    templates = [Template("own notice", "own", " ".join(words))]
    in_order, out_of_order = detect_licenses(
        spark, " ".join(words), " ".join(shuffled), templates=templates
    )
    assert (len(in_order), out_of_order) == (1, [])


def test_separates_repeated_notices_and_selects_best_template(spark):
    bsd_matches, lgpl_matches = detect_licenses(
        spark,
        f"{NOTICE_TEXT_BY_LABEL['bsd']} {NOTICE_TEXT_BY_LABEL['bsd']}",
        NOTICE_TEXT_BY_LABEL["lgpl"],
    )
    assert [match["start"] for match in bsd_matches] == [0, 21]
    assert {match["label"] for match in lgpl_matches} == {"lgpl"}


def test_edited_notice_scores_match_sequence_alignment(spark):
    random = Random(2)
    words = generate_text(3, 80).split()
    texts = []
    expected = []
    for seed in range(150):
        text = list(words)
        for position in sorted(random.sample(range(80), seed % 12), reverse=True):
            text[position : position + random.randrange(3)] = [
                "new"
            ] * random.randrange(3)
        texts.append(["before"] * (seed % 5) + text)
        aligned = SequenceMatcher(None, texts[-1], words).get_matching_blocks()
        runs = [run for run in aligned if run.size >= 4]
        start, end = runs[0].a, runs[-1].a + runs[-1].size
        score = sum(run.size for run in runs) / max(len(words), end - start)
        expected.append([(start, end, score)] * (score >= 0.7))
    actual = detect_licenses(
        spark,
        *map(" ".join, texts),
        templates=[Template("own", "own", " ".join(words))],
    )
    assert [
        [(m["start"], m["end"], m["score"]) for m in matches] for matches in actual
    ] == expected
    assert 0 < expected.count([]) < 50


def test_matches_are_identical_with_and_without_broadcast(spark, monkeypatch):
    texts = [*EDGE_CASE_TEXTS, f"Under the MIT License. {NOTICE_TEXT_BY_LABEL['mit']}"]
    broadcast_matches = detect_licenses(spark, *texts)
    monkeypatch.setattr(licenses, "_BROADCAST_CHARS", 0)
    assert (
        detect_licenses(spark, *texts) == broadcast_matches
        and len(broadcast_matches[-1]) == 2
    )


def test_keeps_both_tied_notices(spark):
    templates = [Template(name, name, generate_text(4, 30)) for name in "ab"]
    (matches,) = detect_licenses(
        spark, f"{generate_text(5, 250)} {generate_text(4, 30)}", templates=templates
    )
    assert [(match["start"], match["label"]) for match in matches] == [
        (250, "a"),
        (250, "b"),
    ]


def test_runtime_scales_linearly_with_notice_count(spark):
    def time_scan(n_copies):
        start = time.perf_counter()
        (matches,) = detect_licenses(
            spark, f"{NOTICE_TEXT_BY_LABEL['bsd']} " * n_copies
        )
        assert len(matches) == n_copies
        return time.perf_counter() - start

    assert 12 * time_scan(4000) > time_scan(32_000)
