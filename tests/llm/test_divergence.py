"""Test that sparse divergence matches a dense comparison of all terms and source pairs."""

import re
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import lit

from canvass.llm import divergence
from canvass.llm.divergence import (
    audit_sources,
    compute_source_distances,
    build_term_profiles,
)
from tests.compare import assert_same_rows, bag
from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents
from tests.volumes import volume_of


def compute_dense_divergence(docs, top=200):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    rows = Counter()
    for lang, source, text in ([value or "" for value in doc] for doc in docs):
        terms = re.findall(r"[a-z\x80-\U0010ffff]+", text.encode().lower().decode())
        term_counts[lang][source].update(terms)
        doc_freqs[lang].update(set(terms))
    for lang, sources in term_counts.items():
        vocabulary = [term for term, count in doc_freqs[lang].items() if count >= 3]

        def compute_smoothed_shares(counts):
            total = sum(counts[term] + 1 for term in vocabulary)
            return {
                term: 1 + 10**9 * (counts[term] + 1) // total for term in vocabulary
            }

        baseline = compute_smoothed_shares(sum(sources.values(), Counter()))
        profiles = {
            source: compute_smoothed_shares(counts)
            for source, counts in sources.items()
        }
        for source, p in profiles.items():
            peer_profiles = {peer: q for peer, q in profiles.items() if peer != source}
            pairs = {
                b: sum((p[t] - q[t]) ** 2 // q[t] for t in vocabulary)
                for b, q in peer_profiles.items()
            }
            overrepresented = [
                t for t in vocabulary if sources[source][t] and p[t] > baseline[t]
            ]
            terms = {
                t: (p[t] - baseline[t]) ** 2 // baseline[t] for t in overrepresented
            }
            for part, values, limit in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(
                    values, key=lambda item: (-values[item], item.encode())
                )[:limit]
                for rank, item in enumerate(ranked, start=1):
                    rows[lang, source, part, item, values[item], rank] += 1
    return rows


def table(spark, docs):
    langs, sources, texts = zip(*docs)
    return make_documents(spark, texts, lang=langs, source=sources)


@pytest.fixture(scope="module")
def corpus():
    """Build a skewed synthetic corpus (a third of the rows in one source) with edge-case groups."""
    random = Random(3)
    terms = ["".join(random.choices("abcDÉé￮\U0001f600", k=2)) for _ in range(300)]
    weights = [1 / rank for rank in range(1, 301)]
    sources = ["hot"] * 5 + [*"abcdefgh", None, ""]

    def make_text(length):
        return random.choice([" ", "1", "_\n"]).join(
            random.choices(terms, weights, k=length)
        )

    random_docs = [
        (
            random.choice(["en", "de", None]),
            random.choice(sources),
            make_text(random.randrange(40)),
        )
        for _ in range(200)
    ]
    return [
        *random_docs,
        *random_docs[:20],
        *(("en", "odd", text) for text in EDGE_CASE_TEXTS),
        ("en", "long", make_text(300_000)),
        *(("en", empty_source, None) for empty_source in ("￮", "\U0001f600", "Z")),
        *(("rare", source, "twice only") for source in "ab"),
        *[("single", "a", "on its own")] * 3,
    ]


@pytest.mark.parametrize("top", [3, 200])
def test_audit_matches_dense_reference(spark, corpus, top):
    audit = audit_sources(table(spark, corpus), top_terms=top)
    assert_same_rows(bag(audit), compute_dense_divergence(corpus, top))


@pytest.mark.parametrize(
    ("block_sources", "task_postings"), [(256, 7), (4, 10**6), (1, 20)]
)
def test_distances_are_independent_of_block_and_shard_size(
    spark, corpus, block_sources, task_postings
):
    profiles = build_term_profiles(table(spark, corpus))
    actual = compute_source_distances(
        profiles, block_sources=block_sources, task_postings=task_postings
    )
    expected = Counter(
        row[:2] + row[3:]
        for row in compute_dense_divergence(corpus)
        if row[2] == "pair"
    )
    assert_same_rows(bag(actual), expected)


def test_audit_matches_hand_computed_example(spark):
    docs = [("en", "a", "x x X y"), ("en", "a", "x y z"), ("en", "b", "x y y z")]
    # Smoothed shares of x and y are 5/8 and 3/8 in a, 2/5 and 3/5 in b, and 6/11 and 5/11 overall.
    assert sorted(audit_sources(table(spark, docs)).collect()) == [
        ("en", "a", "pair", "b", 126_562_499 + 84_374_999, 1),
        ("en", "a", "term", "x", 79_545_455**2 // 545_454_546, 1),
        ("en", "b", "pair", "a", 80_999_999 + 134_999_999, 1),
        ("en", "b", "term", "y", 145_454_546**2 // 454_545_455, 1),
    ]


def test_smoothed_share_is_exact_for_counts_in_the_trillions(spark):
    term_count = 3 * 10**12 + 1
    total = 2 * 10**13 + 7
    n_terms = 10**9
    sizes = spark.createDataFrame([(total, n_terms)], "total long, n_terms long")
    (share,) = sizes.select(
        divergence._smoothed_share(lit(term_count), "total")
    ).first()
    assert share == 1 + 10**9 * (term_count + 1) // (total + n_terms)


def test_does_not_shuffle_posting_pairs(spark, tmp_path):
    n_sources = 60
    text = " ".join(a + b for a in "abcdefghijklmnopqrst" for b in "abcdefghij")
    profiles = build_term_profiles(
        table(spark, [("en", str(n), text) for n in range(n_sources)])
    )
    n_postings = profiles.postings.count()
    shuffled = volume_of(
        spark, tmp_path, lambda: compute_source_distances(profiles)
    ).shuffled
    assert n_postings == 200 * n_sources and shuffled < 2 * n_postings
