"""Test the full-table report jobs on the sample corpus."""

from collections import Counter
from hashlib import sha256

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from canvass.llm import jobs
from tests.compare import assert_same_rows, bag
from tests.llm import brute_force
from tests.llm.made_up import collect_sorted
from tests.made_up import read_rows


@pytest.fixture(scope="module")
def docs(sample):
    return sorted(read_rows(sample, "documents"), key=lambda row: row["doc_id"])


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.near_duplicate_report, jobs.NEAR_DUPLICATE_GROUPS_SQL),
        (jobs.repeated_passage_report, jobs.REPEATED_WINDOWS_SQL),
        (jobs.infilling_report, jobs.REARRANGED_TEXTS_SQL),
        (jobs.divergence_report, jobs.SOURCE_DIVERGENCE_SQL),
    ],
    ids=["near duplicates", "repeated passages", "infilling", "divergence"],
)
def test_report_matches_reference_sql(spark, sample, job, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        expected = connection.sql(statement).to_arrow_table()
    actual = job(spark, sample).toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(bag(actual), bag(expected))


def test_license_report(spark, sample, docs):
    report = jobs.license_report(spark, sample)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "RDD"))
    for doc, row in zip(docs, collect_sorted(report), strict=True):
        n_words, matches = brute_force.find_license_phrases(doc["text"])
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        start_bounds = min(starts, default=None), max(starts, default=None)
        assert tuple(row.values())[1:6] == (
            n_words,
            len(matches),
            *start_bounds,
            ",".join(labels),
        )
        assert set(labels) <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1


def test_repetition_report_keeps_high_quality_documents(spark, sample):
    passed_base = jobs.repetition_report(spark, sample).filter("NOT base_failed")
    high_quality = passed_base.join(
        jobs.read_corpus(spark, sample, "labels").filter("quality = 1"), "doc_id"
    )
    assert high_quality.agg(avg(col("kept").cast("int"))).first()[0] > 0.99


def test_toxicity_report_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored = jobs.toxicity_report(spark, data_dir).filter("held_out")
    labelled = scored.join(jobs.read_corpus(spark, data_dir, "labels"), "doc_id")
    confusion = bag(labelled, ["toxic", "predicted"])
    assert (
        confusion[1, 1] > 9 * confusion[1, 0] and confusion[1, 1] > 9 * confusion[0, 1]
    )


def test_curriculum_report(spark, sample, docs):
    sizes, sampled, targets = Counter(), Counter(), {}
    for doc, row in zip(
        docs, collect_sorted(jobs.curriculum_report(spark, sample)), strict=True
    ):
        sizes[doc["source"]] += len(brute_force.words(doc["text"]))
        sampled[doc["source"]] += row["taken"]
        targets[doc["source"]] = row["target"]
    weights = dict(zip(sorted(sizes), [3, 1, 2] * len(sizes)))
    assert targets == pytest.approx(brute_force.allocate_budget(sizes, weights, 1.5, 2))
    assert sampled == pytest.approx(targets, rel=0.05)


def test_personal_data_report(spark, sample, docs):
    for doc, row in zip(
        docs, collect_sorted(jobs.personal_data_report(spark, sample)), strict=True
    ):
        base_spans = brute_force.find_strict_pii(doc["text"])
        span_strings = [":".join(map(str, span)) for span in base_spans]
        assert row["base_sha256"] == sha256(",".join(span_strings).encode()).hexdigest()
        assert set(span_strings) <= set(row["spans"].split(","))
        for kind in ("email", "ip", "card", "phone"):
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in base_spans)
        assert not row["spans"] or any(map(str.isdigit, doc["text"]))


def test_neighbour_report_has_high_recall(spark, sample):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(sample, "embeddings")
    }
    exact = brute_force.find_nearest_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = set(jobs.neighbour_report(spark, sample).drop("rank").collect())
    assert len(actual) == len(exact)
    assert sum(
        (q, vec_id, score) in actual for q, _, vec_id, score in exact
    ) >= 0.9 * len(exact)


def test_packed_batches_have_low_padding_overhead(spark, sample, docs):
    totals = jobs.packed_batches(spark, sample).agg(
        F.sum("n_tokens"), F.sum("padded_length")
    )
    n_tokens, padded_length = totals.first()
    assert (
        n_tokens
        == sum(len(brute_force.words(doc["text"])) for doc in docs)
        > 0.85 * padded_length
    )


def test_url_report_classifies_every_page(spark, sample):
    rows = collect_sorted(jobs.url_report(spark, sample), "page_id")
    assert len(rows) == len(read_rows(sample, "pages"))
    assert all(
        row["verdict"] == jobs.URL_RULES[row["rule"]] for row in rows if row["rule"]
    )
    unmatched_verdicts = Counter(row["verdict"] for row in rows if not row["rule"])
    assert unmatched_verdicts["allow"] > 9 * unmatched_verdicts["block"] > 0
