"""Every operator handles empty tables, nulls, duplicate rows and column name collisions."""

import pytest
from pyspark.sql.functions import col, lit

from canvass.llm.curriculum import (
    assign_schedules_round_robin,
    build_training_stream,
    plan_mix,
)
from canvass.llm.divergence import audit_sources
from canvass.llm.infilling import fill_in_middle
from canvass.llm.licenses import scan_licenses
from canvass.llm.near_duplicates import group_near_duplicates
from canvass.llm.neighbours import build_index, search_index
from canvass.llm.packing import pack_batches
from canvass.llm.personal_data import find_personal_data
from canvass.llm.repetition import assess_quality
from canvass.llm.substrings import remove_repeated_passages
from canvass.llm.token_counts import TokenCache, count_tokens
from canvass.llm.toxicity import score_toxicity
from canvass.llm.urls import filter_urls
from canvass.llm.vocabularies import Vocabulary
from tests.ahead import precompute_cases
from tests.llm.made_up import make_documents, generate_text

# Names of the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    key _ __ _key_key n_words KEPT size position range count node start order score host label
    features licenses component_id toxicity personal_spans rank shard block id piece a.b
    form Prefix n_units first digest n_tokens n_bytes tokenizer term value
""".split()

# Expected output row count per operator for the five-row edge-case table.
EXPECTED_ROW_COUNTS = {
    "curriculum": 6,
    "neighbours": 2,
    "divergence": 2,
    "infilling": 5,
    "tokens": 5,
}
EXPECTED_ROW_COUNTS |= dict.fromkeys(
    (
        "licenses",
        "quality",
        "toxicity",
        "groups",
        "personal",
        "packing",
        "passages",
        "urls",
    ),
    5,
)


@pytest.fixture(scope="module")
def results(spark, request, span_model, url_model):
    vocabulary = Vocabulary.read("byte_bpe_50k.json")
    operators = {
        "licenses": scan_licenses,
        "quality": assess_quality,
        "toxicity": score_toxicity,
        "curriculum": lambda df: build_training_stream(
            df, plan_mix(df, assign_schedules_round_robin(df, [[1]]), budget=2)
        ),
        "groups": group_near_duplicates,
        "personal": lambda df: find_personal_data(df, span_model),
        "neighbours": lambda df: search_index(build_index(df), df),
        "packing": pack_batches,
        "passages": remove_repeated_passages,
        "urls": lambda df: filter_urls(df, url_model, url="text"),
        "infilling": fill_in_middle,
        "tokens": lambda df: count_tokens(df, vocabulary, TokenCache(spark)),
        "divergence": lambda df: audit_sources(df.withColumn("lang", lit("en"))),
    }
    text = f"{generate_text(1, 60)} MIT License"
    edge_case_df = make_documents(
        spark,
        [text, text, text, None, None],
        [1, 1, None, None, 2],
        source=[*"aaa", None, None],
    ).withColumns({"vec_id": col("doc_id"), "embedding": lit([1.0, 2.0])})
    conflicting_df = edge_case_df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine"))
    )

    def run(operator):
        return [
            operators[operator](df).toArrow()
            for df in (edge_case_df.limit(0), edge_case_df, conflicting_df)
        ]

    return precompute_cases(request, test_odd_tables_have_defined_results, run)


@pytest.mark.parametrize("operator", EXPECTED_ROW_COUNTS)
def test_odd_tables_have_defined_results(request, results, operator):
    empty, baseline, conflicting = results[request.node.name].result()
    assert (len(empty), len(baseline)) == (0, EXPECTED_ROW_COUNTS[operator])
    assert empty.column_names == baseline.column_names

    names = [name.lower() for name in conflicting.column_names]
    assert len(set(names)) == len(names)
    projected = conflicting.select(baseline.column_names)
    assert sorted(map(repr, projected.to_pylist())) == sorted(
        map(repr, baseline.to_pylist())
    )
    for column in conflicting.drop_columns(baseline.column_names).columns:
        assert set(column.to_pylist()) == {"mine"}
