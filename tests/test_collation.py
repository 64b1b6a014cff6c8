"""With a collation, jobs treat all spelling variants of a name as equal."""

import random
import unicodedata
from collections import Counter
from functools import partial

import pyarrow as pa
import pytest

from canvass.changes.store import Store
from canvass.cli import main
from canvass.concurrency import run_concurrently
from canvass.desk import Desk
from canvass.functions.names import with_collation
from canvass.jobs.catalog import JOBS
from canvass.operators.repair import repair_rows
from canvass.plans.spellings import canonicalize_spellings
from canvass.questions import FeedQueries
from canvass.sources.inputs import Inputs, any_spelling
from canvass.sources.storage import Folder
from canvass.sources.tables import read_arranged, read_feed, read_table
from canvass.streaming.names import standardize_to_first_spelling
from canvass.streaming.pace import Pace
from tests.ahead import precompute_cases
from tests.compare import SQL_STATEMENTS, assert_same_rows, bag, run_sql, settings
from tests.made_up import november_ts, generate_edge_case_tables, write_tables

STREAM_OPTIONS = Pace(buckets=3)

# Jobs that analyze name spellings and therefore require exact comparison.
EXACT_MATCH_JOBS = [
    "precinct_name_variants",
    "precinct_identity_groups",
    "unify_precinct_names",
]

# Synthetic rows: a precinct with three spellings (the rarest in its latest row) and two other precincts.
SPELLING_VARIANT_ROWS = [
    ("Álder Ward", "North", "04 10:00", 10, 6, 3),
    ("Álder Ward", "North", "04 11:00", 20, 12, 7),
    ("A\u0301LDER WARD", "NÖRTH", "05 10:00", 50, 20, 29),
    ("alder ward", "north", "04 12:00", 30, 15, 14),
    ("Alder  Ward", "North", "05 10:00", 40, 20, 20),
    ("Birch", "South", "04 10:00", 70, 40, None),
    (None, "north", "04 10:00", 60, 1, 1),
]


def folded(value):
    if not isinstance(value, str):
        return value
    decomposed = unicodedata.normalize("NFKD", value)
    return "".join(
        char for char in decomposed if not unicodedata.combining(char)
    ).lower()


def assert_same_ignoring_spelling(*bags):
    assert_same_rows(
        *(Counter(tuple(map(folded, row)) for row in b.elements()) for b in bags)
    )


def transform_names(tables, transform):
    """Return the tables with ``transform(name, row_index)`` applied to every non-empty name."""
    name_columns = ("precinct", "old_precinct", "locality")
    return {
        table: [
            row | {c: transform(row[c], row_index) for c in name_columns if row.get(c)}
            for row_index, row in enumerate(rows)
        ]
        for table, rows in tables.items()
    }


@pytest.fixture(scope="module")
def spellings(tmp_path_factory):
    """Write the edge-case tables twice: with normalized names and with spelling variants."""

    def vary_spelling(name, row_index):
        variants = [
            name,
            name.upper(),
            name.replace("e", "é"),
            name.replace("o", "o\u0308"),
        ]
        return variants[row_index % len(variants)]

    tables = generate_edge_case_tables(seed=2)
    unique_precincts = {
        folded(row["precinct"]): row for row in tables["stored_precincts"]
    }
    tables["stored_precincts"] = list(unique_precincts.values())
    return [
        write_tables(
            tmp_path_factory.mktemp("spellings"), **transform_names(tables, transform)
        )
        for transform in (lambda name, _: folded(name), vary_spelling)
    ]


@pytest.fixture(scope="module")
def valley(tmp_path_factory):
    columns = ("precinct", "locality", "ts", "totalvotes", "amber", "cobalt")
    feed = [
        dict(zip(columns, row), ts=november_ts(row[2])) for row in SPELLING_VARIANT_ROWS
    ]
    return write_tables(tmp_path_factory.mktemp("valley"), vote_feed=feed)


@pytest.fixture(scope="module")
def answers(spark, request, spellings):
    def run(job):
        return bag(JOBS[job](spark, any_spelling(spellings[1])))

    return precompute_cases(request, test_a_result_is_that_of_names_written_alike, run)


@pytest.mark.parametrize(
    "job", [job for job in SQL_STATEMENTS if job not in EXACT_MATCH_JOBS]
)
def test_a_result_is_that_of_names_written_alike(request, answers, spellings, job):
    expected = bag(run_sql(SQL_STATEMENTS[job], spellings[0]))
    assert_same_ignoring_spelling(answers[request.node.name].result(), expected)


@pytest.fixture(scope="module")
def both_answers(spark, request, spellings):
    def run(job):
        sources = any_spelling(spellings[1]), spellings[0]
        runs = [partial(JOBS[job], spark, source) for source in sources]
        return list(map(bag, run_concurrently(spark, runs)))

    return precompute_cases(
        request, test_reports_without_a_statement_look_past_spelling_too, run
    )


@pytest.mark.parametrize(
    "job",
    [
        "approx_reporting_precincts",
        "answer_report_calls",
        "repair_feed",
        "replay_moves_in_order",
        "restate_results",
        "replay_precinct_changes",
        "replay_all_changes",
    ],
)
def test_reports_without_a_statement_look_past_spelling_too(request, both_answers, job):
    assert_same_ignoring_spelling(*both_answers[request.node.name].result())


def test_first_spelling_is_preserved_across_batches_and_retries(spark, tmp_path):
    def standardize_batch(batch_id, *names):
        df = with_collation(spark.createDataFrame(pa.table({"precinct": names})))
        standardized_df = standardize_to_first_spelling(
            df, Folder(spark, tmp_path), batch_id
        )
        return Counter(row.precinct for row in standardized_df.collect())

    assert standardize_batch(0, "alder", "Álder", None) == {"alder": 2, None: 1}
    for _ in range(2):
        assert standardize_batch(1, "ALDER", "birch", "Birch") == {
            "alder": 1,
            "Birch": 2,
        }
    assert standardize_batch(2, "birch") == {"Birch": 1}
    assert Folder(spark, tmp_path / "precinct_spellings").names("b*") == [
        "batch=0",
        "batch=1",
    ]


def test_stream_cannot_resume_with_different_collation(spark, valley, tmp_path):
    JOBS["stream_quality_alerts"](spark, valley, str(tmp_path))
    with pytest.raises(FileExistsError, match="different collation"):
        JOBS["stream_quality_alerts"](spark, any_spelling(valley), str(tmp_path))


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10MB"])
def test_canonicalizes_spellings_across_columns_and_preserves_rows(
    spark, broadcast_bytes
):
    names = dict(
        old_precinct=["alder", "alder", None, ""],
        precinct=["élm", "élm", "ALDER", "Elm"],
    )
    df = with_collation(spark.createDataFrame(pa.table(names)))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        canonical_rows = bag(canonicalize_spellings(df, *names))
    assert canonical_rows == {("ALDER", "Elm"): 2, (None, "ALDER"): 1, ("", "Elm"): 1}


def test_repair_detects_count_drop_across_variants_and_preserves_spellings(
    spark, tmp_path
):
    history = [
        ("Álder", "10", 10),
        ("ALDER", "11", 90),
        ("alder", "12", 30),
        ("Alder", "12", 20),
    ]
    feed = [
        dict(
            precinct=name,
            locality=name,
            ts=november_ts(f"04 {hour}:00"),
            totalvotes=total,
        )
        | dict(amber=1, cobalt=1)
        for name, hour, total in history
    ]
    valid_df, rejected_df = repair_rows(
        read_feed(spark, any_spelling(write_tables(tmp_path, vote_feed=feed)))
    )
    assert bag(valid_df, ["precinct", "locality"]) == {
        ("Álder", "Álder"): 1,
        ("alder", "alder"): 1,
    }
    statuses = bag(rejected_df, ["precinct", "status"])
    assert statuses == {("ALDER", "falling"): 1, ("Alder", "superseded"): 1}


def test_store_replays_requests_using_collation(spark, tmp_path):
    cases = [
        ("insert", None, "alder", "rejected"),
        ("update", "aldér", "Oak", "rejected"),
        ("update", "alder", "Alder", "applied"),
        ("insert", None, "élm", "applied"),
        ("update", "ELM", "ALDÉR", "rejected"),
        ("update", "Elm", "Fir", "applied"),
        ("delete", "elm", None, "noop"),
        ("delete", "BIRCH", None, "applied"),
    ]
    input_dir = write_tables(
        tmp_path / "in",
        stored_precincts=[{"precinct": name} for name in ("Álder", "ALDER", "Birch")],
        stored_facts=[{"precinct": name} for name in ("álder", "birch")],
        precinct_requests=[
            dict(request_id=request_id, op=op, old_precinct=old, precinct=new)
            for request_id, (op, old, new, _) in enumerate(cases)
        ],
    )
    store = Store(spark, any_spelling(input_dir), f"{tmp_path}/store")
    outcomes_df = store.submit_precincts(
        "first", read_table(spark, input_dir, "precinct_requests")
    )
    outcomes = outcomes_df.orderBy("request_id").collect()
    assert [row.status for row in outcomes] == [status for *_, status in cases]
    assert [row.first_name for row in outcomes if row.first_name] == [
        "ALDER",
        "élm",
        "élm",
    ]
    assert bag(store.table("stored_precincts"), ["precinct"]) == {
        ("Alder",): 1,
        ("Fir",): 1,
    }
    assert bag(store.table("stored_facts"), ["precinct"]) == {("álder",): 1, (None,): 1}
    audit_rows = store.log("precinct_audit", "update").collect()
    assert sorted(row.precinct for row in audit_rows) == ["ALDER", "Álder", "élm"]


def test_precinct_reports_return_expected_rows(spark, valley):
    report_df = JOBS["catalog_precinct_reports"](spark, valley)
    assert [dtype for _, dtype in report_df.dtypes[:2]] == ["string", "string"]
    assert sorted(report_df.collect(), key=lambda row: row.ranking) == [
        ("Birch", "South", november_ts("04 10:00"), 70, "Tied", 1, 1, 1),
        ("A\u0301LDER WARD", "NÖRTH", november_ts("05 10:00"), 50, "Cobalt", 3, 2, 4),
        ("Alder  Ward", "North", november_ts("05 10:00"), 40, "Tied", 4, 3, 1),
    ]


def test_feed_queries_match_spelling_variants(spark, valley):
    exact, ignore_case, ignore_case_and_accents = (
        FeedQueries(read_arranged(spark, source))
        for source in (
            valley,
            Inputs(valley, collation="UTF8_LCASE"),
            any_spelling(valley),
        )
    )
    histories = [
        queries.history("ÁLDER WARD").collect()
        for queries in (exact, ignore_case, ignore_case_and_accents)
    ]
    assert [[row.totalvotes for row in rows] for rows in histories] == [
        [],
        [10, 20],
        [10, 20, 30, 50],
    ]
    assert exact.winner("alder ward").first().winner == "Amber"
    assert ignore_case_and_accents.winner("alder ward").first()[:2] == (
        "A\u0301LDER WARD",
        "Cobalt",
    )
    assert [
        queries.rank("alder ward").first().ranking
        for queries in (exact, ignore_case_and_accents)
    ] == [5, 3]
    assert (
        ignore_case_and_accents.rank("Alder  Ward", in_county=True).first().ranking == 3
    )
    assert ignore_case_and_accents.category_result("wárd").first().total_amber == 40


def test_cli_accepts_collation_option(spark, valley, tmp_path):
    main(
        [
            "run",
            "rank_all",
            "--source",
            valley,
            "--collation",
            "--output",
            str(tmp_path),
        ]
    )
    ranked_df = spark.read.parquet(f"{tmp_path}/rank_all")
    assert sorted(row.ranking for row in ranked_df.collect()) == [1, 3, 4]


def test_corrections_match_spelling_variants(spark, tmp_path):
    ts = november_ts("04 10:00")
    names = ["Álder", "ALDER"]
    input_dir = write_tables(
        tmp_path / "in",
        stored_precincts=[{"precinct": name} for name in names],
        stored_facts=[{"precinct": name, "ts": ts} for name in names],
        feed_lines=[
            {"line_id": 1, "file_name": "a", "raw_line": f",{ts},,,alder,,,,,"}
        ],
    )
    outcomes_df = JOBS["apply_text_readings"](spark, any_spelling(input_dir))
    assert outcomes_df.collect() == [(1, "update", None, None)]

    store = Store(spark, any_spelling(input_dir), f"{tmp_path}/store")
    desk = Desk(store)
    assert desk.insert_precinct("alder").reason == "primary_key"
    assert desk.insert_fact("aldér", november_ts("05 10:00")).status == "applied"
    assert desk.delete_facts("alder", ts).status == "applied"
    assert [row.precinct for row in desk.facts("Alder").collect()] == ["aldér"]
    assert {row.precinct for row in store.log("fact_audit", "delete").collect()} == set(
        names
    )
    with pytest.raises(FileExistsError):
        Store(spark, input_dir, f"{tmp_path}/store").table("stored_facts")


@pytest.mark.parametrize("job", EXACT_MATCH_JOBS)
def test_exact_match_jobs_reject_collation(spark, awkward, job):
    with pytest.raises(ValueError, match="compares names exactly"):
        JOBS[job](spark, any_spelling(awkward))
