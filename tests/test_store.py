"""Test incremental batches and single corrections on a store. All names and counts are synthetic."""

import pytest

from canvass.changes.store import Store
from canvass.desk import Desk
from canvass.jobs import stores
from canvass.sources import audit_log
from canvass.sources.schemas import FACT_COLUMNS, OPS, PRECINCT_COLUMNS, SCHEMAS
from canvass.sources.tables import read_table, table_path
from tests.compare import bag
from tests.made_up import november_ts, read_rows, write_table, write_tables
from tests.test_replays import assert_rows_match, expected_tables
from tests.test_stored_outputs import files, stopped_while_writing

TIME = november_ts("04 03:58:37")
LATER = november_ts("05 10:00")


def build_expected_log(input_dir, name, new_entries):
    null_fields = {"old_id": None, "request_id": None}
    return [entry | null_fields for entry in read_rows(input_dir, name)] + new_entries


@pytest.fixture(scope="module")
def village(tmp_path_factory):
    counts = {"totalvotes": 900, "amber": 300, "cobalt": 500}
    rows = [
        {"precinct": "Alder", "ts": ts, "id": "a", **counts}
        for ts in (TIME, TIME, LATER)
    ]
    return write_tables(
        tmp_path_factory.mktemp("village"),
        stored_precincts=[{"precinct": "Alder", "geo": "G1"}, {"precinct": "Birch"}],
        stored_facts=[*rows, {"precinct": "Birch"}, {"ts": TIME}],
        vote_feed=[*rows, {"precinct": "Birch", "ts": LATER, **counts}],
    )


def test_incremental_loads_append_to_audit_log_and_resume_after_failure(
    spark, awkward, tmp_path, monkeypatch
):
    requests = sorted(
        read_rows(awkward, "fact_requests"), key=lambda row: row["request_id"]
    )
    output_dir = f"{tmp_path}/store"
    expected = expected_tables(awkward, precincts=False)

    def ingest_requests(name):
        source = {table: table_path(awkward, table) for table in SCHEMAS}
        return stores.grow_audit_log(
            spark, source | {"fact_requests": tmp_path / name}, output_dir
        )

    write_table(tmp_path / "first", "fact_requests", requests[:150])
    write_table(tmp_path / "second", "fact_requests", requests[150:])
    first_load_log = bag(ingest_requests("first"))
    published_files = files(output_dir)
    with stopped_while_writing(monkeypatch, "/outcomes"):
        ingest_requests("second")
    assert bag(ingest_requests("first")) == first_load_log

    log_df = ingest_requests("second")
    store = Store(spark, awkward, output_dir)
    assert published_files.items() < files(output_dir).items()
    assert_rows_match(
        log_df.drop("batch_no"),
        build_expected_log(awkward, "fact_audit", expected.fact_audit),
    )
    assert_rows_match(store.table("stored_facts"), expected.facts, FACT_COLUMNS)
    assert bag(store.log("fact_audit", "update")) == bag(log_df.filter("op = 'update'"))
    batch_numbers = [
        n for n, size in enumerate([50, 50, 50, 57, 57, 56], 1) for _ in range(size)
    ]
    batch_by_request = {
        row["request_id"]: batch_no
        for row, batch_no in zip(requests, batch_numbers, strict=True)
    }
    assert all(
        row.batch_no == batch_by_request.get(row.request_id) for row in log_df.collect()
    )

    outcomes_df = spark.read.parquet(f"{output_dir}/batches/*/outcomes")
    assert_rows_match(outcomes_df, expected.outcomes, ["request_id"])
    expected_applied = [row for row in expected.outcomes if row["status"] == "applied"]
    assert_rows_match(
        outcomes_df.filter("status = 'applied'"), expected_applied, ["request_id"]
    )


def test_precinct_batches_append_to_audit_log(spark, awkward, tmp_path):
    requests_df = read_table(spark, awkward, "precinct_requests")
    for predicate in (
        "request_id < 200000",
        "request_id >= 200000",
        "request_id < 200000",
    ):
        store = Store(spark, awkward, str(tmp_path))
        store.submit_precincts(predicate, requests_df.filter(predicate))
    expected = expected_tables(awkward, facts=False)
    expected_log = build_expected_log(
        awkward, "precinct_audit", expected.precinct_audit
    )
    assert_rows_match(store.log("precinct_audit").drop("batch_no"), expected_log)
    assert_rows_match(
        store.table("stored_precincts"), expected.precincts, PRECINCT_COLUMNS
    )
    assert_rows_match(store.table("stored_facts"), expected.facts, FACT_COLUMNS)


def test_single_corrections_are_logged_and_idempotent(spark, village, tmp_path):
    expected = [
        (1, "applied", 3, 5, 3, 1500),
        (2, "applied", 3, 5, 3, 1500),
        (3, "applied", 3, 6, 3, 1500),
        (4, "rejected", 3, 6, 3, 1500),
        (5, "applied", 3, 6, 4, 1500),
        (6, "applied", 3, 3, 1, 1500),
        (7, "applied", 3, 3, 1, 1277),
        (8, "applied", 2, 3, 0, 1277),
    ]
    for _ in range(2):
        reports_df = stores.single_corrections(spark, village, str(tmp_path))
        assert sorted(reports_df.collect()) == expected
    store = Store(spark, village, str(tmp_path))
    assert sorted(
        store.log("precinct_audit").select("batch_no", "op", "precinct").collect()
    ) == [
        (1, "insert", "Desk-A"),
        (2, "update", "Desk-A"),
        (8, "delete", "Alder"),
    ]
    assert bag(store.log("fact_audit"), ["op", "precinct", "id", "old_id"]) == {
        ("insert", "Desk-B", "1", None): 1,
        ("update", "Desk-B", "2", "1"): 1,
        ("delete", "Alder", "2", None): 1,
        ("delete", "Alder", "a", None): 2,
    }


def test_desk_reports_rejection_reasons(spark, village, tmp_path):
    desk = Desk(Store(spark, village, str(tmp_path)))
    rejection_message = "insertion rejected due to constraint violation"
    assert desk.insert_precinct("Alder") == (
        1,
        "rejected",
        "primary_key",
        rejection_message,
    )
    assert desk.update_precinct("Alder", "Aspen").reason == "foreign_key"
    assert desk.insert_fact("Nowhere", TIME).reason == "foreign_key"
    assert desk.delete_facts(None, TIME).status == "noop"
    assert desk.move_votes("Alder", TIME, "Amber", 1).reason == "no_single_anchor"
    assert desk.move_votes("Alder", LATER, "Amber", 301).message == "Not enough votes"
    with pytest.raises(TypeError, match="colour"):
        desk.insert_precinct("Cedar", colour="green")
    assert (desk.precinct("Alder").first().geo, desk.facts("Alder").count()) == (
        "G1",
        3,
    )


def test_corrections_persist_across_runs_and_patch_compaction(spark, village, tmp_path):
    def open_store():
        return Store(spark, village, str(tmp_path), max_patches=1)

    for new_id in "bcd":
        Desk(open_store()).update_facts(
            "Alder", LATER, "Alder", LATER, id=new_id, log_old_id=True
        )
    assert [row.id for row in Desk(open_store()).facts("Alder", LATER).collect()] == [
        "d"
    ]
    assert sorted(row.id for row in open_store().log("fact_audit").collect()) == [
        "a",
        "b",
        "c",
    ]
    facts_df = open_store().table("stored_facts")
    assert facts_df.count() == 5 and not any(
        village in path for path in facts_df.inputFiles()
    )


def write_log_entry(store, request_id, seal=True, rows=1):
    """Log a synthetic correction. An unsealed batch simulates a failure and must stay invisible."""
    batch = store.begin(f"correction {request_id}")
    entries_df = store.spark.range(rows, numPartitions=1).selectExpr(
        f"'{OPS[request_id % 3]}' AS op",
        f"{request_id}L AS request_id",
        "sha2(string(id), 512) AS id",
    )
    store.append(batch, "fact_audit", entries_df)
    if seal:
        batch.seal()


def test_log_compaction_limits_file_count_after_200_corrections(
    spark, village, tmp_path
):
    store = Store(spark, village, str(tmp_path))
    snapshot_df = None
    for request_id in range(1, 201):
        if request_id % 50 == 17:
            write_log_entry(store, -request_id, seal=False)
        write_log_entry(store, request_id)
        snapshot_df = store.log("fact_audit") if request_id == 20 else snapshot_df
    log_df = Store(spark, village, str(tmp_path)).log("fact_audit")
    expected = [
        (request_id, request_id, OPS[request_id % 3]) for request_id in range(1, 201)
    ]
    assert sorted(log_df.select("batch_no", "request_id", "op").collect()) == expected
    assert len(
        [path for path in log_df.inputFiles() if village not in path]
    ) <= 15 + len(OPS)
    assert bag(store.log("fact_audit", "delete")) == bag(log_df.filter("op = 'delete'"))
    assert snapshot_df.count() == 20 and store.log("precinct_audit").isEmpty()


def test_log_compaction_skips_large_batches_and_recovers_from_failure(
    spark, village, tmp_path, monkeypatch
):
    monkeypatch.setattr(audit_log, "_LARGE_BYTES", 100_000)
    store = Store(spark, village, str(tmp_path), max_log_parts=2)
    write_log_entry(store, 1, rows=2000)
    for new_id in "bc":
        Desk(store).insert_fact("Alder", LATER, id=new_id)
    with stopped_while_writing(monkeypatch, "batch=1-3"):
        Desk(store).insert_fact("Alder", LATER, id="d", ticket="last")
    assert store.log("fact_audit").count() == 2002
    Desk(store).insert_fact("Alder", LATER, id="d", ticket="last")
    assert sorted(row.id for row in store.log("fact_audit", "insert").collect()) == [
        "b",
        "c",
        "d",
    ]
    assert spark.read.parquet(f"{tmp_path}/fact_audit_merged").count() == 2
