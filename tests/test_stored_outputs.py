"""Test the jobs' persisted outputs, including recovery after a failure and restart."""

import tempfile
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col

from canvass.changes import facts as fact_changes
from canvass.jobs.catalog import JOBS
from canvass.plans.staging import stage
from canvass.sources.audit_log import AuditLog
from canvass.sources.schemas import FACT_COLUMNS, SCHEMAS
from canvass.sources.storage import Folder
from canvass.sources.tables import read_feed
from tests.compare import (
    SQL_STATEMENTS,
    assert_matches_sql,
    assert_same_rows,
    bag,
    run_sql,
)
from tests.made_up import read_rows, write_table, write_tables


def files(directory) -> dict[Path, int]:
    """Map each published data file under a directory to its modification time."""
    paths = [
        path for path in Path(directory).rglob("*.parquet") if "_draft" not in str(path)
    ]
    return {path: path.stat().st_mtime_ns for path in paths}


def run_reference_query(job: str, input_dir: str, predicate: str = "true"):
    return run_sql(
        f"SELECT * FROM ({SQL_STATEMENTS[job]}) WHERE {predicate}", input_dir
    )


@contextmanager
def stopped_while_writing(monkeypatch, table: str):
    """Inject a Spark task failure when writing the table whose path ends in ``table``."""
    original_publish = Folder.publish

    def publish_with_failure(folder, name, df, partition_by=()):
        if folder.path_of(name).endswith(table):
            df = folder.spark.range(9).select(assert_true(col("id") < 8).cast("int"))
            return original_publish(folder, name, df)
        return original_publish(folder, name, df, partition_by)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="is not true"):
        patch.setattr(Folder, "publish", publish_with_failure)
        yield


@pytest.mark.parametrize(
    "table", ["update/outcomes", "update/fact_audit", "delete/stored_facts"]
)
def test_fact_batches_resume_after_failure(
    spark, awkward, tmp_path, monkeypatch, table
):
    job = "resume_fact_batches"
    output = Folder(spark, str(tmp_path))
    with stopped_while_writing(monkeypatch, table):
        JOBS[job](spark, awkward, str(tmp_path))
    assert (
        output.child("insert").sealed and not output.child(table.split("/")[0]).sealed
    )
    published_files = files(tmp_path)

    final_df = JOBS[job](spark, awkward, str(tmp_path))
    assert_matches_sql(final_df, job, awkward)
    assert published_files.items() < files(tmp_path).items()
    audit_counts = bag(spark.read.parquet(f"{tmp_path}/*/fact_audit"), ["op"])
    row_count_delta = final_df.count() - len(read_rows(awkward, "stored_facts"))
    assert audit_counts[("insert",)] - audit_counts[("delete",)] == row_count_delta


def test_normalization_reports_key_violations_and_never_overwrites(
    spark, awkward, tmp_path
):
    JOBS["normalize_feed"](spark, awkward, str(tmp_path))
    output = Folder(spark, str(tmp_path))
    published_files = files(tmp_path)
    assert_matches_sql(
        output.read("clean").drop("capture_date"), "clean_snapshots", awkward
    )
    assert_matches_sql(output.read("precincts"), "precinct_dim", awkward)
    assert_matches_sql(output.read("key_violations"), "primary_key_violations", awkward)
    expected_orphans = bag(
        run_reference_query("normalize_feed", awkward, "parent_rows = 0"), FACT_COLUMNS
    )
    assert_same_rows(bag(output.read("orphan_facts")), expected_orphans)
    with pytest.raises(FileExistsError):
        JOBS["normalize_feed"](spark, awkward, str(tmp_path))
    assert files(tmp_path) == published_files


def test_normalization_resumes_after_failure(spark, awkward, tmp_path, monkeypatch):
    with stopped_while_writing(monkeypatch, "/key_violations"):
        JOBS["normalize_feed"](spark, awkward, str(tmp_path))
    published_files = files(tmp_path)
    facts_df = JOBS["normalize_feed"](spark, awkward, str(tmp_path))
    assert_matches_sql(facts_df, "normalize_feed", awkward)
    assert (
        published_files.items() < files(tmp_path).items()
        and Folder(spark, str(tmp_path)).sealed
    )


def test_normalization_rejects_externally_written_output_table(
    spark, awkward, tmp_path
):
    write_table(tmp_path / "clean/part.parquet", "vote_feed", [])
    for _ in range(2):
        with pytest.raises(FileExistsError, match="clean"):
            JOBS["normalize_feed"](spark, awkward, str(tmp_path))


@pytest.mark.parametrize(
    ("job", "kind"),
    [("merge_feed_into_facts", "fact"), ("upsert_precincts_from_feed", "precinct")],
)
def test_upsert_logs_changes_and_is_idempotent(spark, awkward, tmp_path, job, kind):
    change_counts = bag(JOBS[job](spark, awkward, f"{tmp_path}/first"), ["change_type"])
    audit_counts = bag(spark.read.parquet(f"{tmp_path}/first/{kind}_audit"), ["op"])
    assert audit_counts == {
        ("insert",): change_counts[("inserted",)],
        ("update",): change_counts[("updated",)],
    }

    source = {name: f"{awkward}/{name}.parquet" for name in SCHEMAS}
    source[f"stored_{kind}s"] = f"{tmp_path}/first/stored_{kind}s"
    rerun_df = JOBS[job](spark, source, f"{tmp_path}/second")
    assert bag(rerun_df, ["change_type"]) == {("kept",): change_counts.total()}
    assert spark.read.parquet(f"{tmp_path}/second/{kind}_audit").isEmpty()


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        ("move_votes", "vote_feed", "move_votes"),
        ("normalize_feed", "clean", "clean_snapshots"),
        ("stream_clean_feed", "clean", "clean_snapshots"),
    ],
)
def test_output_feed_is_readable_as_input(
    spark, data_root, tmp_path, job, table, statement
):
    source = str(data_root / "sf0.001")
    JOBS[job](spark, source, str(tmp_path))
    feed_df = read_feed(spark, {"vote_feed": f"{tmp_path}/{table}"})
    count_type = "bigint" if job == "move_votes" else "int"
    declared_types = {
        field.name: field.dataType.simpleString() for field in SCHEMAS["vote_feed"]
    }
    assert feed_df.dtypes == list(
        (declared_types | {"amber": count_type, "cobalt": count_type}).items()
    )
    assert_same_rows(
        bag(feed_df), bag(run_reference_query(statement, source), feed_df.columns)
    )


def test_restored_facts_are_inserted_and_logged(spark, awkward, tmp_path):
    outcomes_df = JOBS["restore_deleted_facts"](spark, awkward, str(tmp_path))
    restored = bag(outcomes_df.filter("status = 'restored'"), FACT_COLUMNS)
    output = Folder(spark, str(tmp_path))
    assert (
        restored
        == bag(output.read("fact_audit").filter("op = 'insert'"), FACT_COLUMNS)
        != {}
    )
    assert (
        bag(output.read("stored_facts"))
        == bag(read_rows(awkward, "stored_facts")) + restored
    )


def test_audit_log_filters_by_op_and_ignores_retries(spark, awkward, tmp_path):
    for _ in range(2):
        entries_df = JOBS["fact_audit_log"](spark, awkward, str(tmp_path))
    assert_matches_sql(entries_df, "fact_audit_log", awkward)
    log = AuditLog(
        Folder(spark, str(tmp_path)), "fact_audit", fact_changes.AUDIT_COLUMNS
    )
    for op in ("update", "Insert", ""):
        assert (
            bag(log.read(op))
            == bag(run_reference_query("fact_audit_log", awkward, f"op = '{op}'"))
            != {}
        )


def test_output_directory_rejects_different_job_or_input(spark, tmp_path):
    source = write_tables(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    JOBS["delete_facts"](spark, source, output_dir)
    with pytest.raises(FileExistsError, match="different job"):
        JOBS["insert_facts"](spark, source, output_dir)
    write_table(
        tmp_path / "in/stored_facts.parquet", "stored_facts", [{"precinct": "Alder"}]
    )
    with pytest.raises(FileExistsError, match="different stored_facts"):
        JOBS["delete_facts"](spark, source, output_dir)


def test_intermediate_results_are_staged_in_checkpoint_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", tempfile.gettempdir())
    assert all(checkpoint_dir in path for path in stage(spark.range(3)).inputFiles())
