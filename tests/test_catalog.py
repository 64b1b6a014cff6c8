"""Tests that jobs return the same rows from catalog tables as from files."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from canvass.changes.store import Store
from canvass.cli import main
from canvass.desk import Desk
from canvass.jobs.catalog import JOBS
from canvass.sources.inputs import Inputs
from canvass.sources.schemas import SCHEMAS
from canvass.sources.tables import ensure_in_catalog, read_feed, read_table
from tests.compare import assert_matches_sql, bag
from tests.made_up import read_rows, write_table
from tests.test_stored_outputs import files

# One job per read mode: plain, layout-aware, pinned and streaming.
CATALOG_JOBS = [
    "precinct_winners",
    "rank_county",
    "lookup_fact",
    "snapshot_at",
    "catalog_precinct_reports",
    "update_facts",
    "move_votes",
    "apply_text_readings",
    "fact_audit_log",
    "stream_latest_results",
    "stream_fact_inserts",
]


@pytest.fixture(scope="module")
def database(spark, awkward):
    """Save the edge-case data as managed tables so nothing references the source files."""
    spark.sql("CREATE DATABASE election")
    for name in SCHEMAS:
        read_table(spark, awkward, name).write.saveAsTable(f"election.{name}")
    return "catalog:election"


def test_reads_table_with_different_format_column_names_and_types(
    spark, database, awkward, tmp_path
):
    export_df = spark.table("election.vote_feed").selectExpr(
        "precinct AS name",
        "string(ts) AS `Read at`",
        "decimal(totalvotes) AS totalvotes",
        "amber AS First",
        *("id", "state", "locality", "geo", "cobalt", "filestamp", "'B' AS lane"),
    )
    export_df.write.saveAsTable("election.export", "orc")
    view_query = (
        "SELECT *, collate(name, 'UTF8_LCASE') AS PRECINCT FROM election.export"
    )
    spark.sql(f"CREATE VIEW election.foreign_feed AS {view_query}")
    tables = {"vote_feed": "catalog:spark_catalog.election.foreign_feed"}
    with pytest.raises(AnalysisException, match="`ts`"):
        read_feed(spark, tables)
    feed_df = read_feed(
        spark, Inputs(tables=tables, columns={"ts": "Read at", "amber": "First"})
    )
    assert feed_df.dtypes == read_feed(spark, awkward).dtypes
    assert bag(feed_df) == bag(read_rows(awkward, "vote_feed"))

    input_args = ["--source", database, "--table", f"vote_feed={tables['vote_feed']}"]
    column_args = ["--column", "ts=Read at", "--column", "amber=First"]
    main(["run", "results_as_of", *input_args, *column_args, "--output", str(tmp_path)])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/results_as_of"), "results_as_of", awkward
    )


@pytest.mark.parametrize("kind", ["TABLE", "VIEW"])
def test_run_resumes_only_if_source_table_is_unchanged(spark, database, tmp_path, kind):
    table = f"election.growing_{kind}"
    spark.sql(f"CREATE TABLE {table} AS SELECT * FROM election.vote_feed")
    spark.sql(f"CREATE VIEW {table}_seen AS SELECT * FROM {table}")
    source = {"vote_feed": f"catalog:{table}" + "_seen" * (kind == "VIEW")}
    first_result = bag(JOBS["store_by_capture"](spark, source, str(tmp_path)))
    assert bag(JOBS["store_by_capture"](spark, source, str(tmp_path))) == first_result
    spark.sql(f"INSERT INTO {table} (precinct) VALUES ('Late')")
    with pytest.raises(FileExistsError, match="different vote_feed"):
        JOBS["store_by_capture"](spark, source, str(tmp_path))


def test_store_applies_corrections_without_modifying_catalog_tables(
    spark, database, awkward, tmp_path
):
    desk = Desk(Store(spark, database, str(tmp_path)))
    assert desk.insert_precinct("Desk Ward", state="QA").status == "applied"
    assert desk.precinct("Desk Ward").first().state == "QA"
    stored_df = spark.table("election.stored_precincts")
    assert bag(stored_df) == bag(read_rows(awkward, "stored_precincts"))


def test_registers_files_without_copying_or_stale_reads(spark, database, tmp_path):
    input_dir = tmp_path / "clerk's files"
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    managed_files = files(Path(warehouse.removeprefix("file:")))
    source = {"vote_feed": str(input_dir)}
    for count, name in enumerate(["Alder", "ALDER"], start=1):
        write_table(input_dir / f"{count}.parquet", "vote_feed", [{"precinct": name}])
        assert (
            JOBS["catalog_precinct_reports"](spark, source).first().history_rows
            == count
        )

    catalog_inputs = ensure_in_catalog(spark, source, "vote_feed", "election.delivered")
    assert catalog_inputs == ensure_in_catalog(
        spark, source, "vote_feed", "election.delivered"
    )
    assert catalog_inputs.location("vote_feed") == "catalog:election.delivered"
    assert spark.sql("SELECT * FROM election.delivered").count() == 2
    spark.sql("DROP TABLE election.delivered")
    assert (
        len(files(input_dir)) == 2
        and files(Path(warehouse.removeprefix("file:"))) == managed_files
    )


def test_registers_outputs_as_database_for_downstream_jobs(spark, awkward, tmp_path):
    def run_job(job, output):
        main(
            [
                "run",
                job,
                "--source",
                awkward,
                "--output",
                str(output),
                "--register",
                "published",
            ]
        )

    run_job("normalize_feed", tmp_path / "normalized")
    run_job("store_by_precinct", tmp_path / "by_precinct")
    assert_matches_sql(
        spark.table("published.facts").drop("capture_date"), "vote_facts", awkward
    )
    assert_matches_sql(
        JOBS["rank_all"](spark, "catalog:published"), "rank_all", awkward
    )
    with pytest.raises(SystemExit, match="different table named published.vote_feed"):
        run_job("store_by_capture", tmp_path / "by_capture")


def test_column_mapping_applies_to_file_sources(spark, awkward, tmp_path):
    feed_df = read_feed(spark, awkward)
    feed_df.withColumnRenamed("ts", "Timestamp").write.parquet(
        f"{tmp_path}/vote_feed.parquet"
    )
    assert bag(
        read_feed(spark, Inputs(str(tmp_path), columns={"ts": "timestamp"}))
    ) == bag(feed_df)
    with pytest.raises(AnalysisException, match="`ts`"):
        read_feed(spark, Inputs(str(tmp_path), columns={"ts": "mistyped"}))
