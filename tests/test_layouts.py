"""Verify that storage layouts affect scan and shuffle volume without changing query results."""

from collections import Counter
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length, spark_partition_id, when

from canvass.changes.store import Store
from canvass.desk import Desk
from canvass.jobs.catalog import JOBS
from canvass.operators import readings
from canvass.plans import pruning, skew
from canvass.questions import FeedQueries
from canvass.sources.inputs import Inputs, any_spelling
from canvass.sources.schemas import FEED_COLUMNS
from canvass.sources.tables import (
    ensure_in_catalog,
    read_arranged,
    read_feed,
    read_table,
)
from tests.compare import assert_matches_sql, assert_same_rows, bag, settings
from tests.made_up import november_ts, read_rows, write_table, write_tables
from tests.test_scaling import get_plan_operators
from tests.test_stored_outputs import files
from tests.test_volumes import SNAPSHOT_JOBS
from tests.volumes import volume_of

LATEST_ROW_JOBS = [
    "latest_per_precinct",
    "rank_all",
    "rank_county",
    "precincts_won",
    "precincts_won_count",
    "catalog_precinct_reports",
    "publish_election_results",
]
NAME_LOOKUP_JOBS = {
    "winner": ("winner", "vote_feed"),
    "precinct_series": ("series", "vote_feed"),
    "results_as_of": ("as_of", "vote_feed"),
    "lookup_precinct": ("precinct", "stored_precincts"),
    "lookup_fact": ("fact", "stored_facts"),
}
CASES = [
    *(
        ("store_by_precinct", job)
        for job in (*LATEST_ROW_JOBS, *NAME_LOOKUP_JOBS, "insert_facts")
    ),
    *(
        ("store_by_capture", job)
        for job in (*SNAPSHOT_JOBS, "catalog_precinct_reports")
    ),
    ("store_by_capture", "latest_per_precinct"),
]


def apply_layout(spark, layout, input_dir, output_dir):
    """Run a layout job and return inputs in which its output tables override the originals."""
    JOBS[layout](spark, str(input_dir), str(output_dir))
    return Inputs(
        str(input_dir), {path.stem: str(path) for path in output_dir.glob("*.parquet")}
    )


def with_calls(source, tmp_path, calls):
    calls_with_ids = [call | {"call_id": call_id} for call_id, call in enumerate(calls)]
    write_table(tmp_path / "calls.parquet", "report_calls", calls_with_ids)
    return Inputs.of(source).with_table("report_calls", f"{tmp_path}/calls.parquet")


@pytest.fixture
def measure(spark, tmp_path):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield partial(volume_of, spark, tmp_path)


@pytest.fixture(scope="module")
def large(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def by_precinct(spark, large, tmp_path_factory):
    return apply_layout(
        spark, "store_by_precinct", large, tmp_path_factory.mktemp("by_precinct")
    )


@pytest.fixture(scope="module")
def by_capture(spark, large, tmp_path_factory):
    return apply_layout(
        spark, "store_by_capture", large, tmp_path_factory.mktemp("by_capture")
    )


@pytest.fixture(scope="module")
def arranged(spark, awkward, tmp_path_factory):
    layouts = ("store_by_precinct", "store_by_capture")
    return {
        job: apply_layout(spark, job, awkward, tmp_path_factory.mktemp(job))
        for job in layouts
    }


@pytest.mark.parametrize(
    ("layout", "job"),
    [("store_by_precinct", "lookup_fact"), ("store_by_capture", "snapshot_before")],
)
def test_exceeding_pruning_value_limit_preserves_results(
    spark, arranged, awkward, monkeypatch, layout, job
):
    monkeypatch.setattr(pruning, "MOST_VALUES", 1)
    assert_matches_sql(JOBS[job](spark, arranged[layout]), job, awkward)


def test_layout_writes_are_complete_and_idempotent(spark, arranged, awkward):
    for layout, source in arranged.items():
        assert_same_rows(
            bag(read_feed(spark, source)), bag(read_rows(awkward, "vote_feed"))
        )
        output_dir = Path(source.location("vote_feed")).parent
        files_before = files(output_dir)
        JOBS[layout](spark, awkward, str(output_dir))
        assert files(output_dir) == files_before


def test_latest_rows_avoid_exchange_when_bucketed_by_precinct(
    spark, large, by_precinct, measure, monkeypatch
):
    stage_spy = Mock(wraps=readings.stage)
    monkeypatch.setattr(readings, "stage", stage_spy)
    metrics = measure(lambda: JOBS["latest_per_precinct"](spark, by_precinct))
    plan = [text for _, text in get_plan_operators(stage_spy.call_args.args[0])]
    assert "Bucketed: true" in plan[-1] and not any("Exchange" in text for text in plan)
    row_count = read_feed(spark, large).count()
    assert metrics.read < 1.05 * row_count and metrics.shuffled < 0.04 * row_count


def test_hot_key_is_spread_across_buckets_and_remains_queryable(spark, tmp_path):
    timestamps = [november_ts(f"04 10:{minute:02}") for minute in range(20)]
    feed_rows = [
        {"precinct": "Hot" if n % 3 == 0 else f"Ward {n}", "id": str(n), "ts": ts}
        for ts in timestamps
        for n in range(900)
    ]
    input_dir = write_tables(tmp_path / "in", vote_feed=feed_rows)
    source = apply_layout(spark, "store_by_precinct", input_dir, tmp_path / "out")
    bucket_files = Path(source.location("vote_feed")).glob("*.parquet")
    sizes = [pq.read_metadata(path).num_rows for path in bucket_files]
    assert len(sizes) == 16 and max(sizes) < len(feed_rows) / 8

    exact, collated = (
        FeedQueries(read_arranged(spark, s)) for s in (source, any_spelling(source))
    )
    assert [exact.history(name).count() for name in ("Hot", "Ward 1", "ward 1")] == [
        6000,
        20,
        0,
    ]
    assert [collated.history(name).count() for name in ("hót", "ward 1", "ward")] == [
        6000,
        20,
        0,
    ]
    calls = [{"report": "series", "precinct": name} for name in ("Hot", "Ward 1")]
    assert (
        JOBS["precinct_series"](spark, with_calls(source, tmp_path, calls)).count()
        == 6020
    )


@pytest.mark.parametrize("job", NAME_LOOKUP_JOBS)
def test_lookup_scans_under_ten_percent_of_table(
    spark, large, by_precinct, measure, tmp_path, job
):
    report, table = NAME_LOOKUP_JOBS[job]
    fact = next(
        row
        for row in read_rows(large, "stored_facts")
        if "Ward" in str(row["precinct"])
    )
    calls = [fact | {"report": report}]
    raw, bucketed = (
        with_calls(source, tmp_path, calls) for source in (large, by_precinct)
    )
    actual = bag(JOBS[job](spark, bucketed))
    assert actual and actual == bag(JOBS[job](spark, raw))
    row_count = read_table(spark, raw, table).count()
    assert measure(partial(JOBS[job], spark, bucketed)).read < row_count / 10


@pytest.mark.parametrize("job", ["winner", "precinct_series", "results_as_of"])
def test_collated_lookup_scans_under_ten_percent_of_feed(
    spark, large, by_precinct, measure, tmp_path, job
):
    names = pq.read_table(f"{large}/vote_feed.parquet", columns=["precinct"])[0]
    variant_counts = Counter(
        name.upper() for name in names.drop_null().unique().to_pylist()
    )
    name = min(
        name for name, count in variant_counts.items() if count > 1 and "WARD" in name
    )
    calls = [
        {
            "report": NAME_LOOKUP_JOBS[job][0],
            "precinct": name.swapcase(),
            "ts": november_ts("09 12:00"),
        }
    ]
    raw, bucketed = (
        any_spelling(with_calls(s, tmp_path, calls)) for s in (large, by_precinct)
    )
    actual = bag(JOBS[job](spark, bucketed))
    assert actual and actual == bag(JOBS[job](spark, raw))
    assert measure(partial(JOBS[job], spark, bucketed)).read < len(names) / 10
    assert measure(partial(JOBS[job], spark, raw)).shuffled < len(names) / 10


@pytest.mark.parametrize("job", ["lookup_precinct", "lookup_fact"])
def test_layout_preserves_collated_lookup_results(spark, arranged, awkward, job):
    sources = map(any_spelling, (arranged["store_by_precinct"], awkward))
    assert_same_rows(*(bag(JOBS[job](spark, source)) for source in sources))


def test_point_lookups_prune_buckets_and_pages(
    spark, large, by_precinct, measure, tmp_path
):
    facts_df = read_table(spark, large, "stored_facts")
    name = facts_df.filter("precinct LIKE '%Ward%'").first().precinct
    catalog_source = ensure_in_catalog(
        spark, by_precinct, "vote_feed", "default.feed_by_precinct"
    )
    queries = FeedQueries(read_arranged(spark, catalog_source))
    history_df = queries.history(name)
    assert bag(history_df) == bag(FeedQueries(read_feed(spark, large)).history(name))
    with settings(
        spark, {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}
    ):
        assert (
            "SelectedBucketsCount: 1 out of 16"
            in get_plan_operators(history_df.select("ts"))[-1][1]
        )
    assert 0 < measure(lambda: queries.winner(name)).read <= 4200

    desk = Desk(Store(spark, by_precinct, f"{tmp_path}/store"))
    assert 0 < measure(lambda: desk.facts(name)).read < facts_df.count() / 10


@pytest.mark.parametrize("job", SNAPSHOT_JOBS)
def test_two_distant_timestamps_scan_about_two_captures(
    spark, large, by_capture, measure, tmp_path, job
):
    row_counts = Counter(
        pq.read_table(f"{large}/vote_feed.parquet")["ts"].drop_null().to_pylist()
    )
    timestamps = sorted(row_counts)[30], sorted(row_counts)[-15]
    calls = [
        {"report": SNAPSHOT_JOBS[job], "ts": ts, "category": "ALL"} for ts in timestamps
    ]
    raw, clustered = (
        with_calls(source, tmp_path, calls) for source in (large, by_capture)
    )
    actual = bag(JOBS[job](spark, clustered))
    assert actual and actual == bag(JOBS[job](spark, raw))

    # Captures do not align with Parquet page boundaries. Two reports scan their rows repeatedly.
    num_scans = {"snapshot_before": 3, "precincts_by_votes": 4}.get(job, 1)
    max_rows_per_scan = 2 * (max(row_counts.values()) + 2 * 2000)
    assert (
        measure(partial(JOBS[job], spark, clustered)).read
        < num_scans * max_rows_per_scan
    )


@pytest.fixture(scope="module")
def file_per_capture(spark, large, tmp_path_factory):
    """Split the feed into files as delivered, so no scan task reads two captures of a precinct."""
    feed_dir = tmp_path_factory.mktemp("captures")
    feed = pq.read_table(f"{large}/vote_feed.parquet")
    rows_per_file = len(feed) // 121 + 1
    for i in range(121):
        pq.write_table(
            feed.slice(i * rows_per_file, rows_per_file), feed_dir / f"{i:03}.parquet"
        )
    return {"vote_feed": str(feed_dir)}


def test_multi_file_raw_feed_avoids_shuffling_full_rows(
    spark, large, file_per_capture, measure
):
    with settings(spark, {"spark.sql.files.minPartitionNum": "200"}):
        feed_df = read_feed(spark, file_per_capture)
        assert feed_df.select(spark_partition_id()).distinct().count() == 121
        baseline = measure(lambda: feed_df.repartition("precinct"))
        metrics = measure(lambda: readings.get_latest_rows(feed_df))
        assert_matches_sql(
            readings.get_latest_rows(feed_df), "latest_per_precinct", large
        )
    assert (
        metrics.shuffled_bytes < 16e6
        and metrics.shuffled_bytes < baseline.shuffled_bytes / 2.5
    )


@pytest.mark.parametrize("most_bits", [0, 2**27])
def test_max_timestamp_prefilter_preserves_latest_rows(
    spark, awkward, monkeypatch, most_bits
):
    monkeypatch.setattr(readings, "scan_parts", lambda df: 10**6)
    monkeypatch.setattr(skew, "_MOST_BITS", most_bits)
    feed_df = read_feed(spark, awkward)
    null_ts_df = feed_df.withColumn("ts", when(length("precinct") < 3, col("ts")))
    assert_matches_sql(
        readings.get_latest_rows(feed_df), "latest_per_precinct", awkward
    )
    ranked_df = null_ts_df.selectExpr(
        "*", "rank() OVER (PARTITION BY precinct ORDER BY ts DESC) AS r"
    )
    assert bag(readings.get_latest_rows(null_ts_df)) == bag(
        ranked_df.filter("r = 1"), FEED_COLUMNS
    )
    assert readings.get_latest_rows(feed_df.limit(0)).isEmpty()


@pytest.mark.parametrize("folders", [None, "filestamp"])
@pytest.mark.parametrize("layout", ["store_by_precinct", "store_by_capture"])
def test_copied_layout_output_is_valid_input(
    spark, arranged, awkward, tmp_path, layout, folders
):
    df = spark.read.parquet(arranged[layout].location("vote_feed"))
    df.write.parquet(f"{tmp_path}/vote_feed.parquet", partitionBy=folders)
    report_df = JOBS["catalog_precinct_reports"](spark, str(tmp_path))
    assert_matches_sql(report_df, "catalog_precinct_reports", awkward)
