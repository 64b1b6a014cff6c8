"""Test the scan and shuffle volumes of jobs with automatic broadcast joins disabled."""

from functools import partial

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, to_date, when

from canvass.changes import moves
from canvass.election import VOTE_COUNT_COLUMNS
from canvass.jobs.catalog import JOBS
from canvass.operators import dependencies, identity
from canvass.plans.joins import match
from canvass.plans.skew import build_bloom_predicate
from canvass.questions import FeedQueries
from canvass.sources.schemas import SCHEMAS
from canvass.sources.tables import read_arranged, read_feed, table_path
from tests.compare import assert_matches_sql, settings
from tests.made_up import november_ts, write_tables
from tests.volumes import volume_of

SNAPSHOT_JOBS = {
    "snapshot_at": "snapshot",
    "snapshot_before": "before",
    "snapshot_total": "total",
    "precincts_by_votes": "by_votes",
}
HISTORY_JOBS = ("as_of", "series")


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def measure(spark, tmp_path):
    return partial(volume_of, spark, tmp_path)


@pytest.mark.parametrize(
    ("job", "most_read", "most_shuffled"),
    [
        ("latest_per_precinct", 1.1, 0.1),
        ("rank_all", 1.1, 0.15),
        ("county_lead_changes", 1.2, 0.15),
        ("feed_quality_gate", 1.1, 0.05),
        ("validate_moves", 1.2, 0.15),
        ("move_votes", 4.2, 0.5),
        ("unify_precinct_names", 4.1, 0.1),
        ("normalize_feed", 6, 1.1),
        ("repair_feed", 7, 2.3),
        ("discover_dependencies", 6.1, 5),
    ],
)
def test_read_and_shuffle_amplification_is_bounded(
    spark, data_root, measure, job, most_read, most_shuffled
):
    """For jobs that write a feed, the read limit includes one scan of the output."""
    source = str(data_root / "sf0.1")
    feed_row_count = read_feed(spark, source).count()
    metrics = measure(lambda: JOBS[job](spark, source))
    assert feed_row_count <= metrics.read < most_read * feed_row_count
    assert metrics.shuffled < most_shuffled * feed_row_count


@pytest.mark.parametrize(
    ("job", "scans"), [("results_as_of", 1), ("precinct_series", 2)]
)
def test_plan_selection_adds_no_feed_scan(spark, tmp_path, measure, job, scans):
    timestamps = [november_ts(f"04 {hour:02}:00") for hour in range(20)]
    counts = dict.fromkeys(VOTE_COUNT_COLUMNS, 1)
    feed_rows = [
        counts | {"precinct": str(n), "ts": ts} for ts in timestamps for n in range(100)
    ]
    base_call = {"precinct": "7", "ts": timestamps[5]}
    report_calls = [
        base_call | {"call_id": call_id, "report": report}
        for call_id, report in enumerate(HISTORY_JOBS)
    ]
    source = write_tables(
        tmp_path / "in", vote_feed=feed_rows, report_calls=report_calls
    )
    assert not JOBS[job](spark, source).isEmpty()
    assert measure(partial(JOBS[job], spark, source)).read // len(feed_rows) == scans


@pytest.mark.parametrize(
    "job",
    ["move_votes", "move_votes_unchecked", "unify_precinct_names", "normalize_feed"],
)
def test_join_bypass_preserves_results(spark, awkward, job):
    assert_matches_sql(JOBS[job](spark, awkward), job, awkward)


def test_skewed_precinct_is_distributed_across_tasks(spark, tmp_path):
    hot_key = {"precinct": "Hot", "ts": november_ts("04 10:00")}
    rows = [hot_key | {"id": str(row_id), "amber": 5} for row_id in range(2000)]
    feed_df = read_feed(spark, write_tables(tmp_path, vote_feed=rows))
    outcomes_df = feed_df.limit(1).selectExpr(
        "*", "1L request_id", "'Amber' from_candidate", "1 vote_num", "'applied' status"
    )
    renamed_df = identity.with_canonical_names(
        feed_df, outcomes_df.withColumn("usual_name", lit("hot"))
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        for result_df in (moves.apply(feed_df, outcomes_df), renamed_df):
            partition_ids = result_df.withColumn(
                "task", spark_partition_id()
            ).toArrow()["task"]
            assert (
                max(partition_ids.value_counts().field("counts").to_pylist())
                < len(rows) / 2
            )


@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_null_join_keys_are_filtered_before_shuffle(spark, measure, how):
    df = spark.range(1000).select(when(col("id") < 10, col("id")).alias("id"))
    assert measure(lambda: match(df, spark.range(5), "id", how)).shuffled == 15


@pytest.mark.parametrize("keys", [0, 1, 500])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, keys):
    matched_ids = (
        spark.range(20_000)
        .filter(build_bloom_predicate(spark.range(keys), ["id"]))
        .toArrow()["id"]
    )
    assert (
        set(range(keys)) <= set(matched_ids.to_pylist())
        and len(matched_ids) < keys + 500
    )


@pytest.mark.parametrize("task_rows", [1, 50])
def test_skew_handling_preserves_discovered_dependencies(spark, awkward, task_rows):
    dependencies_df = dependencies.discover_functional_dependencies(
        read_feed(spark, awkward), task_rows=task_rows
    )
    assert_matches_sql(dependencies_df, "discover_dependencies", awkward)


def test_snapshot_queries_prune_to_one_date_partition(spark, tmp_path, measure):
    timestamps = [
        november_ts(f"{day:02} {hour:02}:00")
        for day in range(3, 12)
        for hour in range(20)
    ]
    feed_rows = [
        {"precinct": str(n), "ts": ts, "geo": "G"}
        for ts in timestamps
        for n in range(50)
    ]
    report_calls = [
        {
            "call_id": call_id,
            "report": report,
            "ts": november_ts("07 10:00"),
            "category": "ALL",
        }
        for call_id, report in enumerate(SNAPSHOT_JOBS.values())
    ]
    input_dir = write_tables(
        tmp_path / "in", vote_feed=feed_rows, report_calls=report_calls
    )
    JOBS["normalize_feed"](spark, input_dir, f"{tmp_path}/out")
    source = {name: table_path(input_dir, name) for name in SCHEMAS}
    source["vote_feed"] = f"{tmp_path}/out/clean"

    rows_per_partition = 20 * 50
    for job in SNAPSHOT_JOBS:
        expected_scans = 2 if job == "snapshot_before" else 1
        assert (
            measure(partial(JOBS[job], spark, source)).read // rows_per_partition
            == expected_scans
        ), job
    queries = FeedQueries(read_arranged(spark, source))
    assert (
        measure(lambda: queries.snapshot(november_ts("07 10:00"))).read
        == rows_per_partition
    )
    assert queries.snapshot_before(november_ts("07 00:00")).first().ts == november_ts(
        "06 19:00"
    )


@pytest.mark.parametrize("job", SNAPSHOT_JOBS)
def test_date_partitioning_preserves_results(spark, awkward, tmp_path, job):
    dated_df = read_feed(spark, awkward).withColumn("capture_date", to_date("ts"))
    dated_df.write.parquet(f"{tmp_path}/dated", partitionBy="capture_date")
    source = {name: table_path(awkward, name) for name in SCHEMAS}
    assert_matches_sql(
        JOBS[job](spark, source | {"vote_feed": f"{tmp_path}/dated"}), job, awkward
    )
