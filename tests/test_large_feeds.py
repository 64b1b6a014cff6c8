"""Verify that feeds too large to group in one pass are never fully shuffled or held in one task."""

from functools import partial
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collate, least, lit, timestamp_add

from canvass.jobs.catalog import JOBS
from canvass.operators import normalize
from canvass.plans import copies, skew
from canvass.sources.layouts import publish_by_precinct
from canvass.sources.schemas import FACT_COLUMNS
from canvass.sources.storage import Folder, with_concurrent_writers
from canvass.sources.tables import read_feed
from tests.compare import assert_matches_sql, assert_same_rows, bag, settings
from tests.made_up import write_table
from tests.test_stored_outputs import stopped_while_writing
from tests.volumes import volume_of

NUM_ROWS = 240_000


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory):
    """Write a single-file synthetic feed for 2,000 precincts, duplicating every hundredth row."""
    data_dir = tmp_path_factory.mktemp("large")
    ids_df = spark.range(NUM_ROWS, numPartitions=1).selectExpr(
        "if(id % 100 = 1, id - 1, id) n"
    )
    feed_df = ids_df.selectExpr(
        "n", "n % 2000 place", "int(n div 2000) capture"
    ).selectExpr(
        "md5(string(n)) id",
        "timestampadd(HOUR, capture, timestamp_ntz'2020-11-04 00:00:00') ts",
        "'QB' state",
        "concat('County ', place % 50) locality",
        "md5(concat('name', place)) precinct",
        "md5(concat('area', place)) geo",
        "3 * capture totalvotes",
        "capture amber",
        "capture cobalt",
        "concat('capture_', capture, '.json') filestamp",
    )
    writer = feed_df.write.option("parquet.enable.dictionary", False)
    writer.parquet(f"{data_dir}/vote_feed.parquet", compression="none")
    feed_df.filter("amber < 2").select(*FACT_COLUMNS).write.parquet(
        f"{data_dir}/stored_facts.parquet"
    )
    return str(data_dir)


@pytest.fixture
def measure(spark, tmp_path):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield partial(volume_of, spark, tmp_path)


@pytest.fixture
def nothing_is_small(monkeypatch):
    monkeypatch.setattr(skew, "SMALL_BYTES", -1)


@pytest.mark.parametrize(
    "job",
    [
        "clean_snapshots",
        "stream_clean_feed",
        "cleaning_impact",
        "normalize_feed",
        "vote_facts",
    ],
)
def test_unique_rows_are_not_buffered_or_shuffled(spark, large, measure, job):
    metrics = measure(lambda: JOBS[job](spark, large))
    assert metrics.task_bytes < 60 * NUM_ROWS
    assert metrics.shuffled_bytes < 25 * NUM_ROWS


def test_hash_collisions_preserve_distinct_rows(spark, nothing_is_small):
    """Hashing skips nulls, so rows with the same value in different columns collide."""
    df = spark.sql("VALUES ('a', NULL), (NULL, 'a'), (NULL, 'a'), (NULL, NULL)")
    assert_same_rows(
        bag(copies.count_occurrences(df)), bag(df.groupBy(*df.columns).count())
    )
    assert copies.deduplicate_rows(df.limit(0)).isEmpty()


def test_duplicate_detection_respects_collation(spark, nothing_is_small):
    df = spark.sql("VALUES ('Ward', 1), ('WARD', 1), ('ward', 2)")
    collated_df = df.withColumn("col1", collate("col1", "UNICODE_CI_AI"))
    assert bag(copies.count_occurrences(collated_df), ["col2", "count"]) == {
        (1, 2): 1,
        (2, 1): 1,
    }


def test_skewed_duplicates_are_aggregated_before_shuffle(
    spark, nothing_is_small, measure
):
    df = spark.range(1_000_000).select(least("id", lit(1000)).alias("id"))
    counts = {}
    metrics = measure(lambda: counts.update(copies.count_occurrences(df).collect()))
    assert counts == dict.fromkeys(range(1000), 1) | {1000: 999_000}
    assert metrics.shuffled < 2000


def test_task_memory_is_bounded_for_redelivered_feed(spark, large, measure, tmp_path):
    feed_df = read_feed(spark, large)
    input_path = f"{tmp_path}/in/vote_feed.parquet"
    run_job = partial(
        JOBS["stream_clean_feed"], spark, f"{tmp_path}/in", f"{tmp_path}/out"
    )
    feed_df.write.parquet(input_path, compression="none")
    run_job()
    replay_df = feed_df.union(
        feed_df.filter("amber = 7").withColumn("cobalt", lit(None).cast("int"))
    )
    replay_df.write.parquet(input_path, "append", compression="none")
    assert measure(run_job).task_bytes < 60 * NUM_ROWS
    clean_df = run_job()
    expected_df = replay_df.distinct()
    assert (
        clean_df.count() == expected_df.count()
        and expected_df.subtract(clean_df).isEmpty()
    )


def test_task_memory_is_bounded_for_high_cardinality_timestamps(
    spark, large, nothing_is_small, measure, tmp_path
):
    jittered_ts = timestamp_add("MICROSECOND", F.hash("id"), "ts")
    feed_df = read_feed(spark, large).withColumn("ts", jittered_ts)
    feed_df.coalesce(1).write.parquet(f"{tmp_path}/in/vote_feed.parquet")
    run_job = partial(
        JOBS["stream_clean_feed"], spark, f"{tmp_path}/in", f"{tmp_path}/out"
    )
    assert measure(run_job).task_bytes < 60 * NUM_ROWS
    assert run_job().count() == feed_df.distinct().count()
    deliveries_df = spark.read.parquet(f"{tmp_path}/out/deliveries")
    assert deliveries_df.count() == feed_df.select("ts", "filestamp").distinct().count()


def test_new_row_is_kept_on_hash_collision_with_existing_row(spark, nothing_is_small):
    df = spark.sql(
        "VALUES ('a', NULL), (NULL, 'a'), (NULL, 'a'), (NULL, NULL), ('b', 'b')"
    )
    existing_df = spark.sql("VALUES ('a', NULL), (NULL, NULL), ('c', 'c')")
    assert bag(copies.get_new_rows(df, existing_df)) == {(None, "a"): 1, ("b", "b"): 1}


@pytest.mark.parametrize(
    ("known", "new"), [((0, 999), [999, 1000]), ((2, 1001), [0, 1])]
)
def test_get_new_rows_avoids_shuffling_hot_rows(
    spark, nothing_is_small, measure, known, new
):
    df = spark.range(1_000_000).select(least("id", lit(1000)).alias("id"))
    actual = []
    metrics = measure(
        lambda: actual.extend(copies.get_new_rows(df, spark.range(*known)).collect())
    )
    assert sorted(row.id for row in actual) == new
    assert metrics.shuffled < 10_000


def test_bucket_size_stays_bounded_as_table_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "_USUAL_ROWS", 1000)
    for num_rows in (16_000, 48_000):
        df = spark.range(num_rows).selectExpr("string(id) precinct")
        publish_by_precinct(Folder(spark, str(tmp_path)), str(num_rows), df)
        sizes = [
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob(f"{num_rows}/*.parquet")
        ]
        assert sum(sizes) == num_rows and max(sizes) < 1200


@pytest.mark.parametrize(
    ("rows", "most"), [(0, 0), (6 * 10**7, 500_000), (10**11, 2_000_000)]
)
def test_estimated_task_count_bounds_rows_per_task(rows, most):
    assert rows / skew.estimate_task_count(rows) <= most


def test_readings_without_matching_facts_are_not_shuffled(spark, large, measure):
    assert measure(lambda: JOBS["unbacked_facts"](spark, large)).shuffled < NUM_ROWS / 3


def test_concurrent_writers_inherit_session_config_without_modifying_it(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        original_conf = spark.conf.getAll
        df = with_concurrent_writers(spark.range(3))
        assert spark.conf.getAll == original_conf and not spark.catalog.listTables(
            "global_temp", "canv*"
        )
    assert (
        original_conf.items() < df.sparkSession.conf.getAll.items() and df.count() == 3
    )


def test_publishing_does_not_shuffle_the_whole_feed(spark, large, measure):
    metrics = measure(lambda: JOBS["publish_election_results"](spark, large))
    assert metrics.shuffled_bytes < 25 * NUM_ROWS


def test_restart_does_not_rerun_cleaning(
    spark, awkward, nothing_is_small, tmp_path, monkeypatch
):
    job = "publish_election_results"
    clean_rows_spy = Mock(wraps=normalize.clean_rows)
    monkeypatch.setattr(normalize, "clean_rows", clean_rows_spy)
    with stopped_while_writing(monkeypatch, "/facts"):
        JOBS[job](spark, awkward, str(tmp_path))
    assert_matches_sql(JOBS[job](spark, awkward, str(tmp_path)), job, awkward)
    assert clean_rows_spy.call_count == 1


def test_dependency_discovery_avoids_shuffling_full_rows(spark, large, measure):
    baseline = measure(
        lambda: read_feed(spark, large).repartition(16, "precinct")
    ).shuffled_bytes
    assert (
        measure(lambda: JOBS["discover_dependencies"](spark, large)).shuffled_bytes
        < 2 * baseline
    )
