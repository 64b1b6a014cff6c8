"""Test feed repair and restatement against brute-force and sequential reference implementations."""

import random
import time
from collections import Counter, defaultdict
from functools import partial
from itertools import combinations, pairwise
from operator import itemgetter, le

import pytest

from canvass.election import CALENDAR, VOTE_COUNT_COLUMNS
from canvass.jobs.catalog import JOBS
from canvass.operators.repair import repair_rows
from canvass.plans import timelines
from canvass.sources.schemas import FEED_COLUMNS
from canvass.sources.storage import Folder
from canvass.sources.tables import read_feed
from tests import by_hand
from tests.compare import assert_same_rows, bag
from tests.made_up import INT_MAX, november_ts, read_rows, write_tables
from tests.test_stored_outputs import files, stopped_while_writing
from tests.volumes import volume_of

counts_of = itemgetter(*VOTE_COUNT_COLUMNS)
recency_of = itemgetter("ts", *VOTE_COUNT_COLUMNS)


def brute_force_repair_statuses(feed):
    """Label each row with its status, brute-forcing the longest non-decreasing subsequence."""
    labeled, histories = [], defaultdict(dict)
    complete = [row for row in feed if None not in (row["precinct"], *recency_of(row))]
    labeled += [row | {"status": "incomplete"} for row in feed if row not in complete]
    for row in sorted(complete, key=recency_of, reverse=True):
        if row["totalvotes"] < row["amber"] + row["cobalt"]:
            labeled.append(row | {"status": "totals"})
        elif not CALENDAR.opens <= row["ts"] <= CALENDAR.closes:
            labeled.append(row | {"status": "time_range"})
        elif histories[row["precinct"]].setdefault(row["ts"], row) is not row:
            labeled.append(row | {"status": "superseded"})
    for latest, *earlier in map(dict.values, histories.values()):
        subsequences = (
            (latest, *subset)
            for size in range(len(earlier), -1, -1)
            for subset in combinations(earlier, size)
        )
        longest = next(
            series
            for series in subsequences
            if all(
                all(map(le, counts_of(b), counts_of(a))) for a, b in pairwise(series)
            )
        )
        labeled += [row | {"status": "kept"} for row in longest]
        labeled += [
            row | {"status": "falling"} for row in earlier if row not in longest
        ]
    return labeled


def winner(amber, cobalt):
    return "TIE" if amber == cobalt else "Amber" if amber > cobalt else "Cobalt"


def get_latest_vote_counts(feed):
    precinct_key = itemgetter("locality", "precinct")
    complete = [
        row for row in feed if None not in (*precinct_key(row), *recency_of(row))
    ]
    return {
        precinct_key(row): (row["amber"], row["cobalt"])
        for row in sorted(complete, key=recency_of)
    }


@pytest.fixture(scope="module")
def wobbly(tmp_path_factory):
    """Synthetic counts that trend upward, with many decreases and ties for longest subsequence."""
    randint, feed = random.Random(5).randint, []
    for precinct_id in range(150):
        for hour in range(10):
            amber, cobalt = (
                hour * (precinct_id % 3) // 2 + randint(0, 2) for _ in range(2)
            )
            counts = dict(
                zip(VOTE_COUNT_COLUMNS, (amber + cobalt + randint(0, 1), amber, cobalt))
            )
            feed.append(
                {
                    "precinct": str(precinct_id),
                    "ts": november_ts(f"0{4 + hour // 5} 1{hour}:00"),
                    **counts,
                }
            )
    return write_tables(tmp_path_factory.mktemp("wobbly"), vote_feed=feed + feed[:30])


@pytest.mark.parametrize(
    ("tables", "bound"), [("awkward", 999), ("wobbly", 999), ("wobbly", 0)]
)
def test_repair_keeps_longest_subsequence(
    spark, request, tmp_path, monkeypatch, tables, bound
):
    monkeypatch.setattr(timelines, "TASK_ROWS", bound)
    input_dir = request.getfixturevalue(tables)
    result_df = JOBS["repair_feed"](spark, input_dir, str(tmp_path))
    feed = read_rows(input_dir, "vote_feed")
    assert_same_rows(
        bag(result_df), bag(brute_force_repair_statuses(feed), result_df.columns)
    )
    valid_df, quarantine_df = map(
        Folder(spark, str(tmp_path)).read, ("vote_feed", "quarantine")
    )
    assert_same_rows(bag(valid_df) + bag(quarantine_df, FEED_COLUMNS), bag(feed))


def test_chunked_repair_matches_brute_force(spark, wobbly, tmp_path, monkeypatch):
    monkeypatch.setattr(timelines, "TASK_ROWS", 0)
    feed = [
        row
        for row in read_rows(wobbly, "vote_feed")
        if int(row["precinct"]) >= row["ts"].hour
    ]
    valid_df, quarantine_df = repair_rows(
        read_feed(spark, write_tables(tmp_path, vote_feed=feed)), task_rows=4
    )
    actual = bag(valid_df.selectExpr("*", "'kept'")) + bag(quarantine_df)
    assert_same_rows(
        actual, bag(brute_force_repair_statuses(feed), quarantine_df.columns)
    )


@pytest.mark.parametrize(
    ("amber", "cobalt", "kept"),
    [
        ("100000 - id", "0", 2),
        ("id", "100000 - id", 2),
        ("id % 1000", "id DIV 1000", 1100),
    ],
    ids=["falling", "crossing", "sawtooth"],
)
def test_repair_scales_to_100k_non_monotonic_readings(spark, amber, cobalt, kept):
    feed_df = spark.range(100_001).selectExpr(
        "'Alder' AS precinct",
        "timestamp_ntz'2020-11-04' + make_dt_interval(0, 0, 0, id) AS ts",
        "200000 AS totalvotes",
        f"int(if(id < 100000, {amber}, id)) AS amber",
        f"int(if(id < 100000, {cobalt}, id)) AS cobalt",
    )
    start = time.perf_counter()
    assert repair_rows(feed_df).kept.count() == kept
    assert time.perf_counter() - start < 90, "comparing all pairs would take an hour"


def test_repair_rerun_reads_only_stored_result(spark, wobbly, tmp_path):
    job = partial(JOBS["repair_feed"], spark, wobbly, f"{tmp_path}/out")
    row_count = job().count()
    rerun_metrics = volume_of(spark, tmp_path, job)
    assert (rerun_metrics.read, rerun_metrics.shuffled) == (row_count, 0)


def test_repair_passes_quality_checks_and_is_idempotent(spark, sample, tmp_path):
    first_statuses = bag(JOBS["repair_feed"](spark, sample, str(tmp_path)), ["status"])
    assert bag(spark.read.parquet(f"{tmp_path}/checks"), ["status"]) == {("TRUE",): 3}
    second_df = JOBS["repair_feed"](spark, {"vote_feed": f"{tmp_path}/vote_feed"})
    assert len(first_statuses) == 6 and bag(second_df, ["status"]) == {
        ("kept",): first_statuses[("kept",)]
    }


@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_results_are_restated_exactly_once_after_failure(
    spark, request, tmp_path, monkeypatch, tables
):
    input_dir = request.getfixturevalue(tables)
    feed = read_rows(input_dir, "vote_feed")
    _, adjusted_feed = by_hand.replay_transfers(
        feed, read_rows(input_dir, "move_requests")
    )
    after = get_latest_vote_counts(adjusted_feed)
    counties = defaultdict(list)
    for precinct_key, before in get_latest_vote_counts(feed).items():
        flipped = winner(*before) != winner(*after[precinct_key])
        counties[precinct_key[0]].append((*before, *after[precinct_key], flipped))
    expected = Counter()
    for locality, precincts in counties.items():
        *sums, flipped = map(sum, zip(*precincts))
        expected[
            locality,
            len(precincts),
            *sums,
            winner(*sums[:2]),
            winner(*sums[2:]),
            flipped,
        ] = 1

    with stopped_while_writing(monkeypatch, "/standings"):
        JOBS["restate_results"](spark, input_dir, str(tmp_path))
    published_files = files(tmp_path)
    assert_same_rows(
        bag(JOBS["restate_results"](spark, input_dir, str(tmp_path))), expected
    )
    assert published_files.items() < files(tmp_path).items()
    assert (
        spark.read.parquet(f"{tmp_path}/flipped").count()
        == sum(row[-1] for row in expected)
        > 0
    )


def test_downstream_jobs_accept_counts_exceeding_int32(spark, tmp_path):
    anchor = {"precinct": "Alder", "locality": "North", "ts": november_ts("04 10:00")}
    source = write_tables(
        tmp_path / "in",
        vote_feed=[anchor | {"totalvotes": 9, "amber": 5, "cobalt": 4}],
        move_requests=[
            anchor | {"request_id": 1, "from_candidate": "Cobalt", "vote_num": INT_MAX}
        ],
    )
    JOBS["move_votes_unchecked"](spark, source, f"{tmp_path}/out")
    adjusted_source = {"vote_feed": f"{tmp_path}/out/vote_feed"}
    assert JOBS["precinct_winners"](spark, adjusted_source).first().winner == "Amber"
    for job in ("latest_per_precinct", "stream_latest_results"):
        assert JOBS[job](spark, adjusted_source).first().amber == INT_MAX + 5
