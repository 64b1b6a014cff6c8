"""Test that every replay output table matches the result of applying requests sequentially."""

from unittest.mock import Mock

import pytest

from canvass.changes import moves
from canvass.changes.replay import Replay, group_linked_keys
from canvass.jobs import replays, transfers
from canvass.plans import sequential
from canvass.plans.sequential import replay_in_order
from canvass.sources.schemas import FACT_COLUMNS, FEED_COLUMNS
from canvass.sources.tables import read_tables
from tests import by_hand
from tests.compare import assert_same_rows, bag
from tests.made_up import (
    november_ts,
    generate_edge_case_tables,
    read_rows,
    write_tables,
)

REPLAY_TABLES = (
    "stored_precincts",
    "stored_facts",
    "precinct_requests",
    "fact_requests",
)


def assert_rows_match(actual, expected, columns=None):
    columns = columns or actual.columns
    assert_same_rows(bag(actual, columns), bag(expected, columns))


def expected_tables(input_dir, *, precincts=True, facts=True):
    *stored_tables, precinct_requests, fact_requests = (
        read_rows(input_dir, name) for name in REPLAY_TABLES
    )
    return by_hand.Tables(*stored_tables).run(
        precinct_requests if precincts else [], fact_requests if facts else []
    )


@pytest.fixture(scope="module")
def chains(tmp_path_factory):
    """Chained updates: one precinct renamed 150 times, one back and forth, and re-keyed facts."""
    ts = november_ts("04 10:00")

    def make_rename_request(request_id, old_name, new_name):
        return {
            "request_id": request_id,
            "op": "update",
            "old_precinct": old_name,
            "precinct": new_name,
        }

    return write_tables(
        tmp_path_factory.mktemp("chains"),
        stored_precincts=[
            {"precinct": name} for name in ("n0", "left", "f0", "f1", "f2")
        ],
        stored_facts=[{"precinct": f"f{i % 3}", "ts": ts} for i in range(5)],
        precinct_requests=[
            *[
                make_rename_request(3 * step, f"n{step}", f"n{step + 1}")
                for step in range(150)
            ],
            *[make_rename_request(6 * step + 1, "left", "right") for step in range(75)],
            *[make_rename_request(6 * step + 4, "right", "left") for step in range(75)],
        ],
        fact_requests=[
            {"request_id": 301, "op": "insert", "precinct": "n101", "ts": ts},
            *[
                make_rename_request(3 * step + 2, f"f{step % 3}", f"f{(step + 1) % 3}")
                | {"old_ts": ts, "ts": ts, "id": str(step)}
                for step in range(100)
            ],
        ],
    )


@pytest.mark.parametrize("tables", ["awkward", "sample", "chains"])
def test_replay_all_changes_matches_reference(spark, request, tmp_path, tables):
    input_dir = request.getfixturevalue(tables)
    expected = expected_tables(input_dir)
    outcomes_df = replays.replay_all_changes(spark, input_dir, str(tmp_path))
    assert outcomes_df.dtypes == [
        ("target", "string"),
        ("request_id", "bigint"),
        ("status", "string"),
    ]
    assert_rows_match(outcomes_df, expected.outcomes)
    assert_rows_match(
        spark.read.parquet(f"{tmp_path}/stored_precincts"), expected.precincts
    )
    assert_rows_match(spark.read.parquet(f"{tmp_path}/stored_facts"), expected.facts)
    assert_rows_match(
        spark.read.parquet(f"{tmp_path}/precinct_audit"), expected.precinct_audit
    )
    assert_rows_match(spark.read.parquet(f"{tmp_path}/fact_audit"), expected.fact_audit)


@pytest.mark.parametrize("tables", ["awkward", "sample", "chains"])
def test_replay_fact_changes_matches_reference(spark, request, tmp_path, tables):
    input_dir = request.getfixturevalue(tables)
    expected = expected_tables(input_dir, precincts=False)
    facts_df = replays.replay_fact_changes(spark, input_dir, str(tmp_path))
    assert facts_df.columns == [*FACT_COLUMNS, "last_request_id"]
    assert_rows_match(facts_df, expected.facts)
    assert_rows_match(spark.read.parquet(f"{tmp_path}/fact_audit"), expected.fact_audit)


@pytest.mark.parametrize("tables", ["awkward", "sample", "chains"])
def test_replay_precinct_changes_matches_reference(spark, request, tmp_path, tables):
    input_dir = request.getfixturevalue(tables)
    expected = expected_tables(input_dir, facts=False)
    precincts_df = replays.replay_precinct_changes(spark, input_dir, str(tmp_path))
    assert precincts_df.dtypes[-2:] == [("first_name", "string"), ("updates", "bigint")]
    assert_rows_match(precincts_df, expected.precincts)
    assert_rows_match(spark.read.parquet(f"{tmp_path}/stored_facts"), expected.facts)
    assert_rows_match(
        spark.read.parquet(f"{tmp_path}/precinct_audit"), expected.precinct_audit
    )


@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_replay_moves_in_order_matches_reference(spark, request, tmp_path, tables):
    input_dir = request.getfixturevalue(tables)
    inputs = read_rows(input_dir, "vote_feed"), read_rows(input_dir, "move_requests")
    expected_outcomes, expected_feed = by_hand.replay_transfers(*inputs)
    assert {row["status"] for row in expected_outcomes} == {
        "applied",
        "not_enough",
        "invalid",
    }
    assert_rows_match(
        transfers.replay_moves_in_order(spark, input_dir, str(tmp_path)),
        expected_outcomes,
    )
    assert_rows_match(
        spark.read.parquet(f"{tmp_path}/vote_feed"), expected_feed, FEED_COLUMNS
    )


def test_hot_precinct_key_does_not_merge_request_groups(spark, tmp_path, monkeypatch):
    timestamps = [november_ts(f"04 {hour:02}:00") for hour in range(20)]
    requests = [
        {"request_id": 2 * i + offset, "op": "update", "precinct": name, "ts": ts}
        | {"old_precinct": "Popular", "old_ts": ts}
        for i, ts in enumerate(timestamps)
        for offset, name in enumerate(["Popular", "Never stored"])
    ]
    input_dir = write_tables(
        tmp_path,
        stored_precincts=[{"precinct": "Popular"}],
        stored_facts=[{"precinct": "Popular", "ts": ts} for ts in timestamps],
        fact_requests=requests,
    )
    grouping_spy = Mock(wraps=group_linked_keys)
    monkeypatch.setattr("canvass.changes.replay.group_linked_keys", grouping_spy)
    replay_spy = Mock(wraps=replay_in_order)
    monkeypatch.setattr("canvass.changes.replay.replay_in_order", replay_spy)
    outcomes_df = Replay(*read_tables(spark, input_dir, *REPLAY_TABLES)).decide(
        task_rows=2
    )
    assert bag(outcomes_df, ["status"]) == {("applied",): 20, ("rejected",): 20}
    assert grouping_spy.call_count == 1, "no group had to be cut"
    assert replay_spy.call_args.args[0].isEmpty(), "fact requests alone need no Python"


@pytest.mark.parametrize("precinct_requests", [12, 160])
def test_oversized_groups_are_replayed_in_chunks(spark, tmp_path, precinct_requests):
    tables = generate_edge_case_tables(seed=2)
    del tables["precinct_requests"][precinct_requests:]
    input_dir = write_tables(tmp_path, **tables)
    expected = expected_tables(input_dir)
    replay = Replay(*read_tables(spark, input_dir, *REPLAY_TABLES))
    outcomes_df = replay.decide(task_rows=90)
    assert_rows_match(
        outcomes_df, expected.outcomes, ["target", "request_id", "status"]
    )
    assert_rows_match(replay.precincts_after(outcomes_df).table, expected.precincts)
    assert_rows_match(replay.facts_after(outcomes_df).table, expected.facts)


def test_long_history_chunks_stay_within_task_row_limit(spark, tmp_path, monkeypatch):
    """Untouched facts block renames until a delete detaches them; the precinct is then reinserted."""
    timestamps = [november_ts(f"04 10:{minute:02}") for minute in range(48)]
    rename_request = {"op": "update", "old_precinct": "Long", "precinct": "Short"}
    input_dir = write_tables(
        tmp_path,
        stored_precincts=[{"precinct": "Long"}],
        stored_facts=[{"precinct": "Long", "ts": ts} for ts in timestamps],
        precinct_requests=[
            *[
                rename_request | {"request_id": request_id}
                for request_id in (55, 175, 455)
            ],
            {"request_id": 301, "op": "delete", "old_precinct": "Long"},
            {"request_id": 302, "op": "insert", "precinct": "Long"},
        ],
        fact_requests=[
            rename_request
            | {"request_id": 10 * i, "precinct": "Long", "old_ts": ts, "ts": ts}
            for i, ts in enumerate(timestamps)
        ],
    )
    run_groups_spy = Mock(wraps=sequential._run_groups)
    monkeypatch.setattr(sequential, "_run_groups", run_groups_spy)
    outcomes_df = Replay(*read_tables(spark, input_dir, *REPLAY_TABLES)).decide(
        task_rows=40
    )
    assert_rows_match(
        outcomes_df,
        expected_tables(input_dir).outcomes,
        ["target", "request_id", "status"],
    )
    assert bag(outcomes_df, ["status"]) == {
        ("applied",): 34,
        ("rejected",): 2,
        ("noop",): 17,
    }
    for call in run_groups_spy.call_args_list:
        assert max(bag(call.args[0], ["group"]).values(), default=0) <= 40


def test_precinct_moves_exceeding_task_row_limit_are_replayed_in_chunks(spark, awkward):
    inputs = read_rows(awkward, "vote_feed"), read_rows(awkward, "move_requests")
    requests_df, feed_df = read_tables(spark, awkward, "move_requests", "vote_feed")
    expected, _ = by_hand.replay_transfers(*inputs)
    assert_rows_match(
        moves.validate_sequentially(requests_df, feed_df, task_rows=1), expected
    )
