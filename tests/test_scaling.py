"""Check the jobs' physical plans when no table is small enough to broadcast."""

import re
from collections import defaultdict
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from canvass.jobs import streams
from canvass.jobs.catalog import JOBS
from canvass.operators import calls
from tests.ahead import precompute_cases
from tests.compare import settings

BATCH_JOBS = [name for name, job in JOBS.items() if job.__module__ != streams.__name__]

# The only jobs that process rows in Python workers.
PYTHON_UDF_JOBS = {
    "lookup_winner_any_spelling",
    "precinct_name_variants",
    "unify_precinct_names",
    "precinct_identity_groups",
    "replay_moves_in_order",
    "replay_precinct_changes",
    "replay_all_changes",
    "restate_results",
    "repair_feed",
}


def get_plan_operators(df: DataFrame) -> list[tuple[int, str]]:
    """Return the physical plan's operators in pre-order as (depth, description) pairs."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    return [
        (len(line) - len(text), text) for line in lines if (text := line.lstrip(" :+-"))
    ]


def get_operator_inputs(plan: list[tuple[int, str]], index: int) -> list[str]:
    """Return an operator's inputs, skipping intermediate Sort, Filter and Project nodes."""
    parent_depth, inputs = plan[index][0], []
    for position in range(index + 1, len(plan)):
        depth, text = plan[position]
        if depth <= parent_depth:
            break
        if depth == parent_depth + 3:
            is_passthrough = text.startswith(("Sort ", "Filter ", "Project "))
            inputs += get_operator_inputs(plan, position) if is_passthrough else [text]
    return inputs


@pytest.fixture(scope="module")
def plans(spark, request, data_root):
    """Capture the physical plans of each job's result and of every table it writes."""
    write_plans = defaultdict(list)
    sc = spark.sparkContext
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        write_plans[sc.getLocalProperty("job")].append(get_plan_operators(writer._df))
        original_parquet(writer, *args, **kwargs)

    def run(job):
        sc.setLocalProperty("job", job)
        return [
            get_plan_operators(JOBS[job](spark, str(data_root / "sf0.001"))),
            *write_plans[job],
        ]

    no_broadcasts = settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with no_broadcasts, pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        futures = precompute_cases(
            request, test_no_plan_funnels_a_hot_key_or_pairs_up_rows, run
        )
    assert None not in write_plans
    return futures


@pytest.mark.parametrize("job", BATCH_JOBS)
def test_no_plan_funnels_a_hot_key_or_pairs_up_rows(request, plans, job):
    for plan in plans[request.node.name].result():
        for index, (_, text) in enumerate(plan):
            assert not text.startswith(
                ("Broadcast", "CartesianProduct", "BatchEvalPython")
            )
            assert job in PYTHON_UDF_JOBS or not text.startswith(
                ("ArrowEvalPython", "MapInArrow")
            )
            if (
                text.startswith("Window")
                and "SinglePartition" in get_operator_inputs(plan, index)[0]
            ):
                assert re.search(
                    r"\[_block#\d+L? (ASC|DESC)", text
                ), "only block totals may meet"
            if text.startswith("SortMergeJoin"):
                sides = get_operator_inputs(plan, index)
                splittable = all("ENSURE_REQUIREMENTS" in side for side in sides)
                both_aggregated = all("Aggregate(" in side for side in sides)
                unique_keys = "FullOuter" in text or "[coalesce(request_id#" in text
                assert splittable or both_aggregated or unique_keys, text


@pytest.mark.parametrize("job", ["winner", "results_as_of", "snapshot_total"])
def test_broadcast_semi_join_filters_feed_before_shuffle(
    spark, sample, monkeypatch, job
):
    stage_spy = Mock(wraps=calls.stage)
    monkeypatch.setattr(calls, "stage", stage_spy)
    plan = get_plan_operators(JOBS[job](spark, sample))
    plan += [
        operator
        for call in stage_spy.call_args_list
        for operator in get_plan_operators(call.args[0])
    ]
    (join_index,) = [
        index for index, (_, text) in enumerate(plan) if "LeftSemi" in text
    ]
    feed_side, keys_side = get_operator_inputs(plan, join_index)
    assert feed_side.startswith("FileScan") and keys_side.startswith(
        "BroadcastExchange"
    )


def test_accents_are_stripped_per_distinct_name_not_per_row(spark, sample):
    plan = get_plan_operators(JOBS["lookup_winner_any_spelling"](spark, sample))
    assert sum(text.startswith("ArrowEvalPython") for _, text in plan) == 2


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample):
    scans = [
        text
        for _, text in get_plan_operators(JOBS["snapshot_total"](spark, sample))
        if "Scan" in text
    ]
    calls_scan, feed_scan, _ = scans
    assert "GreaterThanOrEqual(ts," in feed_scan
    assert "EqualTo(report,total)" in calls_scan
    assert feed_scan.endswith("struct<ts:timestamp_ntz,totalvotes:int>")
