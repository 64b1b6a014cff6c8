"""Jobs return the same results when a history has too many timestamps to fit in one task."""

import pytest
from pyspark.sql.functions import col, timestamp_seconds

from canvass.jobs.catalog import JOBS
from canvass.plans import TASK_ROWS, timelines
from tests.ahead import precompute_cases
from tests.compare import assert_matches_sql

HISTORY_JOBS = [
    "carried_forward_totals",
    "compact_count_history",
    "count_fall_causes",
    "counting_milestones",
    "county_lead_changes",
    "move_impact",
    "move_votes_unchecked",
    "precinct_attribute_history",
    "precinct_drop_episodes",
    "precinct_increments",
    "precinct_series",
    "reporting_gaps",
    "results_as_of",
    "stream_count_drops",
]


@pytest.fixture(scope="module")
def results(spark, request, awkward):
    def run(job):
        return JOBS[job](spark, awkward).toArrow()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(timelines, "TASK_ROWS", 0)
        return precompute_cases(request, test_histories_cut_into_blocks, run)


@pytest.mark.parametrize("job", HISTORY_JOBS)
def test_histories_cut_into_blocks(request, results, awkward, job):
    assert_matches_sql(results[request.node.name].result(), job, awkward)


def test_partitioning_depends_on_distinct_timestamps_not_row_count(spark):
    df = spark.range(2 * TASK_ROWS)
    for num_timestamps, fits_in_task in ((100, True), (2 * TASK_ROWS, False)):
        timestamps_df = df.select(
            timestamp_seconds(col("id") % num_timestamps).alias("ts")
        )
        assert timelines.Timelines.per("precinct", timestamps_df).few == fits_in_task
