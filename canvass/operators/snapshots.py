"""Overall vote totals and how they change between snapshots.

A snapshot is all feed rows with the same ``ts``. Its totals include duplicate rows, and precincts
missing from a snapshot are not forward-filled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    to_date,
    try_divide,
    when,
)

from canvass.election import CANDIDATES, VOTE_COUNT_COLUMNS
from canvass.functions.nulls import all_not_null
from canvass.functions.times import seconds_between
from canvass.functions.votes import sum_or_zero, sums
from canvass.plans.joins import match
from canvass.plans.ordered import get_max_row_per_key, magnitude_block, with_rank
from canvass.plans.staging import stage
from canvass.plans.timelines import GLOBAL_TIMELINE


def get_capture_times(feed: DataFrame) -> DataFrame:
    """Return the distinct timestamps at which the feed was captured."""
    return feed.select("ts").filter(all_not_null("ts")).distinct()


def compute_snapshot_totals(feed: DataFrame) -> DataFrame:
    """Sum each vote count per ``ts``. Rows with a null timestamp form their own snapshot."""
    return feed.groupBy("ts").agg(*sums(*VOTE_COUNT_COLUMNS))


def candidate_series(totals: DataFrame) -> DataFrame:
    """Return each candidate's votes per snapshot, in chronological order."""
    candidate_totals = totals.select(
        "ts", *[col(column).alias(name) for name, column in CANDIDATES.items()]
    )
    series = candidate_totals.unpivot("ts", list(CANDIDATES), "candidate", "votes")
    return series.select("candidate", "ts", "votes").orderBy("candidate", "ts")


def with_previous_total(totals: DataFrame) -> DataFrame:
    """Return each snapshot's ``ts`` and ``totalvotes``, with the prior values in ``previous``."""
    return GLOBAL_TIMELINE.with_previous(
        totals.select("ts", "totalvotes"), "totalvotes"
    )


def speed_columns() -> dict[str, Column]:
    """Return columns comparing ``ts`` and ``totalvotes`` with the ``previous`` struct."""
    gain = col("totalvotes") - col("previous.totalvotes")
    delta_seconds = seconds_between("previous.ts", "ts")
    return {
        "prev_ts": col("previous.ts"),
        "gain": gain,
        "delta_seconds": delta_seconds,
        "ratio": try_divide(gain, delta_seconds),
    }


def compute_counting_speed(totals: DataFrame) -> DataFrame:
    """Compute the votes gained, seconds elapsed and votes per second since the previous snapshot."""
    return with_previous_total(totals).withColumns(speed_columns()).drop("previous")


def rank_by_speed(totals: DataFrame) -> DataFrame:
    """Rank the snapshots by votes gained per second. Those with a null speed tie for last."""
    ratios = stage(compute_counting_speed(totals).select("ts", "ratio"))
    return with_rank(
        ratios, "ranking", by="ratio", descending=True, block=magnitude_block
    )


def daily_close(totals: DataFrame) -> DataFrame:
    """Return the last snapshot for each date."""
    dated = totals.filter(all_not_null("ts")).withColumn("close_date", to_date("ts"))
    return get_max_row_per_key(dated, ["close_date"], ["ts", *VOTE_COUNT_COLUMNS])


def vote_drops(totals: DataFrame) -> DataFrame:
    """Return the snapshots whose total is lower than the previous snapshot's."""
    gain = col("gain")
    return (
        compute_counting_speed(totals)
        .filter(gain < 0)
        .select(
            "ts",
            "prev_ts",
            (col("totalvotes") - gain).alias("prev_total"),
            col("totalvotes").alias("total"),
            (-gain).alias("lost"),
        )
    )


def explain_drops(feed: DataFrame) -> DataFrame:
    """Attribute each drop in the overall total to the precincts whose votes changed.

    ``cause`` is ``vanished``, ``appeared``, ``row_count`` (a different number of rows) or
    ``revised``. For each drop, ``lost`` sums to the decrease in the overall total.
    """
    drops = vote_drops(compute_snapshot_totals(feed))
    drop_snapshots = drops.select(
        col("ts").alias("fall_ts"),
        "prev_ts",
        explode(array("prev_ts", "ts")).alias("ts"),
    )
    is_before = col("ts") == col("prev_ts")
    is_after = col("ts") == col("fall_ts")
    comparison = (
        match(feed, stage(drop_snapshots), "ts", "inner")
        .groupBy("fall_ts", "precinct", "prev_ts")
        .agg(
            sum_or_zero(when(is_before, col("totalvotes"))).alias("prev_votes"),
            sum_or_zero(when(is_after, col("totalvotes"))).alias("votes"),
            count_if(is_before).alias("prev_rows"),
            count_if(is_after).alias("rows"),
        )
    )
    votes_lost = col("prev_votes") - col("votes")
    cause = (
        when(col("rows") == 0, "vanished")
        .when(col("prev_rows") == 0, "appeared")
        .when(col("rows") != col("prev_rows"), "row_count")
        .otherwise("revised")
    )
    return comparison.filter(votes_lost != 0).select(
        col("fall_ts").alias("ts"),
        "precinct",
        "prev_ts",
        "prev_votes",
        "votes",
        votes_lost.alias("lost"),
        cause.alias("cause"),
    )
