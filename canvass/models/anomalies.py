"""Anomaly scoring of vote batches against baselines per county and counting stage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    count,
    exp,
    greatest,
    hypot,
    lit,
    log,
    percentile_approx,
    struct,
    to_date,
    when,
)

from canvass.election import CALENDAR, Calendar
from canvass.functions.times import timestamp_ntz_literal
from canvass.operators.history import GAIN_COLUMNS, compute_vote_increments
from canvass.plans.joins import match
from canvass.plans.ordered import magnitude_block, with_rank
from canvass.plans.staging import stage

_METRICS = ("log_size", "lean")

# Number of batches at which a county's baseline has the same weight as the overall baseline.
_PRIOR_BATCHES = 30

# The interquartile range of a normal distribution, in standard deviations.
_IQR_SIGMAS = 1.349

# Lower bound on the spread, so that a run of identical batches does not make all others outliers.
_MIN_SPREAD = {"log_size": 0.25, "lean": 0.02}


def score_batches(feed_df: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Return each change in a precinct's counts with a ``score`` and ``ranking`` (most anomalous first).

    A batch's size is the sum of its absolute vote changes, and its lean is Amber's net share of
    that sum. Both are compared with the median and quartiles for the same county and stage, which
    are robust to outliers. ``size_z`` and ``split_z`` are the resulting z-scores, allowing for
    sampling noise in small batches. The score combines the two, but a negative ``size_z`` does
    not contribute.
    """
    batches_df = stage(_batches(feed_df, calendar))
    joined_df = match(
        batches_df,
        _compute_baselines(batches_df),
        ["locality", "stage"],
        nulls_match=True,
    )

    def z_score(metric: str, noise: Column) -> Column:
        spread = greatest(f"{metric}_spread", lit(_MIN_SPREAD[metric]))
        return (col(metric) - col(f"{metric}_middle")) / hypot(spread, noise)

    size_z = z_score("log_size", lit(0.0))
    split_z = z_score("lean", exp(-col("log_size") / 2))
    positive_size_z = greatest(size_z, lit(0.0))
    scored_df = joined_df.select(
        "precinct",
        "locality",
        "ts",
        "stage",
        *GAIN_COLUMNS.values(),
        size_z.alias("size_z"),
        split_z.alias("split_z"),
        when(positive_size_z > F.abs(split_z), "size")
        .otherwise("split")
        .alias("main_signal"),
        # Round to three decimals to keep the histogram used for ranking small.
        bround(hypot(positive_size_z, split_z), 3).alias("score"),
    )
    return with_rank(
        stage(scored_df), "ranking", by="score", descending=True, block=magnitude_block
    )


def _batches(feed_df: DataFrame, calendar: Calendar) -> DataFrame:
    total, amber, cobalt = map(col, GAIN_COLUMNS.values())
    size = F.abs(amber) + F.abs(cobalt) + F.abs(total - amber - cobalt)
    count_stage = (
        when(to_date("ts") <= calendar.opens.date(), "opening")
        .when(col("ts") < timestamp_ntz_literal(calendar.pivot), "early")
        .otherwise("late")
    )
    return compute_vote_increments(feed_df, "locality").withColumns(
        {"stage": count_stage, "log_size": log(size), "lean": (amber - cobalt) / size}
    )


def _compute_baselines(batches_df: DataFrame) -> DataFrame:
    """Compute each metric's median and spread per county and stage, shrunk towards stage-wide values."""
    statistics = {}
    for metric in _METRICS:
        quartiles = percentile_approx(metric, [0.25, 0.5, 0.75], 1000)
        statistics[f"{metric}_middle"] = quartiles[1]
        statistics[f"{metric}_spread"] = (quartiles[2] - quartiles[0]) / _IQR_SIGMAS
    baseline = struct(*[value.alias(name) for name, value in statistics.items()])

    county_weight = count("*") / (count("*") + _PRIOR_BATCHES)
    county_df = batches_df.groupBy("locality", "stage").agg(
        baseline.alias("own"), county_weight.alias("trust")
    )
    overall_df = batches_df.groupBy("stage").agg(baseline.alias("overall"))

    def apply_shrinkage(name: str) -> Column:
        prior = col("overall")[name]
        return (prior + col("trust") * (col("own")[name] - prior)).alias(name)

    return match(county_df, overall_df, "stage").select(
        "locality", "stage", *map(apply_shrinkage, statistics)
    )
