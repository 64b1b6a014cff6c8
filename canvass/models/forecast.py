"""Forecasts of each precinct's final result from the data it reported before the pivot."""

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    lit,
    log,
    struct,
    var_pop,
    when,
    zeroifnull,
)

from canvass.election import CALENDAR, Calendar
from canvass.functions.times import timestamp_ntz_literal
from canvass.functions.votes import clip, margin, sums
from canvass.models.crossfit import cross_fit
from canvass.operators.readings import RECENCY_ORDER, get_complete_rows
from canvass.plans.joins import match
from canvass.plans.staging import stage

# Votes reported within this window before the pivot indicate that counting is still in progress.
RECENT_WINDOW = timedelta(hours=20)

FEATURES = ("lead_share", "recent_share", "county_recent_share")

# Growth factors are clipped to this range so that resets and spikes do not dominate the fit.
_GROWTH_LIMITS = (0.5, 4.0)


def build_training_examples(
    feed_df: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Build features and outcomes for precincts with votes before the pivot and a reading after it.

    The features use only rows before the pivot: Amber's lead as a share of the votes, and the
    share of recently reported votes in the precinct and in its county.
    """

    def latest_reading_before(cutoff: Column) -> Column:
        return F.max(when(col("ts") < cutoff, struct(*RECENCY_ORDER, "locality")))

    pivot = timestamp_ntz_literal(calendar.pivot)
    precincts_df = stage(
        get_complete_rows(feed_df)
        .groupBy("precinct")
        .agg(
            latest_reading_before(
                timestamp_ntz_literal(calendar.pivot - RECENT_WINDOW)
            ).alias("older"),
            latest_reading_before(pivot).alias("early"),
            F.max(struct(*RECENCY_ORDER)).alias("final"),
        )
        .filter(col("early.totalvotes") > 0)
        .select(
            "precinct",
            "early.locality",
            zeroifnull("older.totalvotes").alias("older_total"),
            col("early.totalvotes").alias("early_total"),
            margin("early.amber", "early.cobalt").alias("early_lead"),
            (col("final.ts") > pivot).alias("reported_later"),
            col("final.totalvotes").alias("final_total"),
            (margin("final.amber", "final.cobalt") > 0).alias("amber_won"),
        )
    )
    recent_share = clip(1 - col("older_total") / col("early_total"), 0.0, 1.0)
    # Aggregate counties before filtering on reported_later to avoid data leakage: whether a
    # precinct will report again is not known at the pivot.
    counties_df = (
        precincts_df.groupBy("locality")
        .agg(*sums("older_total", "early_total"))
        .select("locality", recent_share.alias("county_recent_share"))
    )
    return match(
        precincts_df.filter("reported_later"), counties_df, "locality", nulls_match=True
    ).select(
        "precinct",
        "locality",
        "early_total",
        "final_total",
        "amber_won",
        clip(col("early_lead") / col("early_total"), -1.0, 1.0).alias("lead_share"),
        recent_share.alias("recent_share"),
        "county_recent_share",
    )


def predict_winner(feed_df: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Return each precinct's out-of-fold probability ``p_amber`` that Amber finishes ahead."""
    scored_df = cross_fit(
        build_training_examples(feed_df, calendar).withColumn(
            "label", col("amber_won").cast("double")
        ),
        LogisticRegression(family="binomial", regParam=1e-4, tol=1e-4),
        key="precinct",
        features=FEATURES,
        output=vector_to_array(col("probability"))[1],
        prior=0.5,
    )
    return scored_df.select("precinct", "amber_won", col("estimate").alias("p_amber"))


def evaluate_winner_predictions(predictions_df: DataFrame) -> DataFrame:
    """Compare the held-out mean squared error with a baseline that predicts the overall win rate."""
    label = col("amber_won").cast("double")
    return _build_error_report(
        predictions_df,
        "mean_squared_error",
        avg((col("p_amber") - label) ** 2),
        var_pop(label),
    )


def forecast_turnout(feed_df: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Return each precinct's out-of-fold ``predicted_total``: early total times predicted growth."""
    growth = clip(col("final_total") / col("early_total"), *_GROWTH_LIMITS)
    scored_df = cross_fit(
        build_training_examples(feed_df, calendar).withColumn("label", log(growth)),
        LinearRegression(solver="normal", regParam=1e-3),
        key="precinct",
        features=FEATURES,
        output=col("prediction"),
        prior=0.0,
    )
    predicted_total = col("early_total") * clip(exp("estimate"), *_GROWTH_LIMITS)
    return scored_df.select(
        "precinct",
        "early_total",
        "final_total",
        predicted_total.alias("predicted_total"),
    )


def evaluate_turnout_forecasts(forecasts_df: DataFrame) -> DataFrame:
    """Compare the held-out mean absolute error with a baseline that takes the early total as final."""

    def mean_absolute_error(forecast_col: str) -> Column:
        return avg(F.abs(col(forecast_col).cast("double") - col("final_total")))

    return _build_error_report(
        forecasts_df,
        "mean_absolute_error",
        mean_absolute_error("predicted_total"),
        mean_absolute_error("early_total"),
    )


def _build_error_report(
    df: DataFrame, metric: str, held_out_error: Column, baseline_error: Column
) -> DataFrame:
    return df.agg(
        lit(metric).alias("metric"),
        count("*").alias("precincts"),
        held_out_error.alias("held_out_error"),
        baseline_error.alias("baseline_error"),
    )
