"""Machine learning jobs on vote counts: forecasting, clustering and anomaly detection."""

import logging

from pyspark.sql import DataFrame, SparkSession

from canvass.election import CALENDAR, Calendar
from canvass.models import anomalies, curves, forecast
from canvass.sources.inputs import Source
from canvass.sources.runs import RunDirectory, open_run
from canvass.sources.tables import read_feed

logger = logging.getLogger(__name__)


def predict_final_winner(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Predict the probability that Amber wins each precinct, based on the early count.

    Writes ``predictions``, and the holdout error alongside the baseline error in ``error``.
    """
    with open_run(spark, "predict_final_winner", source, output_dir, calendar) as run:
        feed_df = run.input("vote_feed")
        predictions_df = run.publish(
            "predictions", lambda: forecast.predict_winner(feed_df, calendar)
        )
        _publish_error_metrics(
            run, forecast.evaluate_winner_predictions(predictions_df)
        )
        return predictions_df


def forecast_final_turnout(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Forecast each precinct's final total from the early count to estimate outstanding votes.

    Writes ``forecasts``, and the holdout error alongside the baseline error in ``error``.
    """
    with open_run(spark, "forecast_final_turnout", source, output_dir, calendar) as run:
        feed_df = run.input("vote_feed")
        forecasts_df = run.publish(
            "forecasts", lambda: forecast.forecast_turnout(feed_df, calendar)
        )
        _publish_error_metrics(run, forecast.evaluate_turnout_forecasts(forecasts_df))
        return forecasts_df


def cluster_counting_curves(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Group precincts into four clusters by counting progress, from fastest to slowest.

    Writes each precinct's curve to ``members``, and each cluster's mean and size to ``clusters``.
    """
    with open_run(
        spark, "cluster_counting_curves", source, output_dir, calendar
    ) as run:
        curves_df = curves.build_counting_curves(run.input("vote_feed"), calendar)
        members_df = run.publish("members", lambda: curves.assign_clusters(curves_df))
        centroids_df = run.publish(
            "clusters", curves.compute_cluster_means(members_df, calendar)
        )
        return curves.with_centroid_distance(members_df, centroids_df)


def score_suspicious_batches(
    spark: SparkSession, source: Source, *, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Rank every vote batch by how anomalous its size and vote split are for its county."""
    return anomalies.score_batches(read_feed(spark, source), calendar)


def _publish_error_metrics(run: RunDirectory, metrics_df: DataFrame) -> None:
    logger.info("%s: %s", run.path, run.publish("error", metrics_df).first().asDict())
