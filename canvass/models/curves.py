"""Clustering of precincts by how quickly their votes were counted."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    avg,
    col,
    count,
    hypot,
    lit,
    max_by,
    to_date,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from canvass.concurrency import run_concurrently
from canvass.election import CALENDAR, Calendar
from canvass.functions.votes import clip
from canvass.operators.readings import get_complete_rows
from canvass.plans.joins import match
from canvass.plans.ordered import get_max_row_per_key
from canvass.plans.staging import stage

NUM_CLUSTERS = 4

# K-means can converge to a poor local optimum, so use the best of several initializations.
_NUM_INITS = 3


def build_counting_curves(
    feed_df: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return the share of votes counted by the end of each date, per precinct with a positive final total."""
    dated_df = get_complete_rows(feed_df).withColumn("date", to_date("ts"))
    end_of_day_df = get_max_row_per_key(
        dated_df, ["date", "precinct"], ["ts", "totalvotes"]
    )
    totals = [
        max_by("totalvotes", when(col("date") <= date, col("date")))
        for date in calendar.dates
    ]

    def share_counted(total: Column) -> Column:
        return clip(zeroifnull(total) / col("final_total"), 0.0, 1.0)

    return (
        end_of_day_df.groupBy("precinct")
        .agg(
            max_by("totalvotes", "date").alias("final_total"),
            array(*totals).alias("totals"),
        )
        .filter(col("final_total") > 0)
        .select(
            "precinct", "final_total", transform("totals", share_counted).alias("curve")
        )
    )


def assign_clusters(
    curves_df: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Add ``cluster_no`` using k-means, numbering clusters from fastest to slowest counting."""
    curves_df = stage(curves_df)
    features = {"features": array_to_vector(col("curve"))}
    distinct_curves_df = stage(curves_df.groupBy("curve").count()).withColumns(features)
    # KMeans fails unless initialization finds k distinct points, and each step may find only one.
    k = distinct_curves_df.limit(num_clusters).count()
    if k < 2:
        return curves_df.withColumn("cluster_no", lit(0))

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=k, initSteps=k - 1, weightCol="count", seed=seed, maxIter=50, tol=2e-3
        )
        return kmeans.fit(distinct_curves_df)

    models = run_concurrently(
        curves_df.sparkSession,
        [partial(fit_kmeans, seed) for seed in range(_NUM_INITS)],
    )
    model = min(models, key=lambda candidate: candidate.summary.trainingCost)
    centroid_sums = [centroid.sum() for centroid in model.clusterCenters()]
    fastest_first = sorted(
        range(len(centroid_sums)), key=lambda index: -centroid_sums[index]
    )
    cluster_no = array_position(lit(fastest_first), col("prediction")) - 1
    assigned_df = model.transform(curves_df.withColumns(features))
    return assigned_df.select(
        *curves_df.columns, cluster_no.cast("int").alias("cluster_no")
    )


def compute_cluster_means(
    clustered_df: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return the precinct count and ``mean_curve`` of each cluster."""
    daily_means = [avg(col("curve")[day]) for day in range(len(calendar.dates))]
    return clustered_df.groupBy("cluster_no").agg(
        count("*").alias("precincts"), array(*daily_means).alias("mean_curve")
    )


def with_centroid_distance(
    clustered_df: DataFrame, centroids_df: DataFrame
) -> DataFrame:
    """Replace each curve with its Euclidean ``distance`` from its cluster's centroid."""
    diffs = zip_with("curve", "mean_curve", lambda value, mean: value - mean)
    distance = aggregate(diffs, lit(0.0), lambda acc, diff: hypot(acc, diff))
    return match(clustered_df, centroids_df, "cluster_no").select(
        "precinct", "final_total", "cluster_no", distance.alias("distance")
    )
