"""Out-of-fold predictions: every row is scored by a model that was not trained on it."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from canvass.concurrency import run_concurrently
from canvass.plans.staging import stage

NUM_FOLDS = 4


def cross_fit(
    examples_df: DataFrame,
    estimator: Estimator,
    *,
    key: str,
    features: Sequence[str],
    output: Column,
    prior: float,
) -> DataFrame:
    """Add ``estimate``: the ``output`` of a model fitted to the ``label`` of the other folds.

    Folds are assigned by hashing ``key``. If the training folds contain only one distinct label,
    that label is the estimate. If they are empty, the estimate is ``prior``.
    """
    folds_df = stage(examples_df.withColumn("fold", pmod(xxhash64(key), NUM_FOLDS)))
    features_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(folds_df)
    label_ranges = (
        folds_df.groupBy("fold").agg(F.min("label"), F.max("label")).take(NUM_FOLDS)
    )

    def score_fold(fold: int) -> DataFrame:
        held_out_df = features_df.filter(col("fold") == fold)
        labels = {
            label
            for other_fold, *bounds in label_ranges
            if other_fold != fold
            for label in bounds
        }
        if len(labels) < 2:
            constant = lit(max(labels, default=prior))
            return held_out_df.select(*examples_df.columns, constant.alias("estimate"))
        model = estimator.copy().fit(features_df.filter(col("fold") != fold))
        return model.transform(held_out_df).select(
            *examples_df.columns, output.alias("estimate")
        )

    scored_dfs = run_concurrently(
        examples_df.sparkSession,
        [partial(score_fold, fold) for fold in range(NUM_FOLDS)],
    )
    return reduce(DataFrame.union, scored_dfs)
