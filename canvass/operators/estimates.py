"""Approximate aggregates from fixed-size sketches, for when exact results do not justify a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    size,
    struct,
    to_date,
    xxhash64,
)

from canvass.functions.names import is_collated
from canvass.functions.nulls import all_not_null
from canvass.functions.votes import margin
from canvass.operators.readings import get_latest_readings
from canvass.plans.staging import stage

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000

# Percentile ranks are reported in increments of 1 / _NUM_QUANTILES.
_NUM_QUANTILES = 200

TURNOUT_PERCENTILES = (10, 50, 90, 99)


def estimate_reporting_precincts(feed: DataFrame) -> DataFrame:
    """Estimate the distinct count of precincts with votes, per county and day and for all subtotals.

    HyperLogLog sketches are built once per county and day, then merged for the subtotals.
    """
    # The prefix stops the sketch from ignoring empty names. Only the sketch can hash collated ones.
    prefixed_name = concat(lit("#"), "precinct")
    sketch_input = (
        prefixed_name if is_collated(feed, "precinct") else xxhash64("precinct")
    )
    sketch = hll_sketch_agg(sketch_input, _HLL_PRECISION)
    return (
        feed.filter(
            all_not_null("locality", "precinct", "ts") & (col("totalvotes") > 0)
        )
        .groupBy("locality", to_date("ts").alias("report_date"))
        .agg(sketch.alias("sketch"))
        .cube("locality", "report_date")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("precincts"))
        .filter(col("precincts") > 0)
    )


def estimate_turnout_quantiles(feed: DataFrame) -> DataFrame:
    """Compute the row count and approximate percentiles of total votes for each snapshot."""
    fractions = [percentile / 100 for percentile in TURNOUT_PERCENTILES]
    quantiles = percentile_approx("totalvotes", fractions, _QUANTILE_ACCURACY)
    return (
        feed.filter(all_not_null("ts", "totalvotes"))
        .groupBy("ts")
        .agg(
            count("*").alias("row_count"),
            *[
                quantiles[index].alias(f"p{p}")
                for index, p in enumerate(TURNOUT_PERCENTILES)
            ],
        )
    )


def estimate_precinct_percentiles(feed: DataFrame) -> DataFrame:
    """Estimate each precinct's percentile rank by total votes and by margin.

    The rank is the fraction of precincts with a lower value, accurate to within 0.01. Values are
    compared against a fixed number of quantile boundaries to avoid a sort.
    """
    latest = stage(
        get_latest_readings(feed).select(
            "precinct", "totalvotes", margin().alias("margin")
        )
    )
    fractions = ", ".join(
        f"{step / _NUM_QUANTILES}D" for step in range(1, _NUM_QUANTILES)
    )

    def estimate_boundaries(column: str) -> Column:
        quantiles = percentile_approx(
            column, expr(f"array({fractions})"), _QUANTILE_ACCURACY
        )
        return quantiles.alias(column)

    def estimate_percentile_rank(column: str) -> Column:
        return (
            size(F.filter(f"cuts.{column}", lambda boundary: boundary < col(column)))
            / _NUM_QUANTILES
        )

    boundaries = latest.agg(
        struct(estimate_boundaries("totalvotes"), estimate_boundaries("margin"))
    ).scalar()
    percentile_ranks = {
        "size_share": estimate_percentile_rank("totalvotes"),
        "margin_share": estimate_percentile_rank("margin"),
    }
    return (
        latest.withColumn("cuts", boundaries).withColumns(percentile_ranks).drop("cuts")
    )
