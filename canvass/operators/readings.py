"""Base views of the raw feed used by most reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    max_by,
    rank,
    spark_partition_id,
    xxhash64,
)

from canvass.election import VOTE_COUNT_COLUMNS
from canvass.functions.names import binary_collated_column
from canvass.functions.nulls import all_not_null
from canvass.plans.joins import match
from canvass.plans.ordered import get_max_row_per_key
from canvass.plans.skew import NUM_LANES, build_bloom_predicate, scan_parts
from canvass.plans.staging import stage
from canvass.sources.schemas import LANE, LAYOUT_COLUMNS, READING_KEY

# Sort order for picking the most recent row: by timestamp, with ties broken by vote counts.
RECENCY_ORDER = ("ts", *VOTE_COUNT_COLUMNS)


def get_complete_rows(feed: DataFrame, *required_columns: str) -> DataFrame:
    """Return rows with no nulls in the precinct, timestamp, vote counts or ``required_columns``."""
    return feed.filter(
        all_not_null(*READING_KEY, *VOTE_COUNT_COLUMNS, *required_columns)
    )


def readings(feed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the complete row with the highest counts for each precinct and timestamp.

    ``extra_columns`` lists additional columns to keep.
    """
    return get_max_row_per_key(
        get_complete_rows(feed),
        ["ts", "precinct"],
        [*VOTE_COUNT_COLUMNS, *extra_columns],
    )


def get_latest_readings(feed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest of each precinct's ``readings``."""
    return get_max_row_per_key(
        get_complete_rows(feed), ["precinct"], [*RECENCY_ORDER, *extra_columns]
    )


def get_latest_rows(feed: DataFrame) -> DataFrame:
    """Return all rows at each precinct's latest timestamp, including ties and duplicates.

    Null timestamps count as earliest, and null precincts form one group.

    Rows are first reduced to the latest per lane; a hot key spans several lanes. This needs no
    shuffle if the feed is bucketed by precinct and read with its layout. Otherwise, each scan task
    emits only its own latest rows. If there are too many tasks for that to help,
    ``_prefilter_latest_rows`` runs first.
    """
    columns = [column for column in feed.columns if column not in LAYOUT_COLUMNS]
    if LANE not in feed.columns:
        prefiltered = (
            feed if scan_parts(feed) <= NUM_LANES else _prefilter_latest_rows(feed)
        )
        lane = xxhash64("precinct", "locality", spark_partition_id() % NUM_LANES)
        feed = prefiltered.withColumn(LANE, lane)
    # The lane is also the first sort key, because sorting names with a common prefix is slow.
    newest_first = Window.partitionBy(
        LANE, binary_collated_column(feed, "precinct")
    ).orderBy(desc("ts"))
    ranked = feed.withColumn("_rank", rank().over(newest_first))
    latest_per_lane = stage(ranked.filter(col("_rank") == 1).select(*columns))
    latest_timestamps = latest_per_lane.groupBy("precinct").agg(F.max("ts").alias("ts"))
    return match(
        latest_per_lane, latest_timestamps, READING_KEY, "left_semi", nulls_match=True
    )


def get_latest_counts(feed: DataFrame) -> DataFrame:
    """Like ``get_latest_rows``, but read only the precinct, county, timestamp and vote counts."""
    return get_latest_rows(
        feed.select("precinct", "locality", *RECENCY_ORDER, *{LANE} & set(feed.columns))
    )


def _prefilter_latest_rows(feed: DataFrame) -> DataFrame:
    """Return the latest rows plus a few false positives, shuffling only hashes and timestamps.

    Most precincts share the same latest timestamp, so all rows at that timestamp are kept and only
    the other precincts go into the Bloom filter. Names are identified by 96 bits of hash, so
    collisions are negligible even with ten billion names.
    """
    hashed = feed.withColumns(
        {"_long": xxhash64("precinct"), "_short": F.hash("precinct")}
    )
    latest_timestamps = stage(
        hashed.groupBy("_long", "_short").agg(F.max("ts").alias("ts"))
    )
    mode_row = (
        latest_timestamps.groupBy("ts")
        .count()
        .agg(max_by("ts", "count").cast("string"))
        .first()
    )
    matches_mode = col("ts").eqNullSafe(lit(mode_row[0]).cast("timestamp_ntz"))
    matches_bloom = build_bloom_predicate(
        latest_timestamps.filter(~matches_mode), ["_long", "ts"]
    )
    return hashed.filter(matches_mode | matches_bloom).select(*feed.columns)
