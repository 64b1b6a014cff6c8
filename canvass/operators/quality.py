"""Data quality checks on the raw feed, and the rows that violate them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    size,
    struct,
    when,
)

from canvass.election import CALENDAR, VOTE_COUNT_COLUMNS, Calendar
from canvass.functions.nulls import all_not_null
from canvass.functions.rules import other_votes, row_quality_checks
from canvass.functions.times import timestamp_ntz_literal, seconds_between
from canvass.functions.votes import sum_or_zero
from canvass.plans.joins import with_match_flag, semi_join, match
from canvass.plans.skew import build_bloom_predicate
from canvass.plans.staging import stage
from canvass.sources.schemas import READING_KEY


def get_violated_rules(calendar: Calendar = CALENDAR) -> Column:
    """Return an array column with the names of the rules that each row violates."""
    rule_names = [
        when(is_violated, name)
        for name, is_violated in row_quality_checks(calendar).items()
    ]
    return array_compact(array(*rule_names))


def get_invalid_rows(feed: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Return the rows that violate at least one rule."""
    return feed.filter(_is_invalid(calendar))


def get_valid_rows(feed: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Return the rows that violate no rules."""
    return feed.filter(~_is_invalid(calendar))


def build_alerts(feed: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Return one alert per feed row and violated rule, identified by ``rule_name``."""
    rule_name = explode(get_violated_rules(calendar)).alias("rule_name")
    return get_invalid_rows(feed, calendar).select(rule_name, "*")


def two_party_rows(feed: DataFrame) -> DataFrame:
    """Return the vote counts of rows in which every vote went to one of the two candidates."""
    return feed.filter(other_votes() == 0).select(*VOTE_COUNT_COLUMNS)


def run_quality_checks(feed: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Run the three quality checks in a single pass and return one row per check.

    ``totals`` and ``time_range`` are row-level checks that pass on an empty feed. ``monotonic``
    checks that no count is lower after the pivot than before it. It examines precincts with rows on
    both sides of the pivot, and fails if there are none, since nothing could be verified.
    """
    row_checks = row_quality_checks(calendar)
    violation_counts = [
        count_if(is_violated).alias(name) for name, is_violated in row_checks.items()
    ]
    precinct_stats = _compare_across_pivot(
        feed, calendar, count("*").alias("rows"), *violation_counts
    )

    def build_result(
        name: str, examined: Column, violations: Column, min_examined: int = 0
    ) -> Column:
        passed = (violations == 0) & (examined >= min_examined)
        return struct(
            lit(name).alias("check_name"),
            when(passed, "TRUE").otherwise("FALSE").alias("status"),
            examined.alias("examined"),
            violations.alias("violations"),
        )

    results = array(
        *(
            build_result(name, sum_or_zero("rows"), sum_or_zero(name))
            for name in row_checks
        ),
        build_result(
            "monotonic", count("falls"), count_if(size("falls") > 0), min_examined=1
        ),
    )
    return precinct_stats.agg(results.alias("checks")).select(inline("checks"))


def monotonic_violations(feed: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Return each precinct and counter failing ``monotonic``, with its max before and min after."""
    return _compare_across_pivot(feed, calendar).select("precinct", inline("falls"))


def late_deliveries(feed: DataFrame) -> DataFrame:
    """Return the number of late-arriving rows and the maximum delay for each county.

    A file's delivery time is the latest timestamp in it. Rows with an earlier timestamp are late.
    """
    timestamped = feed.filter(all_not_null("ts", "filestamp"))
    row_counts = stage(timestamped.groupBy("locality", "filestamp", "ts").count())
    delivery_times = row_counts.groupBy("filestamp").agg(F.max("ts").alias("delivered"))
    late_rows = when(col("ts") < col("delivered"), col("count"))
    return (
        match(row_counts, delivery_times, "filestamp")
        .groupBy("locality")
        .agg(
            F.sum("count").alias("row_count"),
            sum_or_zero(late_rows).alias("late_rows"),
            F.max(seconds_between("ts", "delivered")).alias("max_delay_seconds"),
        )
    )


def unbacked_facts(facts: DataFrame, feed: DataFrame) -> DataFrame:
    """Return stored readings whose counts match no feed row, with their row count as ``copies``.

    ``finding`` is ``differs`` if the feed has other counts for that precinct and timestamp, and
    ``not_in_feed`` if it has none. Facts with a null precinct or timestamp cannot be checked.
    """
    compare_columns = [*READING_KEY, *VOTE_COUNT_COLUMNS]
    stored_readings = (
        facts.filter(all_not_null(*READING_KEY))
        .groupBy(*compare_columns)
        .agg(count("*").alias("copies"))
    )
    prefiltered = feed.filter(build_bloom_predicate(facts, READING_KEY)).select(
        *compare_columns
    )
    feed_readings = stage(semi_join(prefiltered.distinct(), facts, READING_KEY))
    unmatched = match(
        stored_readings, feed_readings, compare_columns, "left_anti", nulls_match=True
    )
    finding = when(col("in_feed"), "differs").otherwise("not_in_feed").alias("finding")
    flagged = with_match_flag(unmatched, feed_readings, READING_KEY, "in_feed")
    return flagged.select(*compare_columns, "copies", finding)


def _is_invalid(calendar: Calendar) -> Column:
    """Return whether a row violates any rule. Never null, as ``greatest`` skips null results."""
    return greatest(*row_quality_checks(calendar).values(), lit(False))


def _compare_across_pivot(
    feed: DataFrame, calendar: Calendar, *extra_aggs: Column
) -> DataFrame:
    """Compare each precinct's counts before and after the pivot, and compute ``extra_aggs``.

    ``falls`` lists the counters that decrease or are missing on either side. It is null unless the
    precinct is non-null and has rows on both sides.
    """
    is_before = col("ts") < timestamp_ntz_literal(calendar.pivot)
    is_after = col("ts") > timestamp_ntz_literal(calendar.pivot)
    extremes = [
        struct(
            lit(counter).alias("counter_name"),
            F.max(when(is_before, col(counter))).alias("max_before"),
            F.min(when(is_after, col(counter))).alias("min_after"),
        )
        for counter in VOTE_COUNT_COLUMNS
    ]
    violations = F.filter(
        "extremes", lambda e: coalesce(e.max_before > e.min_after, lit(True))
    )
    spans_pivot = (bool_or(is_before) & bool_or(is_after)).alias("on_both_sides")
    precinct_stats = feed.groupBy("precinct").agg(
        spans_pivot, array(*extremes).alias("extremes"), *extra_aggs
    )
    return precinct_stats.withColumn(
        "falls", when(all_not_null("precinct") & col("on_both_sides"), violations)
    )
