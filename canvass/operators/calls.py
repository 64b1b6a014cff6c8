"""Parameterized reports, evaluated in batch over a table of calls.

Each function takes the data and the calls for one report. Multi-row reports compute results once
per distinct argument, regardless of how many calls request it. If the data includes its layout
columns, unrequested precincts or captures are pruned from the scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    date_add,
    dayofmonth,
    explode,
    get,
    isnull,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from canvass.election import CALENDAR, CANDIDATES, VOTE_COUNT_COLUMNS, Calendar
from canvass.functions.names import match_choice, search_key
from canvass.functions.nulls import all_not_null
from canvass.operators import captures, places, snapshots
from canvass.operators.readings import RECENCY_ORDER, readings
from canvass.operators.results import winner_columns
from canvass.plans.joins import filter_groups_by_keys, match
from canvass.plans.ordered import (
    with_running_aggregates,
    get_max_row_per_key,
    number_block,
    with_rank,
)
from canvass.plans.staging import stage
from canvass.plans.timelines import GLOBAL_TIMELINE, Timelines
from canvass.sources.schemas import READING_KEY

# Maps each category that a snapshot can be sorted by to its vote count column.
VOTE_CATEGORIES = {"ALL": "totalvotes", **CANDIDATES}

INVALID_DAY_MESSAGE = "Day input incorrect"


def winner(feed: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the latest result for each call's precinct. Unknown precincts produce no row."""
    requested_precincts = calls.select("precinct").distinct()
    latest = filter_groups_by_keys(
        get_max_row_per_key(
            places.prune_by_precincts(feed, calls), ["precinct"], RECENCY_ORDER
        ),
        requested_precincts,
    )
    joined = match(calls.select("call_id", "precinct"), latest, "precinct", "inner")
    return joined.select("call_id", "precinct", "ts", *winner_columns())


def get_winner_by_normalized_name(feed: DataFrame, calls: DataFrame) -> DataFrame:
    """Like ``winner``, but match precinct names ignoring case and accents."""
    join_key = search_key("precinct").alias("key")
    latest_per_spelling = get_max_row_per_key(feed, ["precinct"], RECENCY_ORDER).select(
        join_key, *RECENCY_ORDER
    )
    latest = get_max_row_per_key(latest_per_spelling, ["key"], RECENCY_ORDER)
    joined = match(calls.select("call_id", join_key), latest, "key", "inner")
    return joined.select("call_id", "ts", *winner_columns())


def precinct_series(feed: DataFrame, calls: DataFrame) -> DataFrame:
    """Return all rows for each requested precinct, with their chronological rank as ``seq``."""
    requested_rows = match(
        places.prune_by_precincts(feed, calls),
        _stage_distinct_arguments(calls, "precinct"),
        "precinct",
        "left_semi",
    )
    row_counts = stage(requested_rows.groupBy(*READING_KEY).count())
    running_counts = Timelines.per("precinct", row_counts).earlier(
        row_counts, rows_before=(F.sum, col("count"))
    )
    seq = (zeroifnull("rows_before") + 1).alias("seq")
    return match(requested_rows, running_counts, READING_KEY, nulls_match=True).select(
        "precinct", seq, *RECENCY_ORDER
    )


def earliest_precinct(feed: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the earliest row whose total is strictly above each call's ``vote_count``.

    Timestamp ties are broken by total descending, then name ascending. The feed is reduced to the
    earliest row per total, and a single descending running minimum resolves every threshold.
    """
    # Bitwise NOT reverses the sort order of the totals and, unlike negation, cannot overflow.
    sort_key = struct(
        "ts", bitwise_not("totalvotes").alias("lack"), "precinct", "totalvotes"
    )
    earliest_per_total = (
        feed.filter(all_not_null("ts", "totalvotes"))
        .groupBy(col("totalvotes").alias("vote_count"))
        .agg(F.min(sort_key).alias("row"))
    )
    thresholds = calls.select("vote_count").distinct()
    is_threshold = isnull("row")
    with_running_min = with_running_aggregates(
        earliest_per_total.unionByName(thresholds, allowMissingColumns=True),
        {"first": (F.min, col("row"))},
        order=["vote_count", is_threshold],
        block=number_block("vote_count"),
        descending=True,
    )
    earliest_per_threshold = with_running_min.filter(
        is_threshold & all_not_null("first")
    ).select("vote_count", "first.precinct", "first.ts", "first.totalvotes")
    return match(
        calls.select("call_id", "vote_count"),
        earliest_per_threshold,
        "vote_count",
        "inner",
    )


def results_as_of(feed: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the precinct's latest reading at or before each call's timestamp, or nulls if none."""
    history = stage(
        filter_groups_by_keys(
            readings(places.prune_by_precincts(feed, calls)),
            _stage_distinct_arguments(calls, "precinct"),
        )
    )
    timelines = Timelines.per("precinct", history, calls)
    joined = timelines.as_of(calls.select("call_id", *READING_KEY), history, "last")
    return joined.select(
        "call_id",
        *READING_KEY,
        col("last.ts").alias("reading_ts"),
        *[f"last.{column}" for column in VOTE_COUNT_COLUMNS],
    )


def snapshot_at(feed: DataFrame, calls: DataFrame) -> DataFrame:
    """Return all rows of the requested snapshots."""
    requested_timestamps = _stage_distinct_arguments(calls, "ts")
    return match(
        captures.prune_by_timestamps(feed, requested_timestamps),
        requested_timestamps,
        "ts",
        "left_semi",
    )


def find_preceding_captures(feed: DataFrame, calls: DataFrame) -> DataFrame:
    """Return each ``call_id`` with the latest capture ``ts`` strictly before its timestamp."""
    capture_times = captures.get_candidate_prior_captures(feed, calls)
    joined = GLOBAL_TIMELINE.as_of(
        calls.select("call_id", "ts"), capture_times, "capture", strictly_before=True
    )
    return joined.select("call_id", "capture.ts")


def snapshot_before(feed: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the snapshots immediately before the requested times, with a ``calls`` count."""
    preceding_captures = stage(
        find_preceding_captures(feed, calls)
        .groupBy("ts")
        .agg(count("*").alias("calls"))
    )
    return match(
        captures.prune_by_timestamps(feed, preceding_captures),
        preceding_captures,
        "ts",
        "inner",
    )


def snapshot_total(feed: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the overall vote total at each call's timestamp, or null if no capture matches."""
    totals = snapshots.compute_snapshot_totals(
        captures.prune_by_timestamps(feed, calls)
    ).select("ts", "totalvotes")
    requested_totals = filter_groups_by_keys(totals, calls.select("ts").distinct())
    return match(calls.select("call_id", "ts"), requested_totals, "ts")


def gain_delta(feed: DataFrame, calls: DataFrame) -> DataFrame:
    """Compute each call's vote gain, elapsed seconds and votes per second since the prior snapshot.

    A timestamp with no matching capture still has elapsed seconds, but its gain is null.
    """
    totals_with_previous = snapshots.with_previous_total(
        snapshots.compute_snapshot_totals(feed)
    )
    is_exact_match = col("last.ts") == col("ts")
    latest_snapshot = struct("last.ts", "last.totalvotes")
    joined = GLOBAL_TIMELINE.as_of(
        calls.select("call_id", "ts"), stage(totals_with_previous), "last"
    ).withColumns(
        {
            "totalvotes": when(is_exact_match, col("last.totalvotes")),
            "previous": when(is_exact_match, col("last.previous")).otherwise(
                latest_snapshot
            ),
        }
    )
    rate_columns = snapshots.speed_columns()
    return joined.withColumns(rate_columns).select("call_id", "ts", *rate_columns)


def normalize_vote_category() -> Column:
    """Return the canonical spelling of a call's ``category``, or null if it is unrecognized."""
    return match_choice("category", VOTE_CATEGORIES)


def precincts_by_votes(feed: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the rows of each requested snapshot, ranked by ascending votes as ``position``."""
    valid_calls = calls.select(
        "ts", normalize_vote_category().alias("category")
    ).filter(all_not_null("category"))
    distinct_arguments = stage(valid_calls.distinct())
    votes = coalesce(
        *[when(col("category") == name, col(c)) for name, c in VOTE_CATEGORIES.items()]
    )
    joined = match(
        captures.prune_by_timestamps(feed, distinct_arguments),
        distinct_arguments,
        "ts",
        "inner",
    )
    precinct_votes = stage(
        joined.select("ts", "category", "precinct", votes.alias("votes"))
    )
    return with_rank(precinct_votes, "position", by="votes", within=["ts", "category"])


def resolve_day_date(calendar: Calendar) -> Column:
    """Return the calendar date whose day of month is the call's ``day_no``, or null if none."""
    dates = sequence(lit(calendar.opens.date()), lit(calendar.closes.date()))
    return get(F.filter(dates, lambda date: dayofmonth(date) == col("day_no")), 0)


def votes_per_day(
    feed: DataFrame, calls: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compute the votes added between the last snapshots of the previous day and each call's day.

    The opening day returns zero, and a day outside the calendar returns an error ``message``.
    Otherwise, a call produces no row if either day has no capture.
    """
    daily_snapshots = snapshots.daily_close(snapshots.compute_snapshot_totals(feed))
    # Each day's last snapshot is both its end value and the baseline for the next day.
    is_day_end = col("date") == col("close_date")
    daily_deltas = (
        daily_snapshots.withColumn(
            "date", explode(array("close_date", date_add("close_date", 1)))
        )
        .groupBy("date")
        .agg(
            count("*").alias("closes"),
            *[
                (max_by(c, is_day_end) - min_by(c, is_day_end)).alias(c)
                for c in VOTE_COUNT_COLUMNS
            ],
        )
    )
    dated_calls = calls.filter(all_not_null("day_no")).withColumn(
        "date", resolve_day_date(calendar)
    )
    is_opening_day = col("date") == calendar.opens.date()
    is_invalid_day = isnull("date")
    return (
        match(dated_calls.select("call_id", "day_no", "date"), daily_deltas, "date")
        .filter(is_opening_day | is_invalid_day | (col("closes") == 2))
        .select(
            "call_id",
            "day_no",
            *[
                when(is_opening_day, 0).otherwise(col(column)).alias(column)
                for column in (*CANDIDATES.values(), "totalvotes")
            ],
            when(is_invalid_day, INVALID_DAY_MESSAGE).alias("message"),
        )
    )


def lookup_precinct(precincts: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the stored row for each call's precinct."""
    pruned_precincts = places.prune_by_precincts(precincts, calls)
    return match(
        calls.select("call_id", "precinct"), pruned_precincts, "precinct", "inner"
    )


def lookup_fact(facts: DataFrame, calls: DataFrame) -> DataFrame:
    """Return all stored readings that match each call's precinct and timestamp."""
    pruned_facts = places.prune_by_precincts(facts, calls)
    return match(
        calls.select("call_id", *READING_KEY), pruned_facts, READING_KEY, "inner"
    )


def _stage_distinct_arguments(calls: DataFrame, column: str) -> DataFrame:
    """Stage the distinct arguments so that a small set can be joined without shuffling the feed."""
    return stage(calls.select(column).distinct())
