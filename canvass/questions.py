"""Ad hoc feed queries that take plain arguments instead of a table of calls."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit

from canvass.election import CALENDAR, CANDIDATES, VOTE_COUNT_COLUMNS, Calendar
from canvass.functions.nulls import all_not_null
from canvass.functions.times import timestamp_ntz_literal
from canvass.functions.votes import sums
from canvass.operators import calls, captures, places, results, snapshots
from canvass.operators.readings import get_latest_counts


class FeedQueries:
    """Queries over one feed. Each returns a DataFrame, sorted where order matters.

    Candidates and categories are case-insensitive. An unknown one raises ``ValueError``, while an
    unknown precinct or timestamp simply matches no rows. Pass a feed from ``read_arranged`` to
    enable data skipping for single-precinct and single-capture queries, and one with collated
    names to match every spelling of a name.
    """

    def __init__(self, feed: DataFrame, calendar: Calendar = CALENDAR) -> None:
        self._feed = feed
        self._calendar = calendar

    def winner(self, precinct: str) -> DataFrame:
        """Return a precinct's winner, their vote percentage and the total votes."""
        return results.precinct_winners(places.filter_by_precinct(self._feed, precinct))

    def rank(self, precinct: str, *, in_county: bool = False) -> DataFrame:
        """Return a precinct's rank by total votes, overall or within its county."""
        ranked = results.rank_precincts(
            self._feed, within=["locality"] if in_county else []
        )
        return _filter_by_values(ranked, precinct=precinct)

    def history(self, precinct: str) -> DataFrame:
        """Return a precinct's vote counts in time order."""
        return (
            places.filter_by_precinct(self._feed, precinct)
            .select("ts", *VOTE_COUNT_COLUMNS)
            .orderBy("ts")
        )

    def first_above(self, threshold: int) -> DataFrame:
        """Return the first precinct whose total votes exceeded ``threshold``, and when."""
        above_df = self._feed.filter(
            all_not_null("ts") & (col("totalvotes") > threshold)
        )
        first_df = above_df.orderBy("ts", desc("totalvotes"), "precinct").limit(1)
        return first_df.select("precinct", "ts", "totalvotes")

    def precincts_won(self, candidate: str) -> DataFrame:
        """Return the precincts a candidate won, widest margin first."""
        name = _resolve_choice(candidate, CANDIDATES)
        return _filter_by_values(
            results.rank_wins(get_latest_counts(self._feed)), candidate=name
        ).orderBy("margin_rank")

    def precincts_won_count(self, candidate: str) -> DataFrame:
        """Count the precincts a candidate won."""
        name = _resolve_choice(candidate, CANDIDATES)
        return _filter_by_values(
            results.count_wins(get_latest_counts(self._feed)), candidate=name
        )

    def always_led(self, candidate: str) -> DataFrame:
        """Return the precincts where a candidate led in every row."""
        return _filter_by_values(
            results.find_always_led_precincts(self._feed),
            candidate=_resolve_choice(candidate, CANDIDATES),
        )

    def votes_over_time(self, candidate: str) -> DataFrame:
        """Return a candidate's total votes at each capture, in time order."""
        series = snapshots.candidate_series(
            snapshots.compute_snapshot_totals(self._feed)
        )
        return _filter_by_values(
            series, candidate=_resolve_choice(candidate, CANDIDATES)
        )

    def category_result(self, keyword: str) -> DataFrame:
        """Return the result across precincts whose name contains ``keyword``, e.g. ``Township``."""
        return results.category_results(self._feed, [keyword])

    def snapshot(self, ts: datetime) -> DataFrame:
        """Return all rows of the capture at ``ts``."""
        return captures.filter_by_timestamp(self._feed, ts)

    def snapshot_before(self, ts: datetime) -> DataFrame:
        """Return all rows of the latest capture strictly before ``ts``."""
        return calls.snapshot_before(
            self._feed, self._call(ts=timestamp_ntz_literal(ts))
        ).drop("calls")

    def total_at(self, ts: datetime) -> DataFrame:
        """Return the vote totals for the capture at ``ts``."""
        return self.snapshot(ts).agg(*sums(*VOTE_COUNT_COLUMNS))

    def fewest_votes_first(self, ts: datetime, category: str = "ALL") -> DataFrame:
        """Return a capture's precincts in ascending order of total or one candidate's votes."""
        column = calls.VOTE_CATEGORIES[_resolve_choice(category, calls.VOTE_CATEGORIES)]
        return self.snapshot(ts).select("precinct", column).orderBy(column, "precinct")

    def gain(self, ts: datetime) -> DataFrame:
        """Return votes added, seconds elapsed and votes/second from the prior capture to ``ts``."""
        return calls.gain_delta(
            self._feed, self._call(ts=timestamp_ntz_literal(ts))
        ).drop("call_id")

    def votes_added_on(self, day: date) -> DataFrame:
        """Return the votes added on ``day``, which must be in the calendar."""
        if day not in self._calendar.dates:
            raise ValueError(f"{day} is not a day of the count")
        result = calls.votes_per_day(
            self._feed, self._call(day_no=lit(day.day)), self._calendar
        )
        return result.select(*VOTE_COUNT_COLUMNS)

    def _call(self, **arguments: Column) -> DataFrame:
        return self._feed.sparkSession.range(1).toDF("call_id").withColumns(arguments)


def _filter_by_values(df: DataFrame, **values: object) -> DataFrame:
    for column, value in values.items():
        df = df.filter(col(column) == value)
    return df


def _resolve_choice(text: str, choices: Iterable[str]) -> str:
    choice_lookup = {choice.lower(): choice for choice in choices}
    if text.lower() not in choice_lookup:
        raise ValueError(
            f"expected one of {', '.join(choice_lookup.values())}, not {text!r}"
        )
    return choice_lookup[text.lower()]
