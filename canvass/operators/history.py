"""Time series analysis of each precinct's vote counts.

Every operator first deduplicates the feed to one row per precinct and capture, so window partitions
do not grow with the number of duplicate rows for a precinct.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    least,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from canvass.election import VOTE_COUNT_COLUMNS, PRECINCT_TIE
from canvass.functions.nulls import all_not_null
from canvass.functions.rules import has_area
from canvass.functions.votes import leader, margin, as_long
from canvass.operators.readings import readings
from canvass.operators.snapshots import get_capture_times
from canvass.plans.joins import match
from canvass.plans.ordered import get_max_row_per_key, time_block, with_rank
from canvass.plans.staging import stage
from canvass.plans.timelines import GLOBAL_TIMELINE, Timelines
from canvass.sources.schemas import ATTRIBUTE_COLUMNS, READING_KEY

# Maps each vote count column to the column holding its delta from the previous reading.
GAIN_COLUMNS = {
    "totalvotes": "total_gain",
    "amber": "amber_gain",
    "cobalt": "cobalt_gain",
}

# Minimum increase that can be classified as a spike, regardless of how low the baseline is.
MIN_SPIKE = 50


def compute_vote_increments(feed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each precinct's vote deltas for readings where a count changed, starting from zero."""
    deltas = _steps(feed, *extra_columns)
    has_changed = greatest(*map(F.abs, GAIN_COLUMNS.values())) > 0
    return deltas.filter(has_changed).select(
        *READING_KEY, "prev_ts", *GAIN_COLUMNS.values(), *extra_columns
    )


def find_counter_decreases(readings_with_previous: DataFrame) -> DataFrame:
    """Return one row for each vote count that decreased from the ``previous`` reading."""
    counter_structs = [
        struct(
            lit(column).alias("counter_name"),
            col("previous.ts").alias("prev_ts"),
            col(f"previous.{column}").alias("prev_votes"),
            col(column).alias("votes"),
        )
        for column in VOTE_COUNT_COLUMNS
    ]
    unpivoted = readings_with_previous.select(
        *READING_KEY, inline(array(*counter_structs))
    )
    return unpivoted.filter(col("votes") < col("prev_votes"))


def classify_decreases(feed: DataFrame) -> DataFrame:
    """Label each reading where a count decreased with its likely ``cause``, using the first match.

    - ``placeholder``: a count is negative.
    - ``reset``: all counts are zero.
    - ``swap``: no count would have decreased if the two candidates' counts were swapped.
    - ``spike``: the decrease reverts most of the last change, which had at least doubled a count.
    - ``revision``: any other decrease.

    Unchanged readings are skipped, and every count starts from zero.
    """
    timelines = Timelines.per("precinct", feed)

    def compute_deltas(*columns: str) -> list[Column]:
        """Subtract the previous reading's three vote counts from ``columns``, by position."""
        return [
            as_long(current) - col("previous")[previous]
            for current, previous in zip(columns, VOTE_COUNT_COLUMNS)
        ]

    def reverts_spike(column: str) -> Column:
        peak = as_long(f"previous.{column}")
        baseline = zeroifnull(f"last_change.previous.{column}")
        increase = peak - baseline
        return (increase >= greatest(baseline, lit(MIN_SPIKE))) & (
            2 * (peak - col(column)) > increase
        )

    cause = (
        when(least(*VOTE_COUNT_COLUMNS) < 0, "placeholder")
        .when(greatest(*VOTE_COUNT_COLUMNS) == 0, "reset")
        .when(least(*compute_deltas("totalvotes", "cobalt", "amber")) >= 0, "swap")
        .when(greatest(*map(reverts_spike, VOTE_COUNT_COLUMNS)), "spike")
        .otherwise("revision")
    )
    has_changed = isnull("previous") | (
        greatest(*map(F.abs, compute_deltas(*VOTE_COUNT_COLUMNS))) > 0
    )
    changes = timelines.with_previous(readings(feed), *VOTE_COUNT_COLUMNS).filter(
        has_changed
    )
    max_decrease = -least(*compute_deltas(*VOTE_COUNT_COLUMNS))
    return (
        timelines.with_previous(changes, "previous", name="last_change")
        .filter(max_decrease > 0)
        .select(*READING_KEY, max_decrease.alias("largest_fall"), cause.alias("cause"))
    )


def carried_forward_totals(feed: DataFrame) -> DataFrame:
    """Compute overall totals per capture, forward-filling missing precincts from their last reading.

    Totals are cumulative sums of the deltas, which avoids a precinct-by-capture cross join.
    """
    capture_deltas = (
        _steps(feed)
        .groupBy("ts")
        .agg(
            *[
                F.sum(gain_column).alias(column)
                for column, gain_column in GAIN_COLUMNS.items()
            ],
            count_if(isnull("prev_ts")).alias("precincts"),
            count("*").alias("present"),
        )
    )
    cumulative_columns = [*VOTE_COUNT_COLUMNS, "precincts"]
    prior_sums = {f"earlier_{name}": (F.sum, col(name)) for name in cumulative_columns}
    return (
        GLOBAL_TIMELINE.earlier(stage(capture_deltas), **prior_sums)
        .withColumns(
            {
                name: col(name) + zeroifnull(f"earlier_{name}")
                for name in cumulative_columns
            }
        )
        .select(
            "ts",
            *cumulative_columns,
            (col("precincts") - col("present")).alias("carried"),
        )
    )


def find_drop_episodes(feed: DataFrame) -> DataFrame:
    """Find each run of consecutive readings whose total is below the precinct's earlier peak."""
    timelines = Timelines.per("precinct", feed)
    # The timestamp of the latest reading at the peak identifies each episode.
    peak_aggregate = (F.max, struct("totalvotes", "ts"))
    readings_with_peak = timelines.earlier(
        timelines.with_next(readings(feed), "ts"), summit=peak_aggregate
    )
    return (
        readings_with_peak.filter(col("totalvotes") < col("summit.totalvotes"))
        .groupBy("precinct", col("summit.ts").alias("summit_ts"))
        .agg(
            F.min("ts").alias("start_ts"),
            count("*").alias("readings"),
            F.max("summit.totalvotes").alias("peak"),
            F.max(as_long("summit.totalvotes") - col("totalvotes")).alias("max_lost"),
            max_by("next_ts", "ts").alias("recovered_ts"),
        )
        .drop("summit_ts")
    )


def reporting_gaps(feed: DataFrame) -> DataFrame:
    """Find each run of consecutive captures that a precinct missed after it first reported.

    Captures are numbered sequentially, and a gap is a jump in a precinct's capture numbers.
    """
    numbered_captures = stage(
        with_rank(get_capture_times(feed), "capture", by="ts", block=time_block)
    )
    reading_keys = feed.filter(all_not_null("precinct")).select(*READING_KEY).distinct()
    next_capture = col("next_capture")
    gaps = (
        Timelines.per("precinct", numbered_captures)
        .with_next(match(reading_keys, numbered_captures, "ts", "inner"), "capture")
        .select(
            "precinct",
            (col("capture") + 1).alias("first"),
            coalesce(next_capture - 1, lit(numbered_captures.count())).alias("last"),
            next_capture.isNotNull().alias("resumed"),
        )
        .withColumn("missed", col("last") - col("first") + 1)
        .filter(col("missed") > 0)
    )
    for boundary in ("first", "last"):
        gaps = match(
            gaps,
            numbered_captures.withColumnRenamed("ts", f"{boundary}_missed"),
            {boundary: "capture"},
        )
    return gaps.select("precinct", "first_missed", "last_missed", "missed", "resumed")


def counting_milestones(feed: DataFrame) -> DataFrame:
    """Compute when each precinct reached 50% and 90% of its votes, and when its leader became final."""
    vote_margin = margin()
    reading = struct("ts", "totalvotes")
    with_lookahead = Timelines.per("precinct", feed).later(
        readings(feed),
        final=(F.max, reading),
        lowest=(F.min, vote_margin),
        highest=(F.max, vote_margin),
    )
    annotated = with_lookahead.withColumns(
        {
            "final_total": coalesce("final.totalvotes", "totalvotes"),
            "settled": (least(vote_margin, "lowest") > 0)
            | (greatest(vote_margin, "highest") < 0),
        }
    )

    def find_earliest_ts(condition: Column) -> Column:
        return F.min(when(condition, col("ts")))

    def has_reached(percent: int) -> Column:
        return as_long("totalvotes") * 100 >= as_long("final_total") * percent

    return (
        annotated.filter(col("final_total") > 0)
        .groupBy("precinct", "final_total")
        .agg(
            find_earliest_ts(has_reached(50)).alias("half_ts"),
            find_earliest_ts(has_reached(90)).alias("ninety_ts"),
            leader(max_by(vote_margin, "ts"), PRECINCT_TIE).alias("winner"),
            find_earliest_ts(col("settled")).alias("decided_ts"),
        )
    )


def build_count_periods(feed: DataFrame) -> DataFrame:
    """Build one row per period in which a precinct's vote counts were unchanged."""
    periods = _collapse_into_periods(
        readings(feed), VOTE_COUNT_COLUMNS, Timelines.per("precinct", feed)
    )
    return periods.select(
        "precinct", "valid_from", "valid_to", *VOTE_COUNT_COLUMNS, "readings"
    )


def build_attribute_versions(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each precinct's area, county and state."""
    rows_with_area = feed.filter(all_not_null(*READING_KEY) & has_area())
    locations = get_max_row_per_key(
        rows_with_area, ["ts", "precinct"], ATTRIBUTE_COLUMNS
    )
    periods = _collapse_into_periods(
        locations, ATTRIBUTE_COLUMNS, Timelines.per("precinct", feed)
    )
    return periods.select(
        "precinct", "version_no", *ATTRIBUTE_COLUMNS, "valid_from", "valid_to"
    )


def _steps(feed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return every reading with ``prev_ts`` and its deltas from the previous reading."""
    readings_with_previous = Timelines.per("precinct", feed).with_previous(
        readings(feed, *extra_columns), *VOTE_COUNT_COLUMNS
    )
    deltas = {
        gain_column: as_long(c) - zeroifnull(f"previous.{c}")
        for c, gain_column in GAIN_COLUMNS.items()
    }
    return readings_with_previous.withColumns({"prev_ts": col("previous.ts"), **deltas})


def _collapse_into_periods(
    history: DataFrame, columns: Sequence[str], timelines: Timelines
) -> DataFrame:
    """Collapse each precinct's consecutive rows with equal ``columns`` into one row per run."""
    with_neighbors = timelines.with_previous(
        timelines.with_next(history, "ts"), *columns
    )
    is_unchanged = struct(*columns) == struct(
        *[f"previous.{column}" for column in columns]
    )
    run_start_flag = (isnull("previous") | ~is_unchanged).cast("long")
    version_no = (zeroifnull("runs_before") + run_start_flag).alias("version_no")
    return (
        timelines.earlier(with_neighbors, runs_before=(F.sum, run_start_flag))
        .groupBy("precinct", version_no, *columns)
        .agg(
            F.min("ts").alias("valid_from"),
            max_by("next_ts", "ts").alias("valid_to"),
            count("*").alias("readings"),
        )
    )
