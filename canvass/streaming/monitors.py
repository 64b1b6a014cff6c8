"""Streaming queries that incrementally maintain vote count reports.

Each function writes its stream to ``output`` and returns the current report. All state is built
from sum, min and max aggregates, so results are independent of batch boundaries and arrival order.
The exception is the spelling of collated names: ``standardize_to_first_spelling`` keeps the first
one seen.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    make_interval,
    session_window,
    struct,
    window,
)

from canvass.concurrency import run_concurrently
from canvass.election import VOTE_COUNT_COLUMNS, PRECINCT_TIE
from canvass.functions.names import (
    with_binary_collation,
    with_collation,
    get_collation,
    is_collated,
)
from canvass.functions.nulls import all_not_null
from canvass.functions.times import epoch_micros
from canvass.functions.votes import leader, margin, sums, as_long
from canvass.operators.history import find_counter_decreases
from canvass.operators.readings import (
    RECENCY_ORDER,
    get_complete_rows,
    get_latest_readings,
    readings,
)
from canvass.operators.snapshots import speed_columns
from canvass.plans.joins import anti_join, semi_join, match
from canvass.plans.timelines import GLOBAL_TIMELINE, Timelines
from canvass.sources.storage import Folder
from canvass.streaming.names import standardize_to_first_spelling
from canvass.streaming.pace import Pace, run_stream
from canvass.streaming.sinks import (
    AppendOnlyTable,
    KeyedLog,
    KeyedTable,
    VersionedTable,
)

ACTIVITY_WINDOW = "6 hours"
SESSION_GAP = "2 hours"


def maintain_latest_results(feed: DataFrame, output: Folder, pace: Pace) -> DataFrame:
    """Maintain ``results``: latest counts, winner, first timestamp and peak total per precinct."""
    results = KeyedTable(output, "results", ["precinct"], pace.buckets)

    def aggregate_by_precinct(df: DataFrame) -> DataFrame:
        aggregated = df.groupBy("precinct").agg(
            F.max(struct(*RECENCY_ORDER)).alias("newest"),
            F.min("first_ts").alias("first_ts"),
            F.max("peak_total").alias("peak_total"),
        )
        return aggregated.select(
            "precinct",
            "newest.*",
            leader(margin("newest.amber", "newest.cobalt"), PRECINCT_TIE).alias(
                "winner"
            ),
            "first_ts",
            "peak_total",
        )

    initial_aggregates = {"first_ts": col("ts"), "peak_total": col("totalvotes")}
    rows = get_complete_rows(feed).withColumns(initial_aggregates)
    _run_per_precinct(
        rows, aggregate_by_precinct, results, results.upsert, output, pace
    )
    return results.read()


def maintain_county_standings(feed: DataFrame, output: Folder, pace: Pace) -> DataFrame:
    """Maintain ``standings``: county totals over the ``current`` row of each precinct.

    Each batch subtracts a changed precinct's old row from its county's totals and adds the new row.
    """
    arrivals = VersionedTable(output, "arrivals")
    current = KeyedTable(output, "current", ["precinct"], pace.buckets)
    standings = KeyedTable(output, "standings", ["locality"], pace.buckets)
    metrics = {
        "precincts": lit(1),
        **{counter: col(counter) for counter in VOTE_COUNT_COLUMNS},
        "amber_leads": margin() > 0,
        "cobalt_leads": margin() < 0,
    }

    def to_deltas(df: DataFrame, sign: int) -> DataFrame:
        delta_columns = [
            (sign * metric.cast("long")).alias(name) for name, metric in metrics.items()
        ]
        return df.select("locality", *delta_columns)

    def write_batch(rows: DataFrame, batch_id: int) -> None:
        rows = arrivals.replace(rows, batch_id)
        precinct_buckets = current.buckets_of(rows)
        deltas = to_deltas(rows, 1)
        if (previous := current.before(batch_id, precinct_buckets)) is not None:
            replaced = semi_join(previous, rows, "precinct", unique=True)
            deltas = deltas.union(to_deltas(replaced, -1))
            rows = anti_join(previous, rows, "precinct", unique=True).unionByName(rows)
        county_buckets = standings.buckets_of(deltas)
        if (totals := standings.before(batch_id, county_buckets)) is not None:
            deltas = deltas.unionByName(totals)
        totals = (
            deltas.groupBy("locality").agg(*sums(*metrics)).filter(col("precincts") > 0)
        )
        updates = [
            lambda: current.rewrite(rows, batch_id, precinct_buckets),
            lambda: standings.rewrite(totals, batch_id, county_buckets),
        ]
        run_concurrently(output.spark, updates)

    with_locality = feed.filter(all_not_null("locality"))
    _run_per_precinct(
        with_locality,
        lambda rows: get_latest_readings(rows, "locality"),
        current,
        write_batch,
        output,
        pace,
    )
    return standings.read()


def maintain_snapshot_totals(feed: DataFrame, output: Folder, pace: Pace) -> DataFrame:
    """Maintain ``totals``: the row count, vote sums and gain of each snapshot.

    A late row also changes the gain of the next snapshot, so every batch recomputes all gains.
    """
    sums_table = VersionedTable(output, "sums")
    totals_table = VersionedTable(output, "totals")

    def write_batch(rows: DataFrame, batch_id: int) -> None:
        stored = sums_table.replace(rows, batch_id)
        lagged = GLOBAL_TIMELINE.with_previous(stored, "totalvotes")
        gain = speed_columns()["gain"].alias("gain")
        totals_table.replace(lagged.select(*stored.columns, gain), batch_id)

    snapshots = feed.filter(all_not_null("ts")).groupBy("ts")
    snapshot_sums = snapshots.agg(
        count("*").alias("row_count"), *sums(*VOTE_COUNT_COLUMNS)
    )
    run_stream(snapshot_sums, "complete", write_batch, output, pace)
    return totals_table.read()


def maintain_reporting_sessions(
    feed: DataFrame, output: Folder, pace: Pace
) -> DataFrame:
    """Maintain ``sessions``: session windows per county, split at gaps longer than ``SESSION_GAP``.

    Streaming state is keyed by exact spelling. Sessions whose names are equal under the collation
    are merged on write.
    """
    sessions = VersionedTable(output, "sessions")
    per_spelling = VersionedTable(output, "per_spelling")

    def sessionize(spans: DataFrame, gap_duration: Column | str) -> DataFrame:
        windows = spans.groupBy("locality", session_window("first_ts", gap_duration))
        bounds = F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
        return windows.agg(*bounds, *sums("row_count")).drop("session_window")

    def write_batch(rows: DataFrame, batch_id: int) -> None:
        if is_collated(feed, "locality"):
            unmerged = with_collation(
                per_spelling.replace(rows, batch_id), get_collation(feed, "locality")
            )
            spans = standardize_to_first_spelling(unmerged, output, batch_id)
            duration_micros = (epoch_micros("last_ts") - epoch_micros("first_ts")).cast(
                "decimal(18, 0)"
            )
            duration = make_interval(secs=duration_micros / 10**6)
            rows = sessionize(spans, duration + lit(SESSION_GAP).cast("interval"))
        sessions.replace(rows, batch_id)

    valid_rows = with_binary_collation(feed).filter(all_not_null("locality", "ts"))
    events = valid_rows.selectExpr(
        "locality", "ts AS first_ts", "ts AS last_ts", "1 AS row_count"
    )
    run_stream(sessionize(events, SESSION_GAP), "complete", write_batch, output, pace)
    return sessions.read()


def maintain_county_activity(feed: DataFrame, output: Folder, pace: Pace) -> DataFrame:
    """Maintain ``activity``: reporting precincts and votes added per county and time window.

    Each batch appends its first and last total per precinct and window to ``spans``, and records
    the affected (county, window) keys in ``cells``. Only those keys are re-aggregated, reading only
    the batches that contain them.
    """
    spans_table = AppendOnlyTable(output, "spans")
    cells_table = AppendOnlyTable(output, "cells")
    key_columns = ["locality", "window_start"]
    activity = KeyedTable(output, "activity", key_columns, pace.buckets)

    def merge_spans(rows: DataFrame) -> DataFrame:
        bounds = [F.min("first").alias("first"), F.max("last").alias("last")]
        return rows.groupBy("window_start", "precinct", "locality").agg(*bounds)

    def write_batch(rows: DataFrame, batch_id: int) -> None:
        spans = spans_table.append(
            merge_spans(standardize_to_first_spelling(rows, output, batch_id)), batch_id
        )
        affected_keys = cells_table.append(
            spans.select(*key_columns).distinct(), batch_id
        )
        if overlapping_batches := cells_table.batches_sharing(
            affected_keys, before=batch_id
        ):
            previous_spans = match(
                spans_table.read(overlapping_batches),
                affected_keys,
                key_columns,
                "left_semi",
            )
            spans = merge_spans(spans.unionByName(previous_spans))
        vote_delta = col("last.votes") + col("first.minus_votes")
        aggregated = spans.groupBy(*key_columns).agg(
            count("*").alias("precincts"),
            count_if(vote_delta != 0).alias("active"),
            F.sum(vote_delta).alias("votes_added"),
        )
        activity.upsert(aggregated, batch_id)

    # Negate the total so that min() also picks the highest total when timestamps tie.
    events = feed.filter(
        all_not_null("locality", "precinct", "ts", "totalvotes")
    ).select(
        "locality",
        "precinct",
        window("ts", ACTIVITY_WINDOW)["start"].alias("window_start"),
        struct("ts", (-as_long("totalvotes")).alias("minus_votes")).alias("first"),
        struct("ts", col("totalvotes").alias("votes")).alias("last"),
    )
    run_stream(events, "append", write_batch, output, pace)
    return activity.read()


def maintain_counter_decreases(
    feed: DataFrame, output: Folder, pace: Pace
) -> DataFrame:
    """Maintain ``drops``: every counter that is lower than in the precinct's previous reading.

    Each batch recomputes a precinct's alerts from its earliest new reading onward. In-order data
    needs only the precinct's ``last`` reading; late data also loads ``steps`` from that timestamp
    onward. Each step holds a reading and its predecessor, so earlier history is never read.
    """
    arrivals = VersionedTable(output, "arrivals")
    history = KeyedLog(output, "steps", ["precinct"], pace.buckets)
    last_table, drops_table = (
        KeyedTable(output, name, ["precinct"], pace.buckets)
        for name in ("last", "drops")
    )
    needs_recompute = col("ts") >= col("since")

    def read_affected_history(
        late_precincts: DataFrame, batch_id: int
    ) -> list[DataFrame]:
        if not (buckets := history.buckets_of(late_precincts)):
            return []
        (min_micros,) = late_precincts.agg(F.min(epoch_micros("since"))).first()
        # Parquet statistics allow data skipping on numeric columns, but not on TIMESTAMP_NTZ.
        recent = history.before(batch_id, buckets).filter(col("micros") >= min_micros)
        steps = match(
            recent, late_precincts.select("precinct", "since"), "precinct", "inner"
        ).filter(needs_recompute)
        return [
            steps.select("precinct", inline(array(struct(*RECENCY_ORDER), "previous")))
        ]

    def write_batch(rows: DataFrame, batch_id: int) -> None:
        incoming = arrivals.replace(
            readings(standardize_to_first_spelling(rows, output, batch_id)), batch_id
        )
        buckets = last_table.buckets_of(incoming)
        previous_latest = last_table.before(batch_id, buckets)
        unchanged_alerts = []
        if previous_latest is None:
            latest_candidates = incoming
            steps = Timelines.per("precinct", incoming).with_previous(
                incoming, *VOTE_COUNT_COLUMNS
            )
        else:
            latest_candidates = incoming.unionByName(previous_latest)
            start_times = incoming.groupBy("precinct").agg(F.min("ts").alias("since"))
            late_precincts = match(
                previous_latest, start_times, "precinct", "inner"
            ).filter(needs_recompute)
            combined = reduce(
                DataFrame.unionByName,
                read_affected_history(late_precincts, batch_id),
                latest_candidates,
            )
            lagged = Timelines.per("precinct", combined).with_previous(
                readings(combined), *VOTE_COUNT_COLUMNS
            )
            steps = (
                match(lagged, start_times, "precinct", "inner")
                .filter(needs_recompute)
                .drop("since")
            )
            alerts = match(
                drops_table.before(batch_id, buckets), start_times, "precinct"
            )
            unchanged_alerts = [
                alerts.filter(isnull("since") | ~needs_recompute).drop("since")
            ]
        steps = history.append(steps.withColumn("micros", epoch_micros("ts")), batch_id)
        alerts = reduce(
            DataFrame.unionByName, unchanged_alerts, find_counter_decreases(steps)
        )
        updates = [
            lambda: last_table.rewrite(
                get_latest_readings(latest_candidates), batch_id, buckets
            ),
            lambda: drops_table.rewrite(alerts, batch_id, buckets),
        ]
        run_concurrently(output.spark, updates)

    run_stream(
        feed.select("precinct", *RECENCY_ORDER), "append", write_batch, output, pace
    )
    return drops_table.read()


def _run_per_precinct(
    rows: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    table: KeyedTable,
    write_batch: Callable[[DataFrame, int], None],
    output: Folder,
    pace: Pace,
) -> None:
    """Aggregate by precinct and pass changed rows to ``write_batch``, which saves them in ``table``.

    Streaming state does not support collated keys. For those, ``table`` serves as the state store,
    so ``aggregate`` must also be able to merge its own earlier output.
    """
    if not is_collated(rows, "precinct"):
        run_stream(aggregate(rows), "update", write_batch, output, pace)
        return
    partials = VersionedTable(output, "partials")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        combined = standardize_to_first_spelling(
            partials.replace(aggregate(batch_df), batch_id), output, batch_id
        )
        if (previous := table.before(batch_id, table.buckets_of(combined))) is not None:
            combined = combined.unionByName(
                semi_join(previous, combined, "precinct", unique=True)
            )
        write_batch(
            with_binary_collation(
                aggregate(with_collation(combined, get_collation(rows)))
            ),
            batch_id,
        )

    run_stream(rows, "append", merge_batch, output, pace)
