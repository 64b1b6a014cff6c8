"""Vote transfers between the candidates in the feed.

A transfer specifies a precinct and a timestamp (its anchor) and adjusts the vote counts in every
row of that precinct at or after that timestamp. Only the balance in the anchor row is checked, so
later rows can go negative.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from canvass.changes.batch import (
    APPLIED,
    CONFLICT,
    REJECTED,
    filter_applied,
    finalize_outcomes,
    resolve_conflicts,
)
from canvass.changes.ledgers import settle_moves
from canvass.election import CANDIDATES, COBALT, VOTE_COUNT_COLUMNS, PRECINCT_TIE
from canvass.functions.names import match_choice
from canvass.functions.nulls import all_not_null
from canvass.functions.times import epoch_micros
from canvass.functions.votes import leader, margin, as_long
from canvass.plans import TASK_ROWS
from canvass.plans.dominance import count_dominated_points
from canvass.plans.joins import with_match_flag, semi_join, match
from canvass.plans.sequential import replay_in_order
from canvass.plans.skew import look_up, build_bloom_predicate
from canvass.plans.spellings import canonicalize_spellings
from canvass.plans.staging import stage
from canvass.plans.timelines import Timelines
from canvass.sources.schemas import READING_KEY

# Error message for each validation check. The order determines the check numbers.
MESSAGES = {
    "wrong_candidate": "Wrong Candidate",
    "not_positive": "vote_num should be positive",
    "unknown_precinct": "Unknown precinct",
    "unknown_time": "Unknown Timestamp",
    "no_single_anchor": (
        "None or multiple rows matched precinct & Timestamp condition, invalid data, do nothing"
    ),
    "not_enough_votes": "Not enough votes",
}


def get_failed_checks(requests: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one row per request and failed check, with ``check_no`` and ``message``."""
    return (
        _with_failed_checks(requests, feed)
        .select("request_id", inline("failed"))
        .drop("reason")
    )


def decide(requests: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the requests with their outcomes, accepting the first valid one per precinct."""
    first_failure = get("failed", 0)
    missing_arg_reason = when(~all_not_null(*requests.columns), "missing_argument")
    validated = _with_failed_checks(requests, feed).select(
        *requests.columns,
        coalesce(missing_arg_reason, first_failure["reason"]).alias("reason"),
        first_failure["message"].alias("message"),
    )
    resolved = resolve_conflicts(stage(validated), ["precinct"], others=CONFLICT)
    return finalize_outcomes(resolved, requests.columns, col("message"))


def apply(feed: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Apply the outcomes of ``decide`` to the feed and tag affected rows with ``request_id``."""
    transfer = struct("ts", "request_id", _amber_delta().alias("to_amber"))
    transfers = filter_applied(outcomes).select("precinct", transfer.alias("move"))
    active_transfer = when(col("ts") >= col("move.ts"), col("move"))
    return (
        look_up(feed, transfers, "precinct")
        .withColumns(_adjust_counts(zeroifnull(active_transfer["to_amber"])))
        .select(*feed.columns, active_transfer["request_id"].alias("request_id"))
    )


def validate_leniently(requests: DataFrame, feed: DataFrame) -> DataFrame:
    """Report failed checks as ``warnings``. Reject only requests with multiple anchor rows."""
    status = when(col("anchor_rows") > 1, REJECTED).otherwise(APPLIED)
    return _with_failed_checks(requests, feed).select(
        *requests.columns,
        status.alias("status"),
        col("failed.message").alias("warnings"),
    )


def apply_all(feed: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Apply all accepted transfers to the feed and add ``moves``, the number affecting each row.

    Transfers are additive, so feed rows are never joined to individual requests. Instead, a running
    sum per precinct and timestamp is joined to the feed. A null amount makes both counts null.
    """
    aggregations = {
        "to_amber": F.sum(_amber_delta()),
        "moves": count("*"),
        "unknown": count_if(isnull("vote_num")),
    }
    transfers = filter_applied(outcomes).filter(all_not_null(*READING_KEY))
    deltas = transfers.groupBy(*READING_KEY).agg(
        *[expr.alias(name) for name, expr in aggregations.items()]
    )
    feed_keys = stage(
        feed.filter(build_bloom_predicate(transfers, ["precinct"]))
        .select(*READING_KEY)
        .distinct()
    )
    running_totals = Timelines.per("precinct", feed_keys, transfers).earlier(
        feed_keys.withColumn("in_feed", lit(True)).unionByName(
            deltas, allowMissingColumns=True
        ),
        "in_feed",
        **{name: (F.sum, col(name)) for name in aggregations},
    )
    net_delta = when(isnull("moves"), 0).when(col("unknown") == 0, col("to_amber"))
    return (
        look_up(
            feed,
            running_totals.filter(all_not_null("in_feed", "moves")),
            *READING_KEY,
            lanes=1,
        )
        .withColumns(_adjust_counts(net_delta))
        .select(*feed.columns, zeroifnull("moves").alias("moves"))
    )


def validate_sequentially(
    requests: DataFrame, feed: DataFrame, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Validate the requests in order, accounting for previously accepted transfers.

    Adds ``status`` (``invalid``, ``not_enough`` or ``applied``) and ``available``, the source
    candidate's vote count in the anchor row just before the request.
    """
    canonicalized = canonicalize_spellings(
        requests.withColumn("ledger", col("precinct")), "ledger"
    )
    replay_input = (
        _with_anchor(canonicalized, _get_anchors(requests, feed))
        .filter(_is_well_formed())
        .select(
            "request_id",
            col("ledger").alias("precinct"),
            epoch_micros("ts").alias("ts"),
            _amber_delta().alias("to_amber"),
            as_long("balance").alias("available"),
            lit(None).cast("string").alias("status"),
        )
    )
    replayed = replay_in_order(
        replay_input,
        lambda df: df.withColumn("group", col("precinct")),
        settle_moves,
        task_rows=task_rows,
    )
    outcomes = replayed.select("request_id", "status", "available")
    return match(requests, outcomes, "request_id").fillna({"status": "invalid"})


def preview_transfers(requests: DataFrame, feed: DataFrame) -> DataFrame:
    """Preview the effect of each valid transfer in isolation.

    Reports how many rows would change, how many would be negative, and the winner before and after.
    """
    anchors = stage(_rank_anchors_latest_first(requests, feed))
    has_enough_votes = isnull("balance") | (col("vote_num") <= col("balance"))
    valid_requests = _with_anchor(requests, anchors).filter(
        _is_well_formed() & has_enough_votes
    )
    transfers = stage(valid_requests.withColumn("value", col("vote_num")))

    group_keys = ["precinct", "giver"]
    points = _find_overdraft_candidates(feed, anchors, transfers)
    overdraft_counts = count_dominated_points(
        transfers, points, "rows_negative", within=group_keys
    )
    lead = col("final_lead")
    return match(
        transfers, overdraft_counts, [*group_keys, "position", "value"]
    ).select(
        "request_id",
        "precinct",
        "rows_changed",
        "rows_negative",
        leader(lead, PRECINCT_TIE).alias("winner_before"),
        # Each transferred vote changes the lead by two.
        leader(lead + 2 * _amber_delta(), PRECINCT_TIE).alias("winner_after"),
    )


def _rank_anchors_latest_first(requests: DataFrame, feed: DataFrame) -> DataFrame:
    """Return all possible anchors in the requested precincts, ranked latest first as ``position``."""
    anchors = (
        feed.filter(all_not_null("ts") & build_bloom_predicate(requests, ["precinct"]))
        .groupBy("ts", "precinct")
        .agg(
            count("*").alias("anchor_rows"),
            F.max(struct(*VOTE_COUNT_COLUMNS)).alias("top"),
        )
    )
    lead_at_ts = struct("ts", margin("top.amber", "top.cobalt").alias("lead"))
    requested_anchors = stage(semi_join(anchors, requests, "precinct"))
    with_later_aggregates = Timelines.per("precinct", requested_anchors).later(
        requested_anchors,
        later_captures=(F.sum, lit(1)),
        later_rows=(F.sum, col("anchor_rows")),
        final=(F.max, lead_at_ts),
    )
    return with_later_aggregates.select(
        *READING_KEY,
        "anchor_rows",
        "top.amber",
        "top.cobalt",
        (zeroifnull("later_captures") + 1).alias("position"),
        (zeroifnull("later_rows") + col("anchor_rows")).alias("rows_changed"),
        coalesce("final", lead_at_ts)["lead"].alias("final_lead"),
    )


def _find_overdraft_candidates(
    feed: DataFrame, anchors: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Return the vote counts below the largest transfer for their precinct and source candidate."""
    limits = transfers.groupBy("precinct", "giver").agg(
        F.max("position").alias("reach"), F.max("vote_num").alias("largest")
    )
    at_risk_rows = match(feed, limits, "precinct", "inner").filter(
        _source_vote_count() < col("largest")
    )
    return match(
        at_risk_rows, anchors.select(*READING_KEY, "position"), READING_KEY, "inner"
    ).select(
        "precinct",
        "giver",
        "reach",
        (col("position") - 1).alias("position"),
        _source_vote_count().alias("value"),
    )


def _with_failed_checks(requests: DataFrame, feed: DataFrame) -> DataFrame:
    """Add ``failed``, the array of checks that each request fails."""
    summary = _summarize_feed(requests, feed)
    flagged = with_match_flag(
        _with_anchor(requests, summary), summary, "precinct", "known_precinct"
    )
    flagged = with_match_flag(flagged, summary, "ts", "known_time")
    failure_conditions = {
        "wrong_candidate": all_not_null("from_candidate") & isnull("giver"),
        "not_positive": col("vote_num") < 1,
        "unknown_precinct": ~col("known_precinct"),
        "unknown_time": ~col("known_time"),
        "no_single_anchor": col("anchor_rows") != 1,
        "not_enough_votes": col("vote_num") > col("balance"),
    }

    def build_failure(check_no: int, reason: str) -> Column:
        fields = {"check_no": check_no, "reason": reason, "message": MESSAGES[reason]}
        details = struct(*[lit(value).alias(name) for name, value in fields.items()])
        return when(failure_conditions[reason], details)

    failures = [
        build_failure(check_no, reason)
        for check_no, reason in enumerate(MESSAGES, start=1)
    ]
    return flagged.withColumn("failed", array_compact(array(*failures)))


def _get_anchors(requests: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the row count and vote counts for each requested precinct and timestamp."""
    return _aggregate_anchors(feed.filter(build_bloom_predicate(requests, READING_KEY)))


def _summarize_feed(requests: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute the ``_get_anchors`` rows plus every feed precinct and timestamp in a single scan."""
    anchor_ts = when(build_bloom_predicate(requests, READING_KEY), col("ts")).alias(
        "ts"
    )
    grouping_keys = array(
        struct("precinct", anchor_ts), struct(lit(None).alias("precinct"), "ts")
    )
    keyed_feed = feed.select(grouping_keys.alias("views"), *CANDIDATES.values())
    return stage(
        _aggregate_anchors(keyed_feed.select(inline("views"), *CANDIDATES.values()))
    )


def _aggregate_anchors(df: DataFrame) -> DataFrame:
    max_counts = [F.max(column).alias(column) for column in CANDIDATES.values()]
    return df.groupBy(*READING_KEY).agg(count("*").alias("anchor_rows"), *max_counts)


def _with_anchor(requests: DataFrame, anchors: DataFrame) -> DataFrame:
    """Add ``giver`` (the source candidate), ``anchor_rows`` and that candidate's ``balance``.

    The balance is null unless the anchor matches exactly one row.
    """
    return (
        match(requests.withColumn("giver", _source_candidate()), anchors, READING_KEY)
        .fillna({"anchor_rows": 0})
        .withColumn("balance", when(col("anchor_rows") == 1, _source_vote_count()))
        .drop(*CANDIDATES.values())
    )


def _is_well_formed() -> Column:
    return all_not_null("giver") & (col("vote_num") >= 1) & (col("anchor_rows") == 1)


def _source_candidate() -> Column:
    return match_choice("from_candidate", CANDIDATES)


def _source_vote_count() -> Column:
    """Return Cobalt's vote count if Cobalt is the source candidate, and Amber's otherwise."""
    return when(col("giver") == COBALT, col("cobalt")).otherwise(col("amber"))


def _amber_delta() -> Column:
    return when(_source_candidate() == COBALT, as_long("vote_num")).otherwise(
        -as_long("vote_num")
    )


def _adjust_counts(amber_delta: Column) -> dict[str, Column]:
    return {
        "amber": as_long("amber") + amber_delta,
        "cobalt": as_long("cobalt") - amber_delta,
    }
