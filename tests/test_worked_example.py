"""Test against hand-calculated results for a synthetic feed of five precincts and four snapshots."""

from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from canvass.changes import facts as fact_changes
from canvass.changes import moves
from canvass.election import Calendar
from canvass.jobs.catalog import JOBS
from canvass.operators import calls
from canvass.questions import FeedQueries
from canvass.sources.conversion import conform_to_schema
from canvass.sources.schemas import SCHEMAS
from canvass.sources.tables import read_feed, read_tables
from tests.made_up import november_ts, write_tables

T1, T2, T3, T4 = TIMES = (
    november_ts("03 20:00"),
    november_ts("04 02:00"),
    november_ts("04 22:00"),
    november_ts("05 08:00"),
)
ALDER = "Alder Township"
BIRCH = "Birch Borough"
HOWARD = "Howard Township"
CEDAR = "CEDAR TWP WARD 1"
DOGWOOD = "Dogwood"

# Maps (precinct, locality, geo) to the (totalvotes, amber, cobalt) counts at each snapshot.
VOTE_COUNTS = {
    (ALDER, "North", "G1"): [(0, 0, 0), (100, 60, 38), (200, 110, 85), (320, 170, 140)],
    (BIRCH, "North", "G2"): [
        (50, 20, 28),
        (150, 60, 85),
        (250, 100, 140),
        (320, 130, 180),
    ],
    (HOWARD, "South", "G3"): [(40, 25, 15), (90, 50, 38), (120, 70, 48), (110, 50, 58)],
    (CEDAR, "South", "G4"): [(10, 5, 5), (60, 30, 30), (80, 40, 40), (80, 40, 40)],
    (DOGWOOD, "South", ""): [(30, 20, 9), (70, 45, 22), (400, 250, 140)],
}
FEED = [
    {"id": "1", "ts": ts, "state": "QA", "filestamp": "a.json"}
    | dict(
        zip(
            ("precinct", "locality", "geo", "totalvotes", "amber", "cobalt"),
            location + counts,
        )
    )
    for location, history in VOTE_COUNTS.items()
    for ts, counts in zip(TIMES, history)
]

# Each case is (job name, columns to compare, expected rows in any order).
EXPECTED_REPORTS = [
    (
        "precinct_winners",
        "precinct winner winning_pct",
        [
            (ALDER, "Amber", 53.125),
            (BIRCH, "Cobalt", 56.25),
            (HOWARD, "Cobalt", 5800 / 110),
            (CEDAR, "Tied", 50.0),
            (DOGWOOD, "Amber", 62.5),
        ],
    ),
    (
        "rank_all",
        "totalvotes ranking",
        [(400, 1), (320, 2), (320, 2), (110, 4), (80, 5)],
    ),
    (
        "rank_county",
        "totalvotes ranking",
        [(320, 1), (320, 1), (400, 1), (110, 2), (80, 3)],
    ),
    (
        "precincts_won",
        "candidate precinct diff margin_rank",
        [
            ("Amber", DOGWOOD, 110, 1),
            ("Amber", ALDER, 30, 2),
            ("Cobalt", BIRCH, 50, 1),
            ("Cobalt", HOWARD, 8, 2),
        ],
    ),
    (
        "precincts_full_lead",
        "precinct candidate",
        [(DOGWOOD, "Amber"), (BIRCH, "Cobalt")],
    ),
    (
        "category_results",
        "category winner total_amber total_cobalt",
        [
            ("Township", "Amber", 240, 198),
            ("Borough", "Cobalt", 130, 180),
            ("Ward", "Amber", 110, 98),
        ],
    ),
    (
        "gain_ratios",
        "ts gain delta_seconds",
        [(T1, None, None), (T2, 340, 21600), (T3, 580, 72000), (T4, -220, 36000)],
    ),
    ("rank_timestamps", "ts ranking", [(T2, 1), (T3, 2), (T4, 3), (T1, 4)]),
    ("daily_close", "ts totalvotes", [(T1, 130), (T3, 1050), (T4, 830)]),
    ("vote_drops", "prev_ts ts lost", [(T3, T4, 220)]),
    (
        "lost_votes_investigation",
        "lost cause",
        [(400, "vanished"), (10, "revised"), (-70, "revised"), (-120, "revised")],
    ),
    (
        "carried_forward_totals",
        "totalvotes carried",
        [(130, 0), (470, 0), (1050, 0), (1230, 1)],
    ),
    (
        "feed_quality_gate",
        "check_name status violations",
        [("totals", "TRUE", 0), ("time_range", "TRUE", 0), ("monotonic", "FALSE", 1)],
    ),
    (
        "monotonic_violations",
        "precinct counter_name",
        [(HOWARD, "totalvotes"), (HOWARD, "amber")],
    ),
    (
        "reporting_gaps",
        "precinct first_missed missed resumed",
        [(DOGWOOD, T4, 1, False)],
    ),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rows_with_geo = [row for row in FEED if row["geo"]]
    return write_tables(
        tmp_path_factory.mktemp("example"),
        vote_feed=FEED,
        stored_facts=rows_with_geo,
        stored_precincts=[row for row in rows_with_geo if row["ts"] == T1],
    )


@pytest.fixture
def feed(spark, folder):
    return read_feed(spark, folder)


def collect_tuples(df, columns):
    return [tuple(row) for row in df.select(*columns.split()).collect()]


def table(spark, name, *rows):
    id_column = SCHEMAS[name].names[0]
    return spark.createDataFrame(
        [{id_column: n} | row for n, row in enumerate(rows)], SCHEMAS[name]
    )


@pytest.mark.parametrize(
    ("job", "columns", "expected"),
    EXPECTED_REPORTS,
    ids=[r[0] for r in EXPECTED_REPORTS],
)
def test_report_returns_expected_rows(spark, folder, job, columns, expected):
    assert sorted(collect_tuples(JOBS[job](spark, folder), columns)) == sorted(expected)


def test_candidate_series_is_ordered_by_timestamp(spark, folder):
    votes = [row.votes for row in JOBS["candidate_series"](spark, folder).collect()]
    assert votes == [70, 245, 570, 390, 57, 213, 453, 418]


def test_quality_gate_uses_custom_calendar(spark, folder):
    calendar = Calendar(
        opens=november_ts("04 00:00"), closes=november_ts("04 22:00"), pivot=T2
    )
    checks_df = JOBS["feed_quality_gate"](spark, folder, calendar=calendar)
    assert set(collect_tuples(checks_df, "check_name status violations")) >= {
        ("time_range", "FALSE", 9),
        ("monotonic", "TRUE", 0),
    }


def test_precinct_queries(feed):
    queries = FeedQueries(feed)
    assert collect_tuples(queries.winner(ALDER), "winner winning_pct totalvotes") == [
        ("Amber", 53.125, 320)
    ]
    assert queries.winner("Nowhere").isEmpty()
    assert collect_tuples(queries.rank(HOWARD), "ranking") == [(4,)]
    assert collect_tuples(queries.rank(HOWARD, in_county=True), "ranking") == [(2,)]
    assert collect_tuples(queries.history(DOGWOOD), "ts totalvotes") == [
        (T1, 30),
        (T2, 70),
        (T3, 400),
    ]
    assert collect_tuples(queries.first_above(50), "precinct ts") == [(BIRCH, T2)]
    assert collect_tuples(queries.category_result("twp"), "winner diff") == [("TIE", 0)]


def test_candidate_queries(feed):
    queries = FeedQueries(feed)
    assert collect_tuples(queries.precincts_won("amber"), "precinct diff") == [
        (DOGWOOD, 110),
        (ALDER, 30),
    ]
    assert collect_tuples(queries.precincts_won_count("COBALT"), "precincts_won") == [
        (2,)
    ]
    assert collect_tuples(queries.always_led("Amber"), "precinct") == [(DOGWOOD,)]
    assert collect_tuples(queries.votes_over_time("Cobalt"), "votes") == [
        (57,),
        (213,),
        (453,),
        (418,),
    ]
    with pytest.raises(ValueError, match="Amber, Cobalt"):
        queries.precincts_won("Crimson")


def test_time_based_queries(feed):
    queries = FeedQueries(feed)
    precinct_names = [row.precinct for row in queries.fewest_votes_first(T2).collect()]
    assert precinct_names == [CEDAR, DOGWOOD, HOWARD, ALDER, BIRCH]
    assert collect_tuples(queries.total_at(T3), "totalvotes") == [(1050,)]
    assert collect_tuples(queries.snapshot_before(T4), "ts") == [(T3,)] * 5
    assert collect_tuples(queries.gain(T4), "gain delta_seconds") == [(-220, 36000)]
    assert collect_tuples(
        queries.gain(november_ts("04 02:01")), "gain delta_seconds"
    ) == [(None, 60)]
    assert collect_tuples(
        queries.votes_added_on(T2.date()), "totalvotes amber cobalt"
    ) == [(920, 500, 396)]
    with pytest.raises(ValueError, match="not a day of the count"):
        queries.votes_added_on(november_ts("12 00:00").date())


def test_conform_to_schema_renames_and_casts_string_columns(feed):
    raw_df = feed.select(*[feed[name].cast("string") for name in feed.columns])
    raw_df = raw_df.withColumnsRenamed(
        {"ts": "Captured", "amber": "First", "cobalt": "Second"}
    )
    column_mapping = {"ts": "Captured", "amber": "First", "cobalt": "Second"}
    assert (
        conform_to_schema(raw_df, "vote_feed", **column_mapping).collect()
        == feed.collect()
    )
    with pytest.raises(SparkRuntimeException, match="cannot read 'QA' as ts"):
        conform_to_schema(
            raw_df, "vote_feed", **column_mapping | {"ts": "state"}
        ).collect()


def test_vote_threshold_is_exclusive(spark, feed):
    calls_df = table(
        spark, "report_calls", *[{"vote_count": count} for count in (49, 50, 400)]
    )
    result_rows = collect_tuples(
        calls.earliest_precinct(feed, calls_df), "vote_count precinct ts"
    )
    assert sorted(result_rows) == [(49, BIRCH, T1), (50, BIRCH, T2)]


def test_votes_per_day(spark, feed):
    calls_df = table(
        spark, "report_calls", *[{"day_no": day} for day in (3, 4, 5, 6, 31)]
    )
    assert sorted(
        collect_tuples(
            calls.votes_per_day(feed, calls_df), "day_no amber totalvotes message"
        )
    ) == [
        (3, 0, 0, None),
        (4, 500, 920, None),
        (5, -180, -220, None),
        (31, None, None, "Day input incorrect"),
    ]
    cross_month_calendar = Calendar(
        opens=datetime(2020, 10, 31), closes=november_ts("04 23:00")
    )
    result_df = calls.votes_per_day(feed, calls_df, cross_month_calendar)
    assert sorted(collect_tuples(result_df, "day_no amber")) == [
        (4, 500),
        (5, None),
        (6, None),
        (31, 0),
    ]


def test_transfer_is_limited_only_by_votes_at_requested_timestamp(spark, feed):
    requests_df = table(
        spark,
        "move_requests",
        {"precinct": HOWARD, "ts": T3, "from_candidate": "Amber", "vote_num": 60},
        {"precinct": ALDER, "ts": T3, "from_candidate": "Cobalt", "vote_num": 86},
        {"precinct": HOWARD, "ts": T4, "from_candidate": "Cobalt", "vote_num": 1},
        {"precinct": BIRCH, "from_candidate": "Cobalt", "vote_num": 1},
    )

    def get_final_counts(corrected_df):
        latest_df = corrected_df.filter(
            corrected_df.precinct.isin(ALDER, HOWARD)
        ).filter("day(ts) = 5")
        return collect_tuples(latest_df.orderBy("precinct"), "amber cobalt")

    strict_outcomes_df = moves.decide(requests_df, feed)
    reasons = [row.reason for row in strict_outcomes_df.orderBy("request_id").collect()]
    assert reasons == [None, "not_enough_votes", "batch_conflict", "missing_argument"]
    assert get_final_counts(moves.apply(feed, strict_outcomes_df)) == [
        (170, 140),
        (-10, 118),
    ]

    lenient_outcomes_df = moves.validate_leniently(requests_df, feed)
    assert lenient_outcomes_df.filter("request_id = 1").first().warnings == [
        "Not enough votes"
    ]
    assert get_final_counts(moves.apply_all(feed, lenient_outcomes_df)) == [
        (256, 54),
        (-9, 117),
    ]


@pytest.mark.parametrize(("log_old_id", "logged_id"), [(False, "new"), (True, "1")])
def test_update_audit_respects_log_old_id(spark, folder, log_old_id, logged_id):
    facts_df, precincts_df = read_tables(
        spark, folder, "stored_facts", "stored_precincts"
    )
    update = {
        "op": "update",
        "old_precinct": BIRCH,
        "old_ts": T1,
        "id": "new",
        "totalvotes": 1,
    }
    outcomes_df = fact_changes.validate_updates(
        table(spark, "fact_requests", update), facts_df, precincts_df
    )
    change = fact_changes.apply_updates(facts_df, outcomes_df, log_old_id)
    assert collect_tuples(change.audit, "id precinct totalvotes") == [
        (logged_id, BIRCH, 50)
    ]
