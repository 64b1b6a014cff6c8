"""Test jobs on small synthetic tables, each with one scenario and hand-written expected rows."""

import pytest

from canvass.jobs.catalog import JOBS
from tests.ahead import precompute_cases
from tests.compare import bag
from tests.made_up import november_ts, write_tables

T1, T2, T3, T4, T5 = TIMES = [november_ts(f"04 1{hour}:00") for hour in range(5)]
LATE = november_ts("06 10:00")
WRONG_DAY = november_ts("12 10:00")


def rows(columns, *values, **constants):
    return [dict(zip(columns.split(), row), **constants) for row in values]


def history(precinct, *counts):
    """Build one row per snapshot. A scalar count is a total with zero votes for both candidates."""
    vote_counts = [
        count if isinstance(count, tuple) else (count, 0, 0) for count in counts
    ]
    snapshots = [(ts, *votes) for ts, votes in zip(TIMES, vote_counts)]
    return rows("ts totalvotes amber cobalt", *snapshots, precinct=precinct)


def make_numbered_rows(columns, *values, name="request_id", **constants):
    return rows(
        f"{name} {columns}",
        *((n, *row) for n, row in enumerate(values, 1)),
        **constants,
    )


STORED_TABLES = {
    "stored_precincts": rows("precinct geo", ("A", "G1"), ("B", "G2"), ("C", "G3")),
    "stored_facts": rows(
        "precinct ts totalvotes", ("A", T1, 5), ("A", T1, 6), ("A", T2, 7)
    ),
}

# A has two geos and B has two versions of one reading. One row has a null precinct, one an empty geo.
CONFLICTING_TABLES = {
    "vote_feed": rows(
        "precinct ts geo totalvotes",
        ("A", T1, "G1", 1),
        ("A", T2, "G2", 2),
        ("A", T2, "G2", 2),
        ("B", T1, "G3", 3),
        ("B", T1, "G3", 4),
        (None, T1, "G4", 5),
        ("D", T1, "", 6),
    ),
    "stored_precincts": rows("precinct", ("A",)),
}

# In county N, the late votes flip A from Amber to Cobalt. County S has only late votes.
COUNTY_TABLES = {
    "vote_feed": rows(
        "locality precinct ts amber cobalt",
        ("N", "A", T1, 30, 10),
        ("N", "A", LATE, 40, 50),
        ("N", "B", T1, 10, 0),
        ("S", "C", LATE, 1, 3),
        state="QA",
        totalvotes=99,
    )
}

# Job name -> (input tables, columns to compare, expected rows in any order).
CASES = {
    "count_fall_causes": (
        {
            "vote_feed": history("one vote after a batch", 0, 1000, 999, 999)
            + history("one vote after a pause", 1000, 1000, 999)
            + history("small batch withdrawn", 555, 578, 555)
            + history("spike that lasted", 100, 90100, 90100, 100)
            + history(
                "spike in one count", (900, 300, 400), (900, 3000, 400), (910, 305, 405)
            )
            + history("dummy", 70, -1, 70)
            + history("wiped", 70, 0, 70)
            + history("exchanged", (90, 60, 20), (95, 22, 63))
        },
        "precinct ts largest_fall cause",
        [
            ("one vote after a batch", T3, 1, "revision"),
            ("one vote after a pause", T3, 1, "revision"),
            ("small batch withdrawn", T3, 23, "revision"),
            ("spike that lasted", T4, 90000, "spike"),
            ("spike in one count", T3, 2695, "spike"),
            ("dummy", T2, 71, "placeholder"),
            ("wiped", T2, 70, "reset"),
            ("exchanged", T2, 38, "swap"),
        ],
    ),
    "fact_request_outcomes": (
        STORED_TABLES
        | {
            "fact_requests": make_numbered_rows(
                "op old_precinct old_ts precinct ts totalvotes id",
                ("insert", None, None, "A", T1, 2),
                ("insert", None, None, "X", WRONG_DAY, 1, "i" * 256),
                ("insert", None, None, "X", WRONG_DAY, 1),
                ("insert", None, None, "X", T1, 1),
                ("insert", None, None, "X", T1, 2),
                ("insert", None, None, None, None, None),
                ("update", "A", T1, "X", T1, 2),
                ("update", "A", T1, "B", T1, 2),
                ("update", "A", T1, "C", T1, 2),
                ("update", "A", T3, "X", T1, 2),
                ("update", "A", T3, "A", WRONG_DAY, 2),
                ("delete", "A", T2),
                ("delete", "A", T2),
                ("delete", "B", T2),
                amber=1,
                cobalt=1,
            )
        },
        "request_id status reason",
        [
            (1, "applied", None),
            (2, "rejected", "bad_value"),
            (3, "rejected", "day_range"),
            (4, "rejected", "vote_total"),
            (5, "rejected", "foreign_key"),
            (6, "applied", None),
            (7, "rejected", "foreign_key"),
            (8, "applied", None),
            (9, "rejected", "batch_conflict"),
            (10, "noop", None),
            (11, "rejected", "day_range"),
            (12, "applied", None),
            (13, "noop", None),
            (14, "noop", None),
        ],
    ),
    "precinct_request_outcomes": (
        STORED_TABLES
        | {
            "precinct_requests": make_numbered_rows(
                "op old_precinct precinct state",
                ("insert", None, "N", "QAX"),
                ("insert", None, "N"),
                ("insert", None, "N"),
                ("insert", None, "A"),
                ("insert", None, None),
                ("update", "A", "M"),
                ("update", "A", "A"),
                ("update", "B", "C"),
                ("update", "B", "M"),
                ("update", "C", "M"),
                ("update", "X", "Y"),
                ("delete", "A"),
                ("delete", "X"),
            )
        },
        "request_id status reason",
        [
            (1, "rejected", "bad_value"),
            (2, "applied", None),
            (3, "rejected", "batch_conflict"),
            (4, "rejected", "primary_key"),
            (5, "rejected", "primary_key"),
            (6, "rejected", "foreign_key"),
            (7, "applied", None),
            (8, "rejected", "primary_key"),
            (9, "applied", None),
            (10, "rejected", "batch_conflict"),
            (11, "noop", None),
            (12, "applied", None),
            (13, "noop", None),
        ],
    ),
    "dependency_violations": (
        CONFLICTING_TABLES,
        "dependency precinct ts variants row_count",
        [("precinct", "A", None, 2, 3), ("precinct_ts", "B", T1, 2, 2)],
    ),
    "primary_key_violations": (
        CONFLICTING_TABLES,
        "precinct geo n",
        [("A", "G1", 2), ("A", "G2", 2), (None, "G4", 1)],
    ),
    "foreign_key_violations": (
        CONFLICTING_TABLES,
        "precinct totalvotes",
        [("B", 3), ("B", 4), ("D", 6)],
    ),
    "lossless_split_check": (
        CONFLICTING_TABLES,
        "precinct clean_rows rejoined_rows spurious_rows lost_rows",
        [("A", 2, 4, 2, 0), (None, 1, 0, 0, 1)],
    ),
    "lookup_precinct": (
        STORED_TABLES
        | {
            "report_calls": make_numbered_rows(
                "precinct", "B", "b", "B", name="call_id", report="precinct"
            )
        },
        "call_id geo",
        [(1, "G2"), (3, "G2")],
    ),
    "lookup_fact": (
        STORED_TABLES
        | {
            "report_calls": make_numbered_rows(
                "precinct ts",
                ("A", T1),
                ("A", T3),
                ("A", None),
                name="call_id",
                report="fact",
            )
        },
        "call_id totalvotes",
        [(1, 5), (1, 6)],
    ),
    "late_deliveries": (
        {
            "vote_feed": rows(
                "locality ts filestamp",
                ("N", T1, "a"),
                ("N", T3, "b"),
                ("S", T1, "b"),
                ("S", T3, "b"),
            )
        },
        "locality row_count late_rows max_delay_seconds",
        [("N", 2, 0, 0), ("S", 2, 1, 7200)],
    ),
    "unbacked_facts": (
        STORED_TABLES | {"vote_feed": rows("precinct ts totalvotes", ("A", T1, 5))},
        "totalvotes copies finding",
        [(6, 1, "differs"), (7, 1, "not_in_feed")],
    ),
    "unify_precinct_names": (
        {
            "vote_feed": [
                {"precinct": n} for n in ("Elm 1", "Elm 1", " ÉLM  1", "Elm 2", None)
            ]
        },
        "precinct",
        [("Elm 1",), ("Elm 1",), ("Elm 1",), ("Elm 2",), (None,)],
    ),
    "move_impact": (
        {
            "vote_feed": history("A", (99, 50, 10), (99, 5, 20), (99, 60, 30)),
            "move_requests": make_numbered_rows(
                "ts vote_num",
                (T1, 20),
                (T3, 15),
                (T2, 6),
                precinct="A",
                from_candidate="Amber",
            ),
        },
        "request_id rows_changed rows_negative winner_before winner_after",
        [(1, 3, 1, "Amber", "Cobalt"), (2, 1, 0, "Amber", "Tied")],
    ),
    "counting_milestones": (
        {
            "vote_feed": history("A", (49, 9, 1), (50, 9, 9), (90, 10, 9), (100, 12, 9))
            + history("level", 10)
            + history("empty", 10, 0)
        },
        "precinct final_total half_ts ninety_ts winner decided_ts",
        [("A", 100, T2, T3, "Amber", T3), ("level", 10, T1, T1, "Tied", None)],
    ),
    "precinct_drop_episodes": (
        {"vote_feed": history("A", 50, 30, 45, 50, 49) + history("steady", 1, 1, 2)},
        "precinct start_ts readings peak max_lost recovered_ts",
        [("A", T2, 2, 50, 20, T4), ("A", T5, 1, 50, 1, None)],
    ),
    "county_rollup": (
        COUNTY_TABLES,
        "area_level locality precincts amber cobalt amber_won cobalt_won winner",
        [
            ("county", "N", 2, 50, 50, 1, 1, "TIE"),
            ("county", "S", 1, 1, 3, 0, 1, "Cobalt"),
            ("state", None, 3, 51, 53, 1, 2, "Cobalt"),
            ("overall", None, 3, 51, 53, 1, 2, "Cobalt"),
        ],
    ),
    "late_count_shift": (
        COUNTY_TABLES,
        "locality early_amber early_cobalt late_amber late_cobalt early_share late_share flipped",
        [("N", 40, 10, 10, 40, 0.8, 0.2, 1), ("S", 0, 0, 1, 3, None, 0.25, 0)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("planted")

    def run(job):
        return JOBS[job](spark, write_tables(base_dir / job, **CASES[job][0])).toArrow()

    return precompute_cases(request, test_planted_case, run)


@pytest.mark.parametrize("job", CASES)
def test_planted_case(request, results, job):
    _, columns, expected = CASES[job]
    actual = results[request.node.name].result()
    assert bag(actual, columns.split()) == bag(rows(columns, *expected))


def test_discovers_functional_dependencies_in_conflicting_feed(spark, tmp_path):
    dependencies = JOBS["discover_dependencies"](
        spark, write_tables(tmp_path, **CONFLICTING_TABLES)
    ).collect()
    assert len(dependencies) == 62
    assert set(map(tuple, dependencies)) >= {
        ("precinct", "geo", 4, 1, 1, False),
        ("geo", "precinct", 5, 0, 0, True),
        ("precinct", "totalvotes", 4, 2, 2, False),
        ("precinct,ts", "totalvotes", 5, 1, 1, False),
        ("ts", "precinct", 2, 1, 3, False),
        ("id", "ts", 1, 1, 2, False),
    }
