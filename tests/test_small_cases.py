"""Check jobs against hand-computed results on small synthetic inputs that cover all their rules."""

from collections import Counter
from datetime import date

import pytest

from canvass.jobs.catalog import JOBS
from tests.ahead import precompute_cases
from tests.compare import assert_same_rows, bag
from tests.made_up import INT_MAX, november_ts, write_tables

T1, T2, T3, T4, T5 = (november_ts(f"04 {hour:02}:00") for hour in (6, 8, 11, 12, 13))
COUNT_COLUMNS = "totalvotes amber cobalt"
NO_UNIQUE_MATCH_MESSAGE = "None or multiple rows matched precinct & Timestamp condition, invalid data, do nothing"


def rows(columns, *values):
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


HISTORY = rows(
    f"precinct ts {COUNT_COLUMNS}",
    ("A", T1, 10, 4, 5),
    ("A", T1, 10, 3, 7),
    ("A", T2, 10, 4, 5),
    ("A", T3, 20, 9, 9),
    ("A", T4, 99, None, 9),
    ("A", T5, 10, 4, 5),
    ("B", T2, 0, 0, 0),
)

# Job name -> (input tables, expected rows in any order).
CASES = {
    "validate_moves": (
        {
            "vote_feed": HISTORY,
            "move_requests": rows(
                "request_id precinct ts from_candidate vote_num",
                (1, "A", T2, "COBALT", 5),
                (2, "A", T2, "Cobalt ", 5),
                (3, "A", T2, "amber", 0),
                (4, "a", T2, "Amber", 1),
                (5, "A", None, "Amber", 1),
                (6, "A", T1, "Amber", 99),
                (7, "B", T1, None, None),
                (8, "A", T4, "Amber", 99),
            ),
        },
        [
            (2, 1, "Wrong Candidate"),
            (2, 6, "Not enough votes"),
            (3, 2, "vote_num should be positive"),
            (4, 3, "Unknown precinct"),
            (5, 4, "Unknown Timestamp"),
            *((request_id, 5, NO_UNIQUE_MATCH_MESSAGE) for request_id in (4, 5, 6, 7)),
        ],
    ),
    "move_request_outcomes": (
        {
            "vote_feed": HISTORY,
            "move_requests": rows(
                "request_id precinct ts from_candidate vote_num",
                (1, "A", T2, "Amber", 5),
                (2, "A", T2, "Cobalt", 5),
                (3, "A", T3, "Cobalt", 1),
                (4, "B", T2, "Amber", None),
                (5, "C", T2, "Other", 0),
            ),
        },
        [
            (1, "rejected", "not_enough_votes"),
            (2, "applied", None),
            (3, "rejected", "batch_conflict"),
            (4, "rejected", "missing_argument"),
            (5, "rejected", "wrong_candidate"),
        ],
    ),
    "precinct_audit_log": (
        {
            "stored_precincts": rows(
                "precinct geo", ("A", "GA"), ("B", "GB"), ("C", "GC")
            ),
            "stored_facts": rows("precinct", ("A",)),
            "precinct_audit": rows("op precinct", ("delete", "Old"), ("delete", "Old")),
            "precinct_requests": rows(
                "request_id op old_precinct precinct state",
                (1, "insert", None, "N", "QAX"),
                (2, "insert", None, "N", "QA"),
                (3, "insert", None, "N", "QB"),
                (4, "insert", None, "A", "QA"),
                (5, "update", "A", "M", "QA"),
                (6, "update", "B", "M", "QA"),
                (7, "update", "C", "M", "QA"),
                (8, "delete", "A", None, None),
                (9, "delete", "A", None, None),
                (10, "delete", "N", None, None),
            ),
        },
        [
            *[("delete", None, None, "Old", None, None)] * 2,
            ("insert", "QA", None, "N", None, 2),
            ("update", None, None, "B", "GB", 6),
            ("delete", None, None, "A", "GA", 8),
        ],
    ),
    "results_as_of": (
        {
            "vote_feed": HISTORY,
            "report_calls": rows(
                "call_id report precinct ts",
                (1, "as_of", "A", T1),
                (2, "as_of", "A", T4),
                (3, "as_of", "B", T1),
                (4, "as_of", None, T5),
                (5, "winner", "A", T5),
            ),
        },
        [
            (1, "A", T1, T1, 10, 4, 5),
            (2, "A", T4, T3, 20, 9, 9),
            (3, "B", T1, None, None, None, None),
            (4, None, T5, None, None, None, None),
        ],
    ),
    "lookup_winner_any_spelling": (
        {
            "vote_feed": rows(
                f"precinct ts {COUNT_COLUMNS}",
                ("Élm 1", T1, 90, 80, 5),
                ("elm 1", T2, 40, 9, 30),
                ("Elm  1", T3, 0, 0, 0),
            ),
            "report_calls": rows(
                "call_id report precinct",
                (1, "winner", "ÉLM 1"),
                (2, "winner", "elm  1"),
                (3, "winner", "Elm-1"),
            ),
        },
        [(1, T2, "Cobalt", 75.0, 40), (2, T3, "Tied", None, 0)],
    ),
    "precinct_name_variants": (
        {
            "vote_feed": [
                {"precinct": n}
                for n in ("élm 1", "élm 1", " ELM  1", "Elm-1", "b", "B")
            ]
        },
        [
            ("élm 1", "élm 1", 2, 2),
            (" ELM  1", "élm 1", 1, 2),
            ("b", "B", 1, 2),
            ("B", "B", 1, 2),
        ],
    ),
    "precinct_identity_groups": (
        {
            "vote_feed": rows(
                "precinct geo", "C1", "B1", "B2", "a2", "D ", "E ", (None, "1")
            )
        },
        [("C", "B", 3), ("B", "B", 3), ("a", "B", 3), ("D", "D", 1), ("E", "E", 1)],
    ),
    "precinct_attribute_history": (
        {
            "vote_feed": rows(
                "precinct ts geo locality",
                ("A", T1, "G", None),
                ("A", T2, "G", None),
                ("A", T3, "G", None),
                ("A", T3, "G", "North"),
                ("A", T4, "", "South"),
                ("A", T5, "G", None),
            )
        },
        [
            ("A", 1, "G", None, None, T1, T3),
            ("A", 2, "G", "North", None, T3, T5),
            ("A", 3, "G", None, None, T5, None),
        ],
    ),
    "compact_count_history": (
        {"vote_feed": HISTORY},
        [
            ("A", T1, T3, 10, 4, 5, 2),
            ("A", T3, T5, 20, 9, 9, 1),
            ("A", T5, None, 10, 4, 5, 1),
            ("B", T2, None, 0, 0, 0, 1),
        ],
    ),
    "county_daily_votes": (
        {
            "vote_feed": rows(
                f"locality ts {COUNT_COLUMNS}",
                ("North", november_ts("03 20:00"), 10, 4, 5),
                ("North", T1, 999, 0, 0),
                *[("North", T2, 20, 9, None)] * 2,
                ("North", november_ts("06 20:00"), 90, 40, 40),
                ("South", november_ts("03 21:00"), 10, 5, 5),
                ("South", T5, 8, 4, 4),
            )
        },
        [
            ("North", date(2020, 11, 4), T2, 30, 14, -5, 1),
            ("South", date(2020, 11, 4), T5, -2, -1, -1, 2),
        ],
    ),
    "county_lead_changes": (
        {
            "vote_feed": rows(
                "locality ts amber cobalt",
                ("North", T1, 5, 3),
                ("North", T2, 6, 6),
                ("North", T3, 7, 5),
                *[("North", T3, None, 2)] * 2,
                ("North", T4, 7, 20),
                ("North", T5, 21, 20),
                ("South", T2, 0, 1),
            )
        },
        [("North", T3, T1, "Cobalt", 2), ("North", T5, T4, "Amber", 1)],
    ),
    "cleaning_impact": (
        {
            "vote_feed": rows(
                "ts geo totalvotes",
                *[(T1, "G", 10)] * 3,
                (T1, " ", 5),
                *[(T1, "", 7)] * 2,
                (None, None, None),
            )
        },
        [(T1, 2, 2, 2, 14, 20, 15), (None, 1, 0, 0, 0, 0, 0)],
    ),
    "audit_activity_by_county": (
        {
            "stored_precincts": rows(
                "precinct locality", ("A", "North"), ("B", "North")
            ),
            "precinct_audit": rows("op precinct locality", ("update", "A", "South")),
            "fact_audit": [
                {"op": "delete", "precinct": name} for name in (*"AABX", None)
            ],
        },
        [
            ("South", "precinct", "update", 1, 1),
            ("North", "fact", "delete", 3, 2),
            (None, "fact", "delete", 2, 1),
        ],
    ),
    "stream_county_activity": (
        {"vote_feed": [row | {"locality": "North"} for row in HISTORY]},
        [("North", T1, 2, 1, 10), ("North", T4, 1, 1, -89)],
    ),
    "two_party_rows": (
        {
            "vote_feed": [
                *HISTORY,
                HISTORY[-1],
                *rows(COUNT_COLUMNS, (-2, INT_MAX, INT_MAX)),
            ]
        },
        [(10, 3, 7), (0, 0, 0), (0, 0, 0)],
    ),
    "precinct_attributes": (
        {
            "vote_feed": rows(
                "precinct geo state locality", *[("A", "", "QA", None)] * 2
            )
        },
        [("A", "", "QA", None)] * 2,
    ),
}


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("small")

    def run(job):
        return bag(JOBS[job](spark, write_tables(base_dir / job, **CASES[job][0])))

    return precompute_cases(request, test_a_job_gives_the_answer_worked_by_hand, run)


@pytest.mark.parametrize("job", CASES)
def test_a_job_gives_the_answer_worked_by_hand(request, results, job):
    assert_same_rows(results[request.node.name].result(), Counter(CASES[job][1]))
