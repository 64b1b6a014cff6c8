"""Tests for loading CSV exports. The lines are synthetic, and most are deliberately malformed."""

import csv
import re
from datetime import datetime

import pytest

from canvass.election import VOTE_COUNT_COLUMNS
from canvass.jobs.loading import load_feed_lines
from canvass.sources.schemas import FEED_COLUMNS
from tests.compare import assert_same_rows, bag
from tests.made_up import INT_MAX, INT_MIN, november_ts, read_rows, write_tables

VALID_ROW = dict(
    zip(
        FEED_COLUMNS, "7,2020-11-04 10:00:00,QA,North,Alder,G1,10,6,3,a.json".split(",")
    )
)


def make_csv_line(**overrides: str) -> str:
    return ",".join((VALID_ROW | overrides).values())


CASES = [
    (make_csv_line(), "loaded", {"ts": november_ts("04 10:00"), "totalvotes": 10}),
    (None, "skipped", {}),
    ("", "skipped", {}),
    (",".join(FEED_COLUMNS), "skipped", {}),
    (",".join(FEED_COLUMNS).upper(), "bad_ts", {}),
    (" ", "bad_shape", {}),
    (make_csv_line()[:30], "bad_shape", {}),
    (make_csv_line() + ",", "bad_shape", {}),
    ("," * 50_000, "bad_shape", {}),
    ("," * 9, "loaded", dict.fromkeys(FEED_COLUMNS)),
    (
        make_csv_line(precinct='"Ward 1, ""east"""'),
        "loaded",
        {"precinct": 'Ward 1, "east"'},
    ),
    (make_csv_line(precinct='"two\nlines"'), "loaded", {"precinct": "two\nlines"}),
    (
        make_csv_line(precinct='"' + 'a""' * 30_000 + '"'),
        "loaded",
        {"precinct": 'a"' * 30_000},
    ),
    (make_csv_line(precinct='""""'), "loaded", {"precinct": '"'}),
    (
        make_csv_line(precinct=" Álder\\ ", geo=" "),
        "loaded",
        {"precinct": " Álder\\ ", "geo": " "},
    ),
    (
        make_csv_line(geo='""', ts='""', amber='""'),
        "loaded",
        {"geo": None, "ts": None, "amber": None},
    ),
    (
        make_csv_line(ts="2020-03-08 02:30:00"),
        "loaded",
        {"ts": datetime(2020, 3, 8, 2, 30)},
    ),
    (make_csv_line(ts="2020-11-31 09:15:00"), "bad_ts", {}),
    (make_csv_line(ts="2020-11-04 24:00:00"), "bad_ts", {}),
    (make_csv_line(ts="2020-11-04 23:59:60"), "bad_ts", {}),
    (make_csv_line(ts="2020-11-04T10:00:00"), "bad_ts", {}),
    (make_csv_line(ts="2020-11-4 10:00:00"), "bad_ts", {}),
    (make_csv_line(ts="2020-11-04 10:00:00 "), "bad_ts", {}),
    (make_csv_line(ts="2020-11-04", amber="x"), "bad_ts", {}),
    (
        make_csv_line(totalvotes=" +0012 ", amber='"-1"'),
        "loaded",
        {"totalvotes": 12, "amber": -1},
    ),
    (make_csv_line(cobalt=str(INT_MIN)), "loaded", {"cobalt": INT_MIN}),
    (make_csv_line(cobalt=str(INT_MAX + 1)), "bad_count", {}),
    (make_csv_line(amber="1.0"), "bad_count", {}),
    (make_csv_line(amber='"1,204"'), "bad_count", {}),
    (make_csv_line(amber=" "), "bad_count", {}),
    (make_csv_line(amber="\t1", state="QAX"), "bad_count", {}),
    (make_csv_line(state="ÖÖ", id="é" * 255), "loaded", {"state": "ÖÖ"}),
    (make_csv_line(state="QAX"), "too_long", {}),
    (make_csv_line(locality="l" * 256), "too_long", {}),
]


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    lines = [
        {"line_id": line_id, "file_name": "export.csv", "raw_line": raw_line}
        for line_id, (raw_line, _, _) in enumerate(CASES)
    ]
    return write_tables(tmp_path_factory.mktemp("exports"), feed_lines=lines)


@pytest.fixture(scope="module")
def parsed(spark, exports):
    return {
        row["line_id"]: row
        for row in load_feed_lines(spark, exports).toArrow().to_pylist()
    }


@pytest.mark.parametrize("number", range(len(CASES)))
def test_status_and_values(parsed, number):
    _, status, values = CASES[number]
    expected = values if status == "loaded" else dict.fromkeys(FEED_COLUMNS)
    assert parsed[number]["status"] == status
    assert {column: parsed[number][column] for column in expected} == expected


def test_load_is_idempotent(spark, exports, tmp_path):
    for _ in range(2):
        load_feed_lines(spark, exports, str(tmp_path))
    loaded_df = spark.read.parquet(f"{tmp_path}/vote_feed")
    assert loaded_df.count() == sum(status == "loaded" for _, status, _ in CASES)
    quarantined_rows = bag(spark.read.parquet(f"{tmp_path}/quarantine"))
    assert quarantined_rows == {
        (line_id, "export.csv", raw_line, status): 1
        for line_id, (raw_line, status, _) in enumerate(CASES)
        if status not in ("loaded", "skipped")
    }


def test_sample_matches_python_csv_parser(spark, sample):
    expected = [
        dict.fromkeys(FEED_COLUMNS) | row | parse_in_python(row["raw_line"])
        for row in read_rows(sample, "feed_lines")
    ]
    result_df = load_feed_lines(spark, sample)
    assert_same_rows(
        bag(result_df), bag(expected, ["line_id", "status", *FEED_COLUMNS])
    )


def parse_in_python(raw_line: str | None) -> dict:
    if raw_line in (None, "", ",".join(FEED_COLUMNS)):
        return {"status": "skipped"}
    fields = next(csv.reader([raw_line]))
    if len(fields) != len(FEED_COLUMNS):
        return {"status": "bad_shape"}
    row = {column: field for column, field in zip(FEED_COLUMNS, fields) if field}
    if raw_ts := row.get("ts"):
        try:
            row["ts"] = datetime.strptime(raw_ts, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return {"status": "bad_ts"}
        if str(row["ts"]) != raw_ts:
            return {"status": "bad_ts"}
    for count_column in row.keys() & VOTE_COUNT_COLUMNS:
        if not re.fullmatch(r" *[+-]?[0-9]+ *", row[count_column]):
            return {"status": "bad_count"}
        row[count_column] = int(row[count_column])
        if not INT_MIN <= row[count_column] <= INT_MAX:
            return {"status": "bad_count"}
    max_lengths = {"state": 2, "id": 255, "locality": 255}
    if any(
        len(row.get(column, "")) > max_length
        for column, max_length in max_lengths.items()
    ):
        return {"status": "too_long"}
    return row | {"status": "loaded"}
