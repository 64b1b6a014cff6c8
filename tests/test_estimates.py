"""Tests that approximate reports are within tolerance of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from canvass.jobs import progress, results
from tests.compare import SQL_STATEMENTS, run_sql


@pytest.fixture(params=["awkward", "sf0.1"])
def folder(request, awkward, data_root):
    return awkward if request.param == "awkward" else str(data_root / request.param)


def test_reporting_precincts(spark, folder):
    query = """
        SELECT locality, ts::DATE AS report_date, count(DISTINCT precinct) AS precincts
        FROM vote_feed
        WHERE locality IS NOT NULL AND precinct IS NOT NULL AND ts IS NOT NULL AND totalvotes > 0
        GROUP BY CUBE (1, 2)
    """
    exact, estimated = (
        {
            (row["locality"], row["report_date"]): row["precincts"]
            for row in table.to_pylist()
        }
        for table in (
            run_sql(query, folder),
            progress.approx_reporting_precincts(spark, folder).toArrow(),
        )
    )
    assert estimated == pytest.approx(exact, rel=0.03)


def test_turnout_quantiles(spark, folder):
    query = """
        SELECT ts, list(totalvotes ORDER BY totalvotes) AS totals FROM vote_feed
        WHERE ts IS NOT NULL AND totalvotes IS NOT NULL GROUP BY ts
    """
    totals_by_ts = {
        row["ts"]: row["totals"] for row in run_sql(query, folder).to_pylist()
    }
    rows = progress.approx_turnout_quantiles(spark, folder).toArrow().to_pylist()
    assert len(rows) == len(totals_by_ts)
    for row in rows:
        totals = totals_by_ts[row["ts"]]
        assert row["row_count"] == len(totals)
        assert row["p10"] <= row["p50"] <= row["p90"] <= row["p99"]
        for percentile in (10, 50, 90, 99):
            value = row[f"p{percentile}"]
            tolerance = 0.005 * len(totals) + 1
            assert value in totals
            min_rank = bisect_left(totals, value)
            max_rank = bisect_right(totals, value)
            assert (
                min_rank - tolerance
                <= percentile / 100 * len(totals)
                <= max_rank + tolerance
            )


def test_precinct_percentiles(spark, folder):
    latest_rows = run_sql(SQL_STATEMENTS["stream_latest_results"], folder).to_pylist()
    rows = results.approx_precinct_percentiles(spark, folder).collect()
    assert {row[:3] for row in rows} == {
        (row["precinct"], row["totalvotes"], row["amber"] - row["cobalt"])
        for row in latest_rows
    }
    for metric_column, share_column in (
        ("totalvotes", "size_share"),
        ("margin", "margin_share"),
    ):
        values = sorted(row[metric_column] for row in rows)
        pairs = sorted({(row[metric_column], row[share_column]) for row in rows})
        assert len(pairs) == len(set(values))
        assert pairs == sorted(pairs, key=lambda pair: pair[1])
        for value, estimate in pairs:
            assert bisect_left(values, value) / len(values) - 0.01 <= estimate
            assert (
                0
                <= estimate
                <= min(1, bisect_right(values, value) / len(values) + 0.01)
            )
