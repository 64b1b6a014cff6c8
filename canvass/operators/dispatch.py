"""Validation and routing of a mixed table of calls to their report operators."""

from collections.abc import Callable, Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when, zeroifnull

from canvass.election import CALENDAR, Calendar
from canvass.functions.nulls import all_not_null
from canvass.operators import calls as reports
from canvass.plans.joins import match

INPUT_TABLES = ("vote_feed", "stored_precincts", "stored_facts")


class ReportSpec(NamedTuple):
    """A report's operator, required arguments, call-to-result join keys and input table."""

    operator: Callable[..., DataFrame]
    arguments: tuple[str, ...]
    found_by: tuple[str, ...] = ("call_id",)
    table: str = "vote_feed"


REPORTS = {
    "winner": ReportSpec(reports.winner, ("precinct",)),
    "series": ReportSpec(
        reports.precinct_series, ("precinct",), found_by=("precinct",)
    ),
    "earliest": ReportSpec(reports.earliest_precinct, ("vote_count",)),
    "as_of": ReportSpec(reports.results_as_of, ("precinct", "ts")),
    "snapshot": ReportSpec(reports.snapshot_at, ("ts",), found_by=("ts",)),
    "before": ReportSpec(reports.snapshot_before, ("ts",), found_by=("ts",)),
    "total": ReportSpec(reports.snapshot_total, ("ts",)),
    "gain": ReportSpec(reports.gain_delta, ("ts",)),
    "by_votes": ReportSpec(
        reports.precincts_by_votes, ("ts", "category"), ("ts", "category")
    ),
    "per_day": ReportSpec(reports.votes_per_day, ("day_no",)),
    "precinct": ReportSpec(
        reports.lookup_precinct, ("precinct",), table="stored_precincts"
    ),
    "fact": ReportSpec(reports.lookup_fact, ("precinct", "ts"), table="stored_facts"),
}


def filter_calls_by_report(calls: DataFrame, report: str) -> DataFrame:
    """Return the calls for the given report."""
    return calls.filter(col("report") == report)


def validate_calls(calls: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Add a rejection ``reason`` column, which is null for valid calls.

    A well-formed name or timestamp that is absent from the data is valid; its result is just empty.
    """
    report = col("report")
    reason = when(~report.isin(*REPORTS), "unknown_report")
    for name, spec in REPORTS.items():
        reason = reason.when(
            (report == name) & ~all_not_null(*spec.arguments), "missing_argument"
        )
    reason = reason.when(
        (report == "by_votes") & reports.normalize_vote_category().isNull(),
        "bad_category",
    )
    reason = reason.when(
        (report == "per_day") & reports.resolve_day_date(calendar).isNull(), "bad_day"
    )
    return calls.withColumn("reason", reason)


def get_rejected_calls(validated_calls: DataFrame) -> DataFrame:
    """Return the calls that failed validation."""
    return validated_calls.filter(all_not_null("reason"))


def get_answer_builders(
    validated_calls: DataFrame,
    tables: Mapping[str, DataFrame],
    calendar: Calendar = CALENDAR,
) -> dict[str, Callable[[], DataFrame]]:
    """Map each report name to a function that builds the results for its valid calls."""
    accepted_calls = validated_calls.filter(isnull("reason"))
    builders = {
        name: partial(
            spec.operator,
            tables[spec.table],
            filter_calls_by_report(accepted_calls, name),
        )
        for name, spec in REPORTS.items()
    }
    builders["per_day"] = partial(builders["per_day"], calendar=calendar)
    return builders


def summarize_call_status(
    validated_calls: DataFrame, results: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each call's ``status`` (``answered``, ``empty`` or ``rejected``) and ``answer_rows``.

    Calls for a full snapshot share result rows; ``snapshot_ts`` identifies the rows for each call.
    """
    accepted_calls = validated_calls.filter(isnull("reason")).withColumn(
        "category", reports.normalize_vote_category()
    )
    per_call_reports = [
        name for name, spec in REPORTS.items() if spec.found_by == ("call_id",)
    ]
    per_call_rows = reduce(
        DataFrame.union, [results[name].select("call_id") for name in per_call_reports]
    )
    row_counts = per_call_rows.groupBy("call_id").count()
    for name in REPORTS.keys() - per_call_reports:
        report_calls = filter_calls_by_report(accepted_calls, name)
        join_keys = REPORTS[name].found_by
        if name == "before":
            report_calls = reports.find_preceding_captures(results[name], report_calls)
        counts_by_key = results[name].groupBy(*join_keys).count()
        shared_row_counts = match(
            report_calls.select("call_id", *join_keys),
            counts_by_key,
            join_keys,
            "inner",
        )
        row_counts = row_counts.unionByName(shared_row_counts, allowMissingColumns=True)

    status = when(all_not_null("reason"), "rejected").when(
        all_not_null("count"), "answered"
    )
    return match(
        validated_calls.select("call_id", "report", "reason"), row_counts, "call_id"
    ).select(
        "call_id",
        "report",
        status.otherwise("empty").alias("status"),
        "reason",
        col("ts").alias("snapshot_ts"),
        zeroifnull("count").alias("answer_rows"),
    )
