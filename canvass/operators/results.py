"""Election winners and precinct rankings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from canvass.election import CANDIDATES, VOTE_COUNT_COLUMNS, GROUP_TIE, PRECINCT_TIE
from canvass.functions.names import is_collated, binary_collated_column
from canvass.functions.nulls import all_not_null
from canvass.functions.votes import leader, margin, winning_pct
from canvass.operators.readings import RECENCY_ORDER, get_latest_counts
from canvass.plans.ordered import get_max_row_per_key, with_rank
from canvass.plans.staging import stage

CATEGORIES = ("Township", "Borough", "Ward")

_REPORT_COLUMNS = ("precinct", "locality", "ts", "totalvotes", "winner")


def winner_columns() -> list[Column]:
    """Return the ``winner``, ``winning_pct`` and ``totalvotes`` columns for a reading."""
    return [
        leader(margin(), PRECINCT_TIE).alias("winner"),
        winning_pct().alias("winning_pct"),
        col("totalvotes"),
    ]


def precinct_winners(feed: DataFrame) -> DataFrame:
    """Return the winner, winning percentage and total votes from each precinct's latest row."""
    latest = get_max_row_per_key(
        feed.filter(all_not_null("precinct")), ["precinct"], RECENCY_ORDER
    )
    return latest.select("precinct", *winner_columns())


def rank_precincts(feed: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Rank the latest rows by total votes, overall or within the given columns.

    Rows with a null precinct count toward the ranking but are excluded from the output.
    """
    latest = get_latest_counts(feed).select("precinct", *within, "totalvotes")
    ranked = with_rank(
        latest, "ranking", by="totalvotes", within=within, descending=True
    )
    return ranked.filter(all_not_null("precinct"))


def with_both_rankings(latest: DataFrame) -> DataFrame:
    """Add the overall ``ranking`` and the ``county_ranking`` by total votes to the latest rows."""
    ranked = with_rank(latest, "ranking", by="totalvotes", descending=True)
    return with_rank(
        stage(ranked),
        "county_ranking",
        by="totalvotes",
        within=["locality"],
        descending=True,
    )


def build_precinct_reports(feed: DataFrame) -> DataFrame:
    """Return the winner, both rankings and the ``history_rows`` count for each non-null precinct.

    Each precinct is represented by its latest row with the highest counts, using that row's
    spelling. Ties go to the spelling that sorts last. Rankings cover all latest rows, including
    those with a null precinct.
    """
    ranked = with_both_rankings(stage(get_latest_counts(feed)))
    binary_columns = [
        binary_collated_column(feed, name).alias(name)
        for name in ("precinct", "locality")
    ]
    row = struct(
        *VOTE_COUNT_COLUMNS, *binary_columns, "ts", "ranking", "county_ranking"
    ).alias("row")
    name = col("precinct").cast(feed.schema["precinct"].dataType)
    row_counts = feed.groupBy(binary_columns[0]).count().withColumn("precinct", name)
    return (
        ranked.select("precinct", row)
        .unionByName(row_counts, allowMissingColumns=True)
        .filter(all_not_null("precinct"))
        .groupBy("precinct")
        .agg(F.max("row").alias("row"), F.sum("count").alias("history_rows"))
        .select("row.*", "history_rows")
        .withColumn("winner", leader(margin(), PRECINCT_TIE))
        .select(*_REPORT_COLUMNS, "ranking", "county_ranking", "history_rows")
    )


def rank_wins(latest: DataFrame) -> DataFrame:
    """Rank each candidate's wins in the latest rows by margin, excluding tied contests."""
    wins = latest.select(
        leader(margin()).alias("candidate"),
        "precinct",
        F.abs(margin()).alias("diff"),
        greatest("amber", "cobalt").alias("winner_votes"),
    ).filter(all_not_null("candidate"))
    return with_rank(
        wins, "margin_rank", by="diff", within=["candidate"], descending=True
    )


def count_wins(latest: DataFrame) -> DataFrame:
    """Count the latest rows that each candidate leads, including candidates with no wins."""
    winner = leader(margin())
    counts = latest.agg(*[count_if(winner == name).alias(name) for name in CANDIDATES])
    return counts.unpivot([], list(CANDIDATES), "candidate", "precincts_won")


def find_always_led_precincts(feed: DataFrame) -> DataFrame:
    """Return the precincts in which the same candidate is strictly ahead in every row.

    Any tie, including an initial 0 to 0, or a null count excludes the precinct.
    """
    vote_margin = zeroifnull(margin())
    margin_ranges = feed.groupBy("precinct").agg(
        F.min(vote_margin).alias("least"), F.max(vote_margin).alias("most")
    )
    always_led = margin_ranges.filter((col("least") > 0) | (col("most") < 0))
    return always_led.select("precinct", leader(col("least")).alias("candidate"))


def category_results(
    feed: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Aggregate results over the precincts whose name contains each category keyword.

    Matching ignores ASCII case, except that collated names are matched using their collation.
    A precinct contributes each candidate's maximum count over time, and may belong to several
    categories. A category with no precincts still gets a row.
    """
    patterns = {category: rf"(?i)\Q{category}\E" for category in categories}
    name = col("precinct")
    has_collation = is_collated(feed, "precinct")
    prefiltered = (
        feed if has_collation else feed.filter(name.rlike("|".join(patterns.values())))
    )
    max_counts = prefiltered.groupBy("precinct").agg(
        *[F.max(c).alias(c) for c in CANDIDATES.values()]
    )

    def aggregate_category(category: str) -> Column:
        in_category = (
            name.contains(category) if has_collation else name.rlike(patterns[category])
        )
        return struct(
            lit(category).alias("category"),
            *[
                F.sum(when(in_category, col(c))).alias(f"total_{c}")
                for c in CANDIDATES.values()
            ],
        )

    vote_margin = margin("total_amber", "total_cobalt")
    return (
        max_counts.agg(array(*map(aggregate_category, categories)).alias("categories"))
        .select(inline("categories"))
        .select(
            "category",
            leader(vote_margin, GROUP_TIE).alias("winner"),
            "total_amber",
            "total_cobalt",
            F.abs(vote_margin).alias("diff"),
        )
    )
