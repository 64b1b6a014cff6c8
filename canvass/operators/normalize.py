"""Clean the feed and normalize it into a precinct table and a fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, when

from canvass.functions.nulls import all_not_null
from canvass.functions.rules import has_area
from canvass.functions.votes import sum_or_zero
from canvass.plans.copies import count_occurrences, deduplicate_rows, get_new_rows
from canvass.plans.joins import anti_join, match
from canvass.plans.skew import look_up, build_bloom_predicate
from canvass.plans.staging import stage
from canvass.sources.schemas import FACT_COLUMNS, FEED_COLUMNS, PRECINCT_COLUMNS


def clean_rows(feed: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Return the distinct rows that have an area label, excluding any already in ``known``."""
    labelled = feed.filter(has_area())
    return (
        deduplicate_rows(labelled) if known is None else get_new_rows(labelled, known)
    )


def build_precinct_table(feed: DataFrame) -> DataFrame:
    """Return the distinct locations of the clean rows. A precinct gets one row per location."""
    return feed.filter(has_area()).select(*PRECINCT_COLUMNS).distinct()


def build_fact_table(feed: DataFrame) -> DataFrame:
    """Return the distinct readings of the clean rows, without the location columns."""
    return deduplicate_rows(feed.filter(has_area()).select(*FACT_COLUMNS))


def build_facts_from_clean_rows(clean: DataFrame, precincts: DataFrame) -> DataFrame:
    """Build the fact table from clean rows and their precinct table, without a second full shuffle.

    The result matches ``build_fact_table``. Only precincts with multiple locations can produce
    duplicate facts, so only those need deduplicating.
    """
    maybe_duplicate = build_bloom_predicate(
        stage(_find_key_violations(precincts)), ["precinct"]
    )
    facts = clean.select(*FACT_COLUMNS)
    return facts.filter(~maybe_duplicate).union(
        facts.filter(maybe_duplicate).distinct()
    )


def with_parent_row_count(facts: DataFrame, precincts: DataFrame) -> DataFrame:
    """Add ``parent_rows``, the number of precinct table rows that each fact references.

    Both tables must come from the same feed. The count is then 1 except for null names and the few
    that violate the primary key, so only those are looked up.
    """
    default_count = all_not_null("precinct").cast("long")
    joined = look_up(facts, _find_key_violations(precincts), "precinct")
    return joined.select(
        *facts.columns, coalesce("n", default_count).alias("parent_rows")
    )


def primary_key_violations(precincts: DataFrame) -> DataFrame:
    """Return precinct rows with a null or duplicate name, and the row count ``n`` for that name."""
    return match(
        precincts,
        _find_key_violations(precincts),
        "precinct",
        "inner",
        nulls_match=True,
    )


def foreign_key_violations(rows: DataFrame, precincts: DataFrame) -> DataFrame:
    """Return the distinct readings that reference a missing precinct. Null names are allowed."""
    keyed_facts = rows.filter(all_not_null("precinct")).select(*FACT_COLUMNS).distinct()
    return anti_join(keyed_facts, precincts, "precinct", unique=True)


def find_lossy_join_precincts(feed: DataFrame) -> DataFrame:
    """Return the precincts for which rejoining the two tables would not reproduce the clean rows.

    The join is never executed. It would contain every clean row with a non-null name, and its row
    count per name is the product of the counts on each side. Only names that violate the primary
    key can differ.
    """
    key_violations = stage(_find_key_violations(build_precinct_table(feed)))
    prefiltered = feed.filter(build_bloom_predicate(key_violations, ["precinct"]))
    row_counts = (
        match(
            clean_rows(prefiltered),
            key_violations,
            "precinct",
            "left_semi",
            nulls_match=True,
        )
        .groupBy(*FACT_COLUMNS)
        .count()
        .groupBy("precinct")
        .agg(F.sum("count").alias("clean_rows"), count("*").alias("fact_rows"))
    )
    joined = match(row_counts, key_violations, "precinct", nulls_match=True)
    has_precinct = all_not_null("precinct")
    clean_count = col("clean_rows")
    join_count = col("fact_rows") * col("n")
    return joined.filter(~has_precinct | (join_count > clean_count)).select(
        "precinct",
        "clean_rows",
        when(has_precinct, join_count).otherwise(0).alias("rejoined_rows"),
        when(has_precinct, join_count - clean_count)
        .otherwise(0)
        .alias("spurious_rows"),
        when(has_precinct, 0).otherwise(clean_count).alias("lost_rows"),
    )


def cleaning_impact(feed: DataFrame) -> DataFrame:
    """Count rows and votes per snapshot that ``clean_rows`` treats as blank, duplicate or clean."""
    occurrences = col("count")
    row_counts_by_category = {
        "blank": when(has_area(), 0).otherwise(occurrences),
        "repeat": when(has_area(), occurrences - 1).otherwise(0),
        "clean": has_area().cast("long"),
    }
    return (
        count_occurrences(feed.select(*FEED_COLUMNS))
        .groupBy("ts")
        .agg(
            *[
                F.sum(row_count).alias(f"{category}_rows")
                for category, row_count in row_counts_by_category.items()
            ],
            *[
                sum_or_zero(row_count * col("totalvotes")).alias(f"{category}_votes")
                for category, row_count in row_counts_by_category.items()
            ],
        )
    )


def _find_key_violations(precincts: DataFrame) -> DataFrame:
    key_counts = precincts.groupBy("precinct").agg(count("*").alias("n"))
    return key_counts.filter(isnull("precinct") | (col("n") > 1))
