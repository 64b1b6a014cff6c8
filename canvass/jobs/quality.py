"""Data quality checks for the feed and its derived tables."""

from pyspark.sql import DataFrame, SparkSession

from canvass.election import CALENDAR, Calendar
from canvass.operators import dependencies, identity, normalize, quality
from canvass.sources.inputs import Source
from canvass.sources.tables import read_feed, read_table


def feed_quality_gate(
    spark: SparkSession, source: Source, *, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Run the feed's data quality checks.

    Totals must be at least the sum of both candidates' votes, timestamps must be in range, and
    counts must not decrease across the pivot time.
    """
    return quality.run_quality_checks(read_feed(spark, source), calendar)


def monotonic_violations(
    spark: SparkSession, source: Source, *, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Find the precincts and counters that fail the quality gate's ``monotonic`` check."""
    return quality.monotonic_violations(read_feed(spark, source), calendar)


def late_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize late-arriving rows per county to show how long its totals may keep changing."""
    return quality.late_deliveries(read_feed(spark, source))


def unbacked_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Find stored facts that do not reconcile with the feed, such as manually edited rows."""
    facts = read_table(spark, source, "stored_facts")
    return quality.unbacked_facts(facts, read_feed(spark, source))


def two_party_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the vote counts of readings with no third-party votes."""
    return quality.two_party_rows(read_feed(spark, source))


def precinct_attributes(spark: SparkSession, source: Source) -> DataFrame:
    """Select the raw location columns from every feed row."""
    return read_feed(spark, source).select("precinct", "geo", "state", "locality")


def dependency_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Find precincts with multiple locations and readings with conflicting versions."""
    return dependencies.find_dependency_violations(read_feed(spark, source))


def discover_dependencies(spark: SparkSession, source: Source) -> DataFrame:
    """Score approximate functional dependencies from each candidate key to the other columns."""
    return dependencies.discover_functional_dependencies(read_feed(spark, source))


def primary_key_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Find rows that violate the primary key (precinct name) of the feed-derived precinct table."""
    return normalize.primary_key_violations(
        normalize.build_precinct_table(read_feed(spark, source))
    )


def foreign_key_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Find feed readings whose precinct is missing from the stored precinct table."""
    precincts = read_table(spark, source, "stored_precincts")
    return normalize.foreign_key_violations(read_feed(spark, source), precincts)


def lossless_split_check(spark: SparkSession, source: Source) -> DataFrame:
    """Find precincts where rejoining the precinct and fact tables would add or lose rows."""
    return normalize.find_lossy_join_precincts(read_feed(spark, source))


def cleaning_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows and votes that cleaning removes from each snapshot."""
    return normalize.cleaning_impact(read_feed(spark, source))


def precinct_name_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Map spelling variants of each precinct name to the canonical spelling."""
    return identity.find_name_variants(read_feed(spark, source))


def precinct_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group names that share area labels so a renamed precinct resolves to a single entity."""
    return identity.resolve_identity_groups(read_feed(spark, source))
