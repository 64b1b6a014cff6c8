"""Election result reports. All of them read the raw feed, including duplicates."""

from pyspark.sql import DataFrame, SparkSession

from canvass.election import CALENDAR, Calendar
from canvass.operators import counties, estimates, results
from canvass.operators.readings import get_latest_counts, get_latest_rows
from canvass.sources.inputs import Source, any_spelling
from canvass.sources.tables import ensure_in_catalog, read_arranged, read_feed


def latest_per_precinct(spark: SparkSession, source: Source) -> DataFrame:
    """Return all rows at each precinct's latest timestamp."""
    return get_latest_rows(read_arranged(spark, source))


def precinct_winners(spark: SparkSession, source: Source) -> DataFrame:
    """Return each precinct's winner, winning percentage and total votes."""
    return results.precinct_winners(read_feed(spark, source))


def rank_all(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all precincts by their latest vote total."""
    return results.rank_precincts(read_arranged(spark, source))


def rank_county(spark: SparkSession, source: Source) -> DataFrame:
    """Rank precincts within each county by their latest vote total."""
    return results.rank_precincts(read_arranged(spark, source), within=["locality"])


def catalog_precinct_reports(spark: SparkSession, source: Source) -> DataFrame:
    """Report each precinct's winner, ranks and history size, ignoring case and accents in names.

    The feed is read from the catalog by its qualified name. A file-only feed is first registered
    as an external table, so neither a raw nor a normalized copy is written.
    """
    inputs = any_spelling(ensure_in_catalog(spark, source, "vote_feed"))
    return results.build_precinct_reports(read_arranged(spark, inputs))


def precincts_won(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the precincts won by each candidate by descending margin."""
    return results.rank_wins(get_latest_counts(read_arranged(spark, source)))


def precincts_won_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count the precincts won by each candidate."""
    return results.count_wins(get_latest_counts(read_arranged(spark, source)))


def precincts_full_lead(spark: SparkSession, source: Source) -> DataFrame:
    """Find precincts where the same candidate led in every reading."""
    return results.find_always_led_precincts(read_feed(spark, source))


def category_results(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the winner, totals and margin per precinct category (township, borough or ward)."""
    return results.category_results(read_feed(spark, source))


def county_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up the latest results to county, state and overall totals."""
    return counties.rollup(read_feed(spark, source))


def late_count_shift(
    spark: SparkSession, source: Source, *, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compare the candidate split of each county's late-counted and early-counted votes."""
    return counties.late_count_shift(read_feed(spark, source), calendar)


def approx_precinct_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each precinct's percentile by size and by margin without a full ranking."""
    return estimates.estimate_precinct_percentiles(read_feed(spark, source))
