"""Reports on vote counting progress: overall, by county and by precinct."""

from pyspark.sql import DataFrame, SparkSession

from canvass.operators import counties, estimates, history, snapshots
from canvass.sources.inputs import Source
from canvass.sources.runs import open_run
from canvass.sources.tables import read_feed


def candidate_series(spark: SparkSession, source: Source) -> DataFrame:
    """Return each candidate's total votes per snapshot, ordered by timestamp."""
    return snapshots.candidate_series(_read_snapshot_totals(spark, source))


def gain_ratios(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the votes gained, elapsed seconds and votes per second for each snapshot."""
    return snapshots.compute_counting_speed(_read_snapshot_totals(spark, source))


def rank_timestamps(spark: SparkSession, source: Source) -> DataFrame:
    """Rank snapshots by counting speed, fastest first."""
    return snapshots.rank_by_speed(_read_snapshot_totals(spark, source))


def daily_close(spark: SparkSession, source: Source) -> DataFrame:
    """Return the last snapshot of each day with its overall totals."""
    return snapshots.daily_close(_read_snapshot_totals(spark, source))


def vote_drops(spark: SparkSession, source: Source) -> DataFrame:
    """Find snapshots where the overall total decreased, which is invalid for a cumulative count."""
    return snapshots.vote_drops(_read_snapshot_totals(spark, source))


def lost_votes_investigation(spark: SparkSession, source: Source) -> DataFrame:
    """Identify the precincts that caused each drop in the overall total and how they changed."""
    return snapshots.explain_drops(read_feed(spark, source))


def carried_forward_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Compute overall totals, forward-filling missing precincts so outages do not show as drops."""
    return history.carried_forward_totals(read_feed(spark, source))


def county_lead_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Find the timestamps at which a county's leading candidate changed."""
    return counties.find_lead_changes(read_feed(spark, source))


def county_daily_votes(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the votes added per county and day, ranked within each day."""
    return counties.compute_daily_votes(read_feed(spark, source))


def precinct_increments(spark: SparkSession, source: Source) -> DataFrame:
    """Convert each precinct's running totals to positive or negative vote deltas."""
    return history.compute_vote_increments(read_feed(spark, source))


def precinct_drop_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Find periods when a precinct's count was below its previous peak, with recovery times."""
    return history.find_drop_episodes(read_feed(spark, source))


def count_fall_causes(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each decrease in a precinct's counts as a type of data error or a real revision."""
    return history.classify_decreases(read_feed(spark, source))


def reporting_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find runs of consecutive snapshots that a precinct missed after its first report."""
    return history.reporting_gaps(read_feed(spark, source))


def counting_milestones(spark: SparkSession, source: Source) -> DataFrame:
    """Compute when each precinct was 50% and 90% counted and when its winner last took the lead."""
    return history.counting_milestones(read_feed(spark, source))


def compact_count_history(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Compact the feed into intervals of unchanged precinct counts and write ``periods``."""
    with open_run(spark, "compact_count_history", source, output_dir) as run:
        return run.publish(
            "periods", history.build_count_periods(run.input("vote_feed"))
        )


def precinct_attribute_history(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the change history of each precinct's location attributes to ``versions``."""
    with open_run(spark, "precinct_attribute_history", source, output_dir) as run:
        return run.publish(
            "versions", history.build_attribute_versions(run.input("vote_feed"))
        )


def approx_reporting_precincts(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct precincts with votes, per county and day and overall."""
    return estimates.estimate_reporting_precincts(read_feed(spark, source))


def approx_turnout_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate percentiles of precinct vote totals for each snapshot."""
    return estimates.estimate_turnout_quantiles(read_feed(spark, source))


def _read_snapshot_totals(spark: SparkSession, source: Source) -> DataFrame:
    return snapshots.compute_snapshot_totals(read_feed(spark, source))
