"""Results and trends by county."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lag,
    signum,
    struct,
    to_date,
    when,
)

from canvass.election import (
    CALENDAR,
    CANDIDATES,
    VOTE_COUNT_COLUMNS,
    GROUP_TIE,
    Calendar,
)
from canvass.functions.nulls import all_not_null
from canvass.functions.times import timestamp_ntz_literal
from canvass.functions.votes import leader, margin, share, sum_or_zero, sums
from canvass.operators.readings import RECENCY_ORDER, get_complete_rows
from canvass.plans.ordered import get_max_row_per_key, with_rank
from canvass.plans.staging import stage
from canvass.plans.timelines import Timelines


def rollup(feed: DataFrame) -> DataFrame:
    """Roll up the latest results and each candidate's precinct wins by county, state and overall."""
    area_columns = ["state", "locality"]
    latest = get_max_row_per_key(
        get_complete_rows(feed, *area_columns),
        ["precinct", *area_columns],
        RECENCY_ORDER,
    )
    totals = latest.rollup(*area_columns).agg(
        count("*").alias("precincts"),
        *sums(*VOTE_COUNT_COLUMNS),
        count_if(margin() > 0).alias("amber_won"),
        count_if(margin() < 0).alias("cobalt_won"),
    )
    area_level = (
        when(all_not_null("locality"), "county")
        .when(all_not_null("state"), "state")
        .otherwise("overall")
    )
    return totals.filter(col("precincts") > 0).select(
        area_level.alias("area_level"), "*", leader(margin(), GROUP_TIE).alias("winner")
    )


def compare_feeds(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare the latest candidate vote counts and winner in two feeds, per county and precinct."""
    feeds = {"before": before, "after": after}
    tagged_feeds = [
        get_complete_rows(feed, "locality").withColumn(side, struct(*RECENCY_ORDER))
        for side, feed in feeds.items()
    ]
    latest_counts = [
        F.max(side)[c].alias(f"{c}_{side}")
        for side in feeds
        for c in CANDIDATES.values()
    ]
    combined = DataFrame.unionByName(*tagged_feeds, allowMissingColumns=True)
    return _with_winners(combined.groupBy("locality", "precinct").agg(*latest_counts))


def filter_flipped_precincts(comparison: DataFrame) -> DataFrame:
    """Return the ``compare_feeds`` rows whose winner changed, treating a tie as its own outcome."""
    return comparison.filter(_winner_changed())


def aggregate_county_restatements(comparison: DataFrame) -> DataFrame:
    """Aggregate ``compare_feeds`` output by county, with the number of ``flipped`` precincts."""
    vote_sums = sums("amber_before", "cobalt_before", "amber_after", "cobalt_after")
    totals = comparison.groupBy("locality").agg(
        count("*").alias("precincts"),
        *vote_sums,
        count_if(_winner_changed()).alias("flips"),
    )
    return _with_winners(totals).withColumn("flipped", col("flips")).drop("flips")


def find_lead_changes(feed: DataFrame) -> DataFrame:
    """Find the captures at which a county's leading candidate changed, ignoring ties."""
    lead = col("lead")
    county_leads = stage(
        feed.filter(all_not_null("locality", "ts"))
        .groupBy("locality", "ts")
        .agg((sum_or_zero("amber") - sum_or_zero("cobalt")).alias("lead"))
        .filter(lead != 0)
    )
    return (
        Timelines.per("locality", county_leads)
        .with_previous(county_leads, "lead")
        .filter(signum(lead) != signum("previous.lead"))
        .select(
            "locality",
            "ts",
            col("previous.ts").alias("prev_ts"),
            leader(lead).alias("leader"),
            F.abs(lead).alias("margin"),
        )
    )


def compute_daily_votes(feed: DataFrame) -> DataFrame:
    """Compute the day-over-day change in each county's closing totals, ranked within each day."""
    totals = (
        feed.filter(all_not_null("locality", "ts"))
        .groupBy("locality", "ts")
        .agg(*[sum_or_zero(column).alias(column) for column in VOTE_COUNT_COLUMNS])
        .withColumn("close_date", to_date("ts"))
    )
    county_window = Window.partitionBy("locality").orderBy("close_date")
    daily_deltas = (
        get_max_row_per_key(totals, ["locality", "close_date"], RECENCY_ORDER)
        .withColumn(
            "previous",
            lag(struct("close_date", *VOTE_COUNT_COLUMNS)).over(county_window),
        )
        .filter(datediff("close_date", "previous.close_date") == 1)
        .select(
            "locality",
            "close_date",
            col("ts").alias("close_ts"),
            *[(col(c) - col(f"previous.{c}")).alias(c) for c in VOTE_COUNT_COLUMNS],
        )
    )
    return with_rank(
        stage(daily_deltas),
        "ranking",
        by="totalvotes",
        within=["close_date"],
        descending=True,
    )


def late_count_shift(feed: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Compute each county's votes before and since the pivot time, and count flipped precincts."""
    reading = struct(*RECENCY_ORDER)
    precincts = (
        get_complete_rows(feed, "locality")
        .groupBy("precinct", "locality")
        .agg(
            F.max(
                when(col("ts") < timestamp_ntz_literal(calendar.pivot), reading)
            ).alias("early"),
            F.max(reading).alias("final"),
        )
    )
    early_votes = {c: sum_or_zero(f"early.{c}") for c in CANDIDATES.values()}
    late_votes = {c: F.sum(f"final.{c}") - early_votes[c] for c in CANDIDATES.values()}
    early_leader = leader(margin("early.amber", "early.cobalt"))
    final_leader = leader(margin("final.amber", "final.cobalt"))
    return precincts.groupBy("locality").agg(
        *[votes.alias(f"early_{column}") for column, votes in early_votes.items()],
        *[votes.alias(f"late_{column}") for column, votes in late_votes.items()],
        share(early_votes["amber"], early_votes["cobalt"]).alias("early_share"),
        share(late_votes["amber"], late_votes["cobalt"]).alias("late_share"),
        count_if(early_leader != final_leader).alias("flipped"),
    )


def _with_winners(df: DataFrame) -> DataFrame:
    margins = {
        side: margin(f"amber_{side}", f"cobalt_{side}") for side in ("before", "after")
    }
    return df.withColumns(
        {f"winner_{side}": leader(margins[side], GROUP_TIE) for side in margins}
    )


def _winner_changed() -> Column:
    return col("winner_before") != col("winner_after")
