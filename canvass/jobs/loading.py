"""Jobs that ingest text exports and build the stored tables and standard reports."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit, to_date

from canvass.concurrency import run_concurrently
from canvass.election import CALENDAR, VOTE_COUNT_COLUMNS, Calendar
from canvass.functions.nulls import all_not_null
from canvass.operators import identity, normalize, quality, repair, results, snapshots
from canvass.operators.readings import get_latest_rows
from canvass.plans.staging import stage
from canvass.plans.timelines import GLOBAL_TIMELINE
from canvass.sources.exports import LOADED, SKIPPED, parse_lines
from canvass.sources.inputs import Inputs, Source
from canvass.sources.layouts import BUCKET_ROWS, publish_by_capture, publish_by_precinct
from canvass.sources.runs import open_run
from canvass.sources.schemas import CAPTURE_DATE, FEED_COLUMNS, READING_KEY
from canvass.sources.storage import Folder, with_concurrent_writers
from canvass.sources.tables import read_feed, read_table

_NORMALIZED_TABLES = ("clean", "precincts", "facts")

# Maps each table that can be bucketed by precinct to the name of its row count column.
_ROW_COUNT_COLUMNS = {
    "vote_feed": "feed_rows",
    "stored_facts": "fact_rows",
    "stored_precincts": "precinct_rows",
}


def load_feed_lines(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load text exports into a typed feed table, and return each line's status and values.

    Every line is recorded in ``lines``. Valid lines are written to ``vote_feed``, and invalid
    lines to ``quarantine`` with their source file and raw text.
    """
    with open_run(spark, "load_feed_lines", source, output_dir) as run:
        lines_df = run.publish("lines", parse_lines(run.input("feed_lines")))
        status = col("status")
        run.publish_all(
            {
                "vote_feed": lines_df.filter(status == LOADED).select(
                    *FEED_COLUMNS, "line_id"
                ),
                "quarantine": lines_df.filter(~status.isin(LOADED, SKIPPED)).drop(
                    *FEED_COLUMNS
                ),
            }
        )
        return lines_df.select("line_id", "status", *FEED_COLUMNS)


def clean_snapshots(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate the feed and drop rows without an area label."""
    return normalize.clean_rows(read_feed(spark, source))


def precinct_dim(spark: SparkSession, source: Source) -> DataFrame:
    """Build the precinct dimension table from the clean feed, keeping conflicting rows."""
    return normalize.build_precinct_table(read_feed(spark, source))


def vote_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Build the fact table from the clean feed: distinct readings without location columns."""
    return normalize.build_fact_table(read_feed(spark, source))


def unify_precinct_names(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Canonicalize names in the feed so that reports count each precinct once.

    Writes the new ``vote_feed``, and the merged name variants in ``spellings``.
    """
    with open_run(spark, "unify_precinct_names", source, output_dir) as run:
        feed_df = run.input("vote_feed")
        variants_df = run.publish(
            "spellings", lambda: identity.find_name_variants(feed_df)
        )
        return run.publish(
            "vote_feed", identity.with_canonical_names(feed_df, variants_df)
        )


def normalize_feed(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the clean feed, normalize it into precinct and fact tables, and validate their keys.

    Key violations do not fail the job: they are written to ``key_violations`` and
    ``orphan_facts``. Returns the stored facts with the number of precinct rows each references.
    Raises ``FileExistsError`` if ``clean``, ``precincts`` or ``facts`` already exists in
    ``output_dir``, unless an interrupted run on the same feed wrote it, in which case that run
    is resumed.
    """
    with open_run(spark, "normalize_feed", source, output_dir) as run:
        existing_tables = [name for name in _NORMALIZED_TABLES if run.has(name)]
        if existing_tables and (run.sealed or not run.pinned("vote_feed")):
            raise FileExistsError(
                f"{run.path} already holds {', '.join(existing_tables)}"
            )
        tables = _publish_normalized(run, run.input("vote_feed"))
        run.publish_all(
            {
                "key_violations": normalize.primary_key_violations(tables["precincts"]),
                # Both tables derive from the same rows, so every non-null key has a parent row.
                "orphan_facts": tables["facts"].filter(isnull("precinct")),
            }
        )
        return normalize.with_parent_row_count(tables["facts"], tables["precincts"])


def repair_feed(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Keep the largest subset of the feed with non-decreasing counts; return every row's status.

    Writes that subset to ``vote_feed``, the remaining rows and their status to ``quarantine``,
    and the data quality results for the repaired feed to ``checks``.
    """
    with open_run(spark, "repair_feed", source, output_dir, calendar) as run:
        feed_df = run.input("vote_feed")
        output_names = ("vote_feed", "quarantine")
        if not all(map(run.has, output_names)):
            run.publish_all(
                dict(zip(output_names, repair.repair_rows(feed_df, calendar)))
            )
        valid_df, quarantine_df = map(run.read, output_names)
        run.publish("checks", quality.run_quality_checks(valid_df, calendar))
        combined_df = valid_df.withColumn("status", lit(repair.KEPT)).unionByName(
            quarantine_df
        )
        return combined_df.select(*READING_KEY, *VOTE_COUNT_COLUMNS, "status")


def store_by_precinct(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Write the feed, facts and precincts bucketed by precinct; return row counts per precinct.

    The output directory can be used as a source. With this layout, latest-row reports do not
    shuffle the feed, and a name lookup reads a page or two of one bucket per matching spelling.
    """
    with open_run(spark, "store_by_precinct", source, output_dir, bucket_rows) as run:

        def write_bucketed(table: str, count_column: str) -> DataFrame:
            publish_by_precinct(run, f"{table}.parquet", run.input(table), bucket_rows)
            df = read_table(spark, Inputs(run.path, collation=run.collation), table)
            return df.select("precinct", lit(count_column).alias("size"))

        tagged_dfs = run_concurrently(
            spark,
            [partial(write_bucketed, *item) for item in _ROW_COUNT_COLUMNS.items()],
        )
        counts = [
            count_if(col("size") == name).alias(name)
            for name in _ROW_COUNT_COLUMNS.values()
        ]
        return reduce(DataFrame.union, tagged_dfs).groupBy("precinct").agg(*counts)


def store_by_capture(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the feed in time order; return each capture's row count and the next capture's time.

    The output directory can be used as a source. With this layout, a query for specific timestamps
    scans little more than the matching captures, however far apart they are.
    """
    with open_run(spark, "store_by_capture", source, output_dir) as run:
        feed_df = run.input("vote_feed")
        counts_df = (
            feed_df.filter(all_not_null("ts"))
            .groupBy("ts")
            .agg(count("*").alias("row_count"))
        )
        captures_df = run.publish(
            "captures", GLOBAL_TIMELINE.with_next(counts_df, "ts")
        )
        publish_by_capture(run, "vote_feed.parquet", feed_df, captures_df)
        return captures_df


def publish_election_results(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Build all eight standard outputs from the raw feed and return the row count of each.

    The outputs are ``clean``, ``precincts``, ``facts``, ``rankings``, ``won``, ``timeline``,
    ``daily`` and ``violations``. Rerunning after an interruption builds only the missing outputs.
    """
    with open_run(
        spark, "publish_election_results", source, output_dir, calendar
    ) as run:
        arranged_df = run.input("vote_feed", arranged=True)
        feed_df = arranged_df.select(*FEED_COLUMNS)
        tasks = [
            partial(_publish_normalized, run, feed_df),
            partial(_publish_standings, run, arranged_df),
            partial(_publish_timeline, run, feed_df),
            partial(
                run.publish_all,
                {"violations": quality.get_invalid_rows(feed_df, calendar)},
            ),
        ]
        count_dfs = [
            df.agg(lit(name).alias("output_name"), count("*").alias("row_count"))
            for tables in run_concurrently(spark, tasks)
            for name, df in tables.items()
        ]
        return reduce(DataFrame.union, count_dfs)


def _publish_normalized(output: Folder, feed: DataFrame) -> dict[str, DataFrame]:
    def publish_by_date(name: str, df: DataFrame) -> DataFrame:
        dated_df = with_concurrent_writers(df.withColumn(CAPTURE_DATE, to_date("ts")))
        return output.publish(name, dated_df, partition_by=[CAPTURE_DATE]).drop(
            CAPTURE_DATE
        )

    def publish_clean() -> DataFrame:
        # Check for existing output first, because clean_rows starts reading the feed eagerly.
        if output.has("clean"):
            return output.read("clean", feed.schema).drop(CAPTURE_DATE)
        return publish_by_date("clean", normalize.clean_rows(feed))

    tasks = [
        publish_clean,
        partial(output.publish, "precincts", normalize.build_precinct_table(feed)),
    ]
    clean_df, precincts_df = run_concurrently(output.spark, tasks)
    facts_df = publish_by_date(
        "facts", normalize.build_facts_from_clean_rows(clean_df, precincts_df)
    )
    return dict(zip(_NORMALIZED_TABLES, (clean_df, precincts_df, facts_df)))


def _publish_standings(output: Folder, feed: DataFrame) -> dict[str, DataFrame]:
    rankings_df = output.publish(
        "rankings", lambda: results.with_both_rankings(stage(get_latest_rows(feed)))
    )
    return {
        "rankings": rankings_df,
        "won": output.publish("won", lambda: results.rank_wins(rankings_df)),
    }


def _publish_timeline(output: Folder, feed: DataFrame) -> dict[str, DataFrame]:
    totals_df = output.publish(
        "timeline", snapshots.compute_snapshot_totals(feed.filter(all_not_null("ts")))
    )
    return {
        "timeline": totals_df,
        "daily": output.publish("daily", snapshots.daily_close(totals_df)),
    }
