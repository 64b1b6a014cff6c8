"""Jobs that update a store: an output directory whose tables and audit logs persist across runs."""

from datetime import datetime
from functools import partial, reduce
from hashlib import sha256
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, percentile_approx

from canvass.changes.batch import APPLIED, REJECTED
from canvass.changes.precincts import with_fact_count
from canvass.changes.store import Store
from canvass.desk import Desk, Outcome
from canvass.election import CALENDAR, COBALT, Calendar
from canvass.functions.votes import sum_or_zero
from canvass.sources.inputs import Source
from canvass.sources.storage import Folder, create_scratch_dir
from canvass.sources.tables import read_feed, read_table, read_tables, table_fingerprint

BATCHES_PER_DELIVERY = 3


def grow_audit_log(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Submit a delivery of fact requests to a store in three batches and return the full audit log.

    Rerun with a different ``fact_requests`` table to append more batches to the same store.
    The job is idempotent: resubmitting a delivery does not apply it again.
    """
    store_dir = output_dir or create_scratch_dir(spark)
    requests = read_table(spark, source, "fact_requests")
    request_id = col("request_id")
    delivery_id = sha256(
        table_fingerprint(spark, source, "fact_requests").encode()
    ).hexdigest()

    def compute_upper_bounds() -> list[int | None]:
        quantiles = [i / BATCHES_PER_DELIVERY for i in range(1, BATCHES_PER_DELIVERY)]
        bound_exprs = [
            percentile_approx(request_id, quantile) for quantile in quantiles
        ]
        return list(requests.agg(*bound_exprs, F.max(request_id)).first())

    store = Store(spark, source, store_dir)
    # Persist the bounds: approximate percentiles could differ on retry and move requests between
    # batches.
    bounds = Folder(spark, f"{store_dir}/deliveries").remember(
        delivery_id, compute_upper_bounds
    )
    for i, (lower, upper) in enumerate(pairwise([None, *bounds])):
        batch = requests.filter(
            (request_id <= upper) & ((request_id > lower) | lit(i == 0))
        )
        Store(spark, source, store_dir).submit_facts(
            f"{delivery_id} part {i}", batch, calendar
        )
    return store.log("fact_audit")


def single_corrections(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Run each type of single correction on a new store and report table sizes after each call.

    The calls target a sample precinct and the stored precinct with the most facts. Any call that is
    not rejected is reported as applied. ``found`` is the stored precinct's fact count, and
    ``feed_cobalt`` is the sum of its Cobalt counts in the feed.
    """
    fact_counts = with_fact_count(
        *read_tables(spark, source, "stored_precincts", "stored_facts")
    )
    top_precinct = fact_counts.orderBy(desc("fact_rows"), "precinct").first()
    if top_precinct is None:
        metrics_schema = (
            "precinct_rows long, fact_rows long, found long, feed_cobalt long"
        )
        return spark.createDataFrame(
            [], f"call_no int, status string, {metrics_schema}"
        )
    name = top_precinct.precinct
    (last_ts,) = (
        read_feed(spark, source)
        .filter(col("precinct") == name)
        .agg(F.max("ts"))
        .first()
    )

    store = Store(spark, source, output_dir or create_scratch_dir(spark))
    desk = Desk(store)
    ts = datetime(2020, 11, 4, 3, 58, 37)
    insert_values = {"id": "1", "totalvotes": 100, "amber": 50, "cobalt": 50}
    update_values = {"id": "2", "totalvotes": 200, "amber": 100, "cobalt": 100}
    calls = [
        partial(desk.insert_precinct, "Desk-A"),
        partial(desk.update_precinct, "Desk-A", "Desk-B"),
        partial(desk.insert_fact, "Desk-B", ts, **insert_values),
        partial(desk.insert_fact, "Desk-B", ts.replace(day=12), **insert_values),
        partial(desk.update_facts, "Desk-B", ts, name, ts, **update_values),
        partial(desk.delete_facts, name, ts),
        partial(desk.move_votes, name, last_ts, COBALT, 223),
        partial(desk.delete_precinct, name),
    ]
    reports = [
        _get_table_sizes(store, name, call(ticket=f"rehearsal {call_no}"), call_no)
        for call_no, call in enumerate(calls, start=1)
    ]
    return reduce(DataFrame.union, reports)


def _get_table_sizes(
    store: Store, precinct: str, outcome: Outcome, call_no: int
) -> DataFrame:
    precincts, facts, feed = (
        store.table(table_name, outcome.batch_no)
        for table_name in ("stored_precincts", "stored_facts", "vote_feed")
    )
    matches_precinct = col("precinct") == precinct
    one = lit(1)
    metric_dfs = [
        precincts.select(one.alias("precinct_rows")),
        facts.select(
            one.alias("fact_rows"), matches_precinct.cast("int").alias("found")
        ),
        feed.filter(matches_precinct).select(col("cobalt").alias("feed_cobalt")),
    ]
    metrics = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    return metrics.agg(
        lit(call_no).alias("call_no"),
        lit(REJECTED if outcome.status == REJECTED else APPLIED).alias("status"),
        *(sum_or_zero(column).alias(column) for column in metrics.columns),
    )
