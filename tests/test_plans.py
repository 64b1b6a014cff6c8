"""Verify that skew-resistant query plans return the same results as their naive equivalents."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import asc, col, desc, lit, rank, repeat

from canvass.plans.dominance import count_dominated_points
from canvass.plans.graphs import connected_components, compute_subtree_sums
from canvass.plans.joins import anti_join, with_match_flag, semi_join, match
from canvass.plans.ordered import with_rank
from canvass.plans.repeat import repeat_rows
from canvass.plans.staging import stage
from canvass.plans.timelines import Timelines
from tests.compare import bag, settings
from tests.made_up import november_ts


def test_null_safe_joins_are_opt_in(spark):
    df = spark.createDataFrame([("a",), ("",), (None,)], "key string")
    lookup_df = spark.createDataFrame([("a",), ("a",), (None,)], "key string")
    assert bag(semi_join(df, lookup_df, "key")) == {("a",): 1}
    assert bag(anti_join(df, lookup_df, "key")) == {("",): 1, (None,): 1}
    expected_flags = {("a", True): 1, ("", False): 1, (None, False): 1}
    assert bag(with_match_flag(df, lookup_df, "key", "found")) == expected_flags
    assert bag(match(df, lookup_df, "key", "left_semi", nulls_match=True)) == {
        ("a",): 1,
        (None,): 1,
    }


def test_skew_join_splits_hot_key_against_unmaterialized_aggregate(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key", "sha2(string(id), 256) AS payload"
    )
    counts_df = df.groupBy("key").count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }

    def uses_skew_join(joined_df):
        assert joined_df.toArrow().num_rows == 60_000
        return "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()

    with settings(spark, skew_join_conf):
        assert uses_skew_join(match(df, counts_df, "key"))
        assert not uses_skew_join(df.join(counts_df, "key", "left"))


@pytest.mark.parametrize(("count", "broadcast"), [(1_000, True), (200_000, False)])
def test_broadcast_decision_uses_uncompressed_staged_size(spark, count, broadcast):
    lookup_df = stage(
        spark.range(count).withColumn("compressible", repeat(lit("x"), 100))
    )
    plan = (
        match(spark.range(10**9), lookup_df, "id")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert ("BroadcastHashJoin" in plan) == broadcast


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("within", [[], ["side"]])
def test_rank_matches_window_function(spark, descending, within):
    rng = random.Random(1)
    values = [
        None,
        -(2**63),
        2**63 - 1,
        2**63 - 2,
        *range(-200_000, 200_000, 16_384),
        65_535,
    ]
    rows = [(rng.choice(["x", "y", None]), rng.choice(values)) for _ in range(300)]
    df = spark.createDataFrame(rows, "side string, value long")
    order = desc("value") if descending else asc("value")
    expected_df = df.withColumn(
        "place", rank().over(Window.partitionBy(*within).orderBy(order))
    )
    ranked_df = with_rank(df, "place", by="value", within=within, descending=descending)
    assert bag(ranked_df) == bag(expected_df)


@pytest.mark.parametrize("few", [False, True])
@pytest.mark.parametrize("strictly_before", [False, True])
def test_as_of_join_finds_latest_row_across_date_gaps(spark, strictly_before, few):
    rng = random.Random(2)
    times = [november_ts("01 00:00") + timedelta(hours=6 * step) for step in range(60)]
    events = [(key, ts, rng.random()) for key in "xy" for ts in rng.sample(times, 8)]
    probes = [
        (rng.choice(["x", "y", "z", None]), rng.choice([*times, None]))
        for _ in range(300)
    ]

    def get_latest_event_ts(key, ts):
        matches = [e for e in events if ts and e[0] == key and e[1] <= ts]
        return max(
            (e[1] for e in matches if not (strictly_before and e[1] == ts)),
            default=None,
        )

    joined_df = Timelines(["key"], few).as_of(
        spark.createDataFrame(probes, "key string, ts timestamp_ntz"),
        spark.createDataFrame(events, "key string, ts timestamp_ntz, value double"),
        "last",
        strictly_before=strictly_before,
    )
    actual_df = joined_df.select("key", "ts", col("last.ts").alias("found"))
    assert bag(actual_df) == Counter(
        (key, ts, get_latest_event_ts(key, ts)) for key, ts in probes
    )


def test_count_dominated_points_matches_brute_force(spark):
    rng = random.Random(3)

    def generate_points(count):
        return [
            (rng.choice("xy"), rng.randrange(40), rng.randrange(-4, 4) * 30_000)
            for _ in range(count)
        ]

    probes = generate_points(150)
    points = generate_points(400)
    schema = "key string, position int, value int"
    counts_df = count_dominated_points(
        spark.createDataFrame(probes, schema),
        spark.createDataFrame(points, schema).withColumn("reach", lit(39)),
        "below",
        within=["key"],
    )
    assert bag(counts_df) == {
        (
            *probe,
            sum(
                p[0] == probe[0] and p[1] < probe[1] and p[2] < probe[2] for p in points
            ),
        ): 1
        for probe in probes
    }


@pytest.mark.parametrize("task_rows", [0, 40, 1000])
def test_connected_components_of_path_star_and_cycle(spark, task_rows):
    path = [(node, node + 1) for node in range(0, 120)]
    star = [(200, node) for node in range(201, 260)]
    cycle = [(300 + step, 300 + (step + 1) % 7) for step in range(7)]
    edges_df = spark.createDataFrame(
        [*path, *star, *cycle, (400, 400), (0, None)], "a long, b long"
    )
    nodes_by_component = {}
    for node, component in connected_components(edges_df, task_rows).collect():
        nodes_by_component.setdefault(component, []).append(node)
    expected = [range(0, 121), range(200, 260), range(300, 307)]
    assert sorted(map(sorted, nodes_by_component.values())) == list(map(list, expected))


def test_subtree_sums_of_a_deep_forest(spark):
    rng = random.Random(4)
    parents = {
        n: None if n % 50 == 0 else rng.randint(max(0, n - 2), n - 1)
        for n in range(150)
    }
    expected = Counter()
    for node in parents:
        ancestor = node
        while ancestor is not None:
            expected[ancestor] += node
            ancestor = parents[ancestor]
    rows = [(node, parent, node) for node, parent in parents.items()]
    forest_df = spark.createDataFrame(rows, "node long, parent long, weight long")
    assert dict(compute_subtree_sums(forest_df).collect()) == expected


def test_repeat_rows_in_chunks(spark):
    counts = [0, 1, 4, 5, 6, 10, 23]
    df = spark.createDataFrame(list(zip(counts, counts)), "label int, copies long")
    assert bag(repeat_rows(df, "copies", task_rows=5)) == {(n,): n for n in counts if n}
