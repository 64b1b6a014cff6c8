"""Test that the shared DataFrame helpers produce the query plans the operators rely on."""

from itertools import accumulate

from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from canvass.llm.rows import (
    bounded_sample,
    replicate_by_key,
    join_one_per_key,
    row_key,
    with_exclusive_prefix_sum,
)
from canvass.plans.staging import stage
from tests.compare import bag, settings
from tests.llm.made_up import make_documents
from tests.volumes import volume_of


def test_deduplication_and_join_share_one_shuffle(spark, tmp_path):
    docs = stage(make_documents(spark, ["a"] * 1000))
    key = row_key("doc_id", "text")
    requested_keys = stage(docs.filter("doc_id < 10").select(key.alias("key")))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            volume_of(
                spark, tmp_path, lambda: join_one_per_key(docs, key, requested_keys)
            ).shuffled
            == 1010
        )


def test_hot_key_replication_uses_multiple_tasks(spark):
    docs = make_documents(
        spark, ["hot"] * 2000 + ["other", None], [None] * 2000 + [1, 2]
    )
    key = row_key("doc_id", "text")
    requested_keys = stage(
        docs.select(key.alias("key"), monotonically_increasing_id().alias("turn"))
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        replicated = replicate_by_key(docs, key, requested_keys, task_rows=50)
        assert bag(replicated) == bag(join_one_per_key(docs, key, requested_keys))
        assert (
            max(bag(replicated.select(spark_partition_id().alias("task"))).values())
            < 1000
        )


def test_prefix_sum_over_one_large_group_uses_multiple_tasks(spark):
    df = spark.range(4000).withColumn("group", lit(None).cast("string"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        prefix_sums = with_exclusive_prefix_sum(
            df, "before", col("id"), ["id"], ["group"]
        )
        actual = (
            prefix_sums.withColumn("task", spark_partition_id()).toArrow().sort_by("id")
        )
    assert actual["before"].to_pylist() == list(accumulate(range(3999), initial=0))
    assert len(actual["task"].unique()) > 1


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        sorted(bounded_sample(spark.range(0, 9999, 1, n), 50).collect()) for n in (1, 7)
    )
    assert len(single_partition) == 50 and single_partition == multi_partition
