"""Collect input, shuffle and output metrics for a workload from Spark's event log."""

import json
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class TaskMetrics(NamedTuple):
    """Row counts and shuffle bytes summed over all tasks, plus the highest per-task peak memory."""

    read: int
    shuffled: int
    written: int
    shuffled_bytes: int
    task_bytes: int


def volume_of(
    spark: SparkSession, folder: Path, work: Callable[[], DataFrame | None]
) -> TaskMetrics:
    """Run ``work`` with an event log in ``folder`` and return its aggregated task metrics.

    If ``work`` returns a DataFrame, it is written to the noop sink to force evaluation.
    """
    spark_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_name = uuid4().hex
    conf = spark_context.getConf()
    for setting in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{setting}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    spark_context.listenerBus().waitUntilEmpty()
    spark_context.addSparkListener(listener)
    try:
        if (result_df := work()) is not None:
            result_df.write.format("noop").mode("append").save()
        spark_context.listenerBus().waitUntilEmpty()
    finally:
        spark_context.removeSparkListener(listener)
        listener.stop()
    with (folder / log_name).open() as log_file:
        task_metrics = [
            metrics
            for line in log_file
            if (metrics := json.loads(line).get("Task Metrics"))
        ]
    return TaskMetrics(
        sum(task["Input Metrics"]["Records Read"] for task in task_metrics),
        sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in task_metrics
        ),
        sum(task["Output Metrics"]["Records Written"] for task in task_metrics),
        sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for task in task_metrics
        ),
        max((task["Peak Execution Memory"] for task in task_metrics), default=0),
    )
