"""Build a SparkSession with the configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Adaptive query execution (AQE) sizes shuffle partitions and splits skewed joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Late data is never dropped, so streaming state never expires and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording Python call sites costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds JARs to its session, so generated code needs no per-session class loader.
    "spark.sql.artifact.isolation.enabled": "false",
    # One job can generate more classes than the default cache size of 100, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # AQE regenerates the full plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "canvass", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``DEFAULT_SPARK_CONF``; entries in ``conf`` take precedence."""
    settings = {**DEFAULT_SPARK_CONF, **(conf or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
