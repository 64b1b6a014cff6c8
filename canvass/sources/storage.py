"""Output directories whose tables are published atomically and never overwritten."""

import json
import tempfile
from collections.abc import Callable, Mapping, Sequence
from contextlib import closing
from functools import cached_property, lru_cache, partial
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from canvass.concurrency import run_concurrently

# A DataFrame, or a factory function for one that is expensive to construct.
Rows = DataFrame | Callable[[], DataFrame]

_SUCCESS_MARKER = "_SUCCESS"

# Maximum concurrent partition writers per task. Beyond this, the task sorts its remaining rows.
_MAX_OPEN_FILES = 32


class Folder:
    """A directory of Parquet tables on any file system accessible to Spark."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._published = set()

    def path_of(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def child(self, name: str) -> "Folder":
        """Return a subdirectory, which need not exist yet."""
        return Folder(self.spark, self.path_of(name))

    def has(self, name: str) -> bool:
        """Return whether an entry exists. An existing table is always complete."""
        return self._files.exists(self._entry(name))

    def names(self, pattern: str = "*") -> list[str]:
        """List the entries matching a glob pattern, which may include subdirectories."""
        statuses = self._files.globStatus(self._entry(pattern))
        if not statuses:
            return []
        # Fetch all paths as a single string to avoid a JVM round trip per path.
        paths = _get_java_class(self.spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        joined_paths = (
            _get_java_class(self.spark, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in joined_paths.split("\0")
        )

    def size(self, name: str) -> int:
        """Return the total size of an entry's files in bytes."""
        return self._files.getContentSummary(self._entry(name)).getLength()

    def sealed_children(self) -> list[str]:
        """List the names of subdirectories that have a success marker."""
        return [name.partition("/")[0] for name in self.names(f"*/{_SUCCESS_MARKER}")]

    def remember(self, name: str, compute: Callable[[], Any]) -> Any:
        """Return a small value stored as JSON, computing and writing it first if it is missing."""
        if not self.has(f"{name}.json"):
            content = json.dumps(compute()).encode()
            temp_name = _generate_temp_name()
            with closing(self._files.create(self._entry(temp_name))) as file:
                file.write(content)
            self._rename(temp_name, f"{name}.json")
        return self.recall(name)

    def recall(self, name: str) -> Any:
        """Read a JSON value stored by ``remember``."""
        with closing(self._files.open(self._entry(f"{name}.json"))) as file:
            return json.loads(file.readAllBytes())

    def mark(self, name: str) -> None:
        """Create an empty marker file."""
        self._files.createNewFile(self._entry(name))

    def seal(self) -> None:
        """Write the success marker to signal that all tables in this directory are published."""
        self.mark(_SUCCESS_MARKER)

    @property
    def sealed(self) -> bool:
        """Whether ``seal`` was called, in this run or an earlier one."""
        return self.has(_SUCCESS_MARKER)

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a published table."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path_of(name))

    def publish(
        self, name: str, data: Rows, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table if it does not exist, then read it back.

        Data is written to a hidden temporary directory that is renamed on completion, so a
        restarted job keeps its completed tables and recomputes only the rest.
        """
        if callable(data):
            if self.has(name):
                return self.read(name)
            data = data()
        partition_columns = list(partition_by) or None
        self.publish_files(
            name, lambda path: data.write.parquet(path, partitionBy=partition_columns)
        )
        return self.read(name, data.schema)

    def publish_files(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` with a temporary path and publish its output, unless ``name`` exists."""
        if not self.has(name):
            temp_name = _generate_temp_name()
            write_fn(qualify_path(self.spark, self.path_of(temp_name)))
            self._rename(temp_name, name)
            self._published.add(name)

    def publish_all(
        self, tables: Mapping[str, Rows], partition_by: Sequence[str] = ()
    ) -> dict[str, DataFrame]:
        """Publish several independent tables concurrently."""
        write_tasks = [
            partial(self.publish, name, data, partition_by)
            for name, data in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, write_tasks)))

    def expire(self, name: str) -> None:
        """Delete a table or one of its partitions, but only if this instance published it."""
        if name.partition("/")[0] in self._published:
            self._files.delete(self._entry(name), True)

    @cached_property
    def _files(self) -> JavaObject:
        return _get_file_system(self.spark, self.path)

    def _rename(self, temp_name: str, name: str) -> None:
        if not self._files.rename(self._entry(temp_name), self._entry(name)):
            raise OSError(f"could not publish {self.path_of(name)}")

    def _entry(self, name: str) -> JavaObject:
        return _hadoop_path(self.spark, self.path_of(name))


def with_concurrent_writers(df: DataFrame) -> DataFrame:
    """Return ``df`` configured so that partitioned writes keep one file open per partition.

    Without concurrent writers, each task sorts all of its input first. The setting is session-wide,
    so the DataFrame is bound to a copy of its session to avoid affecting other writes.
    """
    spark = df.sparkSession
    view_name = f"canvass_{uuid4().hex}"
    write_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - write_session.conf.getAll.items():
        write_session.conf.set(key, value)
    write_session.conf.set("spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_FILES)
    df.createGlobalTempView(view_name)
    try:
        return write_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory accessible to all executors. It is deleted on application exit."""
    path = f"{_get_shared_dir(spark)}/canvass-{uuid4().hex}"
    fs = _get_file_system(spark, path)
    hadoop_path = _hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified path, which the catalog and file readers resolve the same way."""
    return (
        _get_file_system(spark, path)
        .makeQualified(_hadoop_path(spark, path))
        .toString()
    )


def is_same_path(spark: SparkSession, left_path: str, right_path: str) -> bool:
    """Return whether two fully qualified paths refer to the same location."""
    return _hadoop_path(spark, left_path).equals(_hadoop_path(spark, right_path))


def path_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file or directory is replaced, grows or shrinks."""
    fs = _get_file_system(spark, path)
    hadoop_path = _hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    status = fs.getFileStatus(hadoop_path)
    summary = fs.getContentSummary(hadoop_path)
    return (
        f"{status.getPath().toString()} {status.getModificationTime()} "
        f"{summary.getFileCount()} {summary.getLength()}"
    )


def _generate_temp_name() -> str:
    return f"_draft-{uuid4().hex}"


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def _hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)


@lru_cache(maxsize=32)
def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def _get_file_system(spark: SparkSession, path: str) -> JavaObject:
    return _hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())
