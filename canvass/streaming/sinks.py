"""Parquet sinks with exactly-once micro-batch writes.

Spark replays a micro-batch through ``foreachBatch`` if the query stopped before committing it. To
make writes idempotent, each batch publishes a folder named after its ID, which retries leave as is.

A version is expired once no retry can need it, but only by the run that wrote it. A restart
therefore leaves at most two versions of each partition behind.
"""

import math
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode, lit, pmod, xxhash64

from canvass.plans.joins import match
from canvass.sources.storage import Folder

_PREFIX, _BUCKET_PREFIX = "batch=", "bucket="

# Sentinel bucket with no data rows, so that even an empty table has a file with its schema.
_NO_BUCKET = -1


class _BatchTable:
    def __init__(self, output: Folder, name: str) -> None:
        self._output = output
        self._name = name
        self._folder = output.child(name)

    def batches(self) -> list[int]:
        """Return the published batch IDs in ascending order."""
        return sorted(
            int(name.removeprefix(_PREFIX))
            for name in self._folder.names(f"{_PREFIX}*")
        )

    def _publish(self, df: DataFrame, batch_id: int) -> DataFrame:
        return self._folder.publish(f"{_PREFIX}{batch_id}", df)

    def _read(self, batch_ids: Sequence[int]) -> DataFrame:
        if not batch_ids:
            raise FileNotFoundError(
                f"no batch has been written to {self._folder.path} yet"
            )
        paths = [self._folder.path_of(f"{_PREFIX}{batch_id}") for batch_id in batch_ids]
        return self._folder.spark.read.parquet(*paths)


class AppendOnlyTable(_BatchTable):
    """A table to which each batch appends rows."""

    # Batch ID for rows that existed before the stream started.
    INITIAL = -1

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append one batch and return its rows, read back from storage."""
        return self._publish(df, batch_id)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        return self._read(self.batches() if batch_ids is None else batch_ids)

    def batches_sharing(self, df: DataFrame, before: int) -> list[int]:
        """Return the IDs of earlier batches containing any row of ``df``, which must be distinct."""
        if min(self.batches(), default=before) >= before:
            return []
        earlier = self._output.read(self._name).filter(col("batch") < before)
        matched = match(earlier, df, df.columns, "left_semi", nulls_match=True)
        return [row.batch for row in matched.select("batch").distinct().collect()]


class VersionedTable(_BatchTable):
    """A table where each batch publishes a full version. The highest batch ID is current."""

    def replace(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Publish this batch's version of the table and return it, read back from storage."""
        for version in [version for version in self.batches() if version < batch_id][
            :-1
        ]:
            self._folder.expire(f"{_PREFIX}{version}")
        return self._publish(df, batch_id)

    def read(self) -> DataFrame:
        """Read the current version."""
        return self._read(self.batches()[-1:])


class _BucketedTable:
    """A table partitioned as ``batch=N/bucket=B``, where the bucket is a hash of ``key``."""

    def __init__(
        self, output: Folder, name: str, key: Sequence[str], buckets: int
    ) -> None:
        self._folder = output.child(name)
        self._key = key
        num_buckets = self._folder.remember("_buckets", lambda: buckets)
        self._bucket = pmod(xxhash64(*key), lit(num_buckets))

    def buckets_of(self, df: DataFrame) -> list[int]:
        """Return the distinct buckets that the keys in ``df`` hash to."""
        return df.agg(collect_set(self._bucket)).first()[0]

    def _publish(
        self, df: DataFrame, batch_id: int, required_buckets: Collection[int] = ()
    ) -> DataFrame:
        """Write a batch, adding placeholder rows so even empty ``required_buckets`` get a folder."""
        bucket_ids = explode(lit([_NO_BUCKET, *required_buckets])).alias("bucket")
        placeholders = df.sparkSession.range(1, numPartitions=1).select(bucket_ids)
        bucketed = df.withColumns({"bucket": self._bucket, "_real": lit(True)})
        rebalanced = bucketed.unionByName(placeholders, allowMissingColumns=True).hint(
            "rebalance", "bucket"
        )
        return _drop_placeholder_rows(
            self._folder.publish(f"{_PREFIX}{batch_id}", rebalanced, ["bucket"])
        )

    def _parts(self, before: float) -> list[tuple[int, int]]:
        """Return the sorted (batch ID, bucket) partitions published by earlier batches."""
        paths = self._folder.names(f"{_PREFIX}*/{_BUCKET_PREFIX}*")
        partitions = (
            tuple(int(segment.partition("=")[2]) for segment in path.split("/"))
            for path in paths
        )
        return sorted(partition for partition in partitions if partition[0] < before)

    def _read(self, partitions: Collection[tuple[int, int]]) -> DataFrame:
        paths = [
            self._folder.path_of(_format_partition_path(partition))
            for partition in partitions
        ]
        return _drop_placeholder_rows(self._folder.spark.read.parquet(*paths))


class KeyedLog(_BucketedTable):
    """An append-only table, bucketed for reading a few keys at a time."""

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append one batch and return its rows, read back from storage."""
        return self._publish(df, batch_id)

    def before(self, batch_id: int, buckets: Collection[int]) -> DataFrame:
        """Read the rows that earlier batches added to ``buckets``. At least one must be non-empty."""
        return self._read(
            [
                partition
                for partition in self._parts(batch_id)
                if partition[1] in buckets
            ]
        )


class KeyedTable(_BucketedTable):
    """A table where each batch overwrites selected buckets. Each bucket's latest batch is current."""

    def __init__(
        self, output: Folder, name: str, key: Sequence[str], buckets: int
    ) -> None:
        super().__init__(output, name, key, buckets)
        self._changes = VersionedTable(output, f"{name}_changes")

    def read(self) -> DataFrame:
        """Read the current rows."""
        if not (partitions := self._current(math.inf)):
            raise FileNotFoundError(
                f"no batch has been written to {self._folder.path} yet"
            )
        return self._read(partitions)

    def before(self, batch_id: int, buckets: Collection[int]) -> DataFrame | None:
        """Read ``buckets`` as they were before ``batch_id``, or return None for the first batch."""
        partitions = [
            partition
            for partition in self._current(batch_id)
            if partition[1] in {_NO_BUCKET, *buckets}
        ]
        return self._read(partitions) if partitions else None

    def rewrite(self, df: DataFrame, batch_id: int, buckets: Collection[int]) -> None:
        """Overwrite ``buckets`` with ``df``, leaving the other buckets unchanged."""
        current_partitions = self._current(batch_id)
        active_batches = {batch for batch, _ in current_partitions}
        for partition in set(self._parts(batch_id)) - current_partitions:
            self._folder.expire(
                _format_partition_path(partition)
                if partition[0] in active_batches
                else f"{_PREFIX}{partition[0]}"
            )
        self._publish(df, batch_id, buckets)

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Insert ``updates``, replacing any existing rows with the same keys."""
        if not self._parts(batch_id):
            self.rewrite(updates, batch_id, ())
            return
        updates = self._changes.replace(updates, batch_id)
        buckets = self.buckets_of(updates)
        previous = self.before(batch_id, buckets)
        unchanged = match(previous, updates, self._key, "left_anti", nulls_match=True)
        self.rewrite(unchanged.unionByName(updates), batch_id, buckets)

    def _current(self, before: float) -> set[tuple[int, int]]:
        latest_batch_by_bucket = {
            bucket: batch for batch, bucket in self._parts(before)
        }
        return {(batch, bucket) for bucket, batch in latest_batch_by_bucket.items()}


def _format_partition_path(partition: tuple[int, int]) -> str:
    return f"{_PREFIX}{partition[0]}/{_BUCKET_PREFIX}{partition[1]}"


def _drop_placeholder_rows(df: DataFrame) -> DataFrame:
    return df.filter("_real").drop("_real", "bucket")
