"""An append-only audit log, partitioned by batch and operation type."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from canvass.sources.schemas import OPS, build_schema
from canvass.sources.storage import Folder

# Segments of at least this size are efficient to read on their own and are never compacted.
_LARGE_BYTES = 2**24


class _LogSegment(NamedTuple):
    """A directory of log entries, with the history index of its first batch."""

    home: Folder
    name: str
    start: int


class AuditLog:
    """The audit log ``name`` under ``output``, partitioned as ``batch=BATCH/kind=OP``.

    A *history* is the ordered list of committed batch names. It must be append-only.
    """

    def __init__(self, output: Folder, name: str, columns: tuple[str, ...]) -> None:
        self._batches = output.child(name)
        self._merged = output.child(f"{name}_merged")
        self._columns = columns

    def append(self, batches: Mapping[str, DataFrame]) -> None:
        """Append each named batch, skipping names that are already in the log."""
        self._publish(self._batches, batches)

    def read(self, op: str | None = None, batch: str = "*") -> DataFrame:
        """Read all entries, or only those of an ``op`` or ``batch`` using partition pruning."""
        return self._read([_LogSegment(self._batches, f"batch={batch}", 0)], op)

    def read_history(self, history: Sequence[str], op: str | None = None) -> DataFrame:
        """Read the entries of a history, using compacted segments where available."""
        return self._read(self._parts(history), op)

    def compact(self, history: Sequence[str], max_segments: int) -> None:
        """Merge a history's trailing small segments once there are at least ``max_segments``.

        The merged segment is named after its range of batch indexes and published atomically. The
        original batches are left in place, so concurrent readers are unaffected.
        """
        newest_first = reversed(self._parts(history))
        to_merge = list(
            takewhile(lambda seg: seg.home.size(seg.name) < _LARGE_BYTES, newest_first)
        )
        if len(to_merge) >= max(max_segments, 2):
            span = f"{to_merge[-1].start}-{len(history)}"
            self._publish(
                self._merged, {span: self._read(to_merge).hint("rebalance", "op")}
            )

    def _parts(self, history: Sequence[str]) -> list[_LogSegment]:
        spans = (
            name.removeprefix("batch=").split("-")
            for name in self._merged.names("batch=*")
        )
        sorted_spans = sorted((int(start), int(end)) for start, end in spans)
        max_end = {start: end for start, end in sorted_spans if end <= len(history)}
        batch_dirs = set(self._batches.names("batch=*"))
        segments = []
        index = 0
        while index < len(history):
            if index in max_end:
                segments.append(
                    _LogSegment(self._merged, f"batch={index}-{max_end[index]}", index)
                )
            elif (name := f"batch={history[index]}") in batch_dirs:
                segments.append(_LogSegment(self._batches, name, index))
            index = max_end.get(index, index + 1)
        return segments

    def _publish(self, base_dir: Folder, batches: Mapping[str, DataFrame]) -> None:
        # Not every string is usable as a partition directory name, so ``op`` stays in the files.
        kind = when(col("op").isin(*OPS), col("op")).otherwise("other")
        tables = {
            f"batch={name}": entries.to(build_schema(*self._columns)).withColumn(
                "kind", kind
            )
            for name, entries in batches.items()
        }
        base_dir.publish_all(tables, partition_by=["kind"])

    def _read(
        self, segments: Sequence[_LogSegment], op: str | None = None
    ) -> DataFrame:
        spark = self._batches.spark
        schema = build_schema(*self._columns, "batch", "kind")
        scans = [
            spark.read.schema(schema).option("basePath", base_dir.path).parquet(*paths)
            for base_dir in (self._batches, self._merged)
            if (
                paths := [
                    base_dir.path_of(seg.name)
                    for seg in segments
                    if seg.home is base_dir
                ]
            )
        ]
        entries = reduce(
            DataFrame.union, scans or [spark.createDataFrame([], schema).limit(0)]
        )
        if op is not None:
            kind = op if op in OPS else "other"
            entries = entries.filter((col("kind") == kind) & (col("op") == op))
        return entries.select(*self._columns)
