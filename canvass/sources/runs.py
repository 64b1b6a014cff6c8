"""Resumable output directories, each tied to one job and one set of inputs."""

from collections.abc import Iterator
from contextlib import contextmanager
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from canvass.sources.inputs import Inputs, Source
from canvass.sources.storage import Folder, create_scratch_dir
from canvass.sources.tables import (
    read_arranged,
    read_table,
    stream_table,
    table_fingerprint,
)


class RunDirectory(Folder):
    """An output directory that tracks the provenance of its tables.

    A restarted job reuses completed tables, which is only correct if nothing else has changed.
    The job, its settings and its inputs are therefore fingerprinted on first use, and a later run
    fails if they differ.
    """

    def __init__(
        self, spark: SparkSession, source: Source, output_dir: str | None
    ) -> None:
        super().__init__(spark, output_dir or create_scratch_dir(spark))
        self.collation = Inputs.of(source).collation
        self._source = source
        self._resumable = output_dir is not None

    def input(self, table: str, *, arranged: bool = False) -> DataFrame:
        """Read an input table and pin its fingerprint. Include layout columns if ``arranged``."""
        df = (read_arranged if arranged else read_table)(
            self.spark, self._source, table
        )
        if self._resumable:
            self.pin(table, table_fingerprint(self.spark, self._source, table))
        return df

    def stream(self, table: str, max_bytes_per_trigger: int) -> DataFrame:
        """Read an input table as a stream. It may grow, so only its collation is pinned."""
        self.pin("collation", self.collation or "")
        return stream_table(self.spark, self._source, table, max_bytes_per_trigger)

    def pinned(self, key: str) -> bool:
        """Return whether this run or an earlier one has pinned a value for ``key``."""
        return self.has(f"_pins/{key}")

    def pin(self, key: str, value: str) -> None:
        """Record a hash of ``value`` under ``key``, or fail if a different one is recorded."""
        pin_dir = self.child(f"_pins/{key}")
        digest = sha256(value.encode()).hexdigest()
        if pin_dir.names("[0-9a-f]*") not in ([], [digest]):
            raise FileExistsError(
                f"{self.path} holds results for a different {key}; use a new output folder"
            )
        pin_dir.mark(digest)


@contextmanager
def open_run(
    spark: SparkSession,
    job: str,
    source: Source,
    output_dir: str | None,
    *settings: object,
) -> Iterator[RunDirectory]:
    """Start or resume a job in ``output_dir``, and write the success marker when it succeeds."""
    run = RunDirectory(spark, source, output_dir)
    run.pin("job", repr((job, *settings)))
    yield run
    run.seal()
