"""Running a stream: how much it takes at a time, and when it stops."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from canvass.sources.storage import Folder


@dataclass(frozen=True)
class Pace:
    """A micro-batch takes about ``batch_bytes`` of files, and at least one file.

    Without ``every``, a stream works off the files that are there and stops. With an interval such
    as ``"30 seconds"`` it keeps looking for new ones until it is stopped.

    Live tables are stored in ``buckets`` parts, and a batch rewrites only those that it touches.
    Choose enough for each to be a file of convenient size. The first run fixes the number.
    """

    batch_bytes: int = 256 * 2**30
    every: str | None = None
    buckets: int = 16


AVAILABLE_NOW = Pace()


def run_stream(
    rows: DataFrame,
    output_mode: str,
    store: Callable[[DataFrame, int], object],
    output: Folder,
    pace: Pace,
) -> None:
    """Hand each micro-batch to ``store``, carrying on from the last run in ``output``."""
    resuming = output.has("_checkpoint")

    def handle(batch: DataFrame, batch_id: int) -> None:
        nonlocal resuming
        if resuming:
            # This batch may be stored already, but its state is only saved if its rows are read.
            batch.write.format("noop").mode("append").save()
            resuming = False
        store(batch, batch_id)

    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    query = (
        rows.writeStream.outputMode(output_mode)
        .option("checkpointLocation", output.path_of("_checkpoint"))
        .trigger(**trigger)
        .foreachBatch(handle)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
