"""Materialize intermediate results so they are computed only once."""

from pyspark.sql import DataFrame

from canvass.sources.storage import create_scratch_dir


def stage(rows: DataFrame, compression: str = "none") -> DataFrame:
    """Compute ``rows`` now, into a table under ``spark.checkpoint.dir``, and read that back.

    This cuts the lineage in a way that survives the loss of executors. It also shows the planner
    the true size of the rows. A join against them is broadcast if that size is under
    ``spark.sql.autoBroadcastJoinThreshold``, before any shuffle of the other side has begun, and
    is an ordinary shuffled join otherwise.

    The planner goes by file size, which ``compression`` can make a hundred times too small for
    repetitive rows. Ask for it only where it cannot, as with distinct texts or hashes.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    rows.write.option("parquet.enable.dictionary", False).parquet(
        path, compression=compression
    )
    return spark.read.schema(rows.schema).parquet(path)
