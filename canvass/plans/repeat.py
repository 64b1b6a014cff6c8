"""Expand a count column into repeated rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, col, explode, least, lit, sequence

from canvass.plans import TASK_ROWS


def repeat_rows(df: DataFrame, count_col: str, task_rows: int = TASK_ROWS) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, and drop that column.

    Counts above ``task_rows`` are first split into chunks and repartitioned across the cluster.
    """
    num_copies = col(count_col)
    chunks = (
        df.filter(num_copies > task_rows)
        .withColumn(count_col, explode(sequence(num_copies, lit(1), lit(-task_rows))))
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
    )
    repeats = array_repeat(lit(0), least(num_copies, lit(task_rows)).cast("int"))
    chunked_df = df.filter(num_copies <= task_rows).unionByName(chunks)
    return chunked_df.withColumn(count_col, explode(repeats)).drop(count_col)
