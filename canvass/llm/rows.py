"""DataFrame helpers for row keys, sampling, prefix sums and joins that work with any schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from canvass.plans import TASK_ROWS
from canvass.plans.joins import match
from canvass.plans.ordered import with_running_aggregates
from canvass.plans.staging import stage

# Maximum number of keys to salt. Any remaining key accounts for less than 0.1% of the rows.
_MAX_SKEWED_KEYS = 1000


def row_key(doc_id: str, content: str) -> Column:
    """Build a non-null key from the id and content hash, to distinguish documents sharing an id."""
    return struct(col(doc_id).alias("id"), xxhash64(content).alias("content"))


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    return "_" * (max(map(len, df.columns), default=0) + 1)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns."""
    temp_col = unused_column_name(df)
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_by_key(df: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Add the value columns of ``lookup_df`` by joining its ``key`` column to the given key."""
    key_col = unused_column_name(df)
    values_col = f"{key_col}_"
    joined_df = match(
        df.withColumn(key_col, key),
        _pack_value_columns(lookup_df).toDF(key_col, values_col),
        key_col,
    )
    return with_struct_fields(joined_df, col(values_col)).drop(key_col, values_col)


def join_by_skewed_key(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    key_counts_df: DataFrame,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Run ``join_by_key`` with salting for skewed keys. ``key_counts_df`` has each key's ``count``.

    Duplicates compress so well that adaptive query execution (AQE) misses the skew. Keys with more
    than ``task_rows`` rows are therefore salted, and their lookup row is replicated for each salt.
    """
    skewed_df = key_counts_df.filter(col("count") > task_rows)
    if not (top_counts := skewed_df.orderBy(desc("count")).take(_MAX_SKEWED_KEYS)):
        return join_by_key(df, key, lookup_df)
    skewed_keys = [row["key"] for row in top_counts]
    max_salts = -(-top_counts[0]["count"] // task_rows)

    def get_salt_count(join_key: Column) -> Column:
        return when(join_key.isin(skewed_keys), max_salts).otherwise(1)

    salt_col = unused_column_name(lookup_df)
    replicated_df = lookup_df.withColumn(
        salt_col, explode(sequence(lit(0), get_salt_count(col("key")) - 1))
    )
    salted_lookup_df = replicated_df.withColumn("key", struct("key", salt_col)).drop(
        salt_col
    )
    salted_key = struct(
        key.alias("key"), (spark_partition_id() % get_salt_count(key)).alias(salt_col)
    )
    return join_by_key(df, salted_key, salted_lookup_df)


def join_one_per_key(df: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Deduplicate ``df`` by ``key`` and inner join it to ``lookup_df``, adding its value columns.

    Duplicates are dropped map-side, and the join reuses the deduplication shuffle. ``df`` is
    never broadcast, since texts can be far larger in memory than on disk.
    """
    key_col = unused_column_name(df)
    values_col = f"{key_col}_"
    packed_df = _pack_value_columns(lookup_df).toDF(key_col, values_col)
    # A join key type mismatch, even in nullability alone, would add a cast and another shuffle.
    keyed_df = df.withColumn(key_col, key.cast(packed_df.schema[key_col].dataType))
    joined_df = (
        keyed_df.dropDuplicates([key_col]).hint("merge").join(packed_df, key_col)
    )
    return with_struct_fields(joined_df, col(values_col)).drop(key_col, values_col)


def replicate_by_key(
    df: DataFrame, key: Column, lookup_df: DataFrame, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Run ``join_one_per_key`` for a ``lookup_df`` that may repeat a key any number of times.

    AQE cannot split that join. If a key occurs more than ``task_rows`` times, its row is first
    replicated once per salt, and a second join on the salted key produces the final copies.
    """
    lookup_df, salt_col = stage(lookup_df), unused_column_name(df) + unused_column_name(
        lookup_df
    )
    salt_counts_df = lookup_df.groupBy("key").agg(
        ceil(count("*") / task_rows).alias(salt_col)
    )
    skewed_df = stage(salt_counts_df.filter(col(salt_col) > 1))
    if skewed_df.isEmpty():
        return join_one_per_key(df, key, lookup_df)
    salt = zeroifnull(pmod(xxhash64(*lookup_df.columns), salt_col))
    salted_df = match(lookup_df, skewed_df, "key").withColumn(salt_col, salt)
    replicated_df = join_one_per_key(
        df, key, salted_df.select("key", salt_col).distinct()
    )
    salted_lookup_df = (
        salted_df.withColumn("key", struct("key", salt_col))
        .drop(salt_col)
        .hint("merge")
    )
    return join_by_key(
        replicated_df, struct(key.alias("key"), salt_col), salted_lookup_df
    ).drop(salt_col)


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of the ``max_rows`` rows with the lowest hashes."""
    sample_key = uniform(*df.columns)
    candidates_df = df.filter(sample_key * df.count() < 2 * max_rows + 100)
    return candidates_df.orderBy(sample_key).limit(max_rows)


def with_exclusive_prefix_sum(
    df: DataFrame,
    name: str,
    amount: Column,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of ``amount`` over the preceding rows of the same group.

    Rows are range-partitioned evenly, so a large group is spread over many tasks. The partition
    boundaries come from sampling, so the result is materialised before anything depends on them.
    """
    partitioned_df = df.repartitionByRange(*partition_by, *order_by).withColumn(
        "range", spark_partition_id()
    )
    summed_df = with_running_aggregates(
        stage(partitioned_df),
        {name: (F.sum, amount)},
        order=order_by,
        block=col("range"),
        within=partition_by,
    )
    return summed_df.withColumn(name, zeroifnull(name)).drop("range")


def _pack_value_columns(df: DataFrame) -> DataFrame:
    return df.select("key", struct(*df.drop("key").columns))
