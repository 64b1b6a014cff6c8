"""Storage layouts that let precinct and capture queries avoid full scans and shuffles.

Both layouts add integer columns that Spark can use to skip files and pages, because it does not
push ``TIMESTAMP_NTZ`` predicates down to Parquet.
"""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    pmod,
    spark_partition_id,
    to_date,
    when,
    xxhash64,
    zeroifnull,
)

from canvass.functions.names import with_binary_collation
from canvass.functions.times import epoch_seconds
from canvass.plans.joins import match
from canvass.plans.skew import estimate_task_count
from canvass.plans.staging import stage
from canvass.sources.metastore import get_layout_metadata
from canvass.sources.schemas import (
    CAPTURE_DATE,
    CAPTURE_SECOND,
    LANE,
    NEXT_SECOND,
    READING_KEY,
)
from canvass.sources.storage import Folder

BUCKET_ROWS = 4_000_000

# Spark's limit on the number of buckets.
_MAX_BUCKETS = 100_000

# Subdirectory for a table's distinct precinct spellings. Table scans ignore it.
_SPELLINGS_PATH = "_lists/spellings"

# A page is the smallest unit a scan reads, so limit pages to a tenth of the default size.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2000}

# Bloom filters help readers that filter on ``precinct`` without knowing its ``lane``.
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#precinct": True,
    "parquet.bloom.filter.adaptive.enabled": True,
}


def publish_by_precinct(
    output: Folder, name: str, df: DataFrame, rows_per_bucket: int = BUCKET_ROWS
) -> None:
    """Write a table bucketed by precinct, with each precinct's rows sorted by timestamp.

    A single task sorts each bucket, so the bucket count scales with the row count even for small
    tables. Buckets only approach ``rows_per_bucket`` in very large tables.

    The bucket key is ``lane``, a hash of the precinct name. Hot keys (precincts that would fill a
    bucket on their own) are salted across many ``lane`` values to avoid task skew on both write
    and read. Their hashes are listed under ``crowded`` in the ``lane`` column's metadata.

    Names keep their original spelling, so one table supports every collation. A list of distinct
    spellings is also written for collated lookups, unless it would exceed half the row count.
    """
    df = with_binary_collation(df)

    def write(path: str) -> None:
        precinct_hash = xxhash64("precinct")
        counts_df = stage(df.groupBy("precinct").count())
        num_precincts, num_rows = counts_df.agg(
            count("*"), zeroifnull(F.sum("count"))
        ).first()
        num_buckets = min(estimate_task_count(num_rows, rows_per_bucket), _MAX_BUCKETS)
        hot_keys_df = counts_df.filter(col("count") > num_rows / num_buckets).select(
            precinct_hash
        )
        hot_key_hashes = sorted(key_hash for (key_hash,) in hot_keys_df.collect())
        salt = pmod(xxhash64(*df.columns, spark_partition_id()), lit(8 * num_buckets))
        bucket_key = when(
            precinct_hash.isin(hot_key_hashes), xxhash64("precinct", salt)
        ).otherwise(precinct_hash)
        layout = {
            "buckets": num_buckets,
            "crowded": hot_key_hashes,
            "listed": 2 * num_precincts <= num_rows,
        }
        keyed_df = df.select("*", bucket_key.alias(LANE, metadata=layout))
        sort_columns = [column for column in READING_KEY if column in df.columns]

        # Bucketed writes require a catalog table. Dropping an external table keeps its files.
        temp_table = f"default.canvass_{uuid4().hex}"
        writer = (
            keyed_df.repartition(num_buckets, LANE)
            .write.bucketBy(num_buckets, LANE)
            .sortBy(LANE, *sort_columns)
        )
        writer.saveAsTable(
            temp_table,
            "parquet",
            path=path,
            **_SMALL_PAGE_OPTIONS,
            **_BLOOM_FILTER_OPTIONS,
        )
        output.spark.sql(f"DROP TABLE {temp_table}")
        if layout["listed"]:
            counts_df.select("precinct").write.parquet(f"{path}/{_SPELLINGS_PATH}")

    output.publish_files(name, write)


def read_stored_spellings(df: DataFrame) -> DataFrame | None:
    """Return the stored distinct ``precinct`` values of a table read with its layout, if any."""
    if not (layout := get_layout_metadata(df.schema)).get("listed"):
        return None
    return Folder(df.sparkSession, layout["path"]).read(
        _SPELLINGS_PATH, "precinct string"
    )


def publish_by_capture(
    output: Folder, name: str, df: DataFrame, captures_df: DataFrame
) -> None:
    """Write a table partitioned by capture date and sorted by timestamp.

    ``captures_df`` provides each ``ts`` and its ``next_ts``. Every row gets the epoch seconds of
    both, so scans can use page min/max statistics to find the rows captured at a given time, or
    those that were current until then.
    """

    def write(path: str) -> None:
        intervals_df = captures_df.select(
            "ts",
            to_date("ts").alias(CAPTURE_DATE),
            epoch_seconds("ts").alias(CAPTURE_SECOND),
            coalesce(epoch_seconds("next_ts"), lit(2**63 - 1)).alias(NEXT_SECOND),
        )
        # Add a salt as the second range key so a large capture can be split across tasks.
        salted_df = df.withColumn("_deal", xxhash64("precinct", spark_partition_id()))
        partitioned_df = match(salted_df, stage(intervals_df), "ts").repartitionByRange(
            CAPTURE_SECOND, "_deal"
        )
        sorted_df = partitioned_df.drop("_deal").sortWithinPartitions(
            CAPTURE_DATE, CAPTURE_SECOND
        )
        sorted_df.write.options(**_SMALL_PAGE_OPTIONS).parquet(
            path, partitionBy=CAPTURE_DATE
        )

    output.publish_files(name, write)
