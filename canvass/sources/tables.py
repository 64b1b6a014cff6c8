"""Batch and streaming readers that apply each input table's declared schema."""

from functools import lru_cache
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from canvass.functions.names import with_collation
from canvass.sources import metastore
from canvass.sources.conversion import conform_to_schema
from canvass.sources.inputs import CATALOG_PREFIX, Inputs, Source
from canvass.sources.schemas import CAPTURE_DATE, LANE, LAYOUT_COLUMNS, SCHEMAS
from canvass.sources.storage import Folder, path_fingerprint, qualify_path


def table_path(source: Source, name: str) -> str:
    """Return a table's location. See ``Inputs.location``."""
    return Inputs.of(source).location(name)


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read an input table without cleaning its data."""
    return _apply_declared_schema(_stored(spark, source, name), source, name)


def read_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Read the raw feed of cumulative counts. Candidate counts stored as 64-bit keep that type."""
    return read_table(spark, source, "vote_feed")


def read_arranged(
    spark: SparkSession, source: Source, name: str = "vote_feed"
) -> DataFrame:
    """Read a table with its layout columns, which operators can use to optimize queries."""
    df = _stored(spark, source, name)
    return _apply_declared_schema(
        df, source, name, *(c for c in LAYOUT_COLUMNS if c in df.columns)
    )


def read_tables(spark: SparkSession, source: Source, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_table(spark, source, name) for name in names]


def stream_table(
    spark: SparkSession, source: Source, name: str, max_bytes_per_trigger: int
) -> DataFrame:
    """Stream an input table's files in micro-batches of about ``max_bytes_per_trigger`` bytes."""
    location = table_path(source, name)
    # The default maxFileAge silently skips files more than a week older than the newest one.
    reader = spark.readStream.options(
        maxBytesPerTrigger=max_bytes_per_trigger, maxFileAge="36500d"
    )
    if location.startswith(CATALOG_PREFIX):
        return _apply_declared_schema(
            reader.table(location.removeprefix(CATALOG_PREFIX)), source, name
        )
    parent, separator, basename = location.rpartition("/")
    # The file source treats a plain path as a directory. A one-item glob also matches a file.
    pattern = f"{parent}{separator}{{{basename}}}"
    df = reader.schema(_resolve_file_schema(spark, source, name)).parquet(pattern)
    return _apply_declared_schema(df, source, name)


def ensure_in_catalog(
    spark: SparkSession, source: Source, name: str, catalog_table: str | None = None
) -> Inputs:
    """Return inputs that read table ``name`` from the catalog, registering its files if needed.

    ``catalog_table`` is the qualified name to register them under.
    """
    inputs = Inputs.of(source)
    if (location := inputs.location(name)).startswith(CATALOG_PREFIX):
        return inputs
    schema = _resolve_file_schema(spark, source, name)
    registered_name = metastore.register(
        spark, qualify_path(spark, location), schema, catalog_table
    )
    return inputs.with_table(name, CATALOG_PREFIX + registered_name)


def register_outputs(output: Folder, database: str) -> list[str]:
    """Register an output directory's tables in a catalog database and return their names.

    The database is created if needed and can then be the source for other jobs. Tables stored in
    batches, such as those of streams and stores, have their own readers and are skipped.
    """
    output.spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", args={"name": database}
    )
    files = [*output.names("[^_]*/part-*"), *output.names(f"[^_]*/{CAPTURE_DATE}=*")]
    entries = sorted({file.partition("/")[0] for file in files})
    table_paths = {
        entry.removesuffix(".parquet"): output.path_of(entry) for entry in entries
    }
    for name in table_paths:
        ensure_in_catalog(output.spark, table_paths, name, f"{database}.{name}")
    return [f"{database}.{name}" for name in table_paths]


def table_fingerprint(spark: SparkSession, source: Source, name: str) -> str:
    """Return a fingerprint that changes when a table or its read options change."""
    inputs = Inputs.of(source)
    if (location := inputs.location(name)).startswith(CATALOG_PREFIX):
        data_fingerprint = metastore.catalog_fingerprint(
            spark, location.removeprefix(CATALOG_PREFIX)
        )
    else:
        data_fingerprint = path_fingerprint(spark, location)
    renames = map("=".join, sorted(inputs.columns.items()))
    return " ".join(filter(None, [data_fingerprint, inputs.collation, *renames]))


def _stored(spark: SparkSession, source: Source, name: str) -> DataFrame:
    location = table_path(source, name)
    if location.startswith(CATALOG_PREFIX):
        return metastore.read_catalog_table(
            spark, location.removeprefix(CATALOG_PREFIX)
        )
    schema = _resolve_file_schema(spark, source, name)
    if LANE in schema.names:
        # Spark only gets bucketing metadata from the catalog.
        return _stored(spark, ensure_in_catalog(spark, source, name), name)
    return spark.read.schema(schema).parquet(location)


def _apply_declared_schema(
    df: DataFrame, source: Source, name: str, *extra_columns: str
) -> DataFrame:
    inputs = Inputs.of(source)
    source_columns = {column.lower() for column in df.columns}
    column_mapping = {
        target_name: source_name
        for target_name, source_name in inputs.columns.items()
        if source_name.lower() in source_columns
    }
    df = conform_to_schema(df, name, *extra_columns, **column_mapping)
    return with_collation(df, inputs.collation) if inputs.collation else df


def _resolve_file_schema(spark: SparkSession, source: Source, name: str) -> StructType:
    """Return the file schema plus any missing declared columns, which are read as null.

    Columns mapped to a different source name must exist in the files.
    """
    path = table_path(source, name)
    try:
        version = path_fingerprint(spark, path)
    except FileNotFoundError:
        # The path is a glob pattern, or a streaming source directory that does not exist yet.
        version = uuid4().hex
    file_schema = _infer_schema(spark, path, version)
    present_columns = {
        column.lower() for column in (*file_schema.names, *Inputs.of(source).columns)
    }
    return StructType(
        [
            *file_schema,
            *(f for f in SCHEMAS.get(name, ()) if f.name not in present_columns),
        ]
    )


@lru_cache(maxsize=256)
def _infer_schema(spark: SparkSession, path: str, version: str) -> StructType:
    """Infer the file schema, cached per ``version`` because inference runs a Spark job."""
    try:
        schema = spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() not in ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND"):
            raise
        return StructType()
    # The bucket ID is a file name suffix, so rows copied to other files are no longer bucketed.
    is_bucketed = metastore.get_layout_metadata(schema) and Folder(spark, path).names(
        "part-*_[0-9]*"
    )
    return StructType([field for field in schema if is_bucketed or field.name != LANE])
