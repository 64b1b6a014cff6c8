"""Read and register tables in the session catalog."""

import json
from hashlib import sha256

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, to_json, xxhash64
from pyspark.sql.types import StructType

from canvass.sources.schemas import LANE
from canvass.sources.storage import path_fingerprint, is_same_path

# Table property holding the ``lane`` column's metadata, which cannot be declared in DDL.
_LAYOUT_KEY = "canvass.layout"


def read_catalog_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a table or view by name, restoring its layout metadata if it is bucketed by precinct."""
    df = spark.table(table)
    if LANE not in df.columns:
        return df
    properties = dict(
        _run(spark, "SHOW TBLPROPERTIES IDENTIFIER(:table)", table).collect()
    )
    if _LAYOUT_KEY not in properties:
        return df.drop(LANE)
    return df.withMetadata(LANE, json.loads(properties[_LAYOUT_KEY]))


def register(
    spark: SparkSession, path: str, schema: StructType, table: str | None = None
) -> str:
    """Register Parquet files as an external table if it does not exist, and return its name.

    No data is copied, and dropping the table keeps the files. The default name is derived from the
    files' current fingerprint, so it never refers to a stale file listing.
    """
    table = (
        table
        or f"default.canvass_{sha256(path_fingerprint(spark, path).encode()).hexdigest()[:16]}"
    )
    if not spark.catalog.tableExists(table):
        _create_table(spark, table, path, schema)
    if (location := _get_table_location(spark, table)) is None or not is_same_path(
        spark, location, path
    ):
        raise FileExistsError(f"the catalog has a different table named {table}")
    return table


def get_layout_metadata(schema: StructType) -> dict:
    """Return the ``publish_by_precinct`` metadata and table ``path``, or ``{}`` for other tables."""
    layout = schema[LANE].metadata if LANE in schema.names else {}
    return layout if "buckets" in layout else {}


def catalog_fingerprint(spark: SparkSession, table: str) -> str:
    """Fingerprint a table from its files, or from its rows if it has no location."""
    if location := _get_table_location(spark, table):
        return path_fingerprint(spark, location)
    checksum = F.sum(xxhash64(to_json(struct("*"))).cast("decimal(38, 0)"))
    return str(tuple(spark.table(table).agg(count("*"), checksum).first()))


def _create_table(
    spark: SparkSession, table: str, path: str, schema: StructType
) -> None:
    clauses = [f"CREATE TABLE IDENTIFIER(:table) ({schema.toDDL()}) USING parquet"]
    if layout := get_layout_metadata(schema):
        layout = layout | {"path": path}
        clauses.append(
            f"CLUSTERED BY ({LANE}) SORTED BY ({LANE}) INTO {layout['buckets']} BUCKETS"
        )
        clauses.append(
            f"TBLPROPERTIES ('{_LAYOUT_KEY}' = {_quote_sql_string(json.dumps(layout))})"
        )
    try:
        _run(spark, " ".join([*clauses, f"LOCATION {_quote_sql_string(path)}"]), table)
    except AnalysisException as error:
        # A concurrent job may have created the table. Even IF NOT EXISTS can fail in this race.
        if error.getCondition() != "TABLE_OR_VIEW_ALREADY_EXISTS":
            raise


def _get_table_location(spark: SparkSession, table: str) -> str | None:
    details = _run(spark, "DESCRIBE TABLE EXTENDED IDENTIFIER(:table)", table).collect()
    return next(
        (value for name, value, _ in details if name == "Location" and "/" in value),
        None,
    )


def _run(spark: SparkSession, statement: str, table: str) -> DataFrame:
    return spark.sql(statement, args={"table": table})


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
