"""Helpers for comparing results as multisets, ignoring row order."""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from canvass.jobs.catalog import get_sql_statements
from canvass.sources.schemas import SCHEMAS

SQL_STATEMENTS = get_sql_statements()


def bag(
    rows: DataFrame | pa.Table | Iterable[dict], columns: Sequence[str] = ()
) -> Counter:
    """Return a multiset of row tuples, with floats rounded to 12 significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = rows.to_pylist()
    return Counter(
        tuple(_normalize_value(row[name]) for name in columns or row) for row in rows
    )


def assert_same_rows(actual: Counter, expected: Counter) -> None:
    unexpected = actual - expected
    missing = expected - actual
    assert not unexpected and not missing, (
        f"{unexpected.total()} surplus rows, such as {list(unexpected)[:3]}; "
        f"{missing.total()} missing rows, such as {list(missing)[:3]}"
    )


def run_sql(statement: str, input_dir: str) -> pa.Table:
    """Run a DuckDB query over the tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(
    result: DataFrame | pa.Table, job_name: str, input_dir: str
) -> None:
    """Assert that the result has the same columns, types and rows as the job's SQL query."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(SQL_STATEMENTS[job_name], input_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(bag(actual), bag(expected))


@contextmanager
def settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _normalize_value(value: object) -> object:
    return float(f"{value:.12g}") if isinstance(value, float) else value
