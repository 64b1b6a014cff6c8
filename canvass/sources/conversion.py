"""Conform external data to a table's declared column names and types."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    nullif,
    raise_error,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from canvass.election import CANDIDATES, VOTE_COUNT_COLUMNS
from canvass.functions.names import binary_collated_column
from canvass.sources.schemas import MALFORMED, SCHEMAS, build_schema

# Spark's casts accept many formats, so validate the exact format before casting.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"


def conform_to_schema(
    rows: DataFrame, name: str, *others: str, **column_mapping: str
) -> DataFrame:
    """Conform external rows, such as a CSV or JDBC read, to a table's declared schema.

    ``column_mapping`` maps declared column names to source names, as in ``ts="Timestamp"``. The
    columns in ``others`` pass through unchanged, as do the 64-bit counts of a feed after transfers.

    A value that cannot be cast to its declared type fails the read instead of becoming null. Only
    the timestamps and counts of ``fact_requests`` go through ``with_typed_values``, so that one
    sender's malformed request does not block the others.
    """
    target_schema = SCHEMAS[name]
    # Keep the malformed column so earlier parse failures are not mistaken for genuine nulls.
    others = (
        *others,
        *{MALFORMED}.intersection(rows.columns if name == "fact_requests" else ()),
    )
    rows = rows.select(
        *(column_mapping.get(column, column) for column in target_schema.names), *others
    )
    if rows.columns != [*target_schema.names, *others]:
        rows = rows.toDF(*target_schema.names, *others)
    if name == "fact_requests" and (
        fields_to_parse := _find_type_mismatches(
            rows, build_schema("old_ts", "ts", *VOTE_COUNT_COLUMNS)
        )
    ):
        requests_df = rows.withColumn(
            "old_ts", when(col("op") != "insert", col("old_ts"))
        )
        rows = with_typed_values(requests_df, [field.name for field in fields_to_parse])

    def should_skip_cast(field: StructField) -> bool:
        is_long = rows.schema[field.name].dataType == LongType()
        return name == "vote_feed" and field.name in CANDIDATES.values() and is_long

    casts = {
        f.name: _cast_or_fail(rows, f)
        for f in _find_type_mismatches(rows, target_schema)
        if not should_skip_cast(f)
    }
    return rows.withColumns(casts) if casts else rows


def with_typed_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the timestamps and counts in ``columns`` to their declared types without raising.

    In string columns, timestamps must match ``yyyy-MM-dd HH:mm:ss``, counts must be decimal
    integers with optional surrounding spaces, and empty strings become null. Unparseable values
    also become null and are kept as JSON in a new ``malformed`` column, which is otherwise null.
    """
    typed_columns, malformed_values = {}, []
    for field in build_schema(*columns):
        raw_value = col(field.name)
        if isinstance(rows.schema[field.name].dataType, StringType):
            raw_value = nullif(binary_collated_column(rows, field.name), lit(""))
            typed_columns[field.name] = parse_text_value(raw_value, field)
        else:
            typed_columns[field.name] = raw_value.try_cast(field.dataType)
        malformed_values.append(
            when(typed_columns[field.name].isNull(), raw_value.cast("string")).alias(
                field.name
            )
        )
    malformed_json = when(
        coalesce(*malformed_values).isNotNull(), to_json(struct(*malformed_values))
    )
    return rows.withColumns({**typed_columns, MALFORMED: malformed_json})


def parse_text_value(text: Column, field: StructField) -> Column:
    """Parse a timestamp or count, returning null unless it is in the accepted format."""
    pattern = (
        _TIMESTAMP_PATTERN if field.dataType == TimestampNTZType() else _INTEGER_PATTERN
    )
    return when(text.rlike(pattern), text.try_cast(field.dataType))


def _find_type_mismatches(
    rows: DataFrame, target_schema: StructType
) -> list[StructField]:
    return [
        field
        for field in target_schema
        if rows.schema[field.name].dataType != field.dataType
    ]


def _cast_or_fail(rows: DataFrame, field: StructField) -> Column:
    raw_value = binary_collated_column(rows, field.name)
    error_message = format_string(
        f"cannot read '%s' as {field.name}", raw_value.cast("string")
    )
    cast_error = when(raw_value.isNotNull(), raise_error(error_message))
    return coalesce(raw_value.try_cast(field.dataType), cast_error)
