"""Parse text exports of the feed, one CSV record per line."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    get,
    isnotnull,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from canvass.election import VOTE_COUNT_COLUMNS
from canvass.functions.rules import too_long
from canvass.sources.conversion import parse_text_value, with_typed_values
from canvass.sources.schemas import FACT_COLUMNS, FEED_COLUMNS, MALFORMED, build_schema

LOADED = "loaded"
SKIPPED = "skipped"
BAD_SHAPE = "bad_shape"

_HEADER = ",".join(FEED_COLUMNS)

# Matches a field and its trailing comma. Possessive quantifiers avoid backtracking on long lines.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``raw_line``, adding ``status`` and the ten typed feed columns.

    ``status`` is the first match among ``skipped`` (null, empty or header line), ``bad_shape`` (not
    ten fields), ``bad_ts``, ``bad_count``, ``too_long`` and ``loaded``. Feed columns are populated
    only for loaded lines; empty fields become null.
    """
    parsed_columns = {name: col(name) for name in FEED_COLUMNS}
    parsed_columns.update(
        {
            f.name: parse_text_value(col(f.name), f)
            for f in build_schema("ts", *VOTE_COUNT_COLUMNS)
        }
    )

    def has_parse_error(*columns: str) -> Column:
        return reduce(
            or_, [isnotnull(name) & parsed_columns[name].isNull() for name in columns]
        )

    line = col("raw_line")
    status = (
        when(line.isNull() | line.isin("", _HEADER), SKIPPED)
        .when(~col("whole"), BAD_SHAPE)
        .when(has_parse_error("ts"), "bad_ts")
        .when(has_parse_error(*VOTE_COUNT_COLUMNS), "bad_count")
        .when(too_long("state", "locality", "id"), "too_long")
        .otherwise(LOADED)
    )
    is_loaded = col("status") == LOADED
    validated_df = _with_fields(lines_df).withColumn("status", status)
    return validated_df.select(
        *lines_df.columns,
        "status",
        *[when(is_loaded, value).alias(name) for name, value in parsed_columns.items()],
    )


def parse_readings(lines_df: DataFrame) -> DataFrame:
    """Parse every non-header line into fact columns on a best-effort basis.

    ``whole`` is true if the line has ten fields; otherwise its parsed values are meaningless.
    Unparseable timestamps and counts become null and are kept in ``malformed``.
    """
    fields_df = _with_fields(lines_df.filter(~col("raw_line").eqNullSafe(_HEADER)))
    typed_df = with_typed_values(fields_df, ("ts", *VOTE_COUNT_COLUMNS))
    return typed_df.select(*lines_df.columns, "whole", *FACT_COLUMNS, MALFORMED)


def _with_fields(lines_df: DataFrame) -> DataFrame:
    line = col("raw_line")
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    unquoted_fields = when(line.contains('"'), transform(raw_fields, _unquote))
    string_columns = {
        name: nullif(get("_fields", i), lit("")) for i, name in enumerate(FEED_COLUMNS)
    }
    has_valid_field_count = array_size("_fields").eqNullSafe(len(FEED_COLUMNS))
    split_df = lines_df.withColumn(
        "_fields", unquoted_fields.otherwise(split(line, ","))
    )
    return split_df.withColumns({**string_columns, "whole": has_valid_field_count})


def _unquote(field: Column) -> Column:
    is_quoted = (length(field) > 1) & field.startswith('"') & field.endswith('"')
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(is_quoted, unquoted).otherwise(field)
