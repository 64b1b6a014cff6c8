"""The declared schema of every input table."""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from canvass.election import VOTE_COUNT_COLUMNS

FEED_COLUMNS = (
    "id",
    "ts",
    "state",
    "locality",
    "precinct",
    "geo",
    *VOTE_COUNT_COLUMNS,
    "filestamp",
)
FACT_COLUMNS = ("precinct", "ts", "id", *VOTE_COUNT_COLUMNS, "filestamp")
ATTRIBUTE_COLUMNS = ("geo", "locality", "state")
PRECINCT_COLUMNS = ("precinct", *ATTRIBUTE_COLUMNS)
FACT_AUDIT_COLUMNS = ("op", "ts", "id", "precinct", *VOTE_COUNT_COLUMNS, "filestamp")
PRECINCT_AUDIT_COLUMNS = ("op", "state", "locality", "precinct", "geo")

# Valid values of the ``op`` column in the request and audit tables.
OPS = ("insert", "update", "delete")

# The natural key of a reading in a valid feed. No table enforces its uniqueness.
READING_KEY = ("precinct", "ts")

# The partition column of feed and fact tables partitioned by the date of ``ts``.
CAPTURE_DATE = "capture_date"

# Epoch seconds of a row's capture and the next capture, in a feed stored by capture.
CAPTURE_SECOND = "capture_second"
NEXT_SECOND = "next_second"

# The bucket key of tables bucketed by precinct.
LANE = "lane"

LAYOUT_COLUMNS = (CAPTURE_DATE, CAPTURE_SECOND, NEXT_SECOND, LANE)

# The column holding unparseable values from requests received as text.
MALFORMED = "malformed"

# A column has the same type in every table. Unlisted columns are strings.
_COLUMN_TYPES = {
    **dict.fromkeys(("ts", "old_ts"), TimestampNTZType()),
    **dict.fromkeys(
        (*VOTE_COUNT_COLUMNS, "vote_num", "vote_count", "day_no", "batch_no"),
        IntegerType(),
    ),
    **dict.fromkeys(("line_id", "request_id", "call_id"), LongType()),
}


def build_schema(*columns: str) -> StructType:
    """Build a schema from column names using their declared types."""
    return StructType(
        [StructField(name, _COLUMN_TYPES.get(name, StringType())) for name in columns]
    )


SCHEMAS = {
    "vote_feed": build_schema(*FEED_COLUMNS),
    "feed_lines": build_schema("line_id", "file_name", "raw_line"),
    "stored_precincts": build_schema(*PRECINCT_COLUMNS),
    "stored_facts": build_schema(*FACT_COLUMNS),
    "precinct_requests": build_schema(
        "request_id", "op", "old_precinct", *PRECINCT_COLUMNS
    ),
    "fact_requests": build_schema(
        "request_id", "op", "old_precinct", "old_ts", *FACT_COLUMNS
    ),
    "move_requests": build_schema(
        "request_id", "precinct", "ts", "from_candidate", "vote_num"
    ),
    "report_calls": build_schema(
        "call_id", "report", "precinct", "ts", "category", "vote_count", "day_no"
    ),
    "precinct_audit": build_schema(*PRECINCT_AUDIT_COLUMNS),
    "fact_audit": build_schema(*FACT_AUDIT_COLUMNS),
}
