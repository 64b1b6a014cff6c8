"""Collation and normalization helpers for matching name variants."""

from collections.abc import Iterable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collate,
    lower,
    regexp_replace,
    trim,
    upper,
    when,
)

# Ignores case and accents. Spaces and punctuation remain significant.
CASE_ACCENT_INSENSITIVE = "UNICODE_CI_AI"

_BINARY_COLLATION = "UTF8_BINARY"
_NAME_COLUMNS = ("precinct", "old_precinct", "locality")


def with_collation(
    df: DataFrame, collation: str = CASE_ACCENT_INSENSITIVE
) -> DataFrame:
    """Apply a Spark collation to the precinct and county name columns."""
    if collation == _BINARY_COLLATION:
        return df
    return df.withColumns(
        {name: collate(name, collation) for name in _get_name_columns(df)}
    )


def with_binary_collation(df: DataFrame) -> DataFrame:
    """Reset the name columns to binary collation, which compares by code point."""
    columns = get_collated_columns(df)
    return (
        df.withColumns({name: binary_collated_column(df, name) for name in columns})
        if columns
        else df
    )


def require_binary_collation(df: DataFrame) -> DataFrame:
    """Return ``df`` unchanged, raising if a collated name column would prevent exact matching."""
    if get_collated_columns(df):
        raise ValueError("this job compares names exactly, and cannot use a collation")
    return df


def get_collated_columns(df: DataFrame) -> list[str]:
    """Return the precinct and county name columns that use a non-binary collation."""
    return [name for name in _get_name_columns(df) if is_collated(df, name)]


def get_collation(df: DataFrame, column: str = "precinct") -> str:
    """Return the name of a column's collation."""
    return getattr(df.schema[column].dataType, "collation", _BINARY_COLLATION)


def is_collated(df: DataFrame, column: str) -> bool:
    """Return whether a column uses a non-binary collation.

    Different strings can then compare equal, but hashes and Python still distinguish them.
    """
    return get_collation(df, column) != _BINARY_COLLATION


def binary_collated_column(df: DataFrame, column: str) -> Column:
    """Return the column with binary collation, for exact and much faster comparisons."""
    return (
        collate(column, _BINARY_COLLATION) if is_collated(df, column) else col(column)
    )


def match_choice(column: str, choices: Iterable[str]) -> Column:
    """Return the choice that matches ``column`` case-insensitively, or null if none does."""
    lowercased = lower(column)
    return coalesce(*[when(lowercased == choice.lower(), choice) for choice in choices])


def strip_accents(column: str) -> Column:
    """Strip accents by applying canonical decomposition (NFD) and removing combining marks.

    Spark has no Unicode normalization, so that step runs in an Arrow UDF. Apply it to distinct
    names rather than to every row of the feed.
    """

    @arrow_udf("string")
    def decompose(text: pa.Array) -> pa.Array:
        return pc.utf8_normalize(text, form="NFD")

    # Mark the UDF nondeterministic, or Spark may inline it into a filter and push that filter
    # below the deduplication.
    return regexp_replace(decompose.asNondeterministic()(column), r"\p{M}+", "")


def search_key(column: str) -> Column:
    """Build a case- and accent-insensitive lookup key."""
    # Lowercasing and then uppercasing also unifies letters that have two lowercase forms.
    return upper(lower(strip_accents(column)))


def normalized_name_key(column: str) -> Column:
    """Build a name key that ignores case, accents and extra spaces."""
    return regexp_replace(trim(lower(strip_accents(column))), " +", " ")


def _get_name_columns(df: DataFrame) -> list[str]:
    return [name for name in _NAME_COLUMNS if name in df.columns]
