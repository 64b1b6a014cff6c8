"""Canonicalize collated names so they can be hashed or compared in Python.

Spark respects collations in grouping and joins, but its hash functions and streaming state use raw
bytes. These helpers compare only the distinct spellings under the collation, as there are far fewer
of those than rows, and change only rows with a non-canonical spelling. No table is rewritten.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, collate, explode, lit

from canvass.functions.names import get_collation, is_collated, binary_collated_column
from canvass.plans.joins import match
from canvass.plans.skew import look_up
from canvass.plans.staging import stage


def canonicalize_spellings(df: DataFrame, *columns: str) -> DataFrame:
    """Give names in ``columns`` that are equal under the collation one binary-collated spelling.

    All columns must hold the same kind of name. The canonical spelling is the lowest by code point.
    Nulls and non-collated names are left unchanged.
    """
    if not is_collated(df, columns[0]):
        return df
    spellings = stage(get_distinct_spellings(df, *columns))
    return apply_standard_spellings(
        df, with_standard_spelling(spellings, get_collation(df, columns[0])), *columns
    )


def get_distinct_spellings(df: DataFrame, *columns: str) -> DataFrame:
    """Return each distinct non-null ``spelling`` found in ``columns``."""
    raw_spelling = explode(
        array(*(binary_collated_column(df, column) for column in columns))
    )
    return df.select(raw_spelling.alias("spelling")).dropna().distinct()


def with_standard_spelling(
    spellings: DataFrame, collation: str, existing_mapping: DataFrame | None = None
) -> DataFrame:
    """Add each name's ``standard`` spelling: the one in ``existing_mapping``, else the lowest."""
    name = collate("spelling", collation).alias("name")
    candidates = spellings.select(
        name, "spelling", lit(None).cast("string").alias("standard")
    )
    if existing_mapping is not None:
        candidates = candidates.union(
            existing_mapping.select(name, "spelling", "standard")
        )
    standard = coalesce(F.min("standard"), F.min("spelling")).alias("standard")
    mapping = candidates.groupBy("name").agg(standard)
    return match(spellings.select("spelling", name), mapping, "name").drop("name")


def apply_standard_spellings(
    df: DataFrame, mapping: DataFrame, *columns: str
) -> DataFrame:
    """Replace each ``spelling`` in ``columns`` with its ``standard``, using binary collation."""
    variants = mapping.select("spelling", "standard").filter("spelling != standard")
    for column in columns:
        binary_df = df.withColumn(column, binary_collated_column(df, column))
        joined = look_up(binary_df, variants.toDF(column, "_standard"), column)
        df = joined.withColumn(column, coalesce("_standard", column)).drop("_standard")
    return df
