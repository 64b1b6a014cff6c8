"""Standardize the spelling of collated names across micro-batches."""

from pyspark.sql import DataFrame

from canvass.functions.names import get_collated_columns, get_collation
from canvass.plans.joins import anti_join
from canvass.plans.spellings import (
    apply_standard_spellings,
    get_distinct_spellings,
    with_standard_spelling,
)
from canvass.plans.staging import stage
from canvass.sources.storage import Folder
from canvass.streaming.sinks import AppendOnlyTable


def standardize_to_first_spelling(
    df: DataFrame, output: Folder, batch_id: int
) -> DataFrame:
    """Replace each collated name with its first-seen spelling, using binary collation.

    Streaming tables are bucketed by the bytes of their keys, so a name's spelling must never
    change. ``precinct_spellings`` and ``locality_spellings`` map each ``spelling`` seen so far to
    its ``standard``. Within a batch the minimum spelling is chosen, so retries are deterministic.
    """
    standardized = df
    for column in get_collated_columns(df):
        mapping_table = AppendOnlyTable(output, f"{column}_spellings")
        _register_spellings(
            mapping_table,
            get_distinct_spellings(df, column),
            get_collation(df, column),
            batch_id,
        )
        standardized = apply_standard_spellings(
            standardized, mapping_table.read(), column
        )
    return standardized


def _register_spellings(
    mapping_table: AppendOnlyTable, spellings: DataFrame, collation: str, batch_id: int
) -> None:
    """Append unseen spellings to the mapping table. After the first batch, skip empty writes."""
    existing = mapping_table.read() if mapping_table.batches() else None
    if existing is not None:
        spellings = anti_join(spellings, existing, "spelling", unique=True)
    new_spellings = stage(spellings)
    if existing is None or not new_spellings.isEmpty():
        mapping_table.append(
            with_standard_spelling(new_spellings, collation, existing), batch_id
        )
