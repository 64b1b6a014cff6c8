"""Prune table scans to the data that can contain the requested precincts.

When a table is bucketed by precinct and read with its layout, a name resolves to one bucket and a
page or two within it. Hot keys are spread across all buckets. A collated name is first looked up in
the table's stored spellings, each of which resolves to its own bucket. Collated comparisons are
slow, so a batch lookup compares only the distinct spellings, even if the table does not store them.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from canvass.functions.names import (
    with_binary_collation,
    with_collation,
    get_collation,
    is_collated,
    binary_collated_column,
)
from canvass.functions.nulls import all_not_null
from canvass.plans.joins import semi_join
from canvass.plans.pruning import any_of, collect_distinct_if_few
from canvass.plans.skew import build_bloom_predicate
from canvass.plans.spellings import get_distinct_spellings
from canvass.plans.staging import stage
from canvass.sources.layouts import read_stored_spellings
from canvass.sources.metastore import get_layout_metadata
from canvass.sources.schemas import LANE, LAYOUT_COLUMNS


def filter_by_precinct(df: DataFrame, precinct: str) -> DataFrame:
    """Return the rows for a single precinct."""
    matches_precinct = col("precinct") == precinct
    if is_collated(df, "precinct"):
        if (spellings := read_stored_spellings(df)) is not None:
            df = _prune_by_lane(
                df,
                with_collation(spellings, get_collation(df)).filter(matches_precinct),
            )
    elif layout := get_layout_metadata(df.schema):
        lane = xxhash64(lit(precinct))
        df = df.filter(lane.isin(layout["crowded"]) | (col(LANE) == lane))
    return df.filter(matches_precinct).drop(*LAYOUT_COLUMNS)


def prune_by_precincts(df: DataFrame, names: DataFrame) -> DataFrame:
    """Return a superset of the rows whose ``precinct`` is in ``names``."""
    if is_collated(df, "precinct"):
        return _prefilter_by_name(df, names).drop(*LAYOUT_COLUMNS)
    return _prune_by_lane(df, names.filter(all_not_null("precinct"))).drop(
        *LAYOUT_COLUMNS
    )


def _prefilter_by_name(df: DataFrame, names: DataFrame) -> DataFrame:
    """Filter ``df`` to any spelling of ``names`` without shuffling it. May keep false positives."""
    if (spellings := read_stored_spellings(df)) is None:
        spellings = stage(get_distinct_spellings(df, "precinct")).toDF("precinct")
    collated_matches = semi_join(
        with_collation(spellings, get_collation(df)), names, "precinct"
    )
    binary_matches = stage(with_binary_collation(collated_matches))
    pruned = _prune_by_lane(df, binary_matches).withColumn(
        "_spelling", binary_collated_column(df, "precinct")
    )
    return pruned.filter(
        build_bloom_predicate(binary_matches.toDF("_spelling"), ["_spelling"])
    ).drop("_spelling")


def _prune_by_lane(df: DataFrame, spellings: DataFrame) -> DataFrame:
    """Filter to the lanes of the exact ``spellings``, or return all rows if pruning is impossible."""
    if not (layout := get_layout_metadata(df.schema)):
        return df
    lanes = collect_distinct_if_few(
        spellings, xxhash64(binary_collated_column(spellings, "precinct"))
    )
    if lanes is None or not set(lanes).isdisjoint(layout["crowded"]):
        return df
    return df.filter(any_of([col(LANE) == lane for lane in lanes]))
