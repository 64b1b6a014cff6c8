"""Deduplicate tables of any size while keeping task size bounded.

With ``distinct``, each task holds every distinct row it reads and then shuffles them all. This
module counts row hashes first, so rows with a unique hash can skip the shuffle. The rest are
compared in full, so hash collisions do not affect the result. This takes several scans, so the
input must be deterministic. Small tables do not justify the overhead and use a single aggregation.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bool_or,
    col,
    count,
    lit,
    xxhash64,
)

from canvass.functions.names import is_collated
from canvass.plans import TASK_ROWS
from canvass.plans.skew import (
    repartition_by_row_count,
    detect_hot_values,
    is_small,
    build_bloom_predicate,
)
from canvass.plans.staging import stage

_HASH, _KNOWN = "_row_hash", "_known"


def deduplicate_rows(rows: DataFrame) -> DataFrame:
    """Remove duplicate rows. Equivalent to ``rows.distinct()``."""
    if is_small(rows):
        return rows.distinct()
    return count_occurrences(rows, "_copies").drop("_copies")


def deduplicate_keys(rows: DataFrame) -> DataFrame:
    """Like ``deduplicate_rows``, but optimized to scan low-cardinality input only twice."""
    if is_small(rows):
        return rows.distinct()
    cardinality = rows.agg(approx_count_distinct(xxhash64(*rows.columns))).first()[0]
    return rows.distinct() if cardinality <= TASK_ROWS else deduplicate_rows(rows)


def get_new_rows(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Return the distinct rows that are not in ``known``, using null-safe equality.

    An anti join would sort both tables, in partitions that grow with the input.
    """
    combined = rows.withColumn(_KNOWN, lit(False)).unionByName(
        known.withColumn(_KNOWN, lit(True))
    )
    if is_small(combined):
        return _exclude_known_rows(combined)
    prefilter = _DuplicatePrefilter(combined, rows.columns)
    unique_rows = prefilter.alone.filter(~col(_KNOWN)).drop(_KNOWN)
    return unique_rows.union(
        prefilter.merged(prefilter.suspects, _exclude_known_rows)
    ).drop(_HASH)


def count_occurrences(rows: DataFrame, name: str = "count") -> DataFrame:
    """Return each distinct row, with its occurrence count in the column ``name``."""
    if is_small(rows):
        return _group_and_count(rows, name)
    prefilter = _DuplicatePrefilter(rows, rows.columns)
    unique_rows = prefilter.alone.withColumn(name, lit(1).cast("long"))
    return unique_rows.union(prefilter.counted(prefilter.suspects, name)).drop(_HASH)


def find_duplicate_candidates(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return a superset of the rows with a duplicate ``key``.

    Small tables are returned unfiltered. For large tables, few false positives remain.
    """
    return (
        rows if is_small(rows) else _DuplicatePrefilter(rows, key).suspects.drop(_HASH)
    )


class _DuplicatePrefilter:
    """Split rows by key into definitely unique (``alone``) and possible duplicates (``suspects``)."""

    def __init__(self, rows: DataFrame, key: Sequence[str]) -> None:
        # Skip collated columns, where values that compare equal can hash differently.
        hash_columns = [column for column in key if not is_collated(rows, column)]
        hashed = rows.withColumn(_HASH, xxhash64(lit(0), *hash_columns))
        self._row_count = rows.count()
        self._hot = detect_hot_values(hashed, [_HASH], self._row_count, TASK_ROWS)[
            _HASH
        ]
        duplicate_hashes = self.counted(hashed.select(_HASH), "count").filter(
            col("count") > 1
        )
        maybe_duplicate = build_bloom_predicate(
            stage(duplicate_hashes.select(_HASH)), [_HASH]
        )
        self.alone = hashed.filter(~maybe_duplicate)
        self.suspects = hashed.filter(maybe_duplicate)

    def counted(self, rows: DataFrame, name: str) -> DataFrame:
        return self.merged(rows, partial(_group_and_count, name=name))

    def merged(
        self, rows: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Aggregate rows with a hot hash before the shuffle, and all other rows only after it."""
        repartitioned = repartition_by_row_count(
            rows.filter(~self._hot), self._row_count, _HASH
        )
        return aggregate(repartitioned).union(aggregate(rows.filter(self._hot)))


def _group_and_count(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy(*rows.columns).agg(count("*").alias(name))


def _exclude_known_rows(rows: DataFrame) -> DataFrame:
    deduplicated = rows.groupBy(*rows.drop(_KNOWN).columns).agg(
        bool_or(_KNOWN).alias(_KNOWN)
    )
    return deduplicated.filter(~col(_KNOWN)).drop(_KNOWN)
