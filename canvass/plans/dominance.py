"""Dominance counting: count rows that satisfy two inequalities without a pairwise join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    explode_outer,
    expr,
    getbit,
    isnull,
    length,
    lit,
    sequence,
    zeroifnull,
)

from canvass.plans.ordered import with_running_aggregates, number_block


def count_dominated_points(
    probes: DataFrame, points: DataFrame, name: str, *, within: Sequence[str]
) -> DataFrame:
    """For each distinct probe, count points in its group with lower ``position`` and ``value``.

    Positions are non-negative integers. Each point also has a ``reach``, an upper bound on the
    probe positions in its group. The result has the ``within`` columns, ``position``, ``value``
    and ``name``.

    One position is lower than another exactly when it has a 0 at the highest differing bit. Points
    are therefore exploded on their 0 bits and probes on their 1 bits, keyed by the bit index and
    the prefix above it. A pair shares exactly one key if the point's position is lower and none
    otherwise, which reduces the problem to a running count by value. The cost is
    O(rows * log(reach)).
    """
    probe_keys = [*within, "position", "value"]
    bucket_keys = [*within, "_bit", "_bits_above"]
    ones = _bits_equal_to(1, up_to="position")
    zeros = _bits_equal_to(0, up_to="reach")
    probe_bits = _with_bit_prefixes(
        probes.select(*probe_keys).distinct(), explode_outer(ones)
    )
    histogram = (
        _with_bit_prefixes(points, explode(zeros))
        .groupBy(*bucket_keys, "value")
        .count()
    )
    # Probes have a null count, so they sort before points with the same value.
    running_counts = with_running_aggregates(
        probe_bits.unionByName(histogram, allowMissingColumns=True),
        {name: (F.sum, col("count"))},
        order=["value", "count"],
        block=number_block("value"),
        within=bucket_keys,
    )
    grouped_probes = running_counts.filter(isnull("count")).groupBy(*probe_keys)
    return grouped_probes.agg(zeroifnull(F.sum(name)).alias(name))


def _with_bit_prefixes(df: DataFrame, bits: Column) -> DataFrame:
    return df.withColumn("_bit", bits).withColumn(
        "_bits_above", expr("position >> (_bit + 1)")
    )


def _bits_equal_to(bit_value: int, up_to: str) -> Column:
    """Return the indexes where ``position`` has ``bit_value``, within ``up_to``'s bit length."""
    bits = sequence(lit(0), length(F.bin(up_to)) - 1)
    return F.filter(bits, lambda bit: getbit("position", bit) == bit_value)
