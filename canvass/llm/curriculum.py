"""Curriculum data mixing: sample sources with weights that vary during training.

Training time is normalized to [0, 1]. A source's schedule is an array of weights at evenly spaced
times, including both endpoints, with linear interpolation between them.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sqrt,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from canvass.llm.rows import replicate_by_key, row_key, with_exclusive_prefix_sum
from canvass.llm.words import count_words
from canvass.plans.joins import match
from canvass.plans.staging import stage


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]], *, source: str = "source"
) -> DataFrame:
    """Assign ``schedules`` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select(col(source).alias("source"), isnull(source).alias("unnamed"))
    ranked = with_exclusive_prefix_sum(
        sources.distinct(), "turn", lit(1), ["unnamed", "source"]
    )
    schedule_array = lit([list(map(float, schedule)) for schedule in schedules])
    schedule_index = (col("turn") % len(schedules)).cast("int")
    return ranked.select("source", schedule_array[schedule_index].alias("schedule"))


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    *,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Plan how many times each document is sampled and where each copy appears in training.

    ``schedules`` has ``source`` and ``schedule`` columns. The word budget is ``budget`` times the
    corpus word count, allocated to sources in proportion to their schedule integrals. Each source
    is capped at ``max_epochs`` times its own word count, and any excess is redistributed.

    Each source is shuffled and then cycled through, stopping at the document that brings it closest
    to its target. A copy's position is the time at which the source's cumulative demand reaches
    that copy's midpoint. The plan is deterministic. Documents are never truncated, so a very long
    one can make its source miss the target by up to half the document's length.

    Returns one row per input row, with ``key`` (containing ``id``), ``positions`` and the word
    counts ``size``, ``source_size``, ``target`` and ``taken``. Null is treated as a regular source,
    and duplicate rows count as separate documents. Texts with no words and sources with no schedule
    are never sampled. Null and negative weights are treated as zero.
    """
    doc_sizes = stage(
        docs.select(
            row_key(doc_id, text).alias("key"),
            col(source).alias("source"),
            count_words(text).alias("size"),
            monotonically_increasing_id().alias("serial"),
        ).withColumn("draw", xxhash64(lit(seed), "key"))
    )
    with_offsets = with_exclusive_prefix_sum(
        doc_sizes, "before", col("size"), ["draw", "serial"], ["source"]
    )
    size, target = col("size"), col("target")
    midpoints = transform(
        sequence(lit(0), lit(ceil(max_epochs))),
        lambda epoch: epoch * col("source_size") + col("before") + size / 2,
    )
    sampled_midpoints = F.filter(
        midpoints, lambda midpoint: (size > 0) & (midpoint <= target)
    )
    return (
        match(
            with_offsets,
            _allocate_word_budget(doc_sizes, schedules, budget, max_epochs),
            "source",
            nulls_match=True,
        )
        .withColumn(
            "positions",
            transform(
                sampled_midpoints, lambda midpoint: _time_at_share(midpoint / target)
            ),
        )
        .withColumn("taken", size * F.size("positions"))
        .select("key", "source", "size", "source_size", "target", "taken", "positions")
    )


def build_training_stream(
    docs: DataFrame,
    plan: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    position: str = "position",
) -> DataFrame:
    """Expand a plan into one row per document copy, globally sorted by ``position``.

    Rows with the same id and text are treated as interchangeable.
    """
    copies = plan.select("key", explode("positions").alias(position))
    return replicate_by_key(docs, row_key(doc_id, text), copies).orderBy(
        position, doc_id
    )


def _allocate_word_budget(
    doc_sizes: DataFrame, schedules: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate word targets by water-filling until the budget is spent or all sources are capped."""
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stage(
        match(source_sizes, _integrate_schedules(schedules), "source", nulls_match=True)
    )
    weight = zeroifnull(try_element_at("integrals", lit(-1)))
    cap = col("source_size") * float(max_epochs)
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= weight * scale
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            zeroifnull(F.sum(when(is_capped, cap))),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * scale))
        scale = max(scale, (budget * total_words - capped_words) / uncapped_weight)
        prev_n_capped = n_capped


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Return each source's ``weights`` (at least two) and their cumulative ``integrals``."""
    clamped = transform(F.max("schedule"), lambda weight: greatest(weight, lit(0.0)))
    constant = array_repeat(coalesce(get(clamped, 0), lit(0.0)), 2)
    weights = col("weights")
    n_steps = F.size("weights") - 1

    def add_trapezoid(integrals: Column, step: Column) -> Column:
        area = (weights[step] + weights[step + 1]) / 2 / n_steps
        return array_append(integrals, integrals[step] + area)

    return (
        schedules.groupBy("source")
        .agg(when(F.size(clamped) > 1, clamped).otherwise(constant).alias("weights"))
        .withColumn(
            "integrals",
            aggregate(sequence(lit(0), n_steps - 1), lit([0.0]), add_trapezoid),
        )
    )


def _time_at_share(share: Column) -> Column:
    """Return the time at which a source reaches ``share``, in (0, 1], of its target (inverse CDF)."""
    weights = col("weights")
    integrals = col("integrals")
    n_steps = F.size("weights") - 1
    target_area = share * integrals[n_steps]
    step = F.size(F.filter(integrals, lambda integral: integral < target_area)) - 1
    remaining = (target_area - integrals[step]) * n_steps
    start_weight = weights[step]
    # Solve start_weight * x + slope * x^2 / 2 = remaining in a form that is stable at zero slope.
    slope = weights[step + 1] - start_weight
    weight_at_root = sqrt(
        greatest(start_weight * start_weight + 2 * slope * remaining, lit(0.0))
    )
    return (
        step + least(2 * remaining / (start_weight + weight_at_root), lit(1.0))
    ) / n_steps
