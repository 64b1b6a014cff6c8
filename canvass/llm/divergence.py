"""Measure term divergence between the sources of a language and find their distinctive terms.

A group is the set of documents with the same language and source. Its *share* of a term is the
smoothed term frequency as an integer scaled by 10**9. The *gap* between shares p and q is
``(p - q)**2 // q``, a summand of the chi-squared divergence. Integer arithmetic keeps results exact.
"""

from collections.abc import Iterator
from string import ascii_letters
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from canvass.llm.gap_sums import sum_gaps
from canvass.llm.segments import TextBytes
from canvass.llm.words import Words, iter_chunk_slices
from canvass.plans.joins import match
from canvass.plans.staging import stage

SCALE = 10**9

_GROUP_COLUMNS = ("lang", "source")

# Byte translation table: lowercases A-Z and maps non-letter ASCII to a space.
_TERM_BYTES = np.frombuffer(
    bytes(
        b if b > 127 or chr(b) in ascii_letters else ord(" ") for b in range(256)
    ).lower(),
    np.uint8,
)

# Each Python worker pre-aggregates term counts over about this much text before emitting them.
_COUNT_BUFFER_BYTES = 2**24


class TermProfiles(NamedTuple):
    """A sparse group-by-term matrix of shares (smoothed term frequencies).

    ``postings`` has one row per group and vocabulary ``term`` it uses, with the group's ``share``
    and the language's ``lang_share``. ``groups`` has each group's ``postings`` count, its
    ``baseline`` share for unseen vocabulary terms, and its language's vocabulary size ``n_terms``.
    """

    groups: DataFrame
    postings: DataFrame


def audit_sources(
    docs: DataFrame, *, min_documents: int = 3, top_terms: int = 200, **columns: str
) -> DataFrame:
    """Return two rankings per group, in the columns ``part``, ``item``, ``value`` and ``rank``.

    Part ``pair`` comes from ``compute_source_distances`` and part ``term`` from
    ``find_distinctive_terms``. See ``build_term_profiles`` for input ``columns`` and edge cases.
    """
    profiles = build_term_profiles(docs, min_documents=min_documents, **columns)

    def format_part(name: str, ranking: DataFrame, item_col: str) -> DataFrame:
        labelled = ranking.withColumns({"part": lit(name), "item": col(item_col)})
        return labelled.select(*_GROUP_COLUMNS, "part", "item", "value", "rank")

    pairs = compute_source_distances(profiles)
    terms = find_distinctive_terms(profiles, top_terms)
    return format_part("pair", pairs, "peer").union(format_part("term", terms, "term"))


def build_term_profiles(
    docs: DataFrame,
    *,
    min_documents: int = 3,
    lang: str = "lang",
    source: str = "source",
    text: str = "text",
) -> TermProfiles:
    """Build profiles from the terms found in at least ``min_documents`` documents of a language.

    A term is a run of ASCII letters and non-ASCII characters, with only A-Z lowercased. Texts are
    never truncated. A null text, language or source is treated as empty. Duplicate rows count as
    separate documents. A group with no terms has only a baseline, and empty input has no groups.
    """
    normalized = docs.select(*(coalesce(c, lit("")) for c in (lang, source, text)))
    normalized = normalized.toDF(*_GROUP_COLUMNS, "text")
    schema = "lang string, source string, term string, uses long, documents long"
    term_counts = stage(
        normalized.mapInArrow(_count_terms, schema)
        .groupBy("term", *_GROUP_COLUMNS)
        .agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))
    )
    vocabulary = stage(
        term_counts.groupBy("term", "lang")
        .agg(F.sum("uses").alias("lang_uses"), F.sum("documents").alias("spread"))
        .filter(col("spread") >= min_documents)
    )
    vocab_counts = stage(
        match(term_counts, vocabulary, ["term", "lang"], "inner").drop(
            "documents", "spread"
        )
    )
    lang_totals = vocabulary.groupBy("lang").agg(
        count("*").alias("n_terms"), F.sum("lang_uses").alias("lang_total")
    )
    group_totals = (
        vocab_counts.unionByName(
            normalized.select(*_GROUP_COLUMNS), allowMissingColumns=True
        )
        .groupBy(*_GROUP_COLUMNS)
        .agg(F.sum("uses").alias("total"), count("uses").alias("postings"))
    )
    totals = match(group_totals, lang_totals, "lang").fillna(0)
    groups = stage(totals.withColumn("baseline", _smoothed_share(lit(0), "total")))
    postings = match(vocab_counts, groups, _GROUP_COLUMNS).select(
        *_GROUP_COLUMNS,
        "term",
        _smoothed_share(col("uses"), "total").alias("share"),
        _smoothed_share(col("lang_uses"), "lang_total").alias("lang_share"),
    )
    return TermProfiles(
        groups.select(*_GROUP_COLUMNS, "postings", "baseline", "n_terms"), postings
    )


def compute_source_distances(
    profiles: TermProfiles, *, block_sources: int = 128, task_postings: int = 2**15
) -> DataFrame:
    """Compute the chi-squared divergence ``value`` from each group to each same-language ``peer``.

    ``rank`` orders peers by descending divergence, breaking ties by name in UTF-8 order. Values are
    0 for a language with an empty vocabulary, and a language with a single source yields no rows.

    Sources are hashed into blocks of about ``block_sources``, and terms into shards. Each task
    handles one shard of a block pair, about ``task_postings`` rows regardless of source or term
    skew. It sums the gaps by row accumulation and emits one partial sum per source pair.
    """
    lang_window = Window.partitionBy("lang")
    block_window = Window.partitionBy("lang", "block")
    max_tile_postings = least(
        F.sum("postings").over(lang_window), 2 * F.max("in_block").over(lang_window)
    )
    groups = stage(
        profiles.groups.withColumn(
            "blocks", ceil(count("*").over(lang_window) / block_sources)
        )
        .withColumn("block", pmod(xxhash64("source"), "blocks"))
        .withColumn("in_block", F.sum("postings").over(block_window))
        .withColumn("shards", greatest(ceil(max_tile_postings / task_postings), lit(1)))
    )

    def explode_range(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    def replicate_to_tiles(df: DataFrame, *columns: str) -> DataFrame:
        tile = least("block", "other").alias("low"), greatest("block", "other").alias(
            "high"
        )
        return df.withColumn("other", explode_range("blocks")).select(
            "shard", "lang", *tile, *columns
        )

    # Every shard needs each group's baseline, even if the group has no postings in that shard.
    members = groups.withColumn("shard", explode_range("shards"))
    block_postings = match(profiles.postings, groups, _GROUP_COLUMNS)
    entries = block_postings.withColumn("shard", pmod(xxhash64("term"), "shards"))
    task_keys = ("shard", "lang", "low", "high")
    partial_sums = (
        replicate_to_tiles(members, "source", "block", "baseline", "n_terms")
        .groupBy(*task_keys)
        .cogroup(
            replicate_to_tiles(entries, "source", "term", "share").groupBy(*task_keys)
        )
        .applyInArrow(sum_gaps, "lang string, source string, peer string, value long")
    )
    return _with_rank(
        partial_sums.groupBy(*_GROUP_COLUMNS, "peer").agg(
            F.sum("value").alias("value")
        ),
        "peer",
    )


def find_distinctive_terms(profiles: TermProfiles, top_n: int = 200) -> DataFrame:
    """Return each group's ``top_n`` most overrepresented terms relative to its language.

    ``rank`` orders terms by descending gap (``value``), breaking ties by term in UTF-8 order.
    """
    excess = col("share") - col("lang_share")
    gap = call_function("div", excess * excess, col("lang_share"))
    overrepresented = profiles.postings.filter(excess > 0).select(
        *_GROUP_COLUMNS, "term", gap.alias("value")
    )
    return _with_rank(overrepresented, "term").filter(col("rank") <= top_n)


def _with_rank(df: DataFrame, tiebreak_col: str) -> DataFrame:
    window = Window.partitionBy(*_GROUP_COLUMNS).orderBy(desc("value"), tiebreak_col)
    return df.withColumn("rank", row_number().over(window))


def _smoothed_share(term_count: Column, total_col: str) -> Column:
    # Use decimal because the product overflows 64 bits at around ten billion occurrences.
    scaled = (term_count + 1).cast("decimal(19, 0)") * SCALE
    return 1 + call_function(
        "div", scaled, greatest(col(total_col) + col("n_terms"), lit(1))
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's occurrence (``uses``) and ``documents`` counts per group and term."""
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["text"], _COUNT_BUFFER_BYTES):
            docs = batch[chunk_slice]
            raw = TextBytes.of(docs["text"])
            normalized = TextBytes(_TERM_BYTES[raw.data], raw.offsets)
            terms = Words.of(normalized.to_arrow(pa.large_string()))
            lang_ids, source_ids = (
                docs[name].dictionary_encode().indices.to_numpy()
                for name in _GROUP_COLUMNS
            )
            group_keys = lang_ids.astype(np.int64) * len(docs) + source_ids
            _, first_rows, doc_groups = np.unique(
                group_keys, return_index=True, return_inverse=True
            )

            # Sort by term, group and document so that counts can be computed as run lengths.
            group_order = np.argsort(doc_groups, kind="stable")
            token_doc_ranks = np.argsort(group_order)[terms.owners]
            occurrences = np.sort(
                terms.ids.astype(np.int64) * len(docs) + token_doc_ranks
            )
            term_doc_starts = np.flatnonzero(np.diff(occurrences, prepend=-1))
            term_ids, doc_ranks = np.divmod(occurrences[term_doc_starts], len(docs))
            group_ids = doc_groups[group_order][doc_ranks]
            term_group_starts = np.flatnonzero(
                np.diff(term_ids * len(docs) + group_ids, prepend=-1)
            )
            yield pa.record_batch(
                {
                    **{
                        name: docs[name].take(first_rows[group_ids[term_group_starts]])
                        for name in _GROUP_COLUMNS
                    },
                    "term": terms.vocabulary.take(term_ids[term_group_starts]).cast(
                        docs["text"].type
                    ),
                    "uses": np.diff(
                        term_doc_starts[term_group_starts], append=len(occurrences)
                    ),
                    "documents": np.diff(
                        term_group_starts, append=len(term_doc_starts)
                    ),
                }
            )
