"""Exact substring deduplication across a corpus, using super-k-mer partitioning.

A window's minimiser is its word n-gram with the lowest hash, so equal windows have equal
minimisers. Consecutive windows usually share one and are shuffled to its bucket as one string, a
super-k-mer (Li et al., "Memory efficient minimum substring partitioning", 2013).
"""

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    create_map,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
)

from canvass.llm.rows import row_key
from canvass.llm.suffixes import compute_window_classes
from canvass.llm.words import (
    Words,
    span_coverage_mask,
    split_words,
    text_udf,
    window_hashes,
)
from canvass.plans.joins import match
from canvass.plans.skew import build_bloom_predicate
from canvass.plans.staging import stage

# A super-k-mer's extent is encoded as start position * base + window count, with count < base.
_EXTENT_BASE = 256

_OUTLINES_SCHEMA = "outlines array<struct<extent: long, bucket: long>>"
_REPORT_SCHEMA = "number long, start long, windows long, copies long, digest binary"
_RESULT_SCHEMA = "n_words long, n_removed long, removed array<struct<start: long, end: long>>, kept string"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    *,
    minimiser: int = 12,
    bucket_rows: int = 512,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    All occurrences are removed, including those within one document. Repeats are detected on the
    original input by exact word match. The result has one row per input row and only these columns:
    the id, ``n_words``, ``n_removed``, the ``removed`` word spans, and the text, which holds the
    remaining words joined by single spaces. Null texts become empty, texts shorter than the window
    keep all their words, and duplicate rows count as repeats. Long texts are not truncated.

    A super-k-mer that is alone in its bucket cannot contain a repeat, so its words are never
    shuffled. A bucket larger than ``bucket_rows`` is counted in parts, whose distinct windows are
    then compared by SHA-256. For a very large bucket of n rows, no task holds more than sqrt(n).
    """
    if window < 1 or minimiser < 1:
        raise ValueError("window and minimiser must be at least one word long")
    minimiser = min(minimiser, window)
    texts = docs.select(row_key(doc_id, text).alias("key"), col(text).alias("text"))
    outlines = text_udf(
        partial(_outline_super_kmers, window, minimiser), _OUTLINES_SCHEMA
    )("text")["outlines"]
    # Each text has dozens of super-k-mers, so they reference it by a compact id instead of its key.
    text_id = monotonically_increasing_id().alias("number")
    outlines_df = stage(
        texts.select("key", text_id, outlines.alias("outlines")), "zstd"
    )
    text_ids_df = outlines_df.groupBy("key").agg(F.min("number").alias("number"))

    candidates_df = _filter_shared_buckets(outlines_df, bucket_rows).join(
        text_ids_df, "number"
    )
    window_counts_df = (
        _packed_strings(
            _cap_duplicate_rows(texts, outlines_df, bucket_rows), candidates_df, window
        )
        .repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(partial(_count_windows, window), _REPORT_SCHEMA)
    )
    repeats_df = _find_repeated_runs(window_counts_df).join(text_ids_df, "number")
    deduplicated = text_udf(partial(_remove_repeated_spans, window), _RESULT_SCHEMA)(
        "text", "repeats"
    )
    return (
        match(texts, repeats_df, "key", nulls_match=True)
        .select("key", deduplicated.alias("cut"))
        .select(col("key.id").alias(doc_id), "cut.*")
        .withColumnRenamed("kept", text)
    )


def _outline_super_kmers(window: int, minimiser: int, texts: pa.Array) -> dict:
    """Compute the extent and bucket of every super-k-mer without materialising its words."""
    words = Words.of(texts)
    hashes = window_hashes(words.hashes(), minimiser)
    starts = words.window_starts(window)
    minimiser_indices = _sliding_argmin(hashes, window - minimiser + 1)[starts]
    positions = words.positions[starts]
    first_windows = _find_super_kmer_starts(
        positions, minimiser_indices, hashes[minimiser_indices]
    )
    fields = {
        "extent": positions[first_windows] * _EXTENT_BASE
        + np.diff(first_windows, append=len(starts)),
        "bucket": hashes[minimiser_indices[first_windows]].view(np.int64),
    }
    offsets = np.searchsorted(starts[first_windows], words.offsets)
    outlines = pa.record_batch(fields).to_struct_array()
    return {"outlines": pa.ListArray.from_arrays(offsets, outlines)}


def _find_super_kmer_starts(
    positions: np.ndarray, minimiser_indices: np.ndarray, buckets: np.ndarray
) -> np.ndarray:
    """Return the indices of the windows that start a super-k-mer, given each one's minimiser index.

    Periodic text repeats the same minimiser. Its second occurrence starts a new super-k-mer, so
    the bucket is not dropped as a singleton. Later occurrences extend that super-k-mer.
    """
    minimiser_moved = np.diff(minimiser_indices, prepend=-1) != 0
    is_run_start = (buckets != np.roll(buckets, 1)) | (positions == 0)
    move_counts = np.cumsum(minimiser_moved)
    indices = np.arange(len(minimiser_indices))
    starts_super_kmer = minimiser_moved & (
        move_counts - np.maximum.accumulate(move_counts * is_run_start) < 2
    )
    window_offsets = indices - np.maximum.accumulate(indices * starts_super_kmer)
    return np.flatnonzero(window_offsets % (_EXTENT_BASE - 1) == 0)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each sliding window of ``width`` hashes, comparing the upper 32 bits."""
    index_mask = np.uint64(2**32 - 1)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    covered_width = 1
    while covered_width < width:
        step = min(covered_width, width - covered_width)
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
        covered_width += step
    return (minima & index_mask).astype(np.int64)


def _filter_shared_buckets(outlines_df: DataFrame, bucket_rows: int) -> DataFrame:
    """Collect each text's ``outlines`` in non-singleton buckets, assigning each to a ``part``."""
    exploded_df = outlines_df.select("number", inline("outlines"))
    bucket_size = col("count")
    n_parts = ceil(bucket_size / greatest(lit(bucket_rows), sqrt(bucket_size)))
    shared_buckets_df = (
        exploded_df.groupBy("bucket")
        .count()
        .filter(bucket_size > 1)
        .withColumn("parts", n_parts)
    )
    # Hash collisions are harmless: the colliding parts are counted together.
    part = F.hash("bucket", pmod(xxhash64("number", "extent"), "parts")).alias("part")
    outline = struct("extent", part, (col("parts") > 1).alias("split"))
    return (
        match(exploded_df, shared_buckets_df, "bucket", "inner")
        .select("number", outline.alias("outline"))
        # A text's outlines span partitions, so map-side aggregation would build one-element lists.
        .repartition("number")
        .groupBy("number")
        .agg(collect_list("outline").alias("outlines"))
    )


def _cap_duplicate_rows(
    texts: DataFrame, outlines_df: DataFrame, bucket_rows: int
) -> DataFrame:
    """Keep only two copies of heavily duplicated rows, which is enough to detect the same repeats.

    Duplicate rows share a text id, so their super-k-mers would all land in one part of a bucket.
    """
    skewed_df = stage(
        outlines_df.groupBy("key").count().filter(col("count") > bucket_rows)
    )
    if skewed_df.isEmpty():
        return texts
    maybe_skewed = build_bloom_predicate(skewed_df, ["key"])
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    capped_df = (
        texts.filter(maybe_skewed)
        .withColumn("copy", row_number)
        .filter(col("copy") <= 2)
        .drop("copy")
    )
    return texts.filter(~maybe_skewed).union(capped_df)


def _packed_strings(texts: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    start = floor(col("extent") / _EXTENT_BASE)
    n_windows = col("extent") % _EXTENT_BASE
    packed = array_join(F.slice("words", start + 1, n_windows + window - 1), " ")
    return (
        match(texts, wanted, "key", "inner", nulls_match=True)
        .withColumn("words", split_words("text"))
        .select("number", "words", inline("outlines"))
        .select("number", start.alias("start"), "part", "split", packed.alias("packed"))
    )


def _count_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of ``windows`` from a ``start`` position, with an occurrence count in ``copies``.

    Windows repeated locally are confirmed duplicates and have no digest. Each distinct window of a
    split bucket is also emitted once with a digest, since it may have duplicates in other parts.
    """
    for batch in _rebatch_by_part(batches):
        encoded = batch["packed"].dictionary_encode()
        row_to_string = encoded.indices.to_numpy()
        words = Words.of(encoded.dictionary)
        starts = words.window_starts(window)
        string_ids = words.owners[starts]
        offsets = words.positions[starts]
        classes = compute_window_classes(words, window)[starts]
        counts = np.bincount(classes, np.bincount(row_to_string)[string_ids]).astype(
            np.int64
        )[classes]

        runs = words.spans(
            span_coverage_mask(len(words.ids), starts[counts > 1], 1)
        ).take(encoded.indices)
        run_rows = runs.value_parent_indices().to_numpy()
        run_starts, run_ends = (bound.to_numpy() for bound in runs.flatten().flatten())
        min_counts = np.full(len(run_rows), 2)
        null_digests = [None] * len(run_rows)
        yield _build_report_batch(
            batch, run_rows, run_starts, run_ends - run_starts, min_counts, null_digests
        )

        string_to_row = np.unique(row_to_string, return_index=True)[1]
        split_windows = np.flatnonzero(
            batch["split"].to_numpy(False)[string_to_row[string_ids]]
        )
        distinct = split_windows[
            np.unique(classes[split_windows], return_index=True)[1]
        ]
        vocabulary = words.vocabulary.to_numpy(False)
        digests = [
            sha256(
                " ".join(vocabulary[words.ids[start : start + window]]).encode()
            ).digest()
            for start in starts[distinct]
        ]
        row_indices = string_to_row[string_ids[distinct]]
        run_lengths = np.ones_like(distinct)
        yield _build_report_batch(
            batch,
            row_indices,
            offsets[distinct],
            run_lengths,
            counts[distinct],
            digests,
        )


def _build_report_batch(
    rows: pa.RecordBatch,
    row_indices: np.ndarray,
    offsets: np.ndarray,
    windows: np.ndarray,
    copies: np.ndarray,
    digests: list,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "number": rows["number"].take(row_indices),
            "start": rows["start"].to_numpy()[row_indices] + offsets,
            "windows": windows,
            "copies": copies,
            "digest": pa.array(digests, pa.binary()),
        }
    )


def _rebatch_by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by ``part`` so that no part spans multiple batches."""
    pending = []
    for batch in batches:
        parts = batch["part"].to_numpy()
        if last_part_start := int(np.searchsorted(parts, parts[-1])):
            yield pa.concat_batches([*pending, batch[:last_part_start]])
            pending = []
        pending.append(batch[last_part_start:])
    if pending:
        yield pa.concat_batches(pending)


def _find_repeated_runs(window_counts_df: DataFrame) -> DataFrame:
    """Collect each text's repeated-run boundaries as a position (``place``) and delta (``step``).

    The shuffle that sums the counts per digest also co-locates each text's confirmed runs. The
    deltas of adjacent runs cancel out, so only the endpoints of a long passage are shuffled again.
    """
    partition_cols = ["digest", "settled_in"]
    deltas = create_map("start", lit(1), col("start") + col("windows"), lit(-1))
    return (
        window_counts_df.withColumn("settled_in", when(isnull("digest"), col("number")))
        .withColumn("copies", F.sum("copies").over(Window.partitionBy(*partition_cols)))
        .filter(col("copies") > 1)
        .select(*partition_cols, "number", explode(deltas).alias("place", "step"))
        .groupBy(*partition_cols, "number", "place")
        .agg(F.sum("step").alias("step"))
        .filter(col("step") != 0)
        .groupBy("number")
        .agg(collect_list(struct("place", "step")).alias("repeats"))
    )


def _remove_repeated_spans(window: int, texts: pa.Array, repeats: pa.Array) -> dict:
    words = Words.of(texts)
    text_starts = np.repeat(words.offsets[:-1], repeats.value_lengths().fill_null(0))
    positions, deltas = (field.to_numpy() for field in repeats.flatten().flatten())
    open_runs = np.cumsum(np.bincount(text_starts + positions, deltas))
    removed = span_coverage_mask(len(words.ids), np.flatnonzero(open_runs), window)
    return {
        "n_words": words.counts,
        "n_removed": words.sums(removed),
        "removed": words.spans(removed),
        "kept": words.joined(~removed),
    }
