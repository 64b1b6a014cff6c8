"""Incremental token counting that encodes only the texts not cached by an earlier run."""

from collections.abc import Callable
from dataclasses import astuple
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    unhex,
)

from canvass.llm.rows import join_by_skewed_key
from canvass.llm.vocabularies import Vocabulary
from canvass.llm.words import text_udf
from canvass.plans import TASK_ROWS
from canvass.plans.skew import build_bloom_predicate
from canvass.plans.staging import stage
from canvass.sources.storage import Folder, create_scratch_dir

_ENTRY_SCHEMA = "digest binary, n_tokens long, batch string"


class TokenCache:
    """Token counts keyed by text and tokenizer digest, stored as ``tokenizer=DIGEST/batch=NAME``.

    The cache is append-only and batches are published atomically, so interrupted and concurrent
    runs are safe. Without a ``path``, it lasts until the application ends.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self._folder = Folder(spark, path or create_scratch_dir(spark))

    def knows(self, version: str) -> bool:
        """Return whether the cache has any batches for this tokenizer version."""
        return bool(self._folder.names(f"tokenizer={version}/batch=*"))

    def look_up(self, version: str, digests_df: DataFrame) -> DataFrame:
        """Add ``n_tokens`` to the distinct digests in ``digests_df``, with null for a cache miss.

        A Bloom filter skips unrequested entries during the scan, so the shuffle for a small input
        stays close to the input's size, however large the cache has grown.
        """
        null_counts_df = digests_df.withColumn("n_tokens", lit(None).cast("long"))
        if not self.knows(version):
            return null_counts_df
        entries_df = self._folder.read(f"tokenizer={version}", _ENTRY_SCHEMA).select(
            *null_counts_df.columns
        )
        candidates_df = entries_df.filter(build_bloom_predicate(digests_df, ["digest"]))
        # Deduplicate, since concurrent runs may have cached the same text.
        counts_df = candidates_df.groupBy("digest").agg(
            F.min("n_tokens").alias("n_tokens")
        )
        return stage(digests_df.join(counts_df, "digest", "left"))

    def append(self, version: str, counts_df: DataFrame) -> DataFrame:
        """Write ``digest`` and ``n_tokens`` rows as a new batch and return the stored batch."""
        return self._folder.child(f"tokenizer={version}").publish(
            f"batch={uuid4().hex}", counts_df
        )


def unify_line_ends(text: Column) -> Column:
    """Convert CRLF and CR to LF. Pass as ``normalise`` when training texts use LF line endings."""
    return regexp_replace(text, "\r\n?", "\n")


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    cache: TokenCache,
    *,
    normalise: Callable[[Column], Column] = lambda text: text,
    text: str = "text",
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each text, and update the cache.

    Nulls are replaced with empty strings before ``normalise`` is applied. The normalised text is
    counted and keyed by its SHA-256, so one cache works for any normalisation. Each distinct
    uncached text is encoded once, however many rows contain it, and all counts are then read from
    the cache. The text column is unchanged. If a text occurs more than ``task_rows`` times, the
    join is salted to spread its rows over several tasks.

    Null and empty texts have 0 tokens, duplicates get equal counts, and texts are not truncated.
    """
    version = vocabulary.version
    normalised_text = normalise(coalesce(text, lit("")))
    digest = unhex(sha2(normalised_text, 256))
    texts_df = docs.select(digest.alias("digest"), normalised_text.alias("text"))
    key_counts_df = stage(texts_df.groupBy("digest").count())
    lookup_df = cache.look_up(version, key_counts_df.select("digest"))
    token_counts_df, misses_df = lookup_df.dropna(), lookup_df.filter(
        isnull("n_tokens")
    )
    if not misses_df.isEmpty():
        new_counts_df = _compute_token_counts(
            _get_uncached_texts(misses_df, texts_df), vocabulary
        )
        token_counts_df = token_counts_df.union(cache.append(version, new_counts_df))
    sized_df = docs.withColumn("n_bytes", octet_length(normalised_text).cast("long"))
    token_counts_df, key_counts_df = (
        df.withColumnRenamed("digest", "key") for df in (token_counts_df, key_counts_df)
    )
    return join_by_skewed_key(
        sized_df, digest, token_counts_df, key_counts_df, task_rows
    )


def _get_uncached_texts(misses_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Return one text per cache miss, filtering cached texts and duplicates before the shuffle."""
    candidates_df = texts_df.filter(
        build_bloom_predicate(misses_df, ["digest"])
    ).dropDuplicates(["digest"])
    return candidates_df.join(misses_df, "digest", "left_semi")


def _compute_token_counts(texts_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    # Broadcast only built-in types, since this package may not be installed on the executors.
    vocabulary_broadcast = texts_df.sparkSession.sparkContext.broadcast(
        {"file": astuple(vocabulary)}
    )

    def count_batch(texts: pa.Array) -> dict:
        # Workers reuse the broadcast value across tasks, so cache the loaded tokenizer in it.
        if "counter" not in (worker_state := vocabulary_broadcast.value):
            worker_state["counter"] = Vocabulary(*worker_state["file"]).counter()
        return {"n_tokens": worker_state["counter"](texts)}

    count_udf = text_udf(count_batch, "n_tokens long")
    return texts_df.select("digest", count_udf("text")["n_tokens"].alias("n_tokens"))
