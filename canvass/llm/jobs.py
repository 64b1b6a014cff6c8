"""Report jobs, each applying one corpus operator to a full table in a source directory."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from canvass.llm.curriculum import assign_schedules_round_robin, plan_mix
from canvass.llm.divergence import audit_sources
from canvass.llm.infilling import fill_in_middle, restore_text
from canvass.llm.license_templates import BASE_NAMES
from canvass.llm.licenses import scan_licenses
from canvass.llm.near_duplicates import group_near_duplicates
from canvass.llm.neighbours import build_index, search_index
from canvass.llm.packing import pack_batches
from canvass.llm.personal_data import find_personal_data, train_span_model
from canvass.llm.personal_examples import generate_synthetic_examples
from canvass.llm.personal_spans import BASE_KINDS
from canvass.llm.repetition import assess_quality
from canvass.llm.shingles import SimilarityConfig
from canvass.llm.substrings import remove_repeated_passages
from canvass.llm.token_counts import TokenCache, count_tokens
from canvass.llm.toxicity import score_toxicity, train_toxicity
from canvass.llm.url_examples import generate_labelled_urls
from canvass.llm.urls import compute_block_threshold, filter_urls, train_url_model
from canvass.llm.vocabularies import Vocabulary
from canvass.sources.inputs import Source
from canvass.sources.tables import table_path

# All sources start with equal weights, then diverge linearly to give mean weights of 3, 1 and 2.
CURRICULUM_SCHEDULES = ((2, 4), (2, 0), (2, 2))

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

# DuckDB reference queries for some of the reports.
_SQL = resources.files(__package__) / "sql"
NEAR_DUPLICATE_GROUPS_SQL = (_SQL / "near_duplicate_groups.sql").read_text("utf-8")
REPEATED_WINDOWS_SQL = (_SQL / "repeated_windows.sql").read_text("utf-8")
REARRANGED_TEXTS_SQL = (_SQL / "rearranged_texts.sql").read_text("utf-8")
SOURCE_DIVERGENCE_SQL = (_SQL / "source_divergence.sql").read_text("utf-8")


def read_corpus(
    spark: SparkSession, source: Source, table: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(table_path(source, table))


def plan_curriculum_mix(docs: DataFrame) -> DataFrame:
    """Plan a training mix of 1.5 times the corpus size using ``CURRICULUM_SCHEDULES``."""
    return plan_mix(
        docs,
        assign_schedules_round_robin(docs, CURRICULUM_SCHEDULES),
        budget=1.5,
        max_epochs=2,
    )


def license_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report each document's licenses, best score and match positions for the four base names."""
    base_names = [template.name for template in BASE_NAMES]
    base_matches = F.filter(
        "licenses", lambda match: match["template"].isin(base_names)
    )

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return scan_licenses(_texts(spark, source)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("licenses")).alias("labels"),
        coalesce(array_max("licenses.score"), lit(0.0)).alias("score"),
    )


def repetition_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the quality filters."""
    return assess_quality(_texts(spark, source)).drop("text", "repeats")


def toxicity_report(spark: SparkSession, source: Source) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels for model evaluation."""
    docs = _texts(spark, source)
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = train_toxicity(
        docs, read_corpus(spark, source, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
        size("clauses").alias("n_clauses"),
        "attack_weight",
    )


def curriculum_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report the word count sampled from each document, ordered by first training position."""
    return (
        plan_curriculum_mix(read_corpus(spark, source))
        .select(
            col("key.id").alias("doc_id"),
            "size",
            "source_size",
            "target",
            "taken",
            array_min("positions").alias("first_position"),
            array_max("positions").alias("last_position"),
        )
        .orderBy(asc_nulls_last("first_position"), "doc_id")
    )


def near_duplicate_report(spark: SparkSession, source: Source) -> DataFrame:
    """Each document's group of near duplicates by word pairs, and whether it is the one kept."""
    return group_near_duplicates(
        _texts(spark, source), SimilarityConfig(shingle=2)
    ).drop("text")


def personal_data_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of the strict matches."""
    model = train_span_model(generate_synthetic_examples(spark))
    base_spans = F.filter("personal_spans", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_personal_data(_texts(spark, source), model).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("personal_spans")).alias("spans"),
    )


def neighbour_report(spark: SparkSession, source: Source) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for vectors whose id is a multiple of 20."""
    vectors = read_corpus(spark, source, "embeddings")
    queries = vectors.filter(col("vec_id") % 20 == 0)
    return search_index(build_index(vectors), queries, k=20, factor=1.5)


def packed_batches(spark: SparkSession, source: Source) -> DataFrame:
    """Pack all documents as word sequences, each assigned a bucket, batch and slot."""
    return pack_batches(_texts(spark, source))


def repeated_passage_report(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate 35-word windows and report each document's removed word count and output digest."""
    cleaned = remove_repeated_passages(_texts(spark, source), window=35)
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def url_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each page's URL is allowed or blocked, and the rule unless the model decided."""
    pages = read_corpus(spark, source, "pages").select("page_id", "url")
    model = train_url_model(generate_labelled_urls(spark))
    threshold = compute_block_threshold(
        model, generate_labelled_urls(spark, seed=1), false_blocks=0.005
    )
    return filter_urls(pages, model, URL_RULES, threshold=threshold).drop("url")


def infilling_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report each document's FIM split, with digests of the transformed and restored text."""
    return fill_in_middle(_texts(spark, source)).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        length("prefix").cast("long").alias("prefix_chars"),
        length("middle").cast("long").alias("middle_chars"),
        sha2("text", 256).alias("output_sha256"),
        sha2(restore_text(), 256).alias("restored_sha256"),
    )


def token_count_report(
    spark: SparkSession,
    source: Source,
    cache_dir: str | None = None,
    *,
    tokenizer: str = "byte_bpe_50k.json",
    limit: int = 512,
) -> DataFrame:
    """Report each document's byte and token counts and whether it exceeds a model's token ``limit``.

    Runs that share a ``cache_dir`` only tokenize texts that are not already cached.
    """
    vocabulary = Vocabulary.read(tokenizer)
    cache = TokenCache(spark, cache_dir)
    return count_tokens(_texts(spark, source), vocabulary, cache).select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def divergence_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report pairwise source distances and each source's 200 most distinctive terms, per language."""
    return audit_sources(read_corpus(spark, source), min_documents=3, top_terms=200)


def _texts(spark: SparkSession, source: Source) -> DataFrame:
    return read_corpus(spark, source).select("doc_id", "text")
