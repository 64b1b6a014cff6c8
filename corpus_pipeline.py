"""Build training batches from raw documents: filter, deduplicate, redact, mix and pack.

Each stage takes the Spark session, the previous stage's output, and the source folder. All stages
except the last preserve their input columns, and all of them accept an empty table.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    input_file_block_start,
    input_file_name,
    length,
    monotonically_increasing_id,
    regexp_extract,
    struct,
)

from canvass.llm.curriculum import build_training_stream
from canvass.llm.jobs import read_corpus, plan_curriculum_mix
from canvass.llm.near_duplicates import drop_near_duplicates
from canvass.llm.packing import pack_batches
from canvass.llm.personal_data import redact_personal_data, train_span_model
from canvass.llm.personal_examples import generate_synthetic_examples
from canvass.llm.repetition import drop_repetitive
from canvass.llm.rows import unused_column_name
from canvass.plans.staging import stage
from canvass.sources.runs import open_run
from canvass.sources.storage import path_fingerprint
from canvass.sources.tables import table_path


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, including those with null or empty text."""
    return drop_repetitive(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates or repeated rows.

    Texts are compared whole, however long. Null and empty ones resemble nothing, and so stay.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped.

    Null and empty texts are unchanged, and long texts are scanned without truncation.
    """
    redacted = redact_personal_data(
        docs, train_span_model(generate_synthetic_examples(spark))
    )
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice according to its source weight, and sort in training order.

    Null counts as a separate source. Documents are never truncated; those with no words are dropped.
    """
    position_column = unused_column_name(docs)
    return build_training_stream(
        docs, plan_curriculum_mix(docs), position=position_column
    ).drop(position_column)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into batches by length, following their input order or stored order.

    Long texts are split into chunks. A null or empty text gets a row but is not assigned a batch.
    """
    # Spark scans the largest files first, so recover the stored row order from the file names.
    file_number = regexp_extract(input_file_name(), r"part-(\d+)[^/]*$", 1).try_cast(
        "long"
    )
    sort_key = struct(
        file_number, input_file_block_start(), monotonically_increasing_id()
    )
    try:
        docs.select(sort_key)
    except AnalysisException as exc:
        if exc.getCondition() != "MULTI_SOURCES_UNSUPPORTED_FOR_EXPRESSION":
            raise
        docs = stage(docs)
    return pack_batches(docs, order=sort_key)


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", keep_one_per_group),
    ("personal_data", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, write each stage's output, and return the final table.

    Rerunning with the same ``output_dir`` resumes an interrupted run after its last completed stage.
    """
    with open_run(spark, "corpus_pipeline", sf_dir, output_dir) as folder:
        folder.pin(
            "documents", path_fingerprint(spark, table_path(sf_dir, "documents"))
        )
        docs = read_corpus(spark, sf_dir)
        for stage_name, transform in STAGES:
            docs = folder.publish(stage_name, lambda: transform(spark, docs, sf_dir))
        return docs
