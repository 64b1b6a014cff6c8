"""Detect license names and notices by n-gram diagonal voting, using only Spark built-ins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    exists,
    explode,
    explode_outer,
    flatten,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from canvass.llm.license_templates import TEMPLATES, Template
from canvass.llm.rows import join_by_key, row_key
from canvass.llm.words import ascii_lower, split_words

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Templates with enough words use the longer n-grams, which reduces spurious votes.
_SHORT_GRAM, _LONG_GRAM = 2, 4

# Templates with fewer words are license names and must match exactly. Notices allow fuzzy matches.
_NOTICE_WORDS = 10

# Notices are bucketed into segments of this many words and only compared within a segment.
_SEGMENT_WORDS = 256

# Above this total template size in characters, use a shuffle join instead of a broadcast join.
_BROADCAST_CHARS = 1_000_000


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    min_score: float = 0.7,
    max_shift: int = 8,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add each text's ``n_words`` and its ``licenses`` matches, sorted by start position.

    Each n-gram shared by a text and a template votes for a diagonal: its text position minus its
    template offset. Insertions and deletions shift a notice's later votes to another diagonal, so
    diagonals up to ``max_shift`` apart are merged. The merged votes are then verified as a single
    span, whose ``score`` is the fraction of words that match in order between span and template.
    Names require a score of 1 and notices at least ``min_score``. Among overlapping notices, only
    the highest-scoring are kept, including ties.

    Each match has zero-based word offsets ``start`` and ``end`` (exclusive), ``template``,
    ``label`` and ``score``. Matching ignores ASCII case and punctuation. Null or empty texts get
    zero words and an empty list, and duplicate rows get the same list. Templates need at least two
    words to match. Very long texts are scanned in full, in time linear in their words and matches.
    """
    key = row_key(doc_id, text)
    votes = _votes(docs.select(key.alias("key"), col(text).alias("text")), templates)
    spans = _verify_alignments(_merge_diagonals(votes, max_shift))
    match = struct("start", "end", "template.name", "template.label", "score").cast(
        "struct<start: long, end: long, template: string, label: string, score: double>"
    )
    is_notice = col("template.length") >= _NOTICE_WORDS
    is_match = col("score") >= when(is_notice, min_score).otherwise(1)
    candidates = spans.filter(is_match | isnull("template"))
    matches = (
        _drop_overlapping_notices(
            candidates.withColumns(
                {"found": when(is_match, match), "is_notice": is_notice}
            )
        )
        .groupBy("key", "n_words")
        .agg(sort_array(collect_list("found")).alias("licenses"))
    )
    scanned = join_by_key(docs, key, matches)
    return scanned.withColumns(
        {"n_words": zeroifnull("n_words"), "licenses": coalesce("licenses", array())}
    )


def _explode_ngrams(texts: DataFrame, position: str) -> DataFrame:
    """Explode ``text`` into one row per word, with its position and the ``gram`` starting there."""
    tokenized = texts.withColumn(
        "text", split_words(ascii_lower("text"), _WORD_PATTERN)
    )
    shifted = [
        F.slice("text", i + 1, size("text")).alias(f"w{i}") for i in range(_LONG_GRAM)
    ]
    ngrams = posexplode(arrays_zip(*shifted)).alias(position, "gram")
    with_word_count = tokenized.withColumn("n_words", size("text").cast("long"))
    return with_word_count.select("*", ngrams).drop("text")


def _first_words(width: int) -> list[Column]:
    return [col("gram")[f"w{i}"] for i in range(width)]


def _ngram_hash(width: int) -> Column:
    return xxhash64(lit(width), *_first_words(width))


def _ngram_words(width: Column) -> Column:
    return F.slice(array(*_first_words(_LONG_GRAM)), 1, width)


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    template_array = array(*(struct(*map(lit, template)) for template in templates))
    templates_df = spark.range(1, numPartitions=1).select(
        inline(
            template_array.cast(
                "array<struct<name: string, label: string, text: string>>"
            )
        )
    )
    length = size(split_words("text", _WORD_PATTERN))
    width = when(length < _LONG_GRAM, _SHORT_GRAM).otherwise(_LONG_GRAM)
    template = struct("name", "label", length.alias("length"), width.alias("width"))
    ngrams = _explode_ngrams(
        templates_df.select(template.alias("template"), "text"), "offset"
    )
    width = col("template.width")
    ngram_hash = when(width == _LONG_GRAM, _ngram_hash(_LONG_GRAM)).otherwise(
        _ngram_hash(_SHORT_GRAM)
    )
    return ngrams.filter(col("offset") + width <= col("template.length")).select(
        "template",
        "offset",
        ngram_hash.alias("hash"),
        _ngram_words(width).alias("expected"),
    )


def _votes(texts: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Collect the template ``offsets`` of matching n-grams per text, template and diagonal.

    Each text's first word also emits a null-template row, so unmatched texts keep their ``n_words``.
    """
    template_ngrams = _build_template_ngrams(texts.sparkSession, templates)
    if sum(len(template.text) for template in templates) <= _BROADCAST_CHARS:
        template_ngrams = broadcast(template_ngrams)
    else:
        template_ngrams = template_ngrams.hint("merge")
    hashes = explode(array(_ngram_hash(_SHORT_GRAM), _ngram_hash(_LONG_GRAM)))
    words_match = _ngram_words(col("template.width")) == col("expected")
    diagonal = (col("position") - col("offset")).alias("diagonal")
    return (
        _explode_ngrams(texts, "position")
        .withColumn("hash", hashes)
        .join(template_ngrams, "hash", "left")
        .filter((isnotnull("offset") & words_match) | (col("position") == 0))
        .withColumns(
            {name: when(words_match, col(name)) for name in ("template", "offset")}
        )
        .groupBy("key", "n_words", "template", diagonal)
        .agg(collect_set("offset").alias("offsets"))
    )


def _merge_diagonals(diagonals: DataFrame, max_shift: int) -> DataFrame:
    """Merge nearby diagonals into runs and collect each run's ``votes``, sorted by text position."""
    diagonal = col("diagonal")
    length = col("template.length")
    # Cap the gap so that consecutive copies of a notice, a full length apart, are never merged.
    max_gap = when(length < _NOTICE_WORDS, 0).otherwise(
        least(lit(max_shift), length / 2)
    )
    window = Window.partitionBy("key", "template").orderBy(diagonal)
    votes = transform(
        "offsets",
        lambda offset: struct(
            (diagonal + offset).alias("position"), offset.alias("offset")
        ),
    )
    return (
        diagonals.withColumn("apart", diagonal - lag(diagonal).over(window) > max_gap)
        .withColumn("run", count_if("apart").over(window))
        .groupBy("key", "n_words", "template", "run")
        .agg(sort_array(flatten(collect_list(votes))).alias("votes"))
    )


def _verify_alignments(runs: DataFrame) -> DataFrame:
    """Chain the votes that advance in both text and template, and score runs by word coverage."""
    width = col("template.width")
    first_vote = get("votes", 0)

    def extend_chain(chain: Column, vote: Column) -> Column:
        new_words = least(
            width, *(vote[field] - chain[field] for field in ("position", "offset"))
        )
        return when(
            new_words > 0, vote.withField("words", chain["words"] + new_words)
        ).otherwise(chain)

    chain = aggregate("votes", first_vote.withField("words", width), extend_chain)
    start = first_vote["position"]
    end = col("chain.position") + width
    score = col("chain.words") / greatest("template.length", end - start)
    return runs.withColumn("chain", chain).withColumns(
        {"start": start, "end": end, "score": score}
    )


def _drop_overlapping_notices(matches: DataFrame) -> DataFrame:
    """Drop notices that overlap a higher-scoring one, since related licenses share most wording."""
    match = col("found")
    is_notice = col("is_notice")

    def is_better_overlap(other: Column) -> Column:
        overlaps = (other["start"] < match["end"]) & (match["start"] < other["end"])
        return overlaps & (other["score"] > match["score"])

    segment_ids = sequence(
        *(floor(match[field] / _SEGMENT_WORDS) for field in ("start", "end"))
    )
    segment_notices = collect_list(when(is_notice, match)).over(
        Window.partitionBy("key", "stretch")
    )
    return (
        matches.repartition("key")
        .withColumn("stretch", explode_outer(segment_ids))
        .withColumn("rivals", segment_notices)
        .groupBy("key", "n_words", "found")
        .agg(count_if(is_notice & exists("rivals", is_better_overlap)).alias("defeats"))
        .filter(col("defeats") == 0)
    )
