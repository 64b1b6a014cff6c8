"""URL filtering with allow/block rules and a logistic regression fallback."""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    format_string,
    greatest,
    isnotnull,
    least,
    lit,
    percentile_approx,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from canvass.llm.rows import with_struct_fields, bounded_sample, unused_column_name
from canvass.llm.words import ascii_lower
from canvass.plans.joins import match
from canvass.plans.staging import stage

_URL_PARTS = ("host", "path")
_NGRAM_LENGTHS = (3, 4, 5)


def train_url_model(
    labelled_df: DataFrame,
    *,
    max_examples: int = 1_000_000,
    num_features: int = 2**16,
    reg_param: float = 2e-4,
) -> PipelineModel:
    """Train a URL classifier on at most ``max_examples`` rows of ``url`` and ``blocked``.

    Host and path character n-grams are prefixed with their URL part and hashed into
    ``num_features`` buckets. Unlabelled rows are ignored. If there are no labelled rows, every URL
    scores 0.5 and is allowed.
    """
    examples_df = labelled_df.select(
        "url", col("blocked").cast("double").alias("label")
    )
    sample_df = bounded_sample(examples_df.filter(isnotnull("label")), max_examples)
    # Add one empty URL per class so the fit stays finite when a class has no examples.
    placeholder_df = labelled_df.sparkSession.range(2).select(
        lit(""), col("id").cast("double")
    )
    stages = [
        HashingTF(
            inputCol="grams",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        ),
        LogisticRegression(regParam=reg_param, standardization=False, maxIter=50),
    ]
    return Pipeline(stages=stages).fit(
        stage(_with_ngrams(_with_url_parts(sample_df.union(placeholder_df))))
    )


def compute_block_threshold(
    model: PipelineModel, validation_df: DataFrame, false_blocks: float = 0.01
) -> float:
    """Return the score threshold for a false positive rate of ``false_blocks``, floored at 0.5.

    ``validation_df`` has ``url`` and ``blocked`` columns and should be held out from training.
    """
    scored_df = model.transform(
        _with_ngrams(_with_url_parts(validation_df.filter(~col("blocked"))))
    )
    quantile = percentile_approx(vector_to_array("probability")[1], 1 - false_blocks)
    return scored_df.agg(greatest(quantile, lit(0.5))).first()[0]


def filter_urls(
    pages_df: DataFrame,
    model: PipelineModel,
    rules: Mapping[str, str] | DataFrame = MappingProxyType({}),
    *,
    threshold: float = 0.5,
    url: str = "url",
) -> DataFrame:
    """Add each URL's ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

    ``rules`` maps a host and path prefix, such as ``example.com/en/``, to ``allow`` or ``block``.
    Large rule sets can be passed as a DataFrame of ``rule`` and ``verdict``. A rule matches its
    host and all subdomains if the URL's path starts with its prefix. The longest matching rule
    wins, with ties broken by ascending code point order. If a rule has both verdicts, ``allow``
    takes precedence. URLs that match no rule are blocked if they score above ``threshold``.

    The host follows the first ``://`` and is ASCII-lowercased. The path excludes any query or
    fragment. Both are empty if the URL is null or has no ``://``. No rows are dropped, and no
    shuffle is needed unless the rule set is too large to broadcast.
    """
    temp_col = unused_column_name(pages_df)
    urls_df = pages_df.select(struct("*").alias("page"), col(url).alias("url"))
    if not isinstance(rules, DataFrame):
        rules = pages_df.sparkSession.createDataFrame(
            rules.items(), "rule string, verdict string"
        )
    scored_df = model.transform(
        _with_ngrams(_with_longest_rule(_with_url_parts(urls_df), rules))
    )
    score = vector_to_array("probability")[1]
    matched_rule = col("fitting")
    model_verdict = when(score > threshold, "block").otherwise("allow")
    result_struct = struct(
        *_URL_PARTS,
        matched_rule["rule"].alias("rule"),
        coalesce(matched_rule["verdict"], model_verdict).alias("verdict"),
        score.alias("block_score"),
    )
    classified_df = scored_df.select("page.*", result_struct.alias(temp_col))
    return with_struct_fields(classified_df, col(temp_col)).drop(temp_col)


def _with_url_parts(df: DataFrame) -> DataFrame:
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, r"://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return df.withColumns({"host": ascii_lower(host), "path": path})


def _with_ngrams(df: DataFrame) -> DataFrame:
    """Add a ``grams`` column with the character n-grams of ``host`` and ``path``."""

    def extract_ngrams(part: str) -> Column:
        # Normalize separators so that a word yields the same n-grams in any position.
        normalized = regexp_replace(
            format_string(".%s.", ascii_lower(part)), r"[./_-]+", "."
        )
        patterns = [lit(f"(?s)(?=(.{{{length}}}))") for length in _NGRAM_LENGTHS]
        ngrams = concat(
            *(regexp_extract_all(normalized, pattern) for pattern in patterns)
        )
        return transform(ngrams, lambda ngram: concat(lit(part), ngram))

    return df.withColumn("grams", concat(*map(extract_ngrams, _URL_PARTS)))


def _with_longest_rule(df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Add the longest matching rule as ``fitting``, with one join per domain depth in the rules."""
    domain = substring_index("rule", "/", 1)
    prefix = substr("rule", F.length(domain) + 1).alias("prefix")
    rule_struct = struct(
        (-F.length("rule")).alias("shortness"), "rule", "verdict", prefix
    )
    valid_rules_df = rules_df.filter(isnotnull("rule"))
    by_domain_df = stage(
        valid_rules_df.groupBy(domain.alias("domain")).agg(
            collect_set(rule_struct).alias("own")
        )
    )
    depths = by_domain_df.select(size(split("domain", r"\."))).distinct().collect()

    longest_match = array_min(
        F.filter("own", lambda rule: col("path").startswith(rule["prefix"]))
    )
    null_rule = lit(None).cast(by_domain_df.schema["own"].dataType.elementType)
    df = df.withColumn("fitting", null_rule)
    for (depth,) in depths:
        keyed_df = df.withColumn("domain", substring_index("host", ".", -depth))
        joined_df = match(keyed_df, by_domain_df, "domain")
        df = joined_df.withColumn("fitting", least("fitting", longest_match)).select(
            *df.columns
        )
    return df
