"""Tests for rule-based URL filtering with a model fallback. All URLs are synthetic."""

import re

import pytest
from pyspark.sql.functions import avg, col, crc32, split

from canvass.llm.jobs import URL_RULES, url_report
from canvass.llm.url_examples import generate_labelled_urls
from canvass.llm.urls import compute_block_threshold, filter_urls, train_url_model
from tests.made_up import read_rows

CASES = {
    "http://A.Com/x?q=/en/": ("a.com", "/x", "com/", "allow"),
    "https://m.example.com/en/1#top": (
        "m.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "x://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://net/es/a://b\nc": ("net", "/es/a://b\nc", "net/es/", "block"),
    "http://library.net/es": ("library.net", "/es", None, "allow"),
    "http://library.net:80/es/": ("library.net:80", "/es/", None, "allow"),
    "http://École.com?/": ("École.com", "", None, "allow"),
    "http://poker-bonus.example.com/de/": (
        "poker-bonus.example.com",
        "/de/",
        "com/",
        "allow",
    ),
    "http://poker-bonus.example.org/de/": (
        "poker-bonus.example.org",
        "/de/",
        None,
        "block",
    ),
    "example.net/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "http://a.com/" + "é" * 200_000: ("a.com", "/" + "é" * 200_000, "com/", "allow"),
}


# Hand-written names. None is in the default training data, but each contains one of its unsafe keywords.
BENIGN_NAMES = """
    better specialist asteroids bugtracker sussex diabetes downloads spillsafe scampi
    caterpillar denuded torrential replication sextant bethany
""".split()
UNSAFE_NAMES = """
    lucky-casino poker-stars my-porn cheap-viagra-shop freeslots keygen-hub win-a-prize
    vip-escort-girls hot-xxx-clips get-warez
""".split()


def match_rule_brute_force(url, rules):
    """Return the host, path and longest matching rule by checking every rule."""
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path

    def matches_url(rule):
        domain, prefix = re.fullmatch("([^/]*)(.*)", rule).groups()
        return f".{host}".endswith(f".{domain}") and path.startswith(prefix)

    return (
        host,
        path,
        min(
            filter(matches_url, rules),
            key=lambda rule: (-len(rule), rule),
            default=None,
        ),
    )


def classify_urls(spark, model):
    pages_df = spark.createDataFrame([(url,) for url in CASES], "url string")
    return {
        row.url: tuple(row)[1:5]
        for row in filter_urls(pages_df, model, URL_RULES).collect()
    }


def test_returns_expected_url_parts_rules_and_verdicts(spark, url_model):
    assert classify_urls(spark, url_model) == CASES


def test_accuracy_on_held_out_hosts(spark):
    labelled_df = generate_labelled_urls(spark)
    is_held_out = crc32(split("url", "/")[2]) % 4 == 0
    classified_df = filter_urls(
        labelled_df.filter(is_held_out),
        train_url_model(labelled_df.filter(~is_held_out)),
    )
    is_correct = (col("verdict") == "block") == col("blocked")
    assert classified_df.agg(avg(is_correct.cast("int"))).first()[0] > 0.95


@pytest.mark.parametrize("rows", [[], [(None, None), ("http://library.net/", False)]])
def test_model_allows_all_urls_without_blocked_examples(spark, rows):
    model = train_url_model(spark.createDataFrame(rows, "url string, blocked boolean"))
    assert {
        verdict
        for *_, rule, verdict in classify_urls(spark, model).values()
        if not rule
    } == {"allow"}


def test_url_report_matches_brute_force(spark, sample):
    urls_by_id = {page["page_id"]: page["url"] for page in read_rows(sample, "pages")}
    actual = {row.page_id: row[1:4] for row in url_report(spark, sample).collect()}
    assert actual == {
        page_id: match_rule_brute_force(url, URL_RULES)
        for page_id, url in urls_by_id.items()
    }


def test_large_rule_table_matching_and_tie_breaking(spark, url_model):
    rules = [f"site{n}.test{'/ab' * (n % 3)}" for n in range(30_000)]
    rules += ["a.test/", "test/ab", "test"]
    urls = [f"http://m.site{n}.test/ab/c" for n in range(29_990, 30_005)]
    urls += ["http://a.test/ab", None]
    rule_rows = [(rule, "block") for rule in [*rules, None]] + [("a.test/", "allow")]
    rules_df = spark.createDataFrame(rule_rows, "rule string, verdict string")
    pages_df = spark.createDataFrame([(url,) for url in urls], "url string")
    actual = {
        row.url: row for row in filter_urls(pages_df, url_model, rules_df).collect()
    }
    assert {url: row[1:4] for url, row in actual.items()} == {
        u: match_rule_brute_force(u, rules) for u in urls
    }
    assert actual["http://a.test/ab"][3:5] == ("a.test/", "allow")


def test_model_generalizes_to_unseen_hostnames(spark, url_model):
    threshold = compute_block_threshold(
        url_model, generate_labelled_urls(spark, seed=1), false_blocks=0.005
    )
    rows = [
        (name, f"https://{name}.example.org/") for name in BENIGN_NAMES + UNSAFE_NAMES
    ]
    pages_df = spark.createDataFrame(rows, ["name", "url"])
    classified_df = filter_urls(pages_df, url_model, threshold=threshold)
    blocked = {row.name for row in classified_df.filter("verdict = 'block'").collect()}
    # An unsafe keyword at the start or end of a name can still cause a misclassification.
    assert (
        len(blocked & set(BENIGN_NAMES)) <= 2 and len(blocked & set(UNSAFE_NAMES)) >= 8
    )
