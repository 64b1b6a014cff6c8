"""A small labelled URL dataset to bootstrap a filter. Replace it with labels from your own crawl.

The URLs are synthetic: keywords typical of each class, under domains reserved for examples.
"""

from random import Random
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession

# Keywords for gambling, adult, pill, scam, piracy and tracking sites.
_BLOCKED_WORDS = """
    casino poker slots bet bets betting jackpot roulette lotto gamble bingo
    adult porn xxx sex escort nude erotic camgirls fetish hookup
    pills viagra cialis steroids diet-pills no-prescription
    spam scam phish giveaway prize payday-loans get-rich replica clickbait linkfarm
    warez torrent keygen cracked malware pirated
    ads adserver adclick popunder banners tracker tracking affiliate
""".split()
_SPAM_QUALIFIERS = (
    "free cheap best hot win top buy bonus instant mega vip 777 24".split()
)

# Keywords for benign sites.
_BENIGN_WORDS = """
    news times herald journal weather science research library museum theatre history
    university school college academy health hospital garden kitchen recipes travel
    council ministry transport railway station nation northern southern earth thesis
    wiki docs forum notes books reader poetry music gallery photos maps archive
    software python linux mathematics theory engineering nature birds hiking
    alphabet essex roads fathers together thinking another therapy edition table
""".split()
_BENIGN_QUALIFIERS = (
    "the my open daily city local free best online world little modern 24".split()
)

# Sampling pool that approximates the letter frequencies of benign site names.
_LETTERS = ascii_lowercase + "".join(_BENIGN_WORDS)

_SUBDOMAINS = ("", "www.", "m.", "blog.", "shop.")
_DOMAINS = ("example.com", "example.org", "example.net", "example", "test")
_SECTIONS = ("en", "de", "fr", "es", "page", "2019/05", "articles", "index")
_PATH_SUFFIXES = ("", "/", ".html", ".php")


def generate_labelled_urls(
    spark: SparkSession, n_rows: int = 15_000, seed: int = 0
) -> DataFrame:
    """Generate rows of ``url`` and ``blocked``. The classes differ only in their keywords."""
    rng = Random(seed)
    choice = rng.choice

    def make_name(keywords: list[str], qualifiers: list[str]) -> str:
        parts = rng.sample([choice(keywords), choice(qualifiers)], 2)
        return choice([choice(keywords), "-".join(parts), "".join(parts)])

    def sample_letters(min_length: int, max_length: int) -> str:
        return "".join(rng.choices(_LETTERS, k=rng.randint(min_length, max_length)))

    def make_example(blocked: bool) -> tuple[str, bool]:
        site = make_name(_BENIGN_WORDS, _BENIGN_QUALIFIERS)
        page = choice([rng.randrange(10**4), choice(_BENIGN_WORDS)])
        if rng.random() < 0.4:
            # Most site names are out of vocabulary, which alone must not get them blocked.
            site = sample_letters(3, 9)
        elif rng.random() < 0.5:
            # A blocked keyword inside a longer word must not trigger a block either.
            prefix = sample_letters(1, 3)
            keyword = choice(_BLOCKED_WORDS)
            suffix = sample_letters(2, 4)
            site = choice(
                [prefix + keyword, keyword + suffix, prefix + keyword + suffix]
            )
        if blocked and rng.random() < 0.8:
            site = make_name(_BLOCKED_WORDS, _SPAM_QUALIFIERS)
        elif blocked:
            page = make_name(_BLOCKED_WORDS, _SPAM_QUALIFIERS)
        host = f"{choice(_SUBDOMAINS)}{site}.{choice(_DOMAINS)}"
        return (
            f"https://{host}/{choice(_SECTIONS)}/{page}{choice(_PATH_SUFFIXES)}",
            blocked,
        )

    examples = [make_example(i % 3 == 0) for i in range(n_rows)]
    return spark.createDataFrame(examples, "url string, blocked boolean")
