"""Synthetic training data to bootstrap a span model. Add your own annotated text where available.

All names, numbers and keys are randomly generated and do not come from real people.
"""

from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession

from canvass.llm.personal_spans import CUES, KINDS, Span, iban_remainder, passes_luhn

# In a template, "N" expands to a number up to 255, "~" to a word, and each key below to one
# character from its charset.
_PLACEHOLDER_CHARSETS = {
    "#": digits,
    "^": ascii_uppercase,
    "%": digits + "abcdef",
    "*": digits + ascii_letters,
}

# Formats labelled as PII unless preceded by a "harmless" cue word.
_UNAMBIGUOUS_FORMATS = {
    "email": ("~.##@~.example", "~é@~.example", "~ [at] ~ [dot] example"),
    "ip": ("N.N.N.N", "2001:db8::%%%%:%%%", "%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%"),
    "card": ("#" * 16, "4" + "#" * 15, "#### #### #### ####", "5###-####-####-####"),
    "phone": (
        "+1 (###) ###-####",
        "(###) ###-####",
        "###-###-####",
        "+## ## #### ####",
    ),
    "national_id": ("###-##-####",),
    "iban": ("^^00" + "#" * 18, "^^00 ^^^^ #### #### #### ##"),
    "secret": ("~_#^" + "*" * 30, "^^^^#" + "*" * 15),
}

# Formats labelled as PII only when preceded by a cue word for their kind.
_AMBIGUOUS_FORMATS = {
    "email": ("~ at ~ dot example", "~ at ~.example"),
    "card": ("#" * 13, "3" + "#" * 14, "#" * 19),
    "phone": ("#" * 10, "0## ### ####", "0###/######", "###.###.####"),
    "national_id": ("#" * 9, "### ## ####"),
    "birth_date": (
        "19##-0#-1#",
        "1#.0#.19##",
        "#/2#/19##",
        "1# March 19##",
        "July #, 19##",
    ),
    "secret": ("%" * 32, "%" * 40, "%" * 64, "~******####"),
    "name": ("^~ ^~",),
}

# Formats that are never labelled as PII.
_HARD_NEGATIVE_FORMATS = (
    "##:##:##",
    "3##.9##.N.N",
    "N.N.N.N.N",
    "0." + "#" * 16,
    "~-~-20##",
    "0# ##",
)

# Values that may follow a cue such as "password": user-chosen passwords and placeholders for them.
_PASSWORD_FORMATS = (
    "~",
    "~~~",
    "~#",
    "^~##!",
    "~#~",
    "~-~-~",
    "~_^~",
    "******",
    "**********",
)
_PLACEHOLDER_FORMATS = ("${^^^^}", "$^^^^^^", "<~>", "[~]", "{~}")

_FILLER_WORDS = "the of and we saw it was on in near later then please see here with from about".split()
_CUE_SEPARATORS = (" ", " ", ": ", " is ", ". ", " = ", ' = "', " number ", "=")
_ASSIGNMENT_OPERATORS = (": ", "=", ' = "', '": "', " is ", " is ")


def generate_synthetic_examples(
    spark: SparkSession, n_sentences: int = 3000
) -> DataFrame:
    """Generate a deterministic DataFrame of ``text`` and its labelled PII ``spans``."""
    sentence_rng, setting_rng = Random(0), Random(1)
    examples = [_generate_sentence(sentence_rng) for _ in range(n_sentences)]
    examples += [_generate_setting(setting_rng) for _ in range(n_sentences // 5)]
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    return spark.createDataFrame(examples, schema)


def _generate_sentence(rng: Random) -> tuple[str, list[Span]]:
    text, spans = "", []
    for _ in range(2):
        kind = rng.choice(KINDS)
        unambiguous = _UNAMBIGUOUS_FORMATS.get(kind, ())
        ambiguous = _AMBIGUOUS_FORMATS.get(kind, ())
        template = rng.choice(
            [*unambiguous, *ambiguous, rng.choice(_HARD_NEGATIVE_FORMATS)]
        )
        cue = rng.choice([kind, kind, None, None, "harmless"])
        is_pii = (
            template in unambiguous
            and cue != "harmless"
            or template in ambiguous
            and cue == kind
        )
        is_pii = is_pii or "@" in template

        text += "".join(
            f"{word} " for word in rng.sample(_FILLER_WORDS, rng.choice([0, 4, 5, 6]))
        )
        if cue:
            text += rng.choice(CUES[cue].split()) + rng.choice(_CUE_SEPARATORS)
        value = _fill_template(template, rng)
        # Leave some checksums invalid: a mistyped number is nearly as sensitive as a valid one.
        if is_pii and rng.random() < 0.6:
            value = _with_check_digits(kind, value)
        if is_pii:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + rng.choice([" ", " ", ", ", ". ", '" '])
    return text, spans


def _generate_setting(rng: Random) -> tuple[str, list[Span]]:
    """Generate a labelled example of a credential setting.

    Any non-placeholder value assigned to a password is a secret. In other contexts the value must
    contain a digit, since a plain word is more likely to be prose.
    """
    cue = rng.choice(CUES["secret"].split())
    operator = rng.choice(_ASSIGNMENT_OPERATORS)
    template = rng.choice(
        [*_PASSWORD_FORMATS, *_PASSWORD_FORMATS, *_PLACEHOLDER_FORMATS]
    )
    value = _fill_template(template, rng)
    text = f"{' '.join(rng.sample(_FILLER_WORDS, 3))} {cue}{operator}"
    assigns_password = cue.startswith(("pass", "pwd")) and operator != " is "
    is_secret = template in _PASSWORD_FORMATS and (
        assigns_password or any(map(str.isdigit, value))
    )
    return (
        f"{text}{value} ",
        [Span("secret", len(text), len(text) + len(value))] * is_secret,
    )


def _fill_template(template: str, rng: Random) -> str:
    def expand_placeholder(char: str) -> str:
        if char == "N":
            return str(rng.randrange(256))
        if char == "~":
            return "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9)))
        return rng.choice(_PLACEHOLDER_CHARSETS.get(char, char))

    return "".join(map(expand_placeholder, template))


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "card":
        return next(filter(passes_luhn, (value[:-1] + digit for digit in digits)))
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    return value
