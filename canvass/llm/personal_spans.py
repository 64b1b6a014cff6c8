"""Pattern matching, candidate generation and feature extraction for personal data (PII) spans."""

import re
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "birth_date", "secret", "name")


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


# Strict patterns. The lookbehinds are only an optimisation, to avoid restarting the search inside a
# long run of matching characters.
_EMAIL_RE = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NEXT_EMAIL_RE = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL_RE.pattern}")
_IP_RE = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT = r"(?: ?@ ?| ?[\[(]at[\])] ?| at )"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
_COUNTRY_AND_AREA = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)|\d{3})"
_MONTH = r"(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"
_SECRET_WORD = "(?:pass(?:word|wd|phrase|code)|pwd|secret|token|key)"
_SECRET_ASSIGNMENT = rf"""(?i){_SECRET_WORD}["']?(?: ?[:=] ?| is )["']?"""

# The cased letters of the Latin, Greek, Cyrillic and Armenian scripts.
_LETTERS = "".join(map(chr, [*range(0x590), *range(0x1E00, 0x1F00)]))
_UPPER, _LOWER = (
    f"[{''.join(filter(has_case, _LETTERS))}]"
    for has_case in (str.isupper, str.islower)
)
_NAME = rf"{_UPPER}(?:['’]{_UPPER})?{_LOWER}+(?:-?{_UPPER}{_LOWER}+)?"

# High-recall patterns, keyed by a prefilter regex that the text must match before they are run.
# Capture group 1 is the span.
_CANDIDATE_GENERATORS = {
    r"@|[\[(]at[\])]|\bdot\b": [
        ("email", rf"(?<![\w.%+-])(?=([\w.%+-]+{_AT}[\w-]+(?:{_DOT}[\w-]+)+))"),
    ],
    r"[0-9]": [
        ("ip", r"(?<![\w.])(\d{1,3}(?:\.\d{1,3}){3})(?!\d)"),
        ("ip", r"(?<![\w:])((?:[0-9A-Fa-f]{1,4}::?){2,7}[0-9A-Fa-f]{1,4})(?![\w:])"),
        ("card", r"(?<!\w)(\d{13,19})(?!\w)"),
        ("card", r"(?<!\w)(?=(\d{4}([ -])(?:\d{4}\2\d{4}\2\d{4}|\d{6}\2\d{5}))(?!\d))"),
        ("phone", rf"(?<![\w+])({_COUNTRY_AND_AREA}[ .-]?\d{{3}}[ .-]?\d{{4}})(?!\d)"),
        ("phone", r"(?<![\w+.])((?:\+|0)\d{1,4}(?:[ /-]\d{1,8}){1,5})(?!\d)"),
        ("national_id", r"(?<![\w-])(\d{3}([ -]?)\d{2}\2\d{4})(?![\w-])"),
        ("iban", r"\b([A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?)\b"),
        ("birth_date", r"\b(\d{4}-\d\d-\d\d|\d\d?([./])\d\d?\2\d{4})\b"),
        ("birth_date", rf"\b((?:\d\d? {_MONTH}|{_MONTH} \d\d?,) \d{{4}})\b"),
        ("secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*\d)([A-Za-z\d_+/-]{12,}={0,2})(?!\w)"),
    ],
    _SECRET_ASSIGNMENT: [
        ("secret", rf"""{_SECRET_ASSIGNMENT}([^\s"',;]*[^\s"',;.])""")
    ],
    f"{_UPPER}{_LOWER}+ {_UPPER}": [("name", rf"\b(?=({_NAME} {_NAME})\b)")],
}
PREFILTER_PATTERNS = tuple(_CANDIDATE_GENERATORS)

# Context words that indicate each kind of PII. The "harmless" words indicate a false positive.
CUES = {
    "email": "email mail contact write",
    "ip": "ip address host client login",
    "card": "card visa mastercard amex credit debit",
    "phone": "phone tel call mobile fax cell",
    "national_id": "ssn social security taxpayer passport",
    "iban": "iban account bank transfer",
    "birth_date": "born birth birthday dob",
    "secret": "token key secret password apikey bearer passwd passphrase passcode pwd",
    "name": "mr mrs ms dr dear name signed patient",
    "harmless": "order invoice isbn serial tracking version release commit checksum sha part sku",
}
_CUE_SETS = {kind: set(words.split()) for kind, words in CUES.items()}
_CONTEXT_CHARS, _CONTEXT_WORDS = 48, 4


def find_base_spans(text: str) -> list[Span]:
    """Return leftmost strict-pattern matches that pass validation, ordered by kind and start."""
    spans = []
    position = 0 if "@" in text else len(text)
    while match := _EMAIL_RE.match(text, position) or _NEXT_EMAIL_RE.search(
        text, position
    ):
        spans.append(Span("email", *match.span()))
        position = match.end()
    for kind, pattern, is_valid in (
        ("ip", _IP_RE, _has_valid_octets),
        (
            "card",
            _CARD_RE,
            lambda value: 16 <= len(_extract_digits(value)) <= 19
            and passes_luhn(value),
        ),
        ("phone", _PHONE_RE, lambda value: 8 <= len(_extract_digits(value)) <= 15),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def generate_candidates(text: str, prefilter: str) -> Iterator[Span]:
    """Yield the candidate spans for one of the ``PREFILTER_PATTERNS``. Spans may overlap."""
    for kind, pattern in _CANDIDATE_GENERATORS[prefilter]:
        for match in re.finditer(pattern, text):
            yield Span(kind, *match.span(1))


def extract_features(text: str, span: Span) -> list[float]:
    """Extract features from a candidate's kind, format, and surrounding words and punctuation."""
    value = text[span.start : span.end]
    left_context = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    right_context = text[span.end : span.end + 2]
    preceding_words = re.findall(r"[^\W\d_]+", left_context.lower())[::-1][
        :_CONTEXT_WORDS
    ]
    digits = _extract_digits(value)
    groups = re.findall(r"[^\W_]+", value)

    def distance_to_cue(kind: str) -> int:
        distances = (
            distance
            for distance, word in enumerate(preceding_words)
            if word in _CUE_SETS[kind]
        )
        return next(distances, _CONTEXT_WORDS)

    return [
        *(span.kind == kind for kind in KINDS),
        len(value),
        len(digits),
        len(digits) / len(value),
        sum(map(str.isupper, value)) / len(value),
        len(set(value)),
        len(groups),
        max(map(len, groups), default=0),
        *(char in value for char in "@+([.-: "),
        digits[0] if digits else -1,
        passes_luhn(value),
        span.kind == "iban" and iban_remainder(value) == 1,
        _has_valid_octets(value),
        distance_to_cue(span.kind),
        distance_to_cue("harmless"),
        bool(re.search(r"""[=:] ?["']?$""", left_context)),
        any(word.startswith(("pass", "pwd")) for word in preceding_words[:2]),
        value[0] in "$<{[*",
        bool(re.search(r"\d[.,/-]$", left_context)),
        bool(re.match(r"[.,/-]\d", right_context)),
    ]


def passes_luhn(value: str) -> bool:
    """Return whether the digits in ``value`` pass the Luhn checksum."""
    digits = _extract_digits(value)[::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the ISO 7064 mod-97 remainder of an IBAN, which is 1 if its check digits are valid."""
    compact = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if "0" <= char <= "9"]


def _has_valid_octets(value: str) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in re.findall("[0-9]+", value))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)
