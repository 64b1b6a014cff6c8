"""Counting tokens with the vocabulary file of a published tokenizer."""

import json
import os
from base64 import b64decode
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial
from hashlib import sha256
from importlib import metadata
from pathlib import Path
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa

from canvass.llm.segments import SegmentCache, TextBytes
from canvass.llm.words import prefix_sums

TokenCounter = Callable[[pa.Array], Sequence[int]]

# The library that reads each kind of file. Only the one that is needed has to be installed.
_LIBRARY_BY_SUFFIX = {
    ".json": "tokenizers",
    ".model": "sentencepiece",
    ".tiktoken": "tiktoken",
}

# How byte-level BPE splits a text before it merges bytes. A file of ranks does not say.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A vocabulary is broadcast, so a file larger than this is refused.
_MAX_FILE_BYTES = 2**26

_CACHE_BYTES = 2**26


@dataclass(frozen=True)
class Vocabulary:
    """The ``content`` of a tokenizer's file, and the ``library`` that reads it.

    No begin, end or padding token is counted, and no text is truncated. The strings of special
    tokens inside a text are treated as the library does by default.
    """

    library: str
    content: bytes = field(repr=False)
    pattern: str = BYTE_LEVEL_PATTERN

    @classmethod
    def read(
        cls, file: str, folder: str | None = None, pattern: str = BYTE_LEVEL_PATTERN
    ) -> "Vocabulary":
        """Read a ``.json``, ``.model`` or ``.tiktoken`` file. Executors need no copy of it.

        A relative name is looked up in ``folder``, which defaults to ``$TOKENIZER_DIR``.
        """
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), file)
        if path.suffix not in _LIBRARY_BY_SUFFIX:
            raise ValueError(
                f"{path} should end in one of {', '.join(_LIBRARY_BY_SUFFIX)}"
            )
        if path.stat().st_size > _MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large to send to every executor")
        return cls(_LIBRARY_BY_SUFFIX[path.suffix], path.read_bytes(), pattern)

    @property
    def version(self) -> str:
        """A digest of all that a count depends on apart from the text."""
        setup = json.dumps([self.library, metadata.version(self.library), self.pattern])
        return sha256(setup.encode() + self.content).hexdigest()

    def counter(self) -> TokenCounter:
        """Load the tokenizer, as a function from texts other than null to their token counts."""
        if self.library == "tokenizers":
            return _load_huggingface_counter(self.content)
        if self.library == "sentencepiece":
            return _load_sentencepiece_counter(self.content)
        return _load_tiktoken_counter(self.content, self.pattern)


def _load_huggingface_counter(content: bytes) -> TokenCounter:
    from tokenizers import Tokenizer

    # A task has one core, and the library would start a thread for each of the machine's.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count(texts: pa.Array) -> list[int]:
        strings = texts.cast(pa.large_string()).to_pylist()
        return list(
            map(len, tokenizer.encode_batch_fast(strings, add_special_tokens=False))
        )

    seams = _find_safe_boundaries(json.loads(content))
    return (
        count
        if seams is None
        else partial(_count_tokens_by_segment, seams, SegmentCache(count, _CACHE_BYTES))
    )


def _load_sentencepiece_counter(content: bytes) -> TokenCounter:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=content)
    return lambda texts: [len(processor.encode(text)) for text in texts.to_pylist()]


def _load_tiktoken_counter(content: bytes, pattern: str) -> TokenCounter:
    from tiktoken import Encoding

    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda texts: [
        len(encoding.encode_ordinary(text)) for text in texts.to_pylist()
    ]


def _find_safe_boundaries(setup: dict) -> np.ndarray | None:
    """For plain byte-level BPE, the pairs of bytes between which a cut changes no token.

    ``BYTE_LEVEL_PATTERN`` always splits where white space begins and where letters end, and it
    never looks back. Of other tokenizers no such thing is known, so they get whole texts.
    """
    splitting = setup.get("pre_tokenizer") or {}
    added = setup.get("added_tokens", [])
    byte_level = splitting.get("type") == "ByteLevel" and splitting.get(
        "use_regex", True
    )
    edits_text = setup.get("normalizer") or splitting.get("add_prefix_space", True)
    looks_around = any(
        t.get(way) for t in added for way in ("lstrip", "rstrip", "single_word")
    )
    if not byte_level or edits_text or looks_around:
        return None

    spaces = [
        *filter(str.isspace, map(chr, range(0x10000))),
        "\N{MONGOLIAN VOWEL SEPARATOR}",
    ]
    seams = np.zeros((256, 256), bool)
    seams[:, list(b" \t\r\n")] = True
    seams[[space.encode()[-1] for space in spaces]] = False
    seams[
        np.ix_(list(ascii_letters.encode()), list((digits + punctuation).encode()))
    ] = True
    for token in added:
        spelled = list(token["content"].encode())
        seams[spelled[:-1], spelled[1:]] = False
    return seams


def _count_tokens_by_segment(
    seams: np.ndarray, memo: SegmentCache, texts: pa.Array
) -> np.ndarray:
    """Add up the tokens between seams. Those stretches are about a word, and mostly known."""
    raw = TextBytes.of(texts)
    pairs = raw.data[:-1].astype(np.uint16) << 8 | raw.data[1:]
    stretches = raw.cut(np.flatnonzero(seams.ravel()[pairs]) + 1)
    before = prefix_sums(memo.counts(stretches.to_arrow()))
    return np.diff(before[np.searchsorted(stretches.offsets, raw.offsets)])
