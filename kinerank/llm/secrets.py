"""Detect credentials in text using known patterns and a characters-per-token heuristic.

A BPE vocabulary compresses natural text to three or more characters per token, but has no long
tokens for random strings. A long string that needs a token for nearly every character is therefore
likely to be a key, unless it is a digest or an identifier, which are random but not secret.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from kinerank.llm.support.batches import with_text_batch_columns
from kinerank.llm.support.vocabularies import vocabulary_file

RANKS_FILE = "byte_bpe_50k.tiktoken"

# Known secret formats, as (kind, regex, minimum length of the `value` capture group).
SECRET_PATTERNS = (
    (
        "assign",
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        12,
    ),
    ("access", r"(?P<value>AKIA[A-Z0-9]+)", 18),
    ("hex", r"(?P<value>[0-9a-f]{16,})", 16),
)
RANDOM_KIND = "random"

# The pre-tokenization regex that GPT-2 style tokenizers apply before BPE merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Random strings that are not secrets: hex MD5 and SHA digests, UUIDs, ULIDs, subresource integrity
# values and IPFS content IDs. Also ISO timestamps, which tokenize just as poorly.
_NON_SECRET_PATTERN = re.compile(
    r"(?<![A-Za-z0-9])(?:"
    r"(?:0x)?(?:[0-9A-Fa-f]{8}){4,16}"
    r"|[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
    r"|[0-7][0-9A-HJKMNP-TV-Z]{25}"
    r"|sha(?:1|256|384|512)-[A-Za-z0-9+/]+=*"
    r"|Qm[1-9A-HJ-NP-Za-km-z]{44}"
    r"|[0-9]{4}-?[0-9]{2}-?[0-9]{2}T[0-9]{2,6}Z?"
    r")(?![A-Za-z0-9])"
)
# Labels that immediately precede a digest or embedded data.
_NON_SECRET_LABEL_PATTERN = re.compile(
    r"(?i)(?:(?:md5|sha-?\d+|checksum|digest|etag)\W{1,4}|;base64,)$"
)
# One part of an identifier: a single-case or camel-case word, a number, or a word and a number.
_NAME_PART = re.compile(r"(?:[A-Z]+|[a-z]*(?:[A-Z]{1,5}[a-z]{2,})*+)[0-9]*")
_SEPARATORS = re.compile(r"[-_/+=]")
_LABEL_LOOKBEHIND = 16
# Below this length, rare words can tokenize nearly as poorly as random letters.
_WORD_LENGTH = 24
# Minimum group length for keys written as delimited groups of characters.
_GROUP_LENGTH = 4
# Strings with at most this many distinct characters are not random, however poorly they tokenize.
_PATTERN_CHARACTERS = 3
# BPE merging takes quadratic time, so very long strings are tokenized in chunks of this length.
_CHUNK_LENGTH = 1024


class Span(NamedTuple):
    """A finding, located by zero-based code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int


class SecretScanner:
    """Detects ``SECRET_PATTERNS`` matches and reports other random-looking strings as ``random``.

    A candidate is a run of at least ``min_length`` characters from the Base64 alphabets. It is
    random if it has fewer than ``max_ratio`` characters per token after digests are removed. A
    candidate that looks like an identifier is random if any of its words is; words under 24
    characters must also have fewer than ``max_word_ratio`` characters per token. Keys are often
    written in fixed-length groups, so consecutive words of equal length are also checked as one.
    """

    def __init__(
        self,
        ranks_file: str = RANKS_FILE,
        min_length: int = 12,
        max_ratio: float = 1.9,
        max_word_ratio: float = 1.65,
    ):
        self._rank_lines = vocabulary_file(ranks_file).read_bytes()
        self._forms = [
            (kind, re.compile(pattern), min_chars)
            for kind, pattern, min_chars in SECRET_PATTERNS
        ]
        self._strings = re.compile(
            rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{min_length},}}={{0,2}}"
        )
        self.min_length = min_length
        self.max_ratio = max_ratio
        self.max_word_ratio = max_word_ratio

    def scan(self, text: str) -> list[Span]:
        """Return all findings, sorted by start offset and then by pattern order."""
        pattern_spans = [
            Span(kind, *match.span())
            for kind, pattern, min_chars in self._forms
            for match in pattern.finditer(text)
            if len(match["value"]) >= min_chars
        ]
        spans, max_end = [], 0
        for span in sorted(
            [*pattern_spans, *self._random_strings(text)], key=lambda span: span.start
        ):
            if span.kind != RANDOM_KIND or span.end > max_end:
                spans.append(span)
                max_end = max(max_end, span.end)
        return spans

    def characters_per_token(self, string: str) -> float:
        """Return the average number of characters per token in a non-empty string."""
        chunks = (
            string[i : i + _CHUNK_LENGTH] for i in range(0, len(string), _CHUNK_LENGTH)
        )
        return len(string) / sum(
            len(self._encoding.encode_ordinary(chunk)) for chunk in chunks
        )

    def _random_strings(self, text: str) -> Iterator[Span]:
        for match in self._strings.finditer(text):
            if self._is_random(match[0]) and not _has_non_secret_label(
                text, match.start()
            ):
                yield Span(RANDOM_KIND, *match.span())

    def _is_random(self, candidate: str) -> bool:
        stripped = _NON_SECRET_PATTERN.sub("", candidate)
        if len(stripped) < self.min_length or len(set(stripped)) <= _PATTERN_CHARACTERS:
            return False
        parts = _SEPARATORS.split(stripped)
        if all(map(_NAME_PART.fullmatch, parts)):
            joined = (
                "".join(group)
                for size, group in groupby(parts, len)
                if size >= _GROUP_LENGTH
            )
            return any(map(self._is_random_word, {*parts, *joined}))
        return self.characters_per_token(stripped) < self.max_ratio

    def _is_random_word(self, word: str) -> bool:
        if len(word) < self.min_length or word.isdigit():
            return False
        ratio = self.characters_per_token(word)
        return ratio < self.max_ratio and (
            len(word) >= _WORD_LENGTH or ratio < self.max_word_ratio
        )

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        pairs = map(bytes.split, self._rank_lines.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        return tiktoken.Encoding(
            "scan",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )


def with_secrets(documents: DataFrame, **options) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each finding in ``text``.

    ``options`` are passed to ``SecretScanner``. Findings of different kinds can overlap, and an
    assignment's span includes the key name. Texts of any length are scanned in full; null or empty
    texts have no findings. All rows are preserved, including duplicates, and empty input gives empty
    output. Other columns are preserved, but an existing ``secrets`` column is overwritten.
    """
    scanner = SecretScanner(**options)

    def scan_batch(texts: pa.Array) -> Sequence:
        return [[scanner.scan(text or "") for text in texts.to_pylist()]]

    schema = "secrets array<struct<kind: string, start: bigint, end: bigint>>"
    return with_text_batch_columns(documents, scan_batch, schema)


def _has_non_secret_label(text: str, start: int) -> bool:
    return bool(
        _NON_SECRET_LABEL_PATTERN.search(text, max(start - _LABEL_LOOKBEHIND, 0), start)
    )
