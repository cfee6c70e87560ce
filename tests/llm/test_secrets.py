"""Tests for secret scanning. All keys, tokens and digests here are fake."""

import base64
import hashlib
import random
import re
import string
import uuid

import pytest

from kinerank.llm.secrets import SecretScanner, with_secrets
from tests.llm import corpus

ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner()


def scan_secrets(scanner, text):
    return [(kind, text[start:end]) for kind, start, end in scanner.scan(text)]


@pytest.mark.parametrize(
    "text, expected",
    [
        ('x "API_Key" : "made-up-value"', [("assign", 'API_Key" : "made-up-value')]),
        ("token=eleven_char", []),
        ("token=token: made-up-value", []),
        ("to\N{KELVIN SIGN}en=made-up-value", []),
        (f"é😀 {ACCESS_KEY[:18]}, {ACCESS_KEY[:17]}", [("access", ACCESS_KEY[:18])]),
        ("x" + "a1" * 8 + " " + "b" * 15, [("hex", "a1" * 8)]),
        ("secret=" + "0f" * 8, [("assign", "secret=" + "0f" * 8), ("hex", "0f" * 8)]),
    ],
)
def test_detects_known_patterns(scanner, text, expected):
    assert scan_secrets(scanner, text) == expected


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_letters + string.digits + "-_",
        string.ascii_lowercase + string.digits,
        string.ascii_uppercase + "234567",
    ],
)
def test_detects_random_keys_without_keyword(scanner, alphabet):
    rng = random.Random(0)
    keys = ["".join(rng.choices(alphabet, k=rng.randint(24, 48))) for _ in range(500)]
    assert (
        sum(
            ("random", key) in scan_secrets(scanner, f"use {key}, then") for key in keys
        )
        >= 475
    )


@pytest.mark.parametrize(
    "prefix, alphabet, lengths, least",
    [
        ("", string.ascii_lowercase, (24, 48), 450),
        ("", string.ascii_uppercase, (24, 48), 475),
        ("made_up_", string.ascii_lowercase, (40, 40), 450),
        ("", string.ascii_letters + string.digits, (12, 19), 475),
        ("", string.ascii_lowercase + string.digits, (12, 19), 450),
        ("", string.ascii_uppercase, (12, 23), 350),
    ],
)
def test_detects_short_and_single_case_keys(scanner, prefix, alphabet, lengths, least):
    # These keys are fake.
    rng = random.Random(0)
    keys = [
        prefix + "".join(rng.choices(alphabet, k=rng.randint(*lengths)))
        for _ in range(500)
    ]
    assert (
        sum(
            ("random", key) in scan_secrets(scanner, f"use {key}, then") for key in keys
        )
        >= least
    )


@pytest.mark.parametrize("alphabet", [string.ascii_lowercase, string.ascii_uppercase])
@pytest.mark.parametrize("n_groups, size", [(4, 8), (5, 5), (6, 4)])
def test_detects_dash_separated_keys(scanner, alphabet, n_groups, size):
    rng = random.Random(0)
    groups = (
        ("".join(rng.choices(alphabet, k=size)) for _ in range(n_groups))
        for _ in range(200)
    )
    keys = list(map("-".join, groups))
    assert (
        sum(
            ("random", key) in scan_secrets(scanner, f"use {key}, then") for key in keys
        )
        >= 165
    )
    assert (
        scan_secrets(
            scanner, "read-only-file-name MAKE_THIS_WORK_FAST 4111-1111-2222-3333"
        )
        == []
    )


def test_known_patterns_match_reference_regex_search(scanner):
    keywords = "password|passwd|secret|token|api_?key"
    patterns = {
        "assign": (rf"""(?i)(?:{keywords})["']? *[:=] *["']?([\w+/.=-]+)""", 12),
        "access": (r"(AKIA[A-Z0-9]+)", 18),
        "hex": (r"([0-9a-f]+)", 16),
    }
    rng = random.Random(2)
    parts = [*"  :='\"_.-", "Token=", "apikey", "AKIA", "0123456", "abcdef"]
    for text in ("".join(rng.choices(parts, k=40)) for _ in range(3_000)):
        expected = [
            (kind, *match.span())
            for kind, (pattern, min_length) in patterns.items()
            for match in re.finditer(pattern, text)
            if len(match[1]) >= min_length
        ]
        known_spans = [span for span in scanner.scan(text) if span.kind != "random"]
        assert known_spans == sorted(expected, key=lambda span: span[1])


def test_long_words_numbers_and_timestamps_are_not_flagged(scanner):
    words = "internationalization ACKNOWLEDGEMENTS Donaudampfschifffahrtsgesellschaft"
    assert (
        scan_secrets(
            scanner, f"{words} 739184620573 2024-01-02T03:04:05Z 20240102T030405Z"
        )
        == []
    )


def test_digests_identifiers_and_prose_are_not_flagged_as_random(scanner):
    rng = random.Random(1)
    digest = hashlib.sha256(b"made up")
    base64_digest = base64.b64encode(digest.digest()).decode()
    non_secrets = [
        digest.hexdigest().upper(),
        f"commit/{digest.hexdigest()[:40]}",
        f"id-{uuid.UUID(int=rng.getrandbits(128))}",
        f"sha256-{base64_digest}",
        f"checksum: {base64_digest}",
        f"data:image/png;base64,{base64_digest}",
        "XMLHttpRequestUploadHandler2 MAX_RETRY_COUNT_PER_HOST_V2 usr/lib/x86_64-linux-gnu/libz",
        "4111111111111111111111 2024-01-02_03-04-05_0001 " + "-" * 80,
        *(
            corpus.generate_text(rng, 2000, lang).replace(". ", "")
            for lang in corpus.SYLLABLES
        ),
    ]
    assert [
        span
        for text in non_secrets
        for span in scan_secrets(scanner, text)
        if span[0] == "random"
    ] == []


def test_scans_full_text_with_code_point_offsets(spark):
    texts = [
        "é " * 1_000_000 + ACCESS_KEY,
        "aB" * 300_000 + "_",
        *corpus.EDGE_CASE_TEXTS,
    ]
    documents = corpus.with_clashing_columns(corpus.create_documents_df(spark, texts))
    rows = sorted(with_secrets(documents.union(documents)).collect())
    assert rows[0].secrets == rows[1].secrets == [("access", 2_000_000, 2_000_020)]
    assert [row.secrets for row in rows[4:]] == [[]] * 2 * len(corpus.EDGE_CASE_TEXTS)
    assert corpus.preserves_clashing_columns(rows)
