"""Tests that the secret scan matches reference regexes and confirms only valid keys and tokens."""

from __future__ import annotations

import base64
import hashlib
import json
import random
import re
import textwrap

import pytest

from civiclake.llm import jobs
from civiclake.llm.secret_scan import find_secrets, redact
from tests.comparison import assert_rows_equal
from tests.llm import corpus

# All keys, tokens and passwords in this module are synthetic, built from seeded random bytes.
RANDOM_BYTES = random.Random(8).randbytes
SECRET_KEYWORD_PATTERN = "password|passwd|secret|token|api_?key"
PATTERNS = [
    (
        "assign",
        rf"""(?ai)({SECRET_KEYWORD_PATTERN})["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def find_spans_by_regex(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    length = (
        bytes([len(body)])
        if len(body) < 128
        else b"\x82" + len(body).to_bytes(2, "big")
    )
    return bytes([tag]) + length + body


def counted(*parts: bytes) -> bytes:
    return b"".join(len(part).to_bytes(4, "big") + part for part in parts)


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def b64_lines(data: bytes, separator: str = "\n") -> str:
    return separator.join(textwrap.wrap(b64(data), 64))


def make_jwt(header: str, signature_bytes: int) -> str:
    parts = header.encode(), b'{"sub":"nobody"}', RANDOM_BYTES(signature_bytes)
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


RSA_KEY = encode_der(
    0x30, encode_der(2, b"\0"), *(encode_der(2, RANDOM_BYTES(64)) for _ in range(8))
)
EC_KEY = encode_der(
    0x30,
    encode_der(2, b"\1"),
    encode_der(4, RANDOM_BYTES(32)),
    encode_der(0xA0, encode_der(6, RANDOM_BYTES(8))),
)
PKCS8_KEY = encode_der(
    0x30,
    encode_der(2, b"\0"),
    encode_der(0x30, encode_der(6, b"+ep")),
    encode_der(4, encode_der(4, RANDOM_BYTES(32))),
)
PBES2_ALGORITHM_ID = encode_der(
    0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))
)
OPENSSH_KEY = (
    b"openssh-key-v1\0"
    + counted(b"none", b"none", b"")
    + b"\0\0\0\1"
    + counted(b"k", RANDOM_BYTES(90))
)
PEM_KEY = f"-----BEGIN KEY-----\n{b64_lines(RSA_KEY)}\n-----END KEY-----\n"

CONFIRMED_SECRETS = [
    ("rsa_private_key", b64_lines(RSA_KEY)),
    ("rsa_private_key", b64_lines(RSA_KEY, "\\n")),
    ("rsa_private_key", b64_lines(RSA_KEY, "\r\n    ")),
    ("rsa_private_key", b64(PEM_KEY.encode())),
    ("ec_private_key", EC_KEY.hex().upper()),
    ("pkcs8_private_key", b64(PKCS8_KEY)),
    (
        "encrypted_private_key",
        b64(encode_der(0x30, PBES2_ALGORITHM_ID, encode_der(4, RANDOM_BYTES(64)))),
    ),
    ("openssh_private_key", b64_lines(OPENSSH_KEY)),
    ("signed_token", make_jwt('{"alg":"HS256"}', 32)),
    ("signed_token", make_jwt('{"typ":"JWT","alg":"RS256"}', 256).encode().hex()),
]
INVALID_SECRETS = [
    b64_lines(RSA_KEY[:-1]),
    b64(RSA_KEY[:8] + b"\x41" + RSA_KEY[9:]),
    b64(
        encode_der(
            0x30,
            encode_der(2, b"\0"),
            encode_der(0x30, b"\x06\x09+ep"),
            encode_der(4, RANDOM_BYTES(34)),
        )
    ),
    b64(
        encode_der(
            0x30,
            encode_der(0x30, encode_der(6, b"+ep")),
            encode_der(3, RANDOM_BYTES(33)),
        )
    ),
    b64(OPENSSH_KEY[:-5]),
    b64(b"\x89PNG" + RANDOM_BYTES(300_000)),
    RANDOM_BYTES(32).hex(),
    make_jwt('{"alg":"HS256"}', 31),
    make_jwt('{"alg":"none","x":1}', 32),
    make_jwt('{"alg":["HS256"]}', 32),
]


def scan_texts(spark, texts: list) -> list[list]:
    docs_df = corpus.documents(spark, [(n, text, None) for n, text in enumerate(texts)])
    return [
        findings
        for _, findings in sorted(
            docs_df.select("doc_id", find_secrets("text")).collect()
        )
    ]


def test_confirms_keys_and_tokens_with_exact_spans(spark):
    texts = [f"\U0001f511 is {secret} here" for _, secret in CONFIRMED_SECRETS]
    for (kind, secret), findings in zip(CONFIRMED_SECRETS, scan_texts(spark, texts)):
        assert [finding[:3] for finding in findings if finding.confirmed] == [
            (kind, 5, 5 + len(secret))
        ]


def test_spans_exclude_pem_delimiters_and_separate_adjacent_keys(spark):
    texts = [PEM_KEY * 2, f"{'x' * 50}\n{b64(PKCS8_KEY)}\n{b64(PKCS8_KEY)}\nend"]
    texts.append(json.dumps({"private_key": PEM_KEY * 2}))
    keys = [b64_lines(RSA_KEY), b64(PKCS8_KEY), b64_lines(RSA_KEY, "\\n")]
    for text, key, findings in zip(texts, keys, scan_texts(spark, texts)):
        assert [
            text[finding.start : finding.end]
            for finding in findings
            if finding.confirmed
        ] == [key, key]


def test_finds_key_after_many_lines_with_key_like_prefix(spark):
    text = f"{'x' * 50}\n" + "MI\n" * 200_000 + b64(PKCS8_KEY)
    [findings] = scan_texts(spark, [text])
    assert [text[finding.start : finding.end] for finding in findings] == [
        b64(PKCS8_KEY)
    ]


def test_does_not_confirm_malformed_secrets_public_keys_or_random_data(spark):
    assert not any(
        finding.confirmed
        for findings in scan_texts(spark, INVALID_SECRETS)
        for finding in findings
    )


def test_pattern_findings_match_reference_regexes(spark):
    rng = random.Random(9)
    fragments = [
        "Token",
        "API_KEY",
        "ſecret",
        "passwd",
        "=",
        ":",
        " ",
        '"',
        "é\n",
        "AKIA",
        "ABCD12",
    ]
    fragments += ["abcdef0123456789", "x"]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    texts += [text for _, text, _ in corpus.edge_case_documents()] + [
        "z " * 500_000 + "token=12345678"
    ]
    actual = [
        [finding[:3] for finding in row if not finding.confirmed]
        for row in scan_texts(spark, texts)
    ]
    assert actual == [find_spans_by_regex(text) for text in texts]
    assert {kind for row in actual for kind, _, _ in row} == {"assign", "access", "hex"}
    assert scan_texts(spark, []) == []


@pytest.mark.parametrize(
    "text, redacted",
    [
        (f"é token={'a' * 32}x, AKIA{'B' * 16}.", "é [SECRET], [SECRET]."),
        ("", ""),
        (None, None),
    ],
)
def test_overlapping_findings_are_redacted_once(spark, text, redacted):
    docs_df = corpus.documents(spark, [(1, text, None)]).withColumn(
        "found", find_secrets("text")
    )
    assert docs_df.select(redact("text", "found")).first()[0] == redacted


def test_secret_findings_job_counts_and_hashes_pattern_spans(spark, sample_dir):
    expected = []
    for row in jobs.read_corpus_table(spark, sample_dir, "documents").collect():
        spans = find_spans_by_regex(row.text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind, *_ in PATTERNS]
        expected.append(
            (
                row.doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_rows_equal(
        jobs.secret_findings(spark, sample_dir).drop("n_confirmed"), expected
    )
