"""Detect secrets in text using pattern matching and structural validation.

Three patterns report likely secrets: ``assign``, a value assigned to a name such as ``password``;
``access``, a cloud access key id; and ``hex``, a long run of hex digits. In addition, every long
run of base64 or hex is decoded, and is reported only if it parses as a private key or a signed
token, or decodes to text that contains one. This check therefore ignores images, hashes,
certificates and public keys, but finds private keys even without their PEM headers.

A native regex first filters to the few texts that contain a candidate. No shuffle is needed.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from civiclake.functions.columns import ColumnOrName, as_column
from civiclake.llm.key_formats import (
    decode_base64,
    is_signed_token,
    parse_leading_key,
    is_possible_key_prefix,
)
from civiclake.llm.texts import map_text_chunks

PATTERN_KINDS = ("assign", "access", "hex")

_SECRET_KEYWORDS = "password|passwd|secret|token|api_?key"
_SECRET_ASSIGNMENT = re.compile(
    rf"""(?ai)(?:{_SECRET_KEYWORDS})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
_MIN_ASSIGNED_VALUE_LENGTH = 8
_AWS_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

_BASE64_CHAR = r"[A-Za-z0-9+/_-]"
_LINE_BREAK = r"(?:\r?\n|(?:\\r)?\\n)[ \t]*"
_ENCODED_LINES = re.compile(
    rf"(?!(?<=\\)n){_BASE64_CHAR}{{40,}}(?:{_LINE_BREAK}{_BASE64_CHAR}+)*"
)
_ENCODED_LINE = re.compile(rf"(?:{_LINE_BREAK})?({_BASE64_CHAR}+)")
_HEX_BYTES = re.compile(r"(?:0x)?((?:[0-9A-Fa-f]{2})*)")
# Hex and base64 prefixes of a DER sequence or an OpenSSH key.
_KEY_START = re.compile(r"(?:0x)?30|M[B-I]|(?:0x)?6[Ff]70|b3Bl")
_PADDING = re.compile("={0,2}")
_JWT = re.compile(r"(?a)(?<![\w-])(e[wy][\w-]{14,})\.([\w-]{3,})\.([\w-]{40,})")
_ANY_CANDIDATE = rf"(?i:{_SECRET_KEYWORDS})|AKIA|{_BASE64_CHAR}{{32}}"
_MAX_ENCODING_DEPTH = 3
# Several times the hex-encoded length of the largest keys in use (16,384-bit RSA).
_MAX_KEY_CHARS = 1 << 16
_KEY_PREFIX_CHARS = 40

_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, confirmed: boolean>>"
)

Span = tuple[str, int, int]


def find_secrets(text: ColumnOrName) -> Column:
    """Find secrets in the full text, as structs of ``kind``, ``start``, ``end`` and ``confirmed``.

    Positions are 0-based code point offsets with exclusive ends. Findings are sorted by start, then
    by ``PATTERN_KINDS`` with confirmed findings last; findings of different kinds may overlap. An
    ``assign`` span runs from the name to the end of the value. Null or empty text gives an empty
    array. This is a column expression, so rows and other columns are unchanged.
    """

    def scan_batch(texts: list[bytes]) -> list[list[tuple]]:
        has_candidate = pc.match_substring_regex(
            pa.array(texts, pa.large_binary()), _ANY_CANDIDATE
        )
        return [
            _scan_text(text.decode(errors="replace")) if is_candidate else []
            for text, is_candidate in zip(texts, has_candidate.to_pylist())
        ]

    return map_text_chunks(text, scan_batch, _FINDINGS_SCHEMA)


def redact(
    text: ColumnOrName, findings: ColumnOrName, placeholder: str = "[SECRET]"
) -> Column:
    """Replace each group of overlapping ``findings`` with one ``placeholder``. Null stays null."""
    text = as_column(text)

    def build_state(output: Column, position: Column) -> Column:
        return F.struct(output.alias("kept"), position.cast("int").alias("position"))

    def redact_finding(acc: Column, finding: Column) -> Column:
        gap = (finding["start"] - acc["position"]).cast("int")
        appended = F.concat(
            acc["kept"], F.substr(text, acc["position"] + 1, gap), F.lit(placeholder)
        )
        output = F.when(gap >= 0, appended).otherwise(acc["kept"])
        return build_state(output, F.greatest(acc["position"], finding["end"]))

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc["kept"], F.substr(text, acc["position"] + 1))

    return F.aggregate(
        findings, build_state(F.lit(""), F.lit(0)), redact_finding, append_remainder
    )


def _scan_text(text: str) -> list[tuple]:
    assignments = (
        match
        for match in _SECRET_ASSIGNMENT.finditer(text)
        if len(match[1]) >= _MIN_ASSIGNED_VALUE_LENGTH
    )
    by_kind = zip(
        PATTERN_KINDS,
        (assignments, _AWS_ACCESS_KEY.finditer(text), _HEX.finditer(text)),
    )
    findings = [
        (kind, *match.span(), False) for kind, matches in by_kind for match in matches
    ]
    findings += [
        (*span, True) for span in _find_confirmed_secrets(text, _MAX_ENCODING_DEPTH)
    ]
    return sorted(findings, key=lambda finding: finding[1])


def _find_confirmed_secrets(text: str, max_depth: int) -> Iterator[Span]:
    for token in _JWT.finditer(text):
        if is_signed_token(*token.groups()):
            yield "signed_token", *token.span()
    for block in _ENCODED_LINES.finditer(text) if max_depth else ():
        line_spans = [
            line.span(1) for line in _ENCODED_LINE.finditer(text, *block.span())
        ]
        yield from _scan_encoded_lines(text, line_spans, max_depth)


def _scan_encoded_lines(
    text: str, line_spans: list[tuple[int, int]], max_depth: int
) -> Iterator[Span]:
    """Yield keys that start on any line of an encoded block, or else a secret nested inside it."""
    encoded = "".join(text[start:end] for start, end in line_spans)
    offsets = [0, *accumulate(end - start for start, end in line_spans)]
    consumed = 0
    for (start, _), offset in zip(line_spans, offsets):
        if offset < consumed or not _KEY_START.match(encoded, offset):
            continue
        if key := _key(encoded[offset : offset + _MAX_KEY_CHARS]):
            consumed = offset + key[1]
            last_line = bisect_left(offsets, consumed) - 1
            yield key[0], start, _PADDING.match(
                text, line_spans[last_line][0] + consumed - offsets[last_line]
            ).end()
    if consumed:
        return
    for decoded in (_decode_hex(encoded), decode_base64(encoded)):
        if nested := next(
            _find_confirmed_secrets(decoded.decode("latin-1"), max_depth - 1), None
        ):
            yield nested[0], line_spans[0][0], _PADDING.match(
                text, line_spans[-1][1]
            ).end()


def _key(encoded: str) -> tuple[str, int] | None:
    """Return the kind and encoded length of the key at the start of ``encoded``, if any."""
    prefix = encoded[:_KEY_PREFIX_CHARS]
    if is_possible_key_prefix(_decode_hex(prefix)) and (
        key := parse_leading_key(_decode_hex(encoded))
    ):
        return key[0], 2 * (key[1] + encoded.startswith("0x"))
    if is_possible_key_prefix(decode_base64(prefix)) and (
        key := parse_leading_key(decode_base64(encoded))
    ):
        return key[0], math.ceil(key[1] * 4 / 3)
    return None


def _decode_hex(encoded: str) -> bytes:
    return bytes.fromhex(_HEX_BYTES.match(encoded)[1])
