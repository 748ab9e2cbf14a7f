"""Detect private keys and signed JWTs by validating their structure."""

from __future__ import annotations

import base64
import binascii
import json
import re

# DER field tags for each key format, in hex: 02 INTEGER, 04 OCTET STRING, 30 SEQUENCE, and a0, a1
# or 81 for optional fields. The formats are PKCS #1, DSA, SEC 1 and PKCS #8.
_DER_KEYS = {
    "rsa_private_key": re.compile("(02){9}(30)?"),
    "dsa_private_key": re.compile("(02){6}"),
    "ec_private_key": re.compile("0204(a0)?(a1)?"),
    "pkcs8_private_key": re.compile("023004(a0)?(81|a1)?"),
}
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
_MAX_NESTING = 16
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# A DER key is a SEQUENCE that starts with a version or, if encrypted, an algorithm identifier.
_DER_SEQUENCE_HEADER = rb"\x30(?:[\x00-\x7f]|\x81.|\x82..|\x83...|\x84....)"
_DER_KEY_PREFIX = re.compile(
    rb"(?s)%b(?:\x02\x01[\x00\x01]|%b\x06)"
    % (_DER_SEQUENCE_HEADER, _DER_SEQUENCE_HEADER)
)

# Valid signature lengths in bytes for each JWT signing algorithm.
_SIGNATURE_BYTES = {
    **{f"HS{bits}": {bits // 8} for bits in (256, 384, 512)},
    **{f"{kind}S{bits}": range(128, 2049) for kind in "RP" for bits in (256, 384, 512)},
    **{
        "ES256": {64},
        "ES256K": {64},
        "ES384": {96},
        "ES512": {132},
        "EdDSA": {64, 114},
    },
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not. A dangling last character is ignored."""
    unpadded = text.rstrip("=")
    try:
        return base64.urlsafe_b64decode(
            unpadded[: len(unpadded) - (len(unpadded) % 4 == 1)] + "=="
        )
    except binascii.Error:
        return b""


def is_possible_key_prefix(prefix: bytes) -> bool:
    """Return whether a private key could start with ``prefix``. The first 16 bytes suffice."""
    return prefix.startswith(_OPENSSH_MAGIC) or bool(_DER_KEY_PREFIX.match(prefix))


def parse_leading_key(data: bytes) -> tuple[str, int] | None:
    """Return the kind and length of the private key starting ``data``, or None if malformed."""
    try:
        return (
            _parse_openssh_key(data)
            if data.startswith(_OPENSSH_MAGIC)
            else _parse_der_key(data)
        )
    except (IndexError, ValueError):
        return None


def is_signed_token(header: str, claims: str, signature: str) -> bool:
    """Check that header and claims are JSON objects and the signature length matches ``alg``."""
    try:
        valid_lengths = _SIGNATURE_BYTES[json.loads(decode_base64(header))["alg"]]
        has_claims = isinstance(json.loads(decode_base64(claims)), dict)
    except (KeyError, RecursionError, TypeError, ValueError):
        return False
    return has_claims and len(decode_base64(signature)) in valid_lengths


def _parse_der_key(data: bytes) -> tuple[str, int] | None:
    if data[0] != _SEQUENCE:
        return None
    body, end = _read_der_value(data, 0)
    fields = _parse_der_fields(body, _MAX_NESTING)
    tags = bytes(tag for tag, _ in fields).hex()
    first_value = fields[0][1]
    if tags == "3004" and _read_der_value(first_value, 0)[0].startswith(
        _PBE_OID_PREFIXES
    ):
        return "encrypted_private_key", end
    has_version = first_value in (b"\0", b"\1")
    kinds = [
        kind
        for kind, pattern in _DER_KEYS.items()
        if has_version and pattern.fullmatch(tags)
    ]
    return (kinds[0], end) if kinds else None


def _parse_der_fields(data: bytes, remaining_depth: int) -> list[tuple[int, bytes]]:
    """Parse all of ``data`` into (tag, value) pairs, recursively validating nested fields."""
    if not remaining_depth:
        raise ValueError("nested deeper than any key")
    fields, position = [], 0
    while position < len(data):
        tag = data[position]
        value, position = _read_der_value(data, position)
        if tag & _CONSTRUCTED:
            _parse_der_fields(value, remaining_depth - 1)
        fields.append((tag, value))
    return fields


def _read_der_value(data: bytes, position: int) -> tuple[bytes, int]:
    if data[position + 1] < 0x80:
        return _read_length_prefixed(data, position + 1, 1)
    return _read_length_prefixed(data, position + 2, data[position + 1] - 0x80)


def _parse_openssh_key(data: bytes) -> tuple[str, int]:
    """Find the key's end by reading the cipher, KDF, KDF options, public keys and private part."""
    position = len(_OPENSSH_MAGIC)
    for _ in range(3):
        _, position = _read_length_prefixed(data, position, 4)
    key_count = int.from_bytes(data[position : position + 4], "big")
    position = position + 4
    for _ in range(max(key_count, 1) + 1):
        _, position = _read_length_prefixed(data, position, 4)
    return "openssh_private_key", position


def _read_length_prefixed(
    data: bytes, position: int, length_bytes: int
) -> tuple[bytes, int]:
    """Read a value with a big-endian length prefix and return it with its end offset."""
    start = position + length_bytes
    end = start + int.from_bytes(data[position:start], "big")
    if not length_bytes or end > len(data):
        raise ValueError("a length does not fit")
    return data[start:end], end
