"""Locality-sensitive document fingerprints based on quartile digests of byte triplets.

Six triplets from each five-byte sliding window are hashed into 128 buckets. The digest encodes the
quartile of each bucket's count, along with the text length and the quartile ratios (based on
Oliver, Cheng and Chen, "TLSH: a locality sensitive hash", CTC 2013). The functions are column
expressions, so they need no shuffle and leave rows and other columns unchanged.
"""

from __future__ import annotations

import math
import zlib
from itertools import combinations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from civiclake.functions.columns import ColumnOrName
from civiclake.llm.texts import map_text_chunks

MAX_DIGEST_DISTANCE = 400

_WINDOW = 5
_BUCKETS = 128
_WINDOWS_PER_BATCH = 1 << 15
_LENGTH_BASE = 1.5
_HEADER_STEP_COST = 12
# Arbitrary odd multipliers: one for each byte of a window, and one that mixes a triplet's sum.
_BYTE_FACTORS = np.array([0x9E37, 0x85EB, 0xC2B3, 0x27D5, 0x1657], np.uint16)
_HASH_MULTIPLIER = np.uint16(0xD6E9)
# Field layout of the hex digest, as 1-based positions and widths.
_CHECKSUM = (1, 2)
_LENGTH = (3, 2)
_RATIOS = [(5, 1), (6, 1)]
_HIGH_BITS, _LOW_BITS, _PLANE_DIGITS = 7, 39, 32


def quartile_digest(text: ColumnOrName) -> Column:
    """Return the digest of the full text's UTF-8 bytes as 70 hex digits.

    The digest holds a checksum, the log of the length, two quartile ratios, and the high and then
    the low bit of every bucket's quartile. A window ends at every byte, so even the shortest text
    has a digest. Null or empty text gives all zeros. A count equal to a quartile boundary is
    assigned to the lower quartile.
    """
    return map_text_chunks(text, _compute_digests, "string")


def digest_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the distance between two digests, from 0 (equal) to ``MAX_DIGEST_DISTANCE``.

    A bucket costs 1, 2 or 6 when it differs by one, two or three quartiles. The length and ratios
    cost 1 for a single step and far more for each further step, and a checksum mismatch costs 1.
    The result is null if either digest is null.
    """

    def parse_fields(position: int, width: int) -> list[Column]:
        hex_fields = (F.substring(digest, position, width) for digest in (left, right))
        return [F.conv(field, 16, 10).cast("long") for field in hex_fields]

    checksums = parse_fields(*_CHECKSUM)
    checksum_differs = checksums[0] != checksums[1]
    distance = checksum_differs.cast("long")
    for left_value, right_value in (
        parse_fields(*field_spec) for field_spec in (_LENGTH, *_RATIOS)
    ):
        steps = F.abs(left_value - right_value)
        distance += F.greatest(steps, (steps - 1) * _HEADER_STEP_COST)
    for offset in range(0, _PLANE_DIGITS, 8):
        high = parse_fields(_HIGH_BITS + offset, 8)
        low = parse_fields(_LOW_BITS + offset, 8)
        high_differs = high[0].bitwiseXOR(high[1])
        low_differs = low[0].bitwiseXOR(low[1])
        two_apart = high_differs.bitwiseAND(F.bitwise_not(low_differs))
        is_outer_quartile = F.bitwise_not(high[0].bitwiseXOR(low[0]))
        three_apart = high_differs.bitwiseAND(low_differs).bitwiseAND(is_outer_quartile)
        distance += F.bit_count(low_differs) + 2 * F.bit_count(two_apart)
        distance += 5 * F.bit_count(three_apart)
    return F.when(
        checksum_differs.isNotNull(), F.least(distance, F.lit(MAX_DIGEST_DISTANCE))
    )


def digest_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Rescale :func:`digest_distance` to a similarity between 0 and 1 (equal digests)."""
    return 1 - digest_distance(left, right) / MAX_DIGEST_DISTANCE


def _compute_digests(texts: list[bytes]) -> list[str]:
    counts = np.stack([_bucket_counts(text) for text in texts])
    quartiles = np.sort(counts)[:, _BUCKETS // 4 - 1 : -1 : _BUCKETS // 4]
    codes = (counts[:, :, None] > quartiles[:, None, :]).sum(axis=2)
    bodies = np.packbits(np.hstack([codes >> 1, codes & 1]), axis=1)
    ratios = 15 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    return [
        f"{zlib.crc32(text) % 256:02x}{int(math.log(len(text) + 1, _LENGTH_BASE)):02x}"
        f"{q1_ratio:x}{q2_ratio:x}{body.tobytes().hex()}"
        for text, (q1_ratio, q2_ratio), body in zip(texts, ratios.tolist(), bodies)
    ]


def _bucket_counts(text: bytes) -> np.ndarray:
    """Count triplets per hash bucket. A triplet is a window's last byte and any two before it."""
    data = np.frombuffer(bytes(_WINDOW - 1) + text, np.uint8)
    counts = np.zeros(_BUCKETS, np.int64)
    for start in range(0, len(text), _WINDOWS_PER_BATCH):
        end = min(start + _WINDOWS_PER_BATCH, len(text))
        *preceding, last = (
            data[start + i : end + i] * f for i, f in enumerate(_BYTE_FACTORS)
        )
        sums = np.stack([a + b for a, b in combinations(preceding, 2)]) + last
        buckets = ((sums ^ (sums >> 7)) * _HASH_MULTIPLIER) >> 9
        counts += np.bincount(buckets.ravel(), minlength=_BUCKETS)
    return counts
