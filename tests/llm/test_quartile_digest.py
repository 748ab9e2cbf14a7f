"""Tests that quartile digests match a reference implementation and reflect text similarity."""

from __future__ import annotations

import random
from itertools import combinations
from statistics import mean

from civiclake.llm.quartile_digest import (
    MAX_DIGEST_DISTANCE,
    digest_distance,
    digest_similarity,
    quartile_digest,
)
from tests.builders import make_dataframe
from tests.llm import corpus

PAIRS_SCHEMA = "number bigint, one string, other string"


def compute_digests(spark, texts: list) -> list[str]:
    docs_df = corpus.documents(spark, [(n, text, None) for n, text in enumerate(texts)])
    return [
        row[1]
        for row in sorted(docs_df.select("doc_id", quartile_digest("text")).collect())
    ]


def decode_bucket_codes(digest: str) -> list[int]:
    high_bits, low_bits = (
        f"{int(plane, 16):0128b}" for plane in (digest[6:38], digest[38:])
    )
    return [int(high + low, 2) for high, low in zip(high_bits, low_bits)]


def plain_codes(text: str) -> list[int]:
    data, counts = bytes(4) + text.encode(), [0] * 128
    factors = 0x9E37, 0x85EB, 0xC2B3, 0x27D5, 0x1657
    for start in range(len(data) - 4):
        *preceding, last = (
            byte * f for byte, f in zip(data[start : start + 5], factors)
        )
        for pair in combinations(preceding, 2):
            total = (sum(pair) + last) % 65536
            counts[(total ^ total >> 7) * 0xD6E9 % 65536 >> 9] += 1
    quartiles = [sorted(counts)[rank] for rank in (31, 63, 95)]
    return [sum(count > quartile for quartile in quartiles) for count in counts]


def reference_difference(left: str, right: str) -> int:
    fields = [slice(2, 4), slice(4, 5), slice(5, 6)]
    deltas = [abs(int(left[field], 16) - int(right[field], 16)) for field in fields]
    header_distance = (left[:2] != right[:2]) + sum(
        max(delta, 12 * (delta - 1)) for delta in deltas
    )
    body_distance = sum(
        [0, 1, 2, 6][abs(a - b)]
        for a, b in zip(decode_bucket_codes(left), decode_bucket_codes(right))
    )
    return min(header_distance + body_distance, MAX_DIGEST_DISTANCE)


def test_bucket_codes_match_reference_implementation(spark):
    rng = random.Random(10)
    texts = [
        "a",
        "é\x00",
        "x" * 99,
        *(corpus.prose(rng, num_words) for num_words in (5, 300, 7000)),
    ]
    assert [
        decode_bucket_codes(digest) for digest in compute_digests(spark, texts)
    ] == list(map(plain_codes, texts))


def test_digest_distance_matches_reference_implementation(spark):
    rng = random.Random(11)
    digests = compute_digests(
        spark, [corpus.prose(rng, rng.choice([3, 200, 300, 9000])) for _ in range(12)]
    )
    pairs = [(left, right) for left in digests for right in digests]
    pairs_df = make_dataframe(
        spark,
        PAIRS_SCHEMA,
        [(n, *pair) for n, pair in enumerate([*pairs, (digests[0], None)])],
    )
    distances = [
        d
        for _, d in sorted(
            pairs_df.select("number", digest_distance("one", "other")).collect()
        )
    ]
    assert distances == [*(reference_difference(*pair) for pair in pairs), None]


def test_similarity_decreases_as_more_text_is_replaced(spark):
    rng, rows = random.Random(12), []
    for _ in range(40):
        text = corpus.prose(rng, 150)
        replacement = corpus.prose(rng, 150)
        for percent in (0, 2, 25, 100):
            prefix_length = len(text) * percent // 100
            rows.append(
                (percent, text, replacement[:prefix_length] + text[prefix_length:])
            )
    similarity = digest_similarity(quartile_digest("one"), quartile_digest("other"))
    results = (
        make_dataframe(spark, PAIRS_SCHEMA, rows).select("number", similarity).collect()
    )
    means = [
        mean(value for n, value in results if n == percent)
        for percent in (0, 2, 25, 100)
    ]
    assert 1 == means[0] > means[1] > means[2] > means[3] + 0.1


def test_handles_edge_case_texts(spark):
    texts = [text for _, text, _ in corpus.edge_case_documents()]
    digests = compute_digests(spark, [*texts, texts[3] + "z" * 100_000])
    assert digests[0] == digests[1] == "0" * 70 and digests[4] == digests[5]
    assert {len(digest) for digest in digests} == {70} and decode_bucket_codes(
        digests[3]
    ) != decode_bucket_codes(digests[-1])
    assert compute_digests(spark, []) == []
