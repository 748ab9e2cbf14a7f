"""Hashed binary n-gram features over tokens and token shapes.

A token is a word, a run of punctuation or a run of line breaks. A word's shape encodes only its
case and whether it repeats one of the previous two tokens. Shape features let a model trained on
few texts detect all-caps text, repeated words and symbol noise in unseen words and languages.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

from civiclake.llm.texts import tokenize

_TOKEN_BUCKETS, _LONGEST_TOKEN_GRAM = 1 << 18, 2
_SHAPE_BUCKETS, _LONGEST_SHAPE_GRAM = 1 << 16, 4
NUM_FEATURES = _TOKEN_BUCKETS + _SHAPE_BUCKETS

_SEPARATOR, _WORD, _PUNCTUATION, _LINE_BREAK = range(4)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def ngram_indicators(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature index) pairs as two parallel arrays.

    Feature indices are less than ``NUM_FEATURES``.
    """
    byte_classes = bytes(map(_byte_class, range(256)))
    token_ids, vocabulary, tokens_per_text = tokenize(texts, byte_classes)
    terms = vocabulary.to_pylist()
    text_ids = np.repeat(np.arange(len(texts)), tokens_per_text)

    token_hashes = _hash_tokens(term.lower() for term in terms)[token_ids]
    is_word = np.array([byte_classes[term[0]] == _WORD for term in terms], bool)
    shape_hashes = _hash_tokens(
        _case_shape(t) if word else t for t, word in zip(terms, is_word)
    )[token_ids]
    for lag in (2, 1):
        is_repeat = (
            (token_ids[lag:] == token_ids[:-lag])
            & (text_ids[lag:] == text_ids[:-lag])
            & is_word[token_ids[lag:]]
        )
        shape_hashes[lag:][is_repeat] = lag

    pairs = np.concatenate(
        [
            *_iter_ngram_features(
                token_hashes, text_ids, _LONGEST_TOKEN_GRAM, 0, _TOKEN_BUCKETS
            ),
            *_iter_ngram_features(
                shape_hashes,
                text_ids,
                _LONGEST_SHAPE_GRAM,
                _TOKEN_BUCKETS,
                _SHAPE_BUCKETS,
            ),
        ]
    )
    pairs.sort()
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _iter_ngram_features(
    hashes: np.ndarray,
    text_ids: np.ndarray,
    max_n: int,
    feature_offset: int,
    num_buckets: int,
) -> Iterator[np.ndarray]:
    """For each n-gram length, yield (text index, feature index) pairs packed into single integers.

    N-grams that cross a text boundary are dropped.
    """
    ngram_hashes = np.zeros(len(hashes), np.uint64)
    for offset in range(max_n):
        count = max(len(hashes) - offset, 0)
        ngram_hashes = (ngram_hashes[:count] ^ hashes[offset:]) * _HASH_MULTIPLIER
        features = (ngram_hashes >> np.uint64(65 - num_buckets.bit_length())).view(
            np.int64
        ) + feature_offset
        yield (text_ids[:count] << 32 | features)[text_ids[:count] == text_ids[offset:]]


def _hash_tokens(tokens: Iterator[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64)


def _case_shape(word: bytes) -> bytes:
    if word.islower():
        return b"word"
    if word.isdigit():
        return b"0"
    return b"WORD" if word.isupper() and len(word) > 1 else b"Word"


def _byte_class(value: int) -> int:
    if value >= 0x80 or chr(value).isalnum():
        return _WORD
    if value == ord("\n"):
        return _LINE_BREAK
    return _SEPARATOR if value <= ord(" ") else _PUNCTUATION
