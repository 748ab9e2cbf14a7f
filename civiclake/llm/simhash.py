"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

For a Hamming radius ``r``, each bit gets a non-zero label of ``r + 1`` bits, and each such label
``v`` defines a mask: the bits whose label has an odd dot product with ``v``. Any ``r`` labels have
an even dot product with some ``v``, so two fingerprints within the radius match on all bits of some
mask, and no pair is missed (Pagh, "Locality-sensitive hashing without false negatives", SODA 2016).

Fingerprints are deduplicated first. A bucket that is still too large for one task is rehashed in
the same way on the bits that its members do not yet share. Each level roughly halves those free
bits, and ``f`` free bits allow at most ``2**f`` members, so only a few levels are needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import cycle, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from civiclake.functions.columns import ColumnOrName, unique_column_name
from civiclake.llm.rows import with_row_key
from civiclake.llm.texts import map_text_chunks
from civiclake.operators.components import merge_components, with_component
from civiclake.operators.joins import JoinSide, salted_join, anti_join
from civiclake.operators.stacking import union_by_name
from civiclake.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
MAX_BUCKET_SIZE = 2048

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


def fingerprint(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A to Z lowercased. A shingle is ``shingle_words``
    words joined by spaces, and duplicate shingles are counted. A shorter text is a single shingle,
    and a text that is null or has no words hashes to 0.
    """

    def hash_texts(texts: list[bytes]) -> list[int]:
        return [_simhash(text.lower().split(), shingle_words) for text in texts]

    return map_text_chunks(text, hash_texts, "long")


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``id_column``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is
    the smallest id in the row's connected component, including its own. Texts without words are
    matched like any others. Duplicate rows each get a result. ``component_id`` is null only if all
    ids in the component are null. ``max_bucket_size`` limits the work per task and does not affect
    the result.
    """
    doc_id = F.col(id_column).alias("id")
    fingerprints = documents.select(
        doc_id, fingerprint(text_column, shingle_words).alias("fingerprint")
    )
    components = _with_component_id(
        materialize(fingerprints), max_distance, max_bucket_size
    )
    return components.select(
        F.col("id").alias(id_column), "fingerprint", "component_id"
    )


def remove_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Keep exactly one unchanged row per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id (nulls last) is kept, and only one if several share that id.
    Duplicates are removed by an anti join on the row key, which avoids shuffling the text as long
    as their keys fit in a Bloom filter.
    """
    key_col = unique_column_name("key", documents)
    keyed_df = with_row_key(documents, key_col, id_column, [text_column])
    sort_key = F.struct(
        F.col(id_column).isNull().alias("is_null"), F.col(key_col).alias("key")
    ).alias("id")
    fingerprints = keyed_df.select(
        sort_key, fingerprint(text_column, shingle_words).alias("fingerprint")
    )
    components = _with_component_id(
        materialize(fingerprints), max_distance, max_bucket_size
    )
    duplicate_keys = components.where(F.col("id") != F.col("component_id")).select(
        F.col("id.key").alias(key_col)
    )
    return anti_join(keyed_df, duplicate_keys).drop(key_col)


def build_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Build edges (``one``, ``other``) with the same components as all pairs within ``max_distance``.

    ``fingerprints`` must be materialized, with distinct values in its ``fingerprint`` column. Each
    bucket emits fewer edges than it has members, rather than one edge per pair.
    """
    if not 0 <= max_distance <= 10 or max_bucket_size < 2**max_distance:
        raise ValueError(
            "The distance must lie from 0 to 10, and a bucket hold 2**distance"
        )
    refine_masks_udf = F.arrow_udf(_make_mask_finder(max_distance), "array<long>")
    find_edges = partial(_link_buckets, max_distance)
    bucket_cols = ["mask", "bits"]

    pending_df = fingerprints
    masks = F.lit(covering_masks(max_distance)).cast("array<long>")
    edge_dfs = []
    while True:
        bucketed_df = pending_df.select("fingerprint", F.explode(masks).alias("mask"))
        bucketed_df = bucketed_df.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        bucket_sizes = bucketed_df.groupBy(bucket_cols).count()
        oversized = JoinSide.of(
            bucket_sizes.where(F.col("count") > max_bucket_size).select(bucket_cols)
        )
        within_limit_df = bucketed_df.join(oversized.hinted(), bucket_cols, "left_anti")
        sorted_df = within_limit_df.repartition(*bucket_cols).sortWithinPartitions(
            "bits", "mask"
        )
        edge_dfs.append(
            materialize(sorted_df.mapInArrow(find_edges, "one long, other long"))
        )
        if not oversized.count:
            return union_by_name(edge_dfs)
        pending_df = materialize(
            bucketed_df.join(oversized.hinted(), bucket_cols, "left_semi")
        )
        masks = refine_masks_udf("mask")


def covering_masks(max_distance: int, shared_mask: int = 0) -> list[int]:
    """Return a covering family of signed 64-bit masks, each of which includes ``shared_mask``.

    For any ``max_distance`` bits outside ``shared_mask``, at least one mask excludes them all.
    """
    free_bits = [bit for bit in range(64) if not shared_mask >> bit & 1]
    labels = _lfsr_labels(max_distance + 1)
    masks = {
        shared_mask
        | sum(
            (label & v).bit_count() % 2 << bit
            for bit, label in zip(free_bits, cycle(labels))
        )
        for v in labels
    }
    return sorted((mask + (1 << 63)) % (1 << 64) - (1 << 63) for mask in masks)


def _lfsr_labels(width: int) -> list[int]:
    """Return all non-zero labels as the states of a maximal-length linear-feedback shift register.

    Any ``width`` consecutive labels are linearly independent, so every mask includes some free
    bits even when only a few remain.
    """
    for feedback in range((1 << width) + 1, 2 << width, 2):
        states = [1]
        while (state := min(states[-1] << 1, states[-1] << 1 ^ feedback)) != 1:
            states.append(state)
        if len(states) == (1 << width) - 1:
            break
    return states


def _with_component_id(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Add ``component_id``, the smallest ``id`` in each fingerprint's connected component."""
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("id").alias("id"))
    )
    edges = build_spanning_edges(
        distinct_df.select("fingerprint"), max_distance, max_bucket_size
    )
    components = materialize(with_component(distinct_df, "fingerprint", edges))
    min_ids = components.groupBy("component").agg(F.min("id").alias("component_id"))
    component_ids = salted_join(
        components.drop("id"), min_ids, ["component"], ["fingerprint"]
    )
    return salted_join(
        fingerprints, component_ids.drop("component"), ["fingerprint"], ["id"]
    )


def _simhash(words: list[bytes], shingle_words: int) -> int:
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[start:] for start in range(width))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _make_mask_finder(max_distance: int) -> Callable[[pa.Array], pa.Array]:
    def refine_masks(shared_masks: pa.Array) -> pa.Array:
        encoded = shared_masks.dictionary_encode()
        masks = [
            covering_masks(max_distance, mask)
            for mask in encoded.dictionary.to_pylist()
        ]
        return pa.array(masks, pa.list_(pa.int64())).take(encoded.indices)

    return refine_masks


def _link_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges for rows sorted by bucket, carrying each batch's last bucket over to the next."""
    carryover = np.empty((3, 0), np.int64)
    for batch in batches:
        columns = [batch[name].to_numpy() for name in ("mask", "bits", "fingerprint")]
        rows = np.concatenate([carryover, columns], axis=1)
        in_last_bucket = (rows[:2] == rows[:2, -1:]).all(axis=0)
        carryover = rows[:, in_last_bucket]
        yield _spanning_forest(*rows[:, ~in_last_bucket], max_distance)
    yield _spanning_forest(*carryover, max_distance)


def _spanning_forest(
    masks: np.ndarray, bits: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Build a spanning forest by comparing all pairs in each bucket, vectorized across buckets."""
    root = left = np.arange(len(fingerprints))
    edges, offset = np.empty((2, 0), np.int64), 0
    while len(left):
        offset += 1
        left = left[left + offset < len(fingerprints)]
        left = left[
            (bits[left] == bits[left + offset]) & (masks[left] == masks[left + offset])
        ]
        distance = np.bitwise_count(
            (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
        )
        matched = left[(distance <= max_distance) & (root[left] != root[left + offset])]
        edges = np.concatenate([edges, [matched, matched + offset]], axis=1)
        if edges.shape[1] > len(fingerprints) or not len(left):
            root = merge_components(root, *edges)
            edges = edges[:, :0]
    is_non_root = fingerprints != fingerprints[root]
    return pa.record_batch(
        {"one": fingerprints[is_non_root], "other": fingerprints[root[is_non_root]]}
    )
