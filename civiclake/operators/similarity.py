"""Exact edit-distance join that avoids all-pairs comparison within large groups.

Strings in a small group are compared directly. Large groups are split using the pigeonhole
principle: if a string is divided into k + 1 segments, k edits must leave one segment intact and
near its original position (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2012). Strings that share a
segment form a smaller bucket. If that bucket is still oversized (e.g. thousands of flats at one
address), the shared text is removed and the remainder is split again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.columns import prevent_inlining
from civiclake.operators.stacking import union_by_name
from civiclake.sources.scratch import materialize

MAX_BUCKET_SIZE = 64


def edit_distance_join(
    texts: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    column: str,
    max_edits: int,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return all pairs with equal ``keys`` whose ``column`` values are within ``max_edits`` edits.

    An edit inserts, deletes or replaces one character. Both inputs should be deduplicated and cheap
    to rescan. Returns the keys, ``column`` from ``texts``, ``match`` from ``candidates`` and
    ``edits``. A pair that shares several segments is returned once per shared segment.
    """
    pairs = _candidate_pairs(
        texts, candidates, keys, column, max_edits, max_bucket_size
    )
    return _verify_pairs(pairs, column, max_edits)


def find_similar_pairs(
    texts: DataFrame,
    keys: Sequence[str],
    column: str,
    max_edits: int,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Self-join as in :func:`edit_distance_join`, keeping pairs where ``column`` < ``match``."""
    pairs = _candidate_pairs(texts, texts, keys, column, max_edits, max_bucket_size)
    return _verify_pairs(pairs.where(F.col(column) < F.col("match")), column, max_edits)


def _verify_pairs(pairs: DataFrame, column: str, max_edits: int) -> DataFrame:
    """Filter candidate pairs by edit distance.

    Checking the short remainders first rejects most pairs before the full strings are compared.
    """
    return (
        pairs.where(F.levenshtein("_rest", "_match_rest", max_edits) >= 0)
        .withColumn(
            "edits", prevent_inlining(F.levenshtein(column, "match", max_edits))
        )
        .where(F.col("edits") >= 0)
        .drop("_rest", "_match_rest")
    )


def _candidate_pairs(
    texts: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    column: str,
    max_edits: int,
    max_bucket_size: int,
) -> DataFrame:
    left = _assign_initial_buckets(texts, keys, column)
    right = _assign_initial_buckets(
        candidates.withColumnRenamed(column, "match"), keys, "match"
    )
    if not keys:
        left = _bucket_by_substring(left, max_edits)
        right = _bucket_by_segment(right, max_edits)
    pairs = []
    while not (
        oversized := materialize(
            _find_oversized_buckets(right, max_edits, max_bucket_size)
        )
    ).isEmpty():
        pairs.append(
            _join_on_bucket(left, right.join(oversized, "_bucket", "left_anti"), keys)
        )
        affix_lengths = materialize(
            _common_affix_lengths(right).join(oversized, "_bucket", "left_semi")
        )
        right = materialize(
            _bucket_by_segment(_trim_common_affixes(right, affix_lengths), max_edits)
        )
        probes = _bucket_by_substring(
            _trim_common_affixes(left, affix_lengths), max_edits
        )
        left = materialize(probes.join(right, "_bucket", "left_semi"))
    pairs.append(_join_on_bucket(left, right, keys))
    return union_by_name(pairs).select(*keys, column, "match", "_rest", "_match_rest")


def _assign_initial_buckets(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    bucket = F.xxhash64(F.lit(0), *keys)
    return df.select(
        *keys, column, bucket.alias("_bucket"), F.col(column).alias("_rest")
    )


def _find_oversized_buckets(
    candidates: DataFrame, max_edits: int, max_bucket_size: int
) -> DataFrame:
    """Return the buckets that need splitting.

    Buckets with no remainder longer than ``max_edits`` are skipped, as their strings all match.
    """
    return (
        candidates.groupBy("_bucket")
        .agg(F.count("*").alias("size"), F.max(F.length("_rest")).alias("longest"))
        .where((F.col("size") > max_bucket_size) & (F.col("longest") > max_edits))
        .select("_bucket")
    )


def _common_affix_lengths(candidates: DataFrame) -> DataFrame:
    """Return each bucket's common prefix length (``_head``) and suffix length (``_tail``)."""

    def common_prefix_length(text: Column) -> Column:
        min_chars, max_chars = (F.split(agg_fn(text), "") for agg_fn in (F.min, F.max))
        matches = F.array_append(
            F.zip_with(min_chars, max_chars, lambda a, b: a.eqNullSafe(b)), False
        )
        return F.array_position(matches, False).cast("int") - 1

    min_len = F.min(F.length("_rest"))
    prefix_len = F.least(common_prefix_length(F.col("_rest")), min_len)
    suffix_len = F.least(common_prefix_length(F.reverse("_rest")), min_len - prefix_len)
    return candidates.groupBy("_bucket").agg(
        prefix_len.alias("_head"), suffix_len.alias("_tail")
    )


def _trim_common_affixes(df: DataFrame, affix_lengths: DataFrame) -> DataFrame:
    """Keep rows in the given buckets and trim ``_rest`` by the common prefix and suffix lengths.

    Trimming the same number of characters from two strings never increases their edit distance.
    """
    prefix_len = F.col("_head")
    suffix_len = F.col("_tail")
    trimmed = F.substr(
        "_rest",
        prefix_len + 1,
        F.greatest(F.length("_rest") - prefix_len - suffix_len, F.lit(0)),
    )
    return (
        df.join(affix_lengths, "_bucket")
        .withColumn("_rest", trimmed)
        .drop("_head", "_tail")
    )


def _join_on_bucket(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return left.join(
        right.withColumnRenamed("_rest", "_match_rest"), ["_bucket", *keys]
    )


def _bucket_by_segment(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Assign each candidate to one bucket per segment."""
    segment_specs = [(segment, 0, 0) for segment in range(max_edits + 1)]
    return _split_buckets(candidates, segment_specs, max_edits)


def _bucket_by_substring(texts: DataFrame, max_edits: int) -> DataFrame:
    """Assign each string to one bucket per substring that could be an intact segment of a match.

    At least one intact segment is preceded by no more edits than segments, and the same holds
    after it. This bounds its shift relative to both the start and the end of the string.
    """
    offsets = range(-max_edits, max_edits + 1)
    segment_specs = [
        (segment, length_diff, shift)
        for segment in range(max_edits + 1)
        for length_diff in offsets
        for shift in offsets
        if abs(shift) <= segment and abs(length_diff - shift) <= max_edits - segment
    ]
    return _split_buckets(texts, segment_specs, max_edits)


def _split_buckets(
    df: DataFrame, segment_specs: Sequence[tuple[int, int, int]], max_edits: int
) -> DataFrame:
    """Explode rows into one sub-bucket per segment spec, removing that segment from ``_rest``.

    Each spec holds the candidate's segment index, this string's length minus the candidate's
    length, and the segment's shift in position.
    """
    specs_sql = ", ".join(
        f"named_struct('segment', {segment}, 'growth', {length_diff}, 'shift', {shift})"
        for segment, length_diff, shift in segment_specs
    )
    spec, remainder = F.col("_cut"), F.col("_rest")
    candidate_len = F.length(remainder) - spec["growth"]

    def segment_boundary(segment: Column) -> Column:
        return F.floor(candidate_len * segment / (max_edits + 1)).cast("int")

    start = segment_boundary(spec["segment"]) + spec["shift"]
    end = segment_boundary(spec["segment"] + 1) + spec["shift"]
    segment_text = F.substr(remainder, start + 1, end - start)
    return (
        df.withColumn("_cut", F.explode(F.expr(f"array({specs_sql})")))
        .where((candidate_len >= 0) & (start >= 0) & (end <= F.length(remainder)))
        .withColumns(
            {
                "_bucket": F.xxhash64(
                    "_bucket", candidate_len, spec["segment"], segment_text
                ),
                "_rest": F.concat(
                    F.left(remainder, start), F.substr(remainder, end + 1)
                ),
            }
        )
        .drop("_cut")
    )
