"""Join a large table to a lookup with one row per key, avoiding unnecessary shuffles and skew."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from civiclake.functions.columns import ColumnOrName, unique_column_name
from civiclake.session import max_rows_per_task, shuffle_partitions
from civiclake.sources.scratch import materialize

MAX_BROADCAST_BYTES = 32 << 20
_SALTS_PER_PARTITION = 4
# The Bloom filter is broadcast as (word index, 64-bit word) rows.
_FILTER_WORDS = MAX_BROADCAST_BYTES // 16
# Above this load, the filter rejects under half of the non-matching rows and is not worth a scan.
_MAX_KEYS_PER_WORD = 32


@dataclass(frozen=True)
class JoinSide:
    """A join input materialized in scratch space, with its size statistics."""

    rows: DataFrame
    count: int
    is_small: bool

    @classmethod
    def of(cls, rows: DataFrame) -> JoinSide:
        """Materialize ``rows``. They are small if they fit one task and ``MAX_BROADCAST_BYTES``."""
        materialized = materialize(rows)
        count, size_bytes = materialized.agg(
            F.count("*"), F.sum(_estimate_row_bytes(materialized))
        ).first()
        fits_in_task = count <= max_rows_per_task(rows.sparkSession)
        return cls(
            materialized,
            count,
            fits_in_task and (size_bytes or 0) <= MAX_BROADCAST_BYTES,
        )

    def hinted(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint only if it is small."""
        return F.broadcast(self.rows) if self.is_small else self.rows

    def join_to(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        spread_by: Sequence[ColumnOrName],
        how: str,
    ) -> DataFrame:
        """Join ``rows`` to this side, by broadcast if it is small, else by :func:`salted_join`."""
        if self.is_small:
            return rows.join(self.hinted(), list(keys), how)
        return salted_join(rows, self.rows, keys, spread_by, how)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and add a broadcast hint only if the measured size is small."""
    return JoinSide.of(rows).hinted()


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[ColumnOrName],
    how: str = "inner",
) -> DataFrame:
    """Like :func:`salted_join`, but broadcast a small ``lookup_df`` to avoid shuffling ``rows``."""
    return JoinSide.of(lookup_df).join_to(rows, keys, spread_by, how)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[ColumnOrName],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to one ``lookup_df`` row per key, distributing hot keys across all tasks.

    Rows are salted by ``spread_by``, which should vary within a key. Lookup rows are replicated
    only for the salts that occur with their key, so rare keys cost nothing extra. The key and
    salt columns of ``rows`` are read twice. ``how`` must be an inner or left join type.
    """
    salt_col = unique_column_name("salt", rows, lookup_df)
    num_salts = _SALTS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    salted = rows.withColumn(salt_col, F.pmod(F.xxhash64(*spread_by), F.lit(num_salts)))
    replicated = salted.select(*keys, salt_col).distinct().join(lookup_df, list(keys))
    return salted.join(replicated, [*keys, salt_col], how).drop(salt_col)


def skew_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Inner join ``rows`` to ``lookup_df``, which must have a bounded number of rows per key.

    Salting replicates every lookup row of a key, so only keys whose row count exceeds the
    per-task limit go through :func:`salted_join`.
    """
    count_col = unique_column_name("size", rows)
    key_counts = rows.groupBy(*keys).agg(F.count("*").alias(count_col))
    hot_keys = JoinSide.of(
        key_counts.where(F.col(count_col) > max_rows_per_task(rows.sparkSession)).drop(
            count_col
        )
    )
    if not hot_keys.count:
        return rows.join(lookup_df, list(keys))
    hot_joined = salted_join(
        _filter_by_keys(rows, hot_keys.hinted(), "left_semi"),
        lookup_df,
        keys,
        spread_by,
    )
    return (
        _filter_by_keys(rows, hot_keys.hinted(), "left_anti")
        .join(lookup_df, list(keys))
        .unionByName(hot_joined)
    )


def semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows that match ``keys_df`` on all its columns, shuffling few non-matching rows.

    A key set too large to broadcast is first applied as a fixed-size Bloom filter, if it fits.
    """
    side = JoinSide.of(keys_df.distinct())
    candidates = (
        _split_by_bloom_filter(rows, side.rows)[0]
        if _should_use_bloom_filter(side)
        else rows
    )
    return _filter_by_keys(candidates, side.hinted(), "left_semi")


def anti_join(rows: DataFrame, unwanted: DataFrame) -> DataFrame:
    """Return rows with no match in ``unwanted``, avoiding a shuffle of wide rows where possible.

    A key set too large to broadcast is applied as a fixed-size Bloom filter, and false positives
    are identified from the key columns alone. Candidate rows are shuffled only if the false
    positives cannot be broadcast either. Above 67 million keys, all rows are shuffled once.
    """
    side = JoinSide.of(unwanted)
    if not _should_use_bloom_filter(side):
        return _filter_by_keys(rows, side.hinted(), "left_anti")
    candidates, unmatched = _split_by_bloom_filter(rows, side.rows)
    false_positives = _filter_by_keys(
        candidates.select(unwanted.columns), side.rows, "left_anti"
    )
    return unmatched.union(
        _filter_by_keys(candidates, broadcast_if_small(false_positives), "left_semi")
    )


def _filter_by_keys(rows: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on all columns of ``keys_df``, preserving the column order of ``rows``."""
    return rows.join(
        keys_df, [rows[name] == keys_df[name] for name in keys_df.columns], how
    )


def _should_use_bloom_filter(side: JoinSide) -> bool:
    return not side.is_small and side.count <= _MAX_KEYS_PER_WORD * _FILTER_WORDS


def _split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys_df`` and definite non-matches."""
    word_col = unique_column_name("word", rows)
    bits_col = unique_column_name("bits", rows)
    key_hash = F.xxhash64(*keys_df.columns)
    one = F.lit(1).cast("long")
    word_index = F.pmod(key_hash, F.lit(_FILTER_WORDS)).alias(word_col)
    bit_masks = (
        F.call_function("shiftleft", one, F.hash(key_hash, F.lit(n))) for n in range(3)
    )
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)

    bloom_filter = materialize(
        keys_df.groupBy(word_index).agg(F.bit_or(key_mask).alias(bits_col))
    )
    joined = rows.select("*", word_index).join(
        F.broadcast(bloom_filter), word_col, "left"
    )
    might_match = F.col(bits_col).bitwiseAND(key_mask).eqNullSafe(key_mask)
    return joined.where(might_match).drop(word_col, bits_col), joined.where(
        ~might_match
    ).drop(word_col, bits_col)


def _estimate_row_bytes(rows: DataFrame) -> Column:
    column_sizes = [
        F.coalesce(F.octet_length(rows[field.name].cast("string")), F.lit(0))
        for field in rows.schema
        if not isinstance(field.dataType, NumericType)
    ]
    return sum(column_sizes, F.lit(8 * len(rows.columns)).cast("long"))
