"""Split a DataFrame into sorted shards of equal byte size using histogram sort.

Spark's range partitioner estimates its boundaries from a sample of rows and ignores row size.
This module counts the exact bytes below each candidate boundary over all rows, and refines the
candidates until every boundary is within a tolerance. Each pass reads only a few numbers per row,
and the full rows are shuffled once (Kalé and Krishnan, "A comparison based parallel sorting
algorithm", ICPP 1993).
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.columns import ColumnOrName, as_column, unique_column_name
from civiclake.sources.scratch import materialize

# Composite sort key: the key, the tie-breaker and an id that distinguishes duplicate rows.
SortKey = tuple[int, int, int]

_SORT_COLUMNS = ("key", "tie", "copy")
_MIN_LONG = -(1 << 63)
_MIN_SORT_KEY = (_MIN_LONG, _MIN_LONG, _MIN_LONG)
_PROBES_PER_PASS = 1 << 16
_PROBES_PER_SPLITTER = (4, 128)


class _HistogramBin(NamedTuple):
    """Statistics for the rows between one probe (inclusive) and the next (exclusive)."""

    probe: SortKey
    rows: int
    size: int
    least: SortKey
    greatest: SortKey

    def inner_probes(self, count: int) -> set[SortKey]:
        """Return probes that split the bin on the first sort field in which its rows differ."""
        for field, (low, high) in enumerate(zip(self.least, self.greatest)):
            if low < high:
                prefix, suffix = self.least[:field], _MIN_SORT_KEY[field + 1 :]
                return {
                    (*prefix, value, *suffix)
                    for value in _evenly_spaced_values(low, high, count)
                }
        return set()

    def is_one_row_repeated(self) -> bool:
        return self.rows > 1 and self.least == self.greatest


@dataclass(frozen=True)
class _KeyRanges:
    """Consecutive key ranges, one per task. Each shard consists of ``per_shard`` ranges.

    ``in_the_way`` holds the duplicate sort keys that caused a splitter to miss its tolerance.
    """

    splitters: list[SortKey]
    rows_below: np.ndarray
    per_shard: int
    in_the_way: list[SortKey]

    def first_slots(self) -> np.ndarray:
        shard_starts = np.arange(len(self.splitters)) // self.per_shard * self.per_shard
        return self.rows_below - self.rows_below[shard_starts]


def shard(
    df: DataFrame,
    num_shards: int,
    key: ColumnOrName,
    size: ColumnOrName,
    tie_break: ColumnOrName | None = None,
    tolerance: float = 0.001,
    task_bytes: int = 256 << 20,
) -> DataFrame:
    """Range-partition rows into ``num_shards`` shards of equal ``size``; add ``shard`` and ``slot``.

    ``slot`` is the 0-based row number within a shard, ordered by ``key``, then ``tie_break``. Both
    must be integers; hash an id for a pseudo-random order. Each boundary is within ``tolerance``
    (a fraction of the shard size) of its ideal position, or as close as whole rows allow. Rows
    with the same key stay together unless that exceeds the tolerance, in which case they are split
    by ``tie_break``. A shard larger than ``task_bytes`` is split across several tasks.

    Null keys sort first, and a size that is null or below 1 counts as 1. Rows with the same key
    and tie-breaker, such as duplicates, are adjacent. If a boundary must fall between them, only
    those rows are first materialized and assigned ids, so any number of them is split evenly.
    Some shards stay empty if the rows are too few or too large to fill them all, and empty input
    gives an empty result.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    sort_col, range_col, offset_col = (
        unique_column_name(n, df) for n in ("place", "range", "first_slot")
    )
    order_cols = [F.col(f"{sort_col}.{field}") for field in _SORT_COLUMNS]
    keyed_df = df.withColumn(sort_col, _sort_key_with_size(key, tie_break, size))
    keys_df = materialize(keyed_df.select(sort_col))
    ranges = _find_ranges(
        keys_df.select(f"{sort_col}.*"), num_shards, tolerance, task_bytes
    )

    if ranges.in_the_way:
        keys, ties, _ = zip(*ranges.in_the_way)
        is_duplicate = order_cols[0].isin(*keys) & order_cols[1].isin(*ties)
        salted_key = F.col(sort_col).withField(
            "copy", F.xxhash64(F.monotonically_increasing_id())
        )
        duplicates_df = materialize(
            keyed_df.where(is_duplicate).withColumn(sort_col, salted_key)
        )
        keyed_df = keyed_df.where(~is_duplicate).union(duplicates_df)
        keys_df = keys_df.where(~is_duplicate).union(duplicates_df.select(sort_col))
        ranges = _find_ranges(
            keys_df.select(f"{sort_col}.*"), num_shards, tolerance, task_bytes
        )

    range_ids = np.arange(len(ranges.splitters))
    range_window = Window.partitionBy(range_col).orderBy(*order_cols)
    return (
        keyed_df.withColumns(
            {
                range_col: _lookup_by_range(
                    ranges.splitters, range_ids, order_cols
                ).cast("int"),
                offset_col: _lookup_by_range(
                    ranges.splitters, ranges.first_slots(), order_cols
                ),
            }
        )
        .repartitionById(len(range_ids), range_col)
        .withColumns(
            {
                "shard": F.floor(F.col(range_col) / ranges.per_shard).cast("int"),
                "slot": F.col(offset_col) + F.row_number().over(range_window) - 1,
            }
        )
        .drop(range_col, offset_col, sort_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of :func:`shard` to a new directory, with consecutive slots in each file."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _sort_key_with_size(
    key: ColumnOrName, tie_break: ColumnOrName | None, size: ColumnOrName
) -> Column:
    """Build a struct of a row's sort key, before duplicates are salted, and its size."""
    fields = key, F.lit(0) if tie_break is None else tie_break, F.lit(0)
    return F.struct(
        *(
            _to_sortable_long(field).alias(name)
            for name, field in zip(_SORT_COLUMNS, fields)
        ),
        F.greatest(as_column(size).cast("long"), F.lit(1)).alias("size"),
    )


def _find_ranges(
    keys_df: DataFrame, num_shards: int, tolerance: float, task_bytes: int
) -> _KeyRanges:
    bins = _compute_histogram(keys_df, [_MIN_SORT_KEY])
    if not bins:
        return _KeyRanges([_MIN_SORT_KEY], np.zeros(1, np.int64), 1, [])
    shard_size = bins[0].size / num_shards
    ranges_per_shard = math.ceil(shard_size / task_bytes)
    range_ids = np.arange(num_shards * ranges_per_shard)
    targets = range_ids * shard_size / ranges_per_shard
    # Splitters within a shard only balance tasks, so they can use a much looser tolerance.
    max_error = (
        np.where(range_ids % ranges_per_shard == 0, tolerance, 0.25 / ranges_per_shard)
        * shard_size
    )

    while True:
        bytes_below = np.cumsum([0, *(b.size for b in bins)])
        bin_ids = np.searchsorted(bytes_below, targets, "right") - 1
        nearest = bin_ids + (
            targets - bytes_below[bin_ids] > bytes_below[bin_ids + 1] - targets
        )
        to_refine = bin_ids[np.abs(bytes_below[nearest] - targets) > max_error]
        num_probes = int(
            np.clip(_PROBES_PER_PASS // max(len(to_refine), 1), *_PROBES_PER_SPLITTER)
        )
        new_probes = set().union(
            *(
                bins[index].inner_probes(num_probes * count)
                for index, count in Counter(to_refine).items()
            )
        )
        if not new_probes:
            break
        bin_edges = {bins[i].probe for i in {*bin_ids, *(bin_ids + 1)} if i < len(bins)}
        bins = _compute_histogram(
            keys_df, sorted({_MIN_SORT_KEY} | bin_edges | new_probes)
        )

    splitter_bins = nearest[nearest < len(bins)]
    rows_below = np.cumsum([0, *(b.rows for b in bins)])
    splitters = [bins[index].probe for index in splitter_bins]
    duplicate_keys = [
        bins[i].least for i in np.unique(to_refine) if bins[i].is_one_row_repeated()
    ]
    return _KeyRanges(
        splitters, rows_below[splitter_bins], ranges_per_shard, duplicate_keys
    )


def _compute_histogram(
    keys_df: DataFrame, probes: list[SortKey]
) -> list[_HistogramBin]:
    """Return the non-empty bins in order. Collects at most one row per probe to the driver."""
    bin_id = _lookup_by_range(probes, np.arange(len(probes)), _SORT_COLUMNS)
    bounds = [F.struct(*map(agg_func, _SORT_COLUMNS)) for agg_func in (F.min, F.max)]
    grouped = keys_df.withColumn("cell", bin_id).groupBy("cell")
    bin_stats = grouped.agg(F.count("*"), F.sum("size"), *bounds).collect()
    return [_HistogramBin(probes[index], *stats) for index, *stats in sorted(bin_stats)]


def _lookup_by_range(
    splitters: list[SortKey], values: np.ndarray, order_cols: Sequence[ColumnOrName]
) -> Column:
    """Look up the value for the last splitter at or below each row's sort key."""
    encoded_splitters = _encode_sort_keys(np.array(splitters, np.int64))

    def search(keys: pa.Array, ties: pa.Array, salts: pa.Array) -> pa.Array:
        encoded_keys = _encode_sort_keys(
            np.column_stack([field.to_numpy() for field in (keys, ties, salts)])
        )
        return pa.array(
            values[np.searchsorted(encoded_splitters, encoded_keys, "right") - 1],
            pa.int64(),
        )

    return F.arrow_udf(search, "long")(*order_cols)


def _encode_sort_keys(sort_keys: np.ndarray) -> np.ndarray:
    """Encode rows of signed integers as order-preserving byte strings."""
    return (
        (sort_keys ^ _MIN_LONG).astype(">i8").view(f"S{8 * len(_SORT_COLUMNS)}").ravel()
    )


def _evenly_spaced_values(low: int, high: int, count: int) -> range:
    """Return about ``count`` evenly spaced values in the interval ``(low, high]``."""
    step = max((high - low) // (count + 1), 1)
    return range(low + step, high + 1, step)


def _to_sortable_long(key: ColumnOrName) -> Column:
    return F.coalesce(as_column(key).cast("long"), F.lit(_MIN_LONG))
