"""Exact quantiles per group in bounded memory.

Spark's exact ``percentile`` holds every distinct value of a group in one task. However, clamping
values to an interval around a quantile does not change that quantile. For large groups, quantile
sketches are used to find narrow bounds that are guaranteed to contain it, and values are clamped
to those bounds. ``percentile`` then sees only the few distinct values between them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.operators.groups import join_group_values
from civiclake.session import max_rows_per_task

# Each narrowing pass splits the interval into this many equal-frequency bins and keeps at most five.
_NUM_BINS = 500
_RETAINED_BINS = 5
_SKETCH_ACCURACY = 4 * _NUM_BINS


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    *extra_aggs: Column,
) -> DataFrame:
    """Return one row per group with the named ``quantiles`` of ``column`` and any ``extra_aggs``.

    Quantile q is interpolated linearly at position q * (n - 1) in the sorted values. Keys must
    not be null and values must be finite. ``df`` is read several times, so pass a stored or
    materialized DataFrame. Values held in memory per group are roughly capped at the task limit.
    """
    max_values = max_rows_per_task(df.sparkSession)
    group_sizes = df.groupBy(*keys).count()
    max_in_bounds = group_sizes.agg(F.max("count")).first()[0] or 0
    values = dict.fromkeys(quantiles, F.col(column))

    if max_in_bounds > max_values:
        unbounded = _bounds_struct(F.lit(float("-inf")), F.lit(float("inf")))
        large_groups = group_sizes.where(F.col("count") > max_values)
        bounds = large_groups.select(*keys, *map(unbounded.alias, quantiles))
        while max_in_bounds > max_values:
            bounds = _narrow_bounds(
                join_group_values(df, bounds, keys), keys, column, quantiles
            )
            max_in_bounds = max_in_bounds * _RETAINED_BINS // _NUM_BINS
        df = join_group_values(df, bounds, keys, "left")
        values = {
            name: F.least(F.greatest(column, f"{name}.low"), f"{name}.high")
            for name in quantiles
        }

    quantile_aggs = [
        F.percentile(values[name], q).alias(name) for name, q in quantiles.items()
    ]
    return df.groupBy(*keys).agg(*extra_aggs, *quantile_aggs)


def _narrow_bounds(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return tighter bounds per group and quantile, given rows joined to their current bounds."""
    value = F.col(column)
    fractions = F.expr(
        f"array({', '.join(f'{i / _NUM_BINS}D' for i in range(_NUM_BINS + 1))})"
    )

    def build_histogram(bounds: Column) -> Column:
        value_in_bounds = F.when(
            (value > bounds["low"]) & (value < bounds["high"]), value
        )
        return F.struct(
            F.min(bounds["low"]).alias("low"),
            F.min(bounds["high"]).alias("high"),
            F.count_if(value <= bounds["low"]).alias("below"),
            F.count(value_in_bounds).alias("inside"),
            F.percentile_approx(value_in_bounds, fractions, _SKETCH_ACCURACY).alias(
                "cuts"
            ),
        )

    def compute_bounds(histogram: Column, q: float) -> Column:
        position = q * (F.col("_size") - 1) - histogram["below"]
        bins_per_value = _NUM_BINS / F.greatest(histogram["inside"], F.lit(1))
        # Pad by one bin on each side, which is four times the sketch's maximum rank error.
        low_index = F.floor(F.floor(position) * bins_per_value) - 1
        high_index = F.ceil((F.ceil(position) + 1) * bins_per_value) + 1
        bin_edges = histogram["cuts"]
        low = F.when(
            low_index >= 0,
            F.get(bin_edges, F.least(low_index, F.lit(_NUM_BINS)).cast("int")),
        )
        high = F.when(
            high_index <= _NUM_BINS,
            F.get(bin_edges, F.greatest(high_index, F.lit(0)).cast("int")),
        )
        return _bounds_struct(
            F.coalesce(low, histogram["low"]), F.coalesce(high, histogram["high"])
        )

    histograms = df.groupBy(*keys).agg(
        F.count("*").alias("_size"),
        *[build_histogram(F.col(name)).alias(name) for name in quantiles],
    )
    return histograms.select(
        *keys,
        *[compute_bounds(F.col(name), q).alias(name) for name, q in quantiles.items()],
    )


def _bounds_struct(low: Column, high: Column) -> Column:
    return F.struct(low.alias("low"), high.alias("high"))
