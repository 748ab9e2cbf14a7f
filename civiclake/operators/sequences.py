"""Ordered per-key operations that avoid sending all rows of a skewed key to one task.

A plain window sorts each key in a single task, which becomes a straggler when one key holds a large
share of the rows. These operators split skewed keys into *blocks* of consecutive rows. Blocks are
processed independently, and only per-block summaries are combined across the key.

Every operator takes a ``block`` argument returned by :func:`find_blocks`. It can also be a column
expression that is non-decreasing in the sort order and null for all rows of a key that needs no
splitting. Results do not depend on the block boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from civiclake.functions.columns import ColumnOrName, as_column, null_to_zero
from civiclake.operators.joins import JoinSide
from civiclake.operators.stacking import union_by_name
from civiclake.session import max_rows_per_task
from civiclake.sources.scratch import materialize

# Expected number of cut points for a key that fills one task. Keys with fewer are not split.
_CUTS_PER_FULL_TASK = 4
# Number of bits of the block index resolved by each level of the search tree.
_BITS_PER_LEVEL = 7


@dataclass(frozen=True)
class Blocks:
    """Cut points (block boundaries) for any number of skewed keys, as one stored tree per key.

    Each search tree node holds at most 127 cut points, and assigning rows to blocks takes one join
    per level. One level handles keys with a few million rows; three handle a hundred billion.
    """

    keys: Sequence[str]
    order: Sequence[str]
    nodes: JoinSide
    levels: int
    direction: int = 1

    def backwards(self) -> Blocks:
        """Return the same blocks, numbered for the reverse sort order."""
        return replace(self, direction=-self.direction)

    def attach(self, df: DataFrame) -> DataFrame:
        """Add ``_block``: the count of cut points at or before a row, or null for unsplit keys."""
        columns = df.columns
        block_offset = null_to_zero("_block")
        df = df.withColumn("_block", F.lit(None).cast("long"))
        for level in reversed(range(self.levels)):
            df = df.withColumn(
                "_node", _node(F.xxhash64(*self.keys), F.lit(level), block_offset)
            )
            if not self.nodes.is_small:
                df = materialize(df)
            local_index = _bisect_right(F.struct(*self.order), F.col("_cuts"))
            next_offset = block_offset + F.shiftleft(
                local_index.cast("long"), level * _BITS_PER_LEVEL
            )
            block = F.when(F.col("_cuts").isNull(), F.col("_block")).otherwise(
                next_offset
            )
            joined = self.nodes.join_to(df, ["_node"], self.order, "left")
            df = joined.select(*columns, block.alias("_block"))
        return df.withColumn("_block", F.col("_block") * self.direction)


def find_blocks(
    source: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Blocks | None:
    """Compute block boundaries for the skewed keys in ``source``, or return None if there are none.

    ``order`` must name plain columns. Cut points are sampled at a fixed rate, so block size does
    not depend on the input size or on how rows cluster in time. ``source`` should be cheap to scan
    and have the same distribution as the rows to be sorted. ``prepare`` derives the key and order
    columns and is applied only to the sample.
    """
    fraction = min(1.0, _CUTS_PER_FULL_TASK / max_rows_per_task(source.sparkSession))
    sampled = prepare(source.sample(fraction, seed=1)).select(
        F.xxhash64(*keys).alias("key"), F.struct(*order).alias("spot")
    )
    max_cuts = sampled.groupBy("key").count().agg(F.max("count")).first()[0] or 0
    if max_cuts < _CUTS_PER_FULL_TASK:
        return None

    key_window = Window.partitionBy("key")
    cut_points = sampled.withColumns(
        {
            "number": F.row_number().over(key_window.orderBy("spot")),
            "cuts": F.count("*").over(key_window),
        }
    ).where(F.col("cuts") >= _CUTS_PER_FULL_TASK)
    cut_number = F.col("number").cast("long")
    trailing_zeros = F.bit_count(cut_number.bitwiseAND(-cut_number) - 1)
    node = _node(
        F.col("key"), F.floor(trailing_zeros / _BITS_PER_LEVEL).cast("int"), cut_number
    )
    sorted_cuts = F.sort_array(F.collect_list("spot")).alias("_cuts")
    nodes = JoinSide.of(cut_points.groupBy(node.alias("_node")).agg(sorted_cuts))
    return Blocks(
        keys, order, nodes, levels=(max_cuts.bit_length() - 1) // _BITS_PER_LEVEL + 1
    )


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    *,
    block: Blocks | Column | None,
    order: Sequence[ColumnOrName],
    aggregate: Callable[[str], Column],
    value: ColumnOrName,
    name: str,
) -> DataFrame:
    """Add column ``name``: the aggregate of ``value`` over preceding rows with the same key.

    ``aggregate`` is ``F.sum``, ``F.min`` or ``F.max``. Each block is seeded with an extra row
    holding the aggregate of all preceding blocks.
    """

    def aggregate_preceding(window: WindowSpec) -> Column:
        return aggregate(name).over(window.rowsBetween(Window.unboundedPreceding, -1))

    df = df.withColumn(name, as_column(value))
    if block is None:
        return df.withColumn(
            name, aggregate_preceding(Window.partitionBy(*keys).orderBy(*order))
        )

    df = _with_block(df, block)
    seed_rows = (
        df.where(F.col("_block").isNotNull())
        .groupBy(*keys, "_block")
        .agg(aggregate(name).alias(name))
        .withColumn(
            name, aggregate_preceding(Window.partitionBy(*keys).orderBy("_block"))
        )
        .where(F.col(name).isNotNull())
        .withColumn("_opening", F.lit(True))
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(
        F.desc_nulls_last("_opening"), *order
    )
    return (
        union_by_name([df, seed_rows])
        .withColumn(name, aggregate_preceding(block_window))
        .where(F.col("_opening").isNull())
        .drop("_block", "_opening")
    )


def with_next_row(
    df: DataFrame,
    keys: Sequence[str],
    *,
    block: Blocks | Column | None,
    position: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``next``: a struct of ``columns`` from the key's next row, or null for its last row.

    ``position`` is the sort column and must be unique within each key.
    """
    next_row = F.lead(F.struct(*columns))
    if block is None:
        return df.withColumn(
            "next", next_row.over(Window.partitionBy(*keys).orderBy(position))
        )

    block_window = Window.partitionBy(*keys, "_block").orderBy(position)
    boundary_window = Window.partitionBy(*keys, "_lane").orderBy(position)
    return (
        _with_block(df, block)
        .withColumns(
            {
                "next": next_row.over(block_window),
                "_number": F.row_number().over(block_window),
            }
        )
        .withColumn("_lane", _lane())
        .withColumn("next", F.coalesce("next", next_row.over(boundary_window)))
        .drop("_block", "_number", "_lane")
    )


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    *,
    block: Blocks | Column | None,
    position: ColumnOrName,
    value: ColumnOrName,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same ``value`` (null-safe).

    ``position`` is the sort column and must be unique within each key. Returns the keys and:

    - ``run``: the 1-based run number within the key;
    - ``value`` and ``length``: the run's value and row count;
    - ``start`` and ``next_start``: the start positions of this run and the next.
    """
    single_rows = _with_block(df, F.lit(0) if block is None else block).select(
        *keys,
        "_block",
        as_column(position).alias("start"),
        as_column(value).alias("value"),
        F.lit(1).alias("length"),
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy("start")
    next_span = F.lead(F.struct("start", "value"))
    runs = _merge_adjacent_spans(
        single_rows,
        block_window,
        _differs_from_previous(block_window),
        next_span.over(block_window),
    )
    run_number = F.row_number().over(block_window)

    if block is not None:
        boundary_window = Window.partitionBy(*keys, "_lane").orderBy("start")
        local_run_number = F.col("_number")
        # The increment for a block's last run also counts the block's interior runs.
        run_increment = F.greatest(local_run_number - 1, F.col("_begins").cast("int"))
        runs = _merge_adjacent_spans(
            runs.withColumn("_number", run_number).withColumn("_lane", _lane()),
            boundary_window,
            begins=(local_run_number > 1) | _differs_from_previous(boundary_window),
            following=F.coalesce("next", next_span.over(boundary_window)),
            _run=F.sum(run_increment).over(_cumulative_window(boundary_window)),
        )
        # The first run ending in each block now has its final number; offset the others from it.
        run_number += F.first("_run").over(_cumulative_window(block_window)) - 1

    next_start = F.col("next.start").alias("next_start")
    return runs.select(
        *keys,
        run_number.cast("long").alias("run"),
        "value",
        "length",
        "start",
        next_start,
    )


def _with_block(df: DataFrame, block: Blocks | Column) -> DataFrame:
    return (
        block.attach(df)
        if isinstance(block, Blocks)
        else df.withColumn("_block", block)
    )


def _node(key: Column, level: Column, cut_number: Column) -> Column:
    """Return the ID of the node covering ``cut_number`` at ``level`` of the key's search tree."""
    node_index = F.call_function(
        "shiftright", cut_number, (level + 1) * _BITS_PER_LEVEL
    )
    return F.struct(key.alias("key"), level.alias("level"), node_index.alias("number"))


def _bisect_right(value: Column, sorted_items: Column) -> Column:
    """Count a node's sorted cut points that are at most ``value``, using binary search."""

    def advance(index: Column, step: Column) -> Column:
        can_advance = F.get(sorted_items, index + step - 1) <= value
        return F.when(can_advance, index + step).otherwise(index)

    step_sizes = [1 << bit for bit in reversed(range(_BITS_PER_LEVEL))]
    return F.aggregate(F.lit(step_sizes), F.lit(0), advance)


def _merge_adjacent_spans(
    spans: DataFrame,
    order: WindowSpec,
    begins: Column,
    following: Column,
    **running_aggs: Column,
) -> DataFrame:
    """Keep the last span of each run, updated with the run's ``start`` and total ``length``."""
    span_aggs = {
        "_start": F.max(F.when(F.col("_begins"), F.col("start"))).over(
            _cumulative_window(order)
        ),
        "_rows": F.sum("length").over(_cumulative_window(order)),
    }
    length = F.col("_rows") - F.lag("_rows", default=0).over(order)
    return (
        spans.withColumns({"_begins": begins, "next": following})
        .withColumns({**span_aggs, **running_aggs})
        .where(F.col("next").isNull() | ~F.col("next.value").eqNullSafe(F.col("value")))
        .withColumns({"length": length, "start": F.col("_start")})
    )


def _lane() -> Column:
    """Return a partition key that co-locates the first and last rows of all blocks of a key.

    Interior rows stay partitioned by block.
    """
    return F.when((F.col("_number") > 1) & F.col("next").isNotNull(), F.col("_block"))


def _differs_from_previous(order: WindowSpec) -> Column:
    changed = ~F.col("value").eqNullSafe(F.lag("value").over(order))
    return (F.row_number().over(order) == 1) | changed


def _cumulative_window(order: WindowSpec) -> WindowSpec:
    return order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
