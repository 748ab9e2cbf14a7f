"""Unique row keys and global running totals, without moving the data to a single partition."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from civiclake.functions.columns import ColumnOrName, unique_column_name
from civiclake.operators.joins import JoinSide
from civiclake.sources.scratch import materialize


def with_row_key(
    df: DataFrame, key_column: str, id_column: str, content_columns: Sequence[str]
) -> DataFrame:
    """Add a struct ``key_column`` that is unique per row and stable across scans.

    Keys sort by their ``id`` field, nulls first, and work as join keys even when the id is null.
    Only rows with duplicate ids cost more than a scan of the ids: they are materialized with a hash
    of ``content_columns`` and a serial number, which only breaks ties on both id and hash.
    """
    row_id = F.col(id_column).alias("id")
    keyed_df = df.withColumn(key_column, F.struct(row_id))
    duplicate_ids = JoinSide.of(
        keyed_df.groupBy(key_column)
        .count()
        .where(F.col("count") > 1)
        .select(key_column)
    )

    zero = F.lit(0).cast("long")
    id_only_key = F.struct(row_id, zero.alias("content"), zero.alias("serial"))
    if not duplicate_ids.count:
        return df.withColumn(key_column, id_only_key)

    ids_df = duplicate_ids.hinted()
    same_id = keyed_df[key_column] == ids_df[key_column]
    full_key = F.struct(
        row_id,
        F.xxhash64(*content_columns).alias("content"),
        F.monotonically_increasing_id().alias("serial"),
    )
    duplicates_df = materialize(
        keyed_df.join(ids_df, same_id, "left_semi").withColumn(key_column, full_key)
    )
    return (
        keyed_df.join(ids_df, same_id, "left_anti")
        .withColumn(key_column, id_only_key)
        .union(duplicates_df)
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[ColumnOrName], amount_column: str
) -> DataFrame:
    """Range-sort a narrow ``df`` and add global ``rows_before`` and ``amount_before`` columns.

    Prefix sums are computed within each partition and materialized. Only per-partition totals are
    collected to the driver. ``amount_column`` must contain non-null integers.
    """
    partition_col = unique_column_name("range", df)
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sorted_df = sorted_df.withColumn(partition_col, F.spark_partition_id())
    output_cols = ("rows_before", "amount_before")

    def add_prefix_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = total = 0
        for batch in batches:
            amounts = batch[amount_column].to_numpy().astype(np.int64)
            prefix_sums = [
                count + np.arange(len(batch)),
                total + np.cumsum(amounts) - amounts,
            ]
            yield pa.record_batch(
                [*batch.columns, *prefix_sums],
                names=[*batch.schema.names, *output_cols],
            )
            count = count + len(batch)
            total = total + amounts.sum()

    schema = StructType(
        [*sorted_df.schema, *(StructField(name, LongType()) for name in output_cols)]
    )
    cumulative_df = materialize(
        sorted_df.mapInArrow(add_prefix_sums, schema.toNullable())
    )

    partition_stats = (
        cumulative_df.groupBy(partition_col)
        .agg(F.count("*"), F.sum(amount_column))
        .collect()
    )
    totals = np.zeros(
        (max((row[0] for row in partition_stats), default=0) + 1, len(output_cols)),
        np.int64,
    )
    for partition_id, *partition_totals in partition_stats:
        totals[partition_id] = partition_totals
    for name, offsets in zip(output_cols, (np.cumsum(totals, axis=0) - totals).T):
        partition_offsets = F.from_json(
            F.lit(json.dumps(offsets.tolist())), "array<long>"
        )
        cumulative_df = cumulative_df.withColumn(
            name, F.col(name) + partition_offsets[F.col(partition_col)]
        )
    return cumulative_df.drop(partition_col)
