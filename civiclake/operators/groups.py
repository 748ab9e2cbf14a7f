"""Join per-group values back to their rows without shuffling a whole group to one partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.operators.joins import JoinSide

_NUM_SALTS = 256


def join_group_values(
    df: DataFrame, group_values: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join materialized ``df`` to one narrow ``group_values`` row per key, ahead of a group-by.

    Spark does not split skewed join partitions when an aggregation on the same key follows, so
    ``group_values`` is broadcast if its measured size is small. Otherwise it is replicated once
    per salt, and ``df`` is salted by input partition id.
    """
    side = JoinSide.of(group_values)
    if side.is_small:
        return df.join(side.hinted(), list(keys), how)
    salted = df.withColumn("_salt", F.spark_partition_id() % _NUM_SALTS)
    replicated = side.rows.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")
