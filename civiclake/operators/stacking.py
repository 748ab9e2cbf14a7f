"""Helpers for unioning multiple DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union as in :func:`union_by_name`, prepending ``label_column`` with each row's source."""
    return union_by_name(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )
