"""Small helpers for writing column expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return F.col(column) if isinstance(column, str) else column


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name += "_"
    return name


def null_to_zero(column: ColumnOrName) -> Column:
    """Replace null with 0. Unlike ``fillna``, this preserves NaN."""
    return F.coalesce(column, F.lit(0))


def is_finite(column: ColumnOrName) -> Column:
    """Return true for a number that is neither infinite nor NaN."""
    return F.abs(column) < float("inf")


def prevent_inlining(expression: Column) -> Column:
    """Prevent an expensive expression from being inlined into downstream filters.

    Predicate pushdown through a projection duplicates the projected expression at every use.
    Spark cannot do this through a generator, so the value is exploded from a one-element array.
    """
    return F.explode(F.array(expression))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true, comma-separated in order; empty if none match."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )


def lookup_value(mapping: Mapping[str, str], key: Column) -> Column:
    """Look up ``key`` in a small, static mapping; return null if it is missing."""
    return F.try_element_at(
        F.from_json(F.lit(json.dumps(mapping)), "map<string,string>"), key
    )


def sorted_array_literal(json_items: Iterable[str], item_type: DataType) -> Column:
    """Build a sorted array literal from a small number of structs collected as JSON strings."""
    return F.sort_array(
        F.from_json(F.lit(f"[{','.join(json_items)}]"), ArrayType(item_type))
    )
