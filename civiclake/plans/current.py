"""Current state of each request and parcel, taken from the latest snapshot that contains it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from civiclake.functions.text import is_not_blank
from civiclake.operators.ranking import max_row_per_group
from civiclake.operators.sequences import Blocks, find_blocks
from civiclake.session import max_rows_per_task

ID_COLUMNS = {"requests": "request_id", "parcels": "parcel_id"}


def current_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Return the latest row per non-blank ``request_id``, optionally limited to ``columns``."""
    return latest_rows(requests, "request_id", columns)


def current_parcels(parcels: DataFrame, *columns: str) -> DataFrame:
    """Return the latest row per non-blank ``parcel_id``, optionally limited to ``columns``."""
    return latest_rows(parcels, "parcel_id", columns)


def latest_rows(
    records: DataFrame,
    id_column: str,
    columns: Sequence[str] = (),
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row for each non-blank ID, also grouping by any ``per`` columns.

    Passing ``columns`` prunes all columns after the last requested one from the scan and shuffle.
    """
    keys = [id_column, *per]
    order = recency_columns(records, keys, columns)
    candidates = records.where(is_not_blank(id_column)).select(*keys, *order)
    latest = max_row_per_group(candidates, keys, order)
    return latest.select(*keys, *columns) if columns else latest.select(records.columns)


def recency_columns(
    records: DataFrame, keys: Sequence[str], columns: Sequence[str] = ()
) -> list[str]:
    """Return the sort columns whose maximum identifies a record's latest row.

    Rows are ordered by file name rather than load time because files can arrive late. Ties within
    a file are broken by the remaining columns in schema order, so the result does not depend on
    row order. Columns after the last requested one cannot affect the result and are omitted.
    """
    order = sorted(records.columns, key=lambda name: name != "source_file_name")
    order = [name for name in order if name not in keys]
    return order[: max(map(order.index, columns)) + 1] if columns else order


def find_history_blocks(records: DataFrame, id_column: str) -> Blocks | None:
    """Return blocks for IDs that appear in too many snapshots for one task, or None if none do.

    An ID's history has one entry per file, so with few files it is short regardless of duplicates.
    """
    blocks = find_blocks(
        records.where(is_not_blank(id_column)), [id_column], ["source_file_name"]
    )
    files = records.select("source_file_name").distinct()
    if blocks is None or files.count() < max_rows_per_task(records.sparkSession):
        return None
    return blocks
