"""The silver layer: one typed row per feature and snapshot.

Snapshots are not deduplicated, so a record that appears in several snapshots has several rows. See
:mod:`civiclake.plans.current` for one row per record.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.columns import prevent_inlining
from civiclake.functions.documents import (
    attribute_texts,
    has_member,
    expand_scientific_notation,
)
from civiclake.plans.bronze import flatten_features
from civiclake.plans.feeds import SILVER_FIELDS, Field
from civiclake.sources.warehouse import Warehouse

LINEAGE_COLUMNS = ("source_file_name", "loaded_at")


def conform(
    raw: DataFrame, fields: Sequence[Field], keep: Sequence[str] = LINEAGE_COLUMNS
) -> DataFrame:
    """Convert a batch or stream of raw documents into typed rows, without a shuffle.

    Every feature with an ``attributes`` member, even a null one, produces a row. The output
    columns are the ``fields``, followed by the passthrough columns in ``keep``.
    """
    extracted = extract_attribute_records(raw, fields).select(
        *[_normalize_field_text(field).alias(field.column) for field in fields], *keep
    )
    return extracted.select(
        *[_convert_field(field).alias(field.column) for field in fields], *keep
    )


def write_silver(
    raw_feeds: Mapping[str, DataFrame], warehouse: Warehouse, label: str = ""
) -> list[str]:
    """Overwrite the silver table of each given feed and return the table names."""
    tables = {
        f"silver_{feed}": conform(raw, SILVER_FIELDS[feed])
        for feed, raw in raw_feeds.items()
    }
    warehouse.replace_all(tables, label=label)
    return list(tables)


def extract_attribute_records(raw: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return the features that have an ``attributes`` member.

    The added ``texts`` struct holds the string value of each source key in ``fields``.
    """
    keys = dict.fromkeys(key for field in fields for key in field.keys)
    return (
        flatten_features(raw)
        .withColumn("texts", prevent_inlining(attribute_texts("feature", keys)))
        .where(F.col("texts").isNotNull() | has_member("feature", "attributes"))
    )


def text_of(key: str) -> Column:
    """Return an attribute's string value in a row of :func:`extract_attribute_records`."""
    return F.col(f"texts.`{key}`")


def winning_key(field: Field) -> Column:
    """Return a field's first key with a non-null value in :func:`extract_attribute_records`."""
    return F.coalesce(*[F.when(text_of(key).isNotNull(), key) for key in field.keys])


def coalesce_field_text(field: Field) -> Column:
    """Return a field's first non-null value in a row of :func:`extract_attribute_records`."""
    return F.coalesce(*map(text_of, field.keys))


def _normalize_field_text(field: Field) -> Column:
    text = coalesce_field_text(field)
    return (
        text
        if field.parse
        else expand_scientific_notation(text, "feature", winning_key(field))
    )


def _convert_field(field: Field) -> Column:
    value = F.col(field.column)
    if field.default is not None:
        value = F.coalesce(value, F.lit(field.default))
    convert = field.parse or field.clean
    return convert(value) if convert else value
