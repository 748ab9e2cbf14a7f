"""Profile source attributes: names, types, schema drift and values lost in type conversion."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.columns import prevent_inlining
from civiclake.functions.documents import (
    expand_scientific_notation,
    json_type,
    member_count,
)
from civiclake.functions.text import is_not_blank
from civiclake.operators.sequences import find_blocks, with_next_row
from civiclake.operators.stacking import union_with_label
from civiclake.plans.bronze import flatten_features
from civiclake.plans.feeds import Field
from civiclake.plans.raw import parsed
from civiclake.plans.silver import (
    extract_attribute_records,
    text_of,
    winning_key,
    coalesce_field_text,
)

NO_KEY = "(none)"


def sample_attributes(raw_feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return one arbitrary non-empty attributes object per feed, as a JSON string."""

    def sample_feed(raw: DataFrame) -> DataFrame:
        count = member_count("feature", "$.attributes")
        attributes = F.to_json(F.try_variant_get("feature", "$.attributes", "variant"))
        return (
            flatten_features(raw)
            .where(count > 0)
            .limit(1)
            .select(
                attributes.alias("sample_attributes"), count.alias("attribute_count")
            )
        )

    return union_with_label(
        {feed: sample_feed(raw) for feed, raw in raw_feeds.items()}, "feed"
    )


def profile_attributes(raw_feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return occurrence counts and file coverage by feed, attribute name and JSON type."""
    features = union_with_label(
        {f: flatten_features(raw) for f, raw in raw_feeds.items()}, "feed"
    )
    members = F.try_variant_get("feature", "$.attributes", "map<string,variant>")
    return (
        features.select(
            "feed", "source_file_name", F.explode(members).alias("attribute", "value")
        )
        .groupBy(
            "feed",
            "attribute",
            json_type("value").alias("json_type"),
            "source_file_name",
        )
        .count()
        .groupBy("feed", "attribute", "json_type")
        .agg(
            F.sum("count").alias("occurrences"),
            F.count("*").alias("files"),
            F.min("source_file_name").alias("first_file_name"),
            F.max("source_file_name").alias("last_file_name"),
        )
    )


def detect_schema_drift(raw_feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return the declared fields added or removed between consecutive snapshots of each feed.

    Documents that declare no fields are ignored, as are non-string field names.
    """
    documents = union_with_label(
        {feed: parsed(raw) for feed, raw in raw_feeds.items()}, "feed"
    )
    # Only JSON strings can be cast to binary, so non-string names become null.
    fields = F.try_variant_get("raw_data", "$.fields", "array<struct<name: binary>>")
    names = F.array_distinct(
        F.array_compact("fields.name").cast("array<string>")
    ).alias("names")
    schemas = (
        documents.withColumn("fields", prevent_inlining(fields))
        .where(F.array_size("fields") > 0)
        .select("feed", "source_file_name", names)
    )
    schema_pairs = with_next_row(
        schemas,
        ["feed"],
        block=find_blocks(documents.drop("raw_data"), ["feed"], ["source_file_name"]),
        position="source_file_name",
        columns=["source_file_name", "names"],
    )
    changes = F.create_map(
        F.lit("added"),
        F.array_except("next.names", "names"),
        F.lit("removed"),
        F.array_except("names", "next.names"),
    )
    return schema_pairs.select(
        "*", F.explode(changes).alias("change", "changed_names")
    ).select(
        "feed",
        "next.source_file_name",
        F.explode("changed_names").alias("field_name"),
        "change",
        F.col("source_file_name").alias("previous_file_name"),
    )


def audit_fallbacks(raw: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Count how often each source key is selected for each column.

    Also counts how often the selected value is invalid, and how often an invalid value shadows a
    valid fallback.
    """

    def audit_field(field: Field) -> Column:
        def is_valid(text: Column) -> Column:
            return field.parse(text).isNotNull() if field.parse else is_not_blank(text)

        text = coalesce_field_text(field)
        is_invalid = text.isNotNull() & ~is_valid(text)
        has_valid_fallback = F.lit(False)
        for key in field.keys[1:]:
            has_valid_fallback |= is_valid(text_of(key))
        return F.struct(
            F.lit(field.column).alias("column_name"),
            F.coalesce(winning_key(field), F.lit(NO_KEY)).alias("winning_key"),
            is_invalid.alias("unusable"),
            (is_invalid & has_valid_fallback).alias("shadowed"),
        )

    return (
        extract_attribute_records(raw, fields)
        .select(F.inline(F.array(*map(audit_field, fields))))
        .groupBy("column_name", "winning_key")
        .agg(
            F.count("*").alias("records"),
            F.count_if("unusable").alias("unusable"),
            F.count_if("shadowed").alias("shadowed"),
        )
    )


def find_unparseable_values(raw: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return non-null numeric and timestamp inputs that silver parses to null, with lineage."""
    fields = [field for field in fields if field.parse]

    def capture_parse_failure(field: Field) -> Column:
        text = coalesce_field_text(field)
        return F.struct(
            winning_key(field).alias("attribute"),
            F.when(field.parse(text).isNull(), text).alias("raw_value"),
        )

    original_value = expand_scientific_notation(
        F.col("raw_value"), "feature", F.col("attribute")
    )
    return (
        extract_attribute_records(raw, fields)
        .select("*", F.inline(F.array(*map(capture_parse_failure, fields))))
        .where(F.col("raw_value").isNotNull())
        .select(
            "source_file_name",
            "feature_index",
            "attribute",
            original_value.alias("raw_value"),
        )
    )
