"""Validation and profiling of typed rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.columns import concat_matching_names, null_to_zero
from civiclake.functions.geography import has_valid_position
from civiclake.functions.text import is_blank
from civiclake.functions.times import timestamp_ntz_literal
from civiclake.operators.stacking import union_by_name
from civiclake.sources.warehouse import Warehouse

VALID_TABLE = "valid_requests"
QUARANTINE_TABLE = "invalid_requests"
EARLIEST_PLAUSIBLE_OPENING = date(2000, 1, 1)


def with_validation_errors(requests: DataFrame) -> DataFrame:
    """Add a ``reasons`` column listing the rules a row fails, or an empty string if it is valid."""
    opened_at = F.col("date_time_opened")
    is_plausible = opened_at.between(
        timestamp_ntz_literal(EARLIEST_PLAUSIBLE_OPENING), F.col("loaded_at")
    )
    has_coordinate = F.coalesce("latitude", "longitude").isNotNull()
    rules = {
        "missing_id": is_blank("request_id"),
        "missing_type": is_blank("request_type"),
        "bad_opened": opened_at.isNull() | ~is_plausible,
        "closed_before_opened": F.col("date_time_closed") < opened_at,
        "bad_position": has_coordinate & ~has_valid_position(),
    }
    return requests.withColumn("reasons", concat_matching_names(rules))


def split_by_validity(requests: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write each request to the valid or quarantine table and return the quarantined rows."""
    validated_df = with_validation_errors(requests)
    is_valid = F.col("reasons") == ""
    warehouse.replace_all(
        {
            VALID_TABLE: validated_df.where(is_valid).drop("reasons"),
            QUARANTINE_TABLE: validated_df.where(~is_valid),
        }
    )
    return warehouse.read(QUARANTINE_TABLE)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null, blank and exact distinct counts and top value frequency.

    All columns are profiled in one scan. Values are unpivoted into one field per data type, so
    they are compared in their native type rather than as strings.
    """
    dtypes = dict(df.dtypes)
    value_fields = {
        dtype: f"slot_{i}"
        for i, dtype in enumerate(dict.fromkeys(["string", *dtypes.values()]))
    }
    column_structs = [
        F.struct(
            F.lit(column).alias("column_name"),
            *[
                (
                    F.col(column)
                    if dtype == dtypes[column]
                    else F.lit(None).cast(dtype)
                ).alias(field)
                for dtype, field in value_fields.items()
            ],
        )
        for column in dtypes
    ]
    frequencies_df = (
        df.select(F.inline(F.array(*column_structs)))
        .groupBy("column_name", *value_fields.values())
        .count()
    )
    # Add a placeholder row with a null count per column so an empty table still lists its columns.
    names_df = df.sparkSession.range(1).select(
        F.explode(F.lit(list(dtypes))).alias("column_name")
    )

    count, is_null = F.col("count"), F.lit(True)
    for field in value_fields.values():
        is_null &= F.col(field).isNull()
    return (
        union_by_name([frequencies_df, names_df])
        .groupBy("column_name")
        .agg(
            null_to_zero(F.sum(count)).alias("total_rows"),
            null_to_zero(F.sum(F.when(is_null, count))).alias("null_rows"),
            null_to_zero(
                F.sum(F.when(F.trim(value_fields["string"]) == "", count))
            ).alias("blank_rows"),
            F.count_if(~is_null).alias("distinct_values"),
            null_to_zero(F.max(F.when(~is_null, count))).alias("top_value_rows"),
        )
    )
