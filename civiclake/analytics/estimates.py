"""Approximate aggregates from fixed-size sketches, using a single scan and a bounded shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.columns import is_finite, null_to_zero
from civiclake.functions.places import placed_requests
from civiclake.functions.text import is_not_blank, upper_trimmed
from civiclake.functions.times import month_of

# 2^13 HyperLogLog registers: at most 8 KiB per sketch, for a standard error of about 1.1%.
HLL_PRECISION = 13
# Quantile sketches have a rank error of at most 1/1000 of the row count.
QUANTILE_ACCURACY = 1000

# A frequent-items sketch tracking n items has a count error of at most this factor * rows / n.
_FREQUENCY_ERROR_FACTOR = 3.5
# Normalised text has no consecutive spaces, so this delimiter splits city and address unambiguously.
_PLACE_SEPARATOR = "  "


def distinct_per_city(requests: DataFrame, parcels: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct requests, parcels and owners per city."""

    def aggregate_by_city(
        df: DataFrame, city_col: str, count_alias: str, **distinct_cols: str
    ) -> DataFrame:
        estimates = [
            F.hll_sketch_estimate(_sketch(column)).alias(name)
            for name, column in distinct_cols.items()
        ]
        return (
            df.where(is_not_blank(city_col))
            .groupBy(upper_trimmed(city_col).alias("city"))
            .agg(F.count("*").alias(count_alias), *estimates)
        )

    request_counts = aggregate_by_city(
        requests, "city", "request_rows", distinct_requests="request_id"
    )
    parcel_counts = aggregate_by_city(
        parcels,
        "property_city",
        "parcel_rows",
        distinct_parcels="parcel_id",
        distinct_owners="owner_name",
    )
    measures = (
        "request_rows",
        "parcel_rows",
        "distinct_requests",
        "distinct_parcels",
        "distinct_owners",
    )
    return request_counts.join(parcel_counts, "city", "full").select(
        "city", *[null_to_zero(measure).alias(measure) for measure in measures]
    )


def monthly_address_sketches(requests: DataFrame) -> DataFrame:
    """Return the row count and a mergeable HLL sketch of addresses per city and opening month."""
    return (
        placed_requests(requests.where(F.col("date_time_opened").isNotNull()))
        .groupBy("city", month_of("date_time_opened").alias("month"))
        .agg(F.count("*").alias("request_rows"), _sketch("address").alias("sketch"))
    )


def rolling_addresses(sketches: DataFrame, months: int) -> DataFrame:
    """Estimate distinct addresses per city for each month and over a rolling window.

    ``span_addresses`` covers the trailing ``months`` months, including the row's own month.
    """
    rolling_window = (
        Window.partitionBy("city")
        .orderBy(F.year("month") * 12 + F.month("month"))
        .rangeBetween(1 - months, 0)
    )
    return sketches.select(
        "city",
        "month",
        "request_rows",
        F.hll_sketch_estimate("sketch").alias("month_addresses"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(rolling_window)).alias(
            "span_addresses"
        ),
    ).withColumn("span_addresses", F.greatest("month_addresses", "span_addresses"))


def appraisal_percentiles(
    parcels: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of appraised value, with one row per city and percentile."""
    value_col = "total_appraised_value"
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        parcels.where(is_finite(value_col) & is_not_blank("property_city"))
        .groupBy(upper_trimmed("property_city").alias("property_city"))
        .agg(
            F.count("*").alias("valued_rows"),
            F.lit(list(percentiles)).alias("percent"),
            F.percentile_approx(value_col, fractions, QUANTILE_ACCURACY).alias(
                "appraised_value"
            ),
        )
        .select(
            "property_city",
            "valued_rows",
            F.inline(F.arrays_zip("percent", "appraised_value")),
        )
        .select("property_city", "percent", "valued_rows", "appraised_value")
    )


def dominant_places(requests: DataFrame, min_share: float) -> DataFrame:
    """Find heavy-hitter places using a frequent-items sketch.

    Returns all places with at least ``min_share`` of the request rows, and none with under half
    that share. The count error is at most ``min_share / 8`` of the rows. This bound is
    deterministic, not probabilistic.
    """
    max_tracked = math.ceil(_FREQUENCY_ERROR_FACTOR * 8 / min_share)
    top_k = math.ceil(2 / min_share)
    place_key = F.concat_ws(_PLACE_SEPARATOR, "city", "address")
    key_parts = F.split("item", _PLACE_SEPARATOR)
    return (
        placed_requests(requests)
        .agg(
            F.call_function(
                "approx_top_k", place_key, F.lit(top_k), F.lit(max_tracked)
            ).alias("top"),
            F.count("*").alias("total_rows"),
        )
        .select(F.inline("top"), "total_rows")
        .where(F.col("count") >= 0.75 * min_share * F.col("total_rows"))
        .select(
            key_parts[0].alias("city"),
            key_parts[1].alias("address"),
            F.col("count").alias("estimated_rows"),
            "total_rows",
        )
    )


def _sketch(column: str) -> Column:
    return F.hll_sketch_agg(F.when(is_not_blank(column), F.col(column)), HLL_PRECISION)
