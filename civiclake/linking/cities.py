"""Detect misspelt city names, which create spurious rows in the gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.operators.ranking import top_n_per_group
from civiclake.operators.similarity import edit_distance_join
from civiclake.plans.gold import build_city_summary, parcel_tallies, request_tallies
from civiclake.sources.scratch import materialize


def find_misspelt_cities(
    requests: DataFrame, parcels: DataFrame, max_edits: int = 2, min_ratio: int = 20
) -> DataFrame:
    """Find cities within ``max_edits`` of another with at least ``min_ratio`` times as many rows.

    ``intended_city`` is the closest match by edit distance, with ties broken by highest row count.
    """
    summary = build_city_summary(request_tallies(requests), parcel_tallies(parcels))
    record_count = F.col("total_311_requests") + F.col("total_properties")
    cities = materialize(summary.select("city", record_count.alias("records")))
    frequent_cities = cities.where(F.col("records") >= min_ratio)
    candidates = (
        edit_distance_join(cities, frequent_cities, [], "city", max_edits)
        .join(cities, "city")
        .join(frequent_cities.toDF("match", "intended_records"), "match")
        .where(F.col("intended_records") >= min_ratio * F.col("records"))
    )
    order_by = ["edits", F.desc("intended_records"), "match"]
    return top_n_per_group(candidates, ["city"], order_by, 1).select(
        "city",
        F.col("match").alias("intended_city"),
        "edits",
        "records",
        "intended_records",
    )
