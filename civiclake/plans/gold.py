"""The gold layer: nine small summary tables built from the two silver tables.

All are computed from *partial aggregates*: silver rows reduced to their grouping columns and
mergeable measures. Partial aggregates can be merged in any order, so one definition per table
supports a standalone build, a shared scan for all nine, an incremental merge and streaming.

Only cities are normalised. Each table excludes only rows with blanks in its own grouping keys,
so totals differ between tables; :func:`civiclake.quality.audits.reconcile_gold` shows by how much.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.columns import null_to_zero
from civiclake.functions.requests import is_violation
from civiclake.functions.text import is_blank, is_not_blank, upper_trimmed
from civiclake.operators.stacking import union_by_name
from civiclake.plans.current import ID_COLUMNS, latest_rows
from civiclake.session import map_concurrently
from civiclake.sources.scratch import materialize
from civiclake.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Summary:
    """A gold table with one row per combination of non-blank ``keys`` in one feed."""

    feed: str
    keys: tuple[str, ...]
    measures: tuple[str, ...]

    def of(self, partial_aggs: DataFrame) -> DataFrame:
        """Build the table from its feed's partial aggregates."""
        return roll_up(self.counted(partial_aggs), self.keys).select(self.columns())

    def counted(self, partial_aggs: DataFrame) -> DataFrame:
        """Filter out partial aggregates with a blank value in any grouping key."""
        for key in self.keys:
            is_city = key == CITY_COLUMNS[self.feed]
            partial_aggs = partial_aggs.where(
                F.col("has_city") if is_city else is_not_blank(key)
            )
        return partial_aggs

    def columns(self) -> list[Column]:
        """Return the output columns to select after rolling up by the table's keys."""
        measures = [F.expr(_MEASURES[name]).alias(name) for name in self.measures]
        return [*map(F.col, self.keys), *measures]


_MEASURES = {
    "total_requests": "requests",
    "total_properties": "parcels",
    "average_appraised_value": "try_divide(value_sum, valued_parcels)",
    "minimum_appraised_value": "least_value",
    "maximum_appraised_value": "greatest_value",
}
_ROLLUP_FUNCTIONS = {
    "requests": F.sum,
    "violations": F.sum,
    "parcels": F.sum,
    "valued_parcels": F.sum,
    "value_sum": F.sum,
    "least_value": F.min,
    "greatest_value": F.max,
}

_COUNT_MEASURES = ("total_requests",)
_COUNT_AND_MEAN_MEASURES = ("total_properties", "average_appraised_value")
_RANGE_MEASURES = ("minimum_appraised_value", "maximum_appraised_value")

SUMMARIES = {
    "requests_by_type": Summary("requests", ("request_type",), _COUNT_MEASURES),
    "requests_by_status": Summary("requests", ("status",), _COUNT_MEASURES),
    "requests_by_city_type": Summary(
        "requests", ("city", "request_type"), _COUNT_MEASURES
    ),
    "requests_by_city_status": Summary("requests", ("city", "status"), _COUNT_MEASURES),
    "violations_by_subrequest_type": Summary(
        "requests", ("subrequest_type",), _COUNT_MEASURES
    ),
    "housing_by_city": Summary("parcels", ("property_city",), _COUNT_AND_MEAN_MEASURES),
    "housing_by_land_use": Summary(
        "parcels", ("land_use_description",), _COUNT_AND_MEAN_MEASURES + _RANGE_MEASURES
    ),
    "housing_by_city_land_use": Summary(
        "parcels", ("property_city", "land_use_description"), _COUNT_AND_MEAN_MEASURES
    ),
}
CITY_SUMMARY = "city_operations_summary"
GOLD_TABLES = (*SUMMARIES, CITY_SUMMARY)
GROUPING_COLUMNS = {
    "requests": ("request_type", "subrequest_type", "status", "city"),
    "parcels": ("property_city", "land_use_description", "total_appraised_value"),
}
CITY_COLUMNS = {"requests": "city", "parcels": "property_city"}


def request_tallies(requests: DataFrame) -> DataFrame:
    """Map each request row to a partial aggregate. The subtype is kept for violations only."""
    violation = is_violation()
    return requests.select(
        is_not_blank("city").alias("has_city"),
        upper_trimmed("city").alias("city"),
        "request_type",
        "status",
        F.when(violation, F.col("subrequest_type")).alias("subrequest_type"),
        F.lit(1).alias("requests"),
        F.when(violation, 1).otherwise(0).alias("violations"),
    )


def parcel_tallies(parcels: DataFrame) -> DataFrame:
    """Map each parcel row to a partial aggregate."""
    value = F.col("total_appraised_value")
    return parcels.select(
        is_not_blank("property_city").alias("has_city"),
        upper_trimmed("property_city").alias("property_city"),
        "land_use_description",
        F.lit(1).alias("parcels"),
        value.isNotNull().cast("int").alias("valued_parcels"),
        *map(value.alias, ("value_sum", "least_value", "greatest_value")),
    )


PARTIAL_AGGREGATORS = {"requests": request_tallies, "parcels": parcel_tallies}


def roll_up(partial_aggs: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Merge partial aggregates by ``keys``, which defaults to all grouping columns."""
    keys = keys or [
        name for name in partial_aggs.columns if name not in _ROLLUP_FUNCTIONS
    ]
    agg_exprs = [
        _ROLLUP_FUNCTIONS[name](name).alias(name)
        for name in partial_aggs.columns
        if name in _ROLLUP_FUNCTIONS
    ]
    return partial_aggs.groupBy(*keys).agg(*agg_exprs)


def build_city_summary(requests: DataFrame, parcels: DataFrame) -> DataFrame:
    """Compute request, violation and parcel counts and the mean appraised value per city.

    Both inputs are partial aggregates. Every city in either feed gets a row, with missing measures
    set to 0. Aggregating the union is equivalent to a full outer join of two aggregates, but needs
    only one shuffle and also supports streaming.
    """
    combined = union_by_name(
        [requests, parcels.withColumnRenamed("property_city", "city")]
    )
    return roll_up(combined.where("has_city"), ["city"]).select(
        "city",
        null_to_zero("requests").alias("total_311_requests"),
        null_to_zero("violations").alias("total_property_violations"),
        null_to_zero("parcels").alias("total_properties"),
        null_to_zero(F.expr(_MEASURES["average_appraised_value"])).alias(
            "average_appraised_value"
        ),
    )


def report_order(table: str) -> list[Column]:
    """Return a gold table's sort order: count descending, within each city if it has two keys.

    The city summary is sorted by city alone. Stored files do not preserve row order, so the sort
    is applied at display time.
    """
    if table == CITY_SUMMARY:
        return [F.asc("city")]
    *outer_keys, key = SUMMARIES[table].keys
    return [*map(F.asc, outer_keys), F.desc(SUMMARIES[table].measures[0]), F.asc(key)]


def source_feeds(table: str) -> tuple[str, ...]:
    """Return the feeds that a gold table is built from."""
    return (
        tuple(PARTIAL_AGGREGATORS)
        if table == CITY_SUMMARY
        else (SUMMARIES[table].feed,)
    )


def store_gold(
    silver: Mapping[str, DataFrame],
    warehouse: Warehouse,
    tables: Sequence[str] = GOLD_TABLES,
    label: str = "",
) -> None:
    """Overwrite gold ``tables`` from ``silver`` (keyed by feed), scanning each input once."""
    feed_ref_counts = Counter(feed for table in tables for feed in source_feeds(table))

    def pre_aggregate(feed: str) -> DataFrame:
        df = PARTIAL_AGGREGATORS[feed](silver[feed])
        return materialize(roll_up(df)) if feed_ref_counts[feed] > 1 else df

    partial_aggs = dict(
        zip(
            feed_ref_counts,
            map_concurrently(warehouse.spark, pre_aggregate, feed_ref_counts),
        )
    )

    def build_table(table: str) -> DataFrame:
        if table == CITY_SUMMARY:
            return build_city_summary(partial_aggs["requests"], partial_aggs["parcels"])
        return SUMMARIES[table].of(partial_aggs[SUMMARIES[table].feed])

    warehouse.replace_all({table: build_table(table) for table in tables}, label=label)


def build_deduplicated_city_summary(
    requests: DataFrame, parcels: DataFrame
) -> DataFrame:
    """Build the city summary from deduplicated requests and parcels, with dropped row counts.

    Rows without an ID cannot be deduplicated, so all of them are kept.
    """

    def deduplicate_and_pre_aggregate(records: DataFrame, feed: str) -> DataFrame:
        id_column = ID_COLUMNS[feed]
        columns = GROUPING_COLUMNS[feed]
        without_id = records.where(is_blank(id_column)).select(id_column, *columns)
        return PARTIAL_AGGREGATORS[feed](
            latest_rows(records, id_column, columns).unionByName(without_id)
        )

    deduplicated = build_city_summary(
        deduplicate_and_pre_aggregate(requests, "requests"),
        deduplicate_and_pre_aggregate(parcels, "parcels"),
    )
    input_counts = build_city_summary(
        request_tallies(requests), parcel_tallies(parcels)
    ).select(
        "city",
        F.col("total_311_requests").alias("request_rows"),
        F.col("total_properties").alias("parcel_rows"),
    )
    return input_counts.join(deduplicated, "city", "left").select(
        "city",
        *[null_to_zero(measure).alias(measure) for measure in deduplicated.columns[1:]],
        (F.col("request_rows") - null_to_zero("total_311_requests")).alias(
            "dropped_request_rows"
        ),
        (F.col("parcel_rows") - null_to_zero("total_properties")).alias(
            "dropped_parcel_rows"
        ),
    )
