"""Row counts, previews and reconciliations for auditing a build."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.columns import null_to_zero
from civiclake.functions.documents import UNPARSED_TYPE
from civiclake.functions.text import is_blank
from civiclake.operators.ranking import top_n
from civiclake.operators.stacking import union_by_name, union_with_label
from civiclake.plans.feeds import SILVER_FIELDS
from civiclake.plans.gold import CITY_COLUMNS, GOLD_TABLES, SUMMARIES, report_order
from civiclake.plans.raw import parsed
from civiclake.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_GOLD_COUNTS = ("total_requests", "total_311_requests", "total_properties")
# The violations table counts a subset by design, so it has no total to reconcile.
_RECONCILED_TABLES = [
    name for name in SUMMARIES if name != "violations_by_subrequest_type"
]


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``record_count`` of each table."""
    counts = {
        name: df.agg(F.count("*").alias("record_count")) for name, df in tables.items()
    }
    return union_with_label(counts, "table_name")


def report_row_counts(warehouse: Warehouse, tables: Sequence[str]) -> dict[str, int]:
    """Log and return the row counts of stored tables. Only Parquet footers are read."""
    counts = dict(
        row_counts({table: warehouse.read(table) for table in tables}).collect()
    )
    for table, count in counts.items():
        logger.info("%s has %d rows", table, count)
    return counts


def report_metrics(warehouse: Warehouse, table: str, metrics_df: DataFrame) -> None:
    """Publish a single row of metrics as a table and log it."""
    logger.info("%s: %s", table, warehouse.publish(table, metrics_df).first().asDict())


def count_layer_rows(raw_feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count each feed's raw, bronze and silver rows without building the layers."""
    features = F.try_variant_get(
        "raw_data", "$.features", f"array<map<string,{UNPARSED_TYPE}>>"
    )
    with_attributes = F.filter(
        "features", lambda x: F.map_contains_key(x, "attributes")
    )
    counts = {
        "raw": F.count("*"),
        "bronze": null_to_zero(F.sum(F.array_size("features"))),
        "silver": null_to_zero(F.sum(F.array_size(with_attributes))),
    }

    def count_feed_rows(feed: str) -> DataFrame:
        layers = [
            layer for layer in counts if layer != "silver" or feed in SILVER_FIELDS
        ]
        return (
            parsed(raw_feeds[feed])
            .select(features.alias("features"))
            .agg(*[counts[layer].alias(layer) for layer in layers])
            .unpivot([], layers, "layer", "record_count")
            .select("layer", F.lit(feed).alias("feed"), "record_count")
        )

    return union_by_name(map(count_feed_rows, raw_feeds))


def preview_silver(requests: DataFrame, parcels: DataFrame, num_rows: int) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows of each silver table, with common column names."""
    requests_df = requests.select(
        F.col("request_id").alias("record_id"),
        F.col("request_type").alias("category"),
        "subrequest_type",
        "status",
        "city",
    )
    parcels_df = parcels.select(
        F.col("parcel_id").alias("record_id"),
        F.col("land_use_description").alias("category"),
        F.col("property_city").alias("city"),
        "total_appraised_value",
    )
    previews = {"request_records": requests_df, "parcel_records": parcels_df}
    return union_with_label(
        {name: df.limit(num_rows) for name, df in previews.items()}, "table_name"
    )


def preview_gold(
    warehouse: Warehouse, tables: Sequence[str], num_rows: int
) -> DataFrame:
    """Return the first ``num_rows`` rows of each gold table.

    Rows are serialized to JSON so that tables with different schemas can be unioned.
    """

    def preview_table(table: str) -> DataFrame:
        df = warehouse.read(table)
        row_json = F.to_json(
            F.struct(*df.columns), {"ignoreNullFields": "false"}
        ).alias("row")
        return top_n(df, report_order(table), num_rows).select("position", row_json)

    return union_with_label(
        {table: preview_table(table) for table in tables}, "table_name"
    )


def gold_inventory(warehouse: Warehouse) -> DataFrame:
    """Return each stored gold table's ``row_count`` and the number of silver rows it aggregates."""

    def get_record_counts(table: str) -> DataFrame:
        df = warehouse.read(table)
        count_columns = [F.col(name) for name in df.columns if name in _GOLD_COUNTS]
        return df.select(sum(count_columns).alias("records"))

    # Add a null placeholder row per table so that empty tables appear in the result.
    names_df = warehouse.spark.range(1).select(
        F.explode(F.lit(list(GOLD_TABLES))).alias("table_name")
    )
    counts_df = union_with_label(
        {table: get_record_counts(table) for table in GOLD_TABLES}, "table_name"
    )
    return (
        union_by_name([counts_df, names_df])
        .groupBy("table_name")
        .agg(
            F.count("records").alias("row_count"),
            null_to_zero(F.sum("records")).alias("records_counted"),
        )
    )


def reconcile_gold(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Count the silver rows that each gold table aggregates and those it drops for blank keys.

    A row with both keys blank is counted as a blank city. Each silver table is scanned once.
    """

    def build_counts_struct(table: str) -> Column:
        summary = SUMMARIES[table]
        blank_city = F.lit(False)
        blank_other = F.lit(False)
        for key in summary.keys:
            if key == CITY_COLUMNS[summary.feed]:
                blank_city = is_blank(key)
            else:
                blank_other |= is_blank(key)
        return F.struct(
            F.lit(table).alias("table_name"),
            F.count("*").alias("silver_rows"),
            F.count_if(~blank_city & ~blank_other).alias("counted_rows"),
            F.count_if(blank_city).alias("blank_city_rows"),
            F.count_if(~blank_city & blank_other).alias("blank_other_rows"),
        )

    def reconcile_feed(feed: str) -> DataFrame:
        tables = [
            table for table in _RECONCILED_TABLES if SUMMARIES[table].feed == feed
        ]
        totals_df = silver[feed].agg(
            F.array(*map(build_counts_struct, tables)).alias("balances")
        )
        return totals_df.select(F.inline("balances"))

    return union_by_name(map(reconcile_feed, silver))
