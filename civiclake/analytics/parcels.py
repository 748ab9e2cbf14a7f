"""Parcel version history and change detection across snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.analytics.appraisals import is_market_sale
from civiclake.functions.columns import prevent_inlining, concat_matching_names
from civiclake.functions.snapshots import snapshot_time
from civiclake.functions.text import is_not_blank, trimmed_or_null, upper_trimmed
from civiclake.functions.times import timestamp_ntz_literal
from civiclake.linking.owners import parse_owners
from civiclake.operators.sequences import collapse_runs, with_next_row
from civiclake.plans.current import find_history_blocks, latest_rows, recency_columns
from civiclake.plans.silver import LINEAGE_COLUMNS

VERSIONED_COLUMNS = ("owner_name", "land_use_description", "total_appraised_value")


def build_version_history(parcels: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each parcel's owner, land use and appraised value."""
    versions = collapse_runs(
        latest_rows(parcels, "parcel_id", VERSIONED_COLUMNS, per=["source_file_name"]),
        ["parcel_id"],
        block=find_history_blocks(parcels, "parcel_id"),
        position="source_file_name",
        value=F.struct(*VERSIONED_COLUMNS),
    )
    return versions.select(
        "parcel_id",
        F.col("run").cast("int").alias("version"),
        "value.*",
        F.col("length").alias("snapshots"),
        snapshot_time("start").alias("valid_from"),
        snapshot_time("next_start").alias("valid_to"),
        F.col("next_start").isNull().alias("is_current"),
    )


def find_ownership_transfers(
    parcels: DataFrame, max_edit_distance: int = 3
) -> DataFrame:
    """Return each snapshot in which a parcel's owner changes, with seller, buyer and price.

    Owners are compared by their first-named party, ignoring case, punctuation, legal form and the
    order of a person's names. Differences within ``max_edit_distance`` are treated as typos,
    unless the sale price also changes. Snapshots without an owner are skipped.
    """
    columns = ["owner_name", "property_city", "sale_price"]
    with_owner = parcels.where(is_not_blank("owner_name"))
    snapshots = latest_rows(with_owner, "parcel_id", columns, per=["source_file_name"])
    name_changes = with_next_row(
        snapshots.withColumn("owner_name", upper_trimmed("owner_name")),
        ["parcel_id"],
        block=find_history_blocks(parcels, "parcel_id"),
        position="source_file_name",
        columns=["source_file_name", *columns],
    ).where(F.col("owner_name") != F.col("next.owner_name"))
    before = F.struct("owner_name", "owner_key", "spelling", "sale_price").alias(
        "before"
    )
    parsed_changes = parse_owners(
        parse_owners(name_changes).select("parcel_id", before, "next.*")
    )

    def exceeds_edit_distance(column: str) -> Column:
        return F.levenshtein(column, f"before.{column}", max_edit_distance) < 0

    is_new_owner = (F.col("owner_key") != F.col("before.owner_key")) & (
        (exceeds_edit_distance("owner_key") & exceeds_edit_distance("spelling"))
        | (F.col("sale_price") != F.col("before.sale_price"))
    )
    sales = parsed_changes.withColumn("is_sale", prevent_inlining(is_new_owner)).where(
        "is_sale"
    )
    return sales.select(
        "parcel_id",
        "source_file_name",
        snapshot_time().alias("first_seen_at"),
        F.upper(trimmed_or_null("property_city")).alias("property_city"),
        F.col("before.owner_name").alias("seller"),
        F.col("owner_name").alias("buyer"),
        "sale_price",
        F.coalesce(is_market_sale(), F.lit(False)).alias("is_market_sale"),
    )


def find_changed_parcels(parcels: DataFrame, since: date) -> DataFrame:
    """Find parcels added or changed relative to the latest records loaded before ``since``.

    The old and new states are computed in a single aggregation to avoid a join.
    """
    record = F.struct(*recency_columns(parcels, ["parcel_id"]))
    parcel_states = (
        parcels.where(is_not_blank("parcel_id"))
        .groupBy("parcel_id")
        .agg(
            F.max(
                F.when(F.col("loaded_at") < timestamp_ntz_literal(since), record)
            ).alias("old"),
            F.max(record).alias("new"),
        )
    )
    old, new = F.col("old"), F.col("new")
    compare_cols = parcels.drop("parcel_id", *LINEAGE_COLUMNS).columns
    changed_cols = concat_matching_names(
        {name: ~old[name].eqNullSafe(new[name]) for name in compare_cols}
    )
    return parcel_states.select(
        "parcel_id",
        F.when(old.isNull(), "added").otherwise("changed").alias("change_type"),
        F.when(old.isNotNull(), changed_cols).alias("changed_columns"),
        old["source_file_name"].alias("old_file_name"),
        new["source_file_name"].alias("new_file_name"),
    ).where(~F.col("changed_columns").eqNullSafe(""))
