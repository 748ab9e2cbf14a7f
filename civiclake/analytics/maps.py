"""Geospatial request analytics: heatmaps, hotspots, near duplicates and nearest facilities."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.columns import prevent_inlining, is_finite
from civiclake.functions.geography import grid_cell, has_valid_position
from civiclake.functions.requests import is_violation
from civiclake.functions.text import is_not_blank, upper_trimmed
from civiclake.functions.times import hours_between
from civiclake.operators.components import with_component
from civiclake.operators.joins import lookup_join
from civiclake.operators.nearest import with_nearest_site
from civiclake.operators.proximity import find_latest_nearby
from civiclake.plans.bronze import flatten_features
from civiclake.plans.current import current_requests
from civiclake.plans.facilities import (
    extract_facility_listings,
    location_columns,
    latest_file_name,
)
from civiclake.sources.scratch import materialize

OPENED = "date_time_opened"

# Edges are undirected, so only four of a cell's eight neighbours need to be checked.
_FORWARD_NEIGHBOR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def get_geolocated_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Return the current requests that have valid coordinates."""
    return current_requests(requests, "latitude", "longitude", *columns).where(
        has_valid_position()
    )


def build_heatmap(
    requests: DataFrame, zoom_levels: Sequence[int] = (10, 100, 1000)
) -> DataFrame:
    """Count requests, violations and open requests per grid cell and zoom level (cells per degree)."""
    return (
        get_geolocated_requests(requests, "request_type", "date_time_closed")
        .withColumn("is_violation", is_violation())
        .withColumn("cells_per_degree", F.explode(F.lit(list(zoom_levels))))
        .groupBy("cells_per_degree", *grid_cell(F.col("cells_per_degree")))
        .agg(
            F.count("*").alias("requests"),
            F.count_if("is_violation").alias("violations"),
            F.count_if(F.col("date_time_closed").isNull()).alias("open_requests"),
        )
    )


def find_hotspots(
    requests: DataFrame, cells_per_degree: int = 500, min_violations: int = 3
) -> DataFrame:
    """Return each grid cell with at least ``min_violations`` violations, along with its hotspot.

    A hotspot is a connected component of such cells, adjacent by side or corner. It is identified
    by its first cell, ordered by row and then column.
    """

    def build_cell_id(row_offset: int = 0, col_offset: int = 0) -> Column:
        return F.concat_ws(
            ",", F.col("cell_row") + row_offset, F.col("cell_column") + col_offset
        )

    dense_cells = materialize(
        get_geolocated_requests(requests, "request_type")
        .where(is_violation())
        .groupBy(*grid_cell(cells_per_degree))
        .agg(F.count("*").alias("violations"))
        .where(F.col("violations") >= min_violations)
        .withColumn("cell", build_cell_id())
    )
    neighbours = F.array(
        *[build_cell_id(*offset) for offset in _FORWARD_NEIGHBOR_OFFSETS]
    )
    edges = dense_cells.select(
        F.col("cell").alias("one"), F.explode(neighbours).alias("other")
    ).join(dense_cells.select(F.col("cell").alias("other")), "other", "left_semi")
    cells = with_component(dense_cells, "cell", edges)
    first_cell = F.min(F.struct("cell_row", "cell_column"))
    hotspots = cells.groupBy("component").agg(
        first_cell["cell_row"].alias("hotspot_row"),
        first_cell["cell_column"].alias("hotspot_column"),
        F.count("*").alias("hotspot_cells"),
        F.sum("violations").alias("hotspot_violations"),
    )
    return lookup_join(cells, hotspots, ["component"], ["cell"]).drop(
        "component", "cell"
    )


def find_duplicate_reports(
    requests: DataFrame, max_metres: float = 50, max_hours: float = 72
) -> DataFrame:
    """Link each request to the latest earlier one of its type within the distance and time limits."""
    reports = (
        get_geolocated_requests(requests, "request_type", OPENED)
        .where(is_not_blank("request_type") & F.col(OPENED).isNotNull())
        .withColumn("request_type", upper_trimmed("request_type"))
    )
    matches = find_latest_nearby(
        reports,
        ["request_type"],
        id_column="request_id",
        time_column=OPENED,
        metres=max_metres,
        within=timedelta(hours=max_hours),
    )
    return matches.select(
        F.col("id").alias("request_id"),
        F.col("earlier_id").alias("earlier_request_id"),
        "distance_metres",
        hours_between("earlier_time", "time").alias("hours_apart"),
    )


def find_nearest_facilities(
    raw_requests: DataFrame, raw_facilities: DataFrame
) -> DataFrame:
    """Find the nearest facility in the latest snapshot for each request feature with a geometry."""
    has_coordinates = is_finite("x") & is_finite("y")
    latest_snapshot = raw_facilities.where(
        F.col("source_file_name") == latest_file_name(raw_facilities)
    )
    sites = (
        extract_facility_listings(latest_snapshot)
        .where(has_coordinates)
        .withColumnRenamed("facility_id", "site_id")
    )
    points = (
        flatten_features(raw_requests)
        .withColumn("location", prevent_inlining(F.struct(*location_columns())))
        .select("source_file_name", "feature_index", "location.*")
        .where(has_coordinates)
    )
    return with_nearest_site(points, sites).select(
        "source_file_name",
        "feature_index",
        F.col("site_id").alias("facility_id"),
        F.col("distance").alias("distance_feet"),
    )
