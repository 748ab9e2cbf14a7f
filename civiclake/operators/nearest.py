"""Exact nearest-neighbour join on a plane.

A small set of sites is compared with every point by brute force, without a shuffle. A larger set
is pruned on a progressively finer grid: each cell keeps only the sites that could be nearest to
some location inside it, and is subdivided until few candidates remain.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.columns import sorted_array_literal
from civiclake.operators.stacking import union_by_name
from civiclake.sources.scratch import materialize

MAX_SITES_PER_POINT = 256

_SPLIT_FACTOR = 4
# After this many splits, the cell size reaches the limit of double precision.
_MAX_SPLITS = 26
_CELL = ["_cell_x", "_cell_y"]


def with_nearest_site(
    points: DataFrame, sites: DataFrame, max_sites: int = MAX_SITES_PER_POINT
) -> DataFrame:
    """Add the nearest site's ``site_id`` and ``distance`` to each point.

    Both inputs must have finite ``x`` and ``y``. Ties are broken by smallest id, and both columns
    are null if there are no sites.
    """
    site = F.struct("site_id", "x", "y").alias("_site")
    collected_sites = sites.limit(max_sites + 1).select(F.to_json(site)).collect()
    if len(collected_sites) <= max_sites:
        site_type = sites.select(site).schema[0].dataType
        candidates = sorted_array_literal(
            (row[0] for row in collected_sites), site_type
        )
        with_candidates = points
    else:
        distinct_sites = (
            sites.groupBy("x", "y").agg(F.min("site_id").alias("site_id")).select(site)
        )
        candidates = F.col("_sites")
        with_candidates = _with_candidate_sites(
            materialize(points), distinct_sites, max_sites
        )

    # Candidates are sorted by id, so taking the first minimum breaks ties by smallest id.
    distances = F.transform(
        candidates, lambda s: _euclidean_norm(s.x - F.col("x"), s.y - F.col("y"))
    )
    min_distance = F.array_min("_distances")
    index = F.array_position("_distances", min_distance).cast("int") - 1
    return with_candidates.withColumn("_distances", distances).select(
        *points.columns,
        F.get(candidates["site_id"], index).alias("site_id"),
        min_distance.alias("distance"),
    )


def _with_candidate_sites(
    points: DataFrame, sites: DataFrame, max_sites: int
) -> DataFrame:
    """Add ``_sites``, a small array of candidates that includes each point's nearest site."""
    extent = points.agg(F.max(F.greatest(F.abs("x"), F.abs("y")))).first()[0] or 1.0
    # A power of two keeps cell boundaries exact across grid levels.
    cell_size = 2.0 ** math.frexp(extent)[1]
    candidates = _replicate_to_quadrants(sites)

    results = []
    for depth in range(_MAX_SPLITS + 1):
        points = points.withColumns(
            {f"_cell_{a}": F.floor(F.col(a) / cell_size) for a in "xy"}
        )
        occupied_cells = points.select(*_CELL).distinct()
        candidates = _prune_candidates(
            materialize(candidates.join(occupied_cells, _CELL, "left_semi")), cell_size
        )
        candidate_counts = candidates.groupBy(*_CELL).count()
        needs_split = (F.col("count") > max_sites) & F.lit(depth < _MAX_SPLITS)
        cells_to_split = materialize(candidate_counts.where(needs_split).select(*_CELL))

        leaf_candidates = candidates.join(cells_to_split, _CELL, "left_anti")
        sites_by_cell = leaf_candidates.groupBy(*_CELL).agg(
            F.sort_array(F.collect_list("_site")).alias("_sites")
        )
        results.append(points.join(materialize(sites_by_cell), _CELL))
        if cells_to_split.isEmpty():
            break
        points = materialize(points.join(cells_to_split, _CELL, "left_semi"))
        candidates = _subdivide_cells(
            candidates.join(cells_to_split, _CELL, "left_semi")
        )
        cell_size /= _SPLIT_FACTOR
    return union_by_name(results)


def _prune_candidates(candidates: DataFrame, cell_size: float) -> DataFrame:
    """Drop sites whose minimum distance to a cell exceeds another site's maximum distance to it."""
    offsets = [
        F.abs(F.col(f"_site.{a}") - (F.col(f"_cell_{a}") + 0.5) * cell_size)
        for a in "xy"
    ]
    min_distance = _euclidean_norm(
        *[F.greatest(offset - cell_size / 2, F.lit(0.0)) for offset in offsets]
    )
    max_distance = _euclidean_norm(*[offset + cell_size / 2 for offset in offsets])
    bounds = materialize(
        candidates.groupBy(*_CELL).agg(F.min(max_distance).alias("_bound"))
    )
    within_bound = min_distance <= F.col("_bound") * (1 + 1e-12)
    return materialize(
        candidates.join(bounds, _CELL).where(within_bound).drop("_bound")
    )


def _replicate_to_quadrants(sites: DataFrame) -> DataFrame:
    for cell_col in _CELL:
        sites = sites.withColumn(cell_col, F.explode(F.lit([-1, 0])))
    return sites


def _subdivide_cells(candidates: DataFrame) -> DataFrame:
    for cell_col in _CELL:
        start = F.col(cell_col).cast("long") * _SPLIT_FACTOR
        candidates = candidates.withColumn(
            cell_col, F.explode(F.sequence(start, start + _SPLIT_FACTOR - 1))
        )
    return candidates


def _euclidean_norm(dx: Column, dy: Column) -> Column:
    return F.sqrt(dx**2 + dy**2)
