"""Find each event's latest nearby predecessor, with linear work regardless of point density.

Space is partitioned into cubes small enough that any two events in a cube are within the search
radius. An event's match is therefore never older than the previous event in its own cube, so a
given event can only be the match of its immediate successor in each cube. Each event is paired
with that one successor in every occupied neighbouring cube, and no other pairs are compared.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.geography import cartesian_metres, haversine_metres
from civiclake.functions.times import EPOCH, timestamp_ntz_literal
from civiclake.operators.joins import skew_join
from civiclake.operators.ranking import max_row_per_group
from civiclake.operators.sequences import find_blocks, running_aggregate
from civiclake.sources.scratch import materialize

_AXES = ("x", "y", "z")
_CUBES_PER_TILE = 12
# Safety margin for rounding errors at cube boundaries and at the edge of the search radius.
_TOLERANCE_FACTOR = 1.001


def find_latest_nearby(
    events: DataFrame,
    keys: Sequence[str],
    *,
    id_column: str,
    time_column: str,
    metres: float,
    within: timedelta,
) -> DataFrame:
    """Match events to the latest earlier one with equal ``keys`` within ``metres`` and ``within``.

    Events need a unique id, a timestamp, ``latitude`` and ``longitude``, and are ordered by time,
    then id. ``metres`` may be up to a few hundred kilometres. Returns one row per matched event:
    ``id``, ``time``, ``earlier_id``, ``earlier_time`` and ``distance_metres``.
    """
    event = F.struct(
        F.col(time_column).alias("time"),
        F.col(id_column).alias("id"),
        "latitude",
        "longitude",
    )
    with_xyz = events.withColumns(cartesian_metres("latitude", "longitude"))
    points = materialize(with_xyz.select(*keys, event.alias("event"), *_AXES))
    pairs = join_neighbouring_cubes(points, keys, metres, within)
    pairs_in_range = materialize(pairs.where("is_visited").drop("is_visited"))

    # Find successors by scanning the events paired with each cube in reverse time order.
    blocks = find_blocks(pairs_in_range, [*keys, "cube"], ["event.time", "event.id"])
    candidates = running_aggregate(
        pairs_in_range,
        [*keys, "cube"],
        block=blocks and blocks.backwards(),
        order=[F.desc("event.time"), F.desc("event.id")],
        aggregate=F.min,
        value=F.when(F.col("is_home"), F.col("event")),
        name="successor",
    )
    matches = (
        candidates.where(F.col("successor.time") - F.col("event.time") <= within)
        .select(
            F.col("successor.id").alias("id"),
            F.col("successor.time").alias("time"),
            F.col("event.id").alias("earlier_id"),
            F.col("event.time").alias("earlier_time"),
            haversine_metres(F.col("event"), F.col("successor")).alias(
                "distance_metres"
            ),
        )
        .where(F.col("distance_metres") <= metres)
    )
    return max_row_per_group(matches, ["id"], ["earlier_time", "earlier_id"])


def join_neighbouring_cubes(
    points: DataFrame, keys: Sequence[str], metres: float, within: timedelta
) -> DataFrame:
    """Join each ``event`` at ``x``, ``y``, ``z`` to the occupied cubes near it in space and time.

    ``is_visited`` flags cubes in range and ``is_home`` flags the event's own cube. The join is on
    coarser tiles and time buckets sized to ``within``, which skips empty cubes and cubes from
    other periods. Tiles that are skewed within a time bucket are salted.
    """
    cube_size = metres / math.sqrt(3) / _TOLERANCE_FACTOR
    radius = metres * _TOLERANCE_FACTOR

    def to_cube_index(coordinate: Column) -> Column:
        return F.floor(coordinate / cube_size)

    def to_tile_index(cube: Column) -> Column:
        return F.floor(cube / _CUBES_PER_TILE)

    time = F.col("event.time")
    event_cube = F.struct(*[to_cube_index(F.col(axis)).alias(axis) for axis in _AXES])
    period = F.floor(
        (time - timestamp_ntz_literal(EPOCH)).cast("long")
        / (math.ceil(within.total_seconds()) + 1)
    )
    # An event's predecessor falls in the same time bucket or the previous one.
    occupied_cubes = (
        points.withColumn("period", F.explode(F.array(period - 1, period)))
        .groupBy(*keys, "period", event_cube.alias("cube"))
        .agg((F.min(time) - within).alias("open_from"), F.max(time).alias("open_until"))
    )
    probe_df = points.withColumn("period", period)
    squared_distance = F.lit(0.0)
    for axis in _AXES:
        coordinate, cube = F.col(axis), F.col("cube")[axis]
        tiles = F.sequence(
            *[
                to_tile_index(to_cube_index(coordinate + offset))
                for offset in (-radius, radius)
            ]
        )
        occupied_cubes = occupied_cubes.withColumn(f"tile_{axis}", to_tile_index(cube))
        probe_df = probe_df.withColumn(f"tile_{axis}", F.explode(tiles))
        axis_distance = F.greatest(
            cube * cube_size - coordinate,
            coordinate - (cube + 1) * cube_size,
            F.lit(0.0),
        )
        squared_distance += axis_distance * axis_distance

    in_time_range = time.between(F.col("open_from"), F.col("open_until"))
    join_keys = [*keys, "period", *[f"tile_{axis}" for axis in _AXES]]
    pairs = skew_join(probe_df, occupied_cubes, join_keys, spread_by=["event"])
    return pairs.select(
        *keys,
        "cube",
        "event",
        (F.col("cube") == event_cube).alias("is_home"),
        (in_time_range & (squared_distance <= radius**2)).alias("is_visited"),
    )
