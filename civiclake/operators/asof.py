"""As-of (point-in-time) join: match each event to the version of its key in effect at that time.

Events and versions are unioned into one timeline per key and the latest version is forward-filled,
which avoids joining each event to every version of its key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.operators.sequences import Blocks, find_blocks, running_aggregate
from civiclake.operators.stacking import union_by_name

# `_turn` breaks timestamp ties. It is null for versions, so they sort first, and a hash for events,
# so even events with the same timestamp can be split into blocks.
_ORDER = ["_time", "_turn"]


def find_asof_blocks(
    source: DataFrame,
    keys: Sequence[str],
    time: Column,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Blocks | None:
    """Compute blocks for :func:`asof_join` from a cheap scan of both sides' keys and timestamps."""

    def with_sort_columns(df: DataFrame) -> DataFrame:
        return prepare(df).withColumns(
            {"_time": time, "_turn": F.xxhash64(F.rand(seed=3))}
        )

    return find_blocks(source, keys, _ORDER, with_sort_columns)


def asof_join(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    *,
    event_time: str,
    version_time: str,
    block: Blocks | None,
) -> DataFrame:
    """Join each event to the latest version of its key at or before the event time.

    ``versions`` must be unique per key and timestamp. The added columns are null if no version
    matches, or if the event time or any join key is null.
    """
    value_cols = [
        name for name in versions.columns if name not in (*keys, version_time)
    ]
    can_match = F.col(event_time).isNotNull()
    for key in keys:
        can_match &= F.col(key).isNotNull()
    tiebreaker = F.xxhash64(*events.columns)
    timeline = union_by_name(
        [
            events.select(
                *keys,
                F.col(event_time).alias("_time"),
                tiebreaker.alias("_turn"),
                F.struct(*events.drop(*keys).columns).alias("_event"),
                # Salt events that cannot match to avoid skew on null keys.
                F.when(~can_match, tiebreaker).alias("_aside"),
            ),
            versions.dropna(subset=[*keys, version_time]).select(
                *keys,
                F.col(version_time).alias("_time"),
                F.struct(version_time, *value_cols).alias("_version"),
            ),
        ]
    )
    matched = running_aggregate(
        timeline,
        [*keys, "_aside"],
        block=block,
        order=_ORDER,
        aggregate=F.max,
        value="_version",
        name="_version",
    )
    flattened = matched.where(F.col("_event").isNotNull()).select(
        *keys, "_event.*", "_version.*"
    )
    return flattened.select(*events.columns, version_time, *value_cols)
