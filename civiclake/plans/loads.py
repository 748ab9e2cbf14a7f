"""Exactly-once batch loading, regardless of how batches are split or replayed."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.times import EPOCH, timestamp_ntz_literal
from civiclake.operators.joins import JoinSide
from civiclake.operators.stacking import union_with_label
from civiclake.sources.warehouse import Commit, Warehouse

DEFAULT_LOADS = 3
IDENTITY_COLUMNS = ["_arrived_at", "_row_hash"]

_MICROSECOND = timedelta(microseconds=1)


@dataclass(frozen=True)
class Load:
    """A batch of source rows, some of which may already be in the target table.

    Rows are identified by content, never by timestamp alone. Only copies of a row beyond those
    already in the target are loaded, so replays are idempotent, while late-arriving rows and the
    remainder of a partial nightly batch are still added. This requires source rows to be
    immutable and identical rows to arrive in the same load.

    A source that numbers its batches can supply a ``batch_id`` instead and split them anywhere:
    a batch with a new id is loaded in full, and one with a known id is skipped.
    """

    rows: DataFrame
    batch_id: str | None = None
    time_column: str = "loaded_at"
    series: str = field(default_factory=lambda: uuid.uuid4().hex)
    number: int = 0

    @property
    def label(self) -> str:
        return (
            f"id_{self.batch_id}"
            if self.batch_id
            else f"load_{self.series}_{self.number}"
        )

    def identified(self, df: DataFrame) -> DataFrame:
        """Add ``IDENTITY_COLUMNS`` to rows from this source, unless already present."""
        if set(IDENTITY_COLUMNS) <= set(df.columns):
            return df
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        row_hash = F.xxhash64(*df.columns, *(F.isnull(name) for name in df.columns))
        return df.withColumns(
            dict(zip(IDENTITY_COLUMNS, (F.col(self.time_column), row_hash)))
        )

    def rows_new_to(
        self, warehouse: Warehouse, ledger: str, commits: list[Commit] | None = None
    ) -> DataFrame | None:
        """Return the rows not yet in ``ledger`` (or its given commits), or None if there are none.

        A ledger holds the rows loaded so far, or just their ``IDENTITY_COLUMNS``. Only those
        columns are shuffled, and only within this load's time range. Loads in the same ``series``
        do not overlap and are not compared.
        """
        commits = warehouse.live_commits(ledger) if commits is None else commits
        if any(commit.label == self.label for commit in commits):
            return None
        other_commits = [
            c for c in commits if self.series not in c.label or c.kind != "part"
        ]
        if self.batch_id or not other_commits:
            return self.rows

        incoming = self.identified(self.rows)
        earliest, latest = self.rows.agg(
            F.min(self.time_column), F.max(self.time_column)
        ).first()
        if earliest is None:
            return None
        existing = self.identified(warehouse.read(ledger, other_commits))
        existing = existing.where(
            F.col(IDENTITY_COLUMNS[0]).between(
                timestamp_ntz_literal(earliest), timestamp_ntz_literal(latest)
            )
        )
        sides = {
            "offered": incoming.select(IDENTITY_COLUMNS),
            "taken": existing.select(IDENTITY_COLUMNS),
        }
        count_exprs = [
            F.count_if(F.col("side") == side).alias(f"_{side}") for side in sides
        ]
        key_counts = (
            union_with_label(sides, "side").groupBy(IDENTITY_COLUMNS).agg(*count_exprs)
        )
        new_copy_count = F.col("_offered") - F.col("_taken")
        keys_to_load = JoinSide.of(key_counts.where(new_copy_count > 0))
        if not keys_to_load.count:
            return None

        candidates = incoming.join(keys_to_load.hinted(), IDENTITY_COLUMNS)
        extra_copies = (
            candidates.where(F.col("_taken") > 0)
            .distinct()
            .withColumn("_offered", F.explode(F.sequence(F.lit(1), new_copy_count)))
        )
        new_rows = candidates.where(F.col("_taken") == 0).unionByName(extra_copies)
        return new_rows.select(self.rows.columns)


def split_into_loads(
    df: DataFrame, num_loads: int, time_column: str = "loaded_at"
) -> list[Load]:
    """Split a table's history into a series of ``num_loads`` loads with equal time intervals."""
    earliest, latest = df.agg(F.min(time_column), F.max(time_column)).first()
    start = (earliest or EPOCH) - num_loads * _MICROSECOND
    span = (latest or EPOCH) - start
    bounds = [
        timestamp_ntz_literal(start + span * step // num_loads)
        for step in range(num_loads + 1)
    ]
    timestamp = F.col(time_column)
    series = uuid.uuid4().hex
    return [
        Load(
            df.where((timestamp > lower) & (timestamp <= upper)),
            None,
            time_column,
            series,
            index,
        )
        for index, (lower, upper) in enumerate(zip(bounds, bounds[1:]))
    ]
