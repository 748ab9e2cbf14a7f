"""A stored table with one row per key that supports batch upserts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from civiclake.sources.warehouse import LOG_SUFFIX, Warehouse

MAX_PENDING_BATCHES = 32
MAX_PENDING_FRACTION = 0.25


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table whose upsert cost scales with batch size rather than table size.

    Batches are appended alongside the base table and are visible immediately, because reads apply
    ``resolve`` to deduplicate by key. Once the pending batches exceed a quarter of the base table's
    size, the next upsert compacts them into it. If they exceed only the batch count limit, they
    are compacted with each other and the base table is not rewritten.
    """

    warehouse: Warehouse
    name: str
    resolve: Callable[[DataFrame], DataFrame]

    @property
    def storage(self) -> str:
        """The name of the underlying warehouse table, which may contain several rows per key."""
        return self.name + LOG_SUFFIX

    def upsert(self, batch_df: DataFrame, label: str) -> None:
        """Atomically upsert a batch, skipping it if ``label`` has already been committed."""
        commits = self.warehouse.live_commits(self.storage)
        sizes = [
            self.warehouse.folder_of(self.storage, commit).size() for commit in commits
        ]
        if not commits:
            self.warehouse.replace(self.storage, self.resolve(batch_df), label=label)
        elif sum(sizes[1:]) > MAX_PENDING_FRACTION * sizes[0]:
            combined_df = self.warehouse.read(self.storage, commits).unionByName(
                batch_df
            )
            self.warehouse.replace(self.storage, self.resolve(combined_df), label=label)
        elif len(commits) > MAX_PENDING_BATCHES:
            pending_df = self.warehouse.read(self.storage, commits[1:]).unionByName(
                batch_df
            )
            self.warehouse.replace_appended(
                self.storage, self.resolve(pending_df), label=label
            )
        else:
            self.warehouse.append(self.storage, self.resolve(batch_df), label=label)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        commits = self.warehouse.live_commits(self.storage)
        df = self.warehouse.read(self.storage, commits)
        return self.resolve(df) if len(commits) > 1 else df
