"""A stored table that supports overwriting a date range without affecting other dates."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.times import calendar_day
from civiclake.operators.stacking import union_by_name
from civiclake.sources.warehouse import LOG_SUFFIX, MissingTableError, Warehouse


@dataclass(frozen=True)
class DailyTable:
    """A table in which each write covers a date range and supersedes earlier writes in that range.

    Unlike a dynamic partition overwrite, this replaces the whole range atomically and also
    clears dates that no longer have rows. Files are partitioned by month and sorted by day.
    """

    warehouse: Warehouse
    name: str
    day_column: str
    schema: str

    @property
    def _storage(self) -> str:
        return self.name + LOG_SUFFIX

    def exists(self) -> bool:
        """Return whether any date range has been written."""
        return self.warehouse.has_table(self._storage)

    def replace_days(
        self, df: DataFrame, first_day: date = date.min, last_day: date = date.max
    ) -> None:
        """Overwrite ``first_day`` through ``last_day`` with the rows of ``df`` in that range."""
        day = F.col(self.day_column)
        in_range_df = (
            df.where(day.between(calendar_day(first_day), calendar_day(last_day)))
            .withColumn("month", F.trunc(self.day_column, "month"))
            .sortWithinPartitions("month", self.day_column)
        )
        label = f"{first_day}_{last_day}_{uuid.uuid4().hex}"
        self.warehouse.append(
            self._storage, in_range_df, label=label, partition_by=["month"]
        )

    def read(self, first_day: date = date.min, last_day: date = date.max) -> DataFrame:
        """Read the rows in a date range, pruning the partitions of other months."""
        day = F.col(self.day_column)
        start = calendar_day(first_day)
        end = calendar_day(last_day)
        predicate = day.between(start, end) & F.col("month").between(
            F.trunc(start, "month"), end
        )
        commit_dfs = []
        for commit in reversed(self.warehouse.commits(self._storage)):
            commit_df = self.warehouse.read(
                self._storage, [commit], f"{self.schema}, month date"
            )
            commit_dfs.append(commit_df.where(predicate).drop("month"))
            commit_range = commit.label.split("_")[:2]
            start, end = (
                calendar_day(date.fromisoformat(iso_date)) for iso_date in commit_range
            )
            month_fully_overwritten = (F.col("month") >= start) & (
                F.last_day("month") <= end
            )
            predicate &= ~day.between(start, end) & ~month_fully_overwritten
        if not commit_dfs:
            raise MissingTableError(
                f"No table {self.name} in {self.warehouse.folder.path}"
            )
        return union_by_name(commit_dfs)
