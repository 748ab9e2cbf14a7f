"""Incremental table updates whose cost scales with the new data rather than the full history."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.columns import prevent_inlining, null_to_zero
from civiclake.functions.snapshots import snapshot_time
from civiclake.functions.text import is_blank
from civiclake.functions.times import calendar_day, day_of, timestamp_ntz_literal
from civiclake.operators.joins import anti_join
from civiclake.plans.current import ID_COLUMNS, latest_rows
from civiclake.plans.feeds import SILVER_FIELDS
from civiclake.plans.gold import SUMMARIES, PARTIAL_AGGREGATORS, roll_up
from civiclake.plans.loads import IDENTITY_COLUMNS, Load
from civiclake.plans.silver import LINEAGE_COLUMNS, conform
from civiclake.session import run_actions_concurrently
from civiclake.sources.daily_table import DailyTable
from civiclake.sources.inputs import PARCEL_SCHEMA, REQUEST_SCHEMA
from civiclake.sources.keyed_table import KeyedTable
from civiclake.sources.warehouse import LOG_SUFFIX, Commit, Warehouse

_RUN_LABEL_PREFIX = "run_"
_SILVER_SCHEMAS = {"requests": REQUEST_SCHEMA, "parcels": PARCEL_SCHEMA}


class CurrentRecords:
    """A table of the latest row per request or parcel. Late files never overwrite newer data.

    Rows without an id cannot be merged and are written to a quarantine table.
    """

    def __init__(self, warehouse: Warehouse, feed: str) -> None:
        self.warehouse = warehouse
        self.id_column = ID_COLUMNS[feed]
        self.quarantine = f"{feed}_without_id"
        self.table = KeyedTable(
            warehouse, f"current_{feed}", lambda df: latest_rows(df, self.id_column)
        )

    def merge(self, df: DataFrame, label: str) -> None:
        """Upsert a batch of silver rows, skipping it if its ``label`` was already merged."""
        self._merge(df, lambda: df, label)

    def merge_load(self, load: Load) -> None:
        """Upsert a load, which may repeat or overlap earlier ones."""
        missing_id_load = replace(load, rows=load.rows.where(is_blank(self.id_column)))
        get_new_rows = partial(
            missing_id_load.rows_new_to, self.warehouse, self.quarantine
        )
        self._merge(load.rows, get_new_rows, load.label)

    def read(self) -> DataFrame:
        """Return the latest row for each id."""
        return self.table.read()

    def _merge(
        self, df: DataFrame, get_new_rows: Callable[[], DataFrame | None], label: str
    ) -> None:
        """Upsert ``df`` and quarantine rows without an id.

        Upserts are idempotent but appends are not, so only ``get_new_rows`` feeds the quarantine.
        """

        def quarantine_missing_ids() -> None:
            if (new_rows := get_new_rows()) is not None:
                without_id = new_rows.where(is_blank(self.id_column))
                self.warehouse.append(self.quarantine, without_id, label=label)

        run_actions_concurrently(
            self.warehouse.spark,
            quarantine_missing_ids,
            lambda: self.table.upsert(df, label),
        )


@dataclass(frozen=True)
class IncrementalSummary:
    """A gold table that is aggregated incrementally, without rereading earlier silver rows.

    The table stores partial aggregates (sums and counts) alongside its measures. A ledger tracks
    the rows already processed. Each ledger entry is written ahead of the update and records its
    base table version, so it is considered applied only once a newer version exists.
    """

    warehouse: Warehouse
    summary: str

    @property
    def table(self) -> str:
        return f"running_{self.summary}"

    @property
    def ledger(self) -> str:
        return f"{self.table}_rows{LOG_SUFFIX}"

    def fold_in(self, load: Load) -> None:
        """Merge a load's unprocessed rows into the stored aggregates."""
        version = max(
            (commit.number for commit in self.warehouse.commits(self.table)), default=0
        )
        entries = {
            int(c.label.partition("_")[0]): c
            for c in self.warehouse.commits(self.ledger)
        }
        applied = [
            entry for base_version, entry in entries.items() if base_version < version
        ]
        if version and not applied:
            raise ValueError(f"{self.table} cannot be continued without {self.ledger}")
        if any(entry.label.split("_", 2)[2] == load.label for entry in applied):
            return
        new_rows = load.rows_new_to(self.warehouse, self.ledger, applied)
        if new_rows is None:
            return
        entry_label = f"{version}_{uuid.uuid4().hex}_{load.label}"
        self.warehouse.append(
            self.ledger,
            load.identified(new_rows).select(IDENTITY_COLUMNS),
            label=entry_label,
        )

        summary = SUMMARIES[self.summary]
        partial_aggs = summary.counted(PARTIAL_AGGREGATORS[summary.feed](new_rows))
        if version:
            stored = self.warehouse.read(self.table).drop(*summary.measures)
            partial_aggs = partial_aggs.unionByName(stored, allowMissingColumns=True)
        totals = roll_up(partial_aggs, summary.keys)
        updated = totals.select(*summary.columns(), *totals.drop(*summary.keys).columns)
        self.warehouse.replace(self.table, updated, label=load.label)

    def read(self) -> DataFrame:
        """Return the summary's keys and measures, matching the result of a full rebuild."""
        summary = SUMMARIES[self.summary]
        return self.warehouse.read(self.table).select(*summary.keys, *summary.measures)


class SilverAppender:
    """Appends rows from unprocessed files to a feed's silver table.

    Files are tracked by name, so late-arriving files are still picked up. A run records its files
    in a ledger before appending their rows. If it is interrupted in between, the next run first
    appends exactly the recorded files, so none is lost or duplicated.
    """

    def __init__(self, warehouse: Warehouse, feed: str) -> None:
        self.warehouse = warehouse
        self.fields = SILVER_FIELDS[feed]
        self.table = f"silver_{feed}"
        self.ledger = f"loaded_{feed}_files"

    def load(self, raw: DataFrame) -> None:
        """Run one incremental load over the files currently in ``raw``."""
        self.warehouse.require_labels(self.table, _RUN_LABEL_PREFIX)
        runs = self.warehouse.commits(self.ledger)
        new_files = raw.select(*LINEAGE_COLUMNS)
        run_number = 1
        if runs:
            self._append_files_of(runs[-1], raw)
            loaded = self.warehouse.read(self.ledger)
            new_files = new_files.join(loaded, "source_file_name", "left_anti")
            run_number += _run_number(runs[-1])
        ledger_entries = new_files.withColumn("load_run", F.lit(run_number))
        self.warehouse.append(
            self.ledger, ledger_entries, label=f"{_RUN_LABEL_PREFIX}{run_number}"
        )
        self._append_files_of(self.warehouse.commits(self.ledger)[-1], raw)

    def loaded_files(self) -> DataFrame:
        """Return each loaded file with its run number and silver row count."""
        row_counts = self.warehouse.read(self.table).groupBy("source_file_name").count()
        return (
            self.warehouse.read(self.ledger)
            .join(row_counts, "source_file_name", "left")
            .select(
                "source_file_name",
                "load_run",
                null_to_zero("count").alias("silver_rows"),
            )
        )

    def _append_files_of(self, run: Commit, raw: DataFrame) -> None:
        if self.warehouse.has_label(self.table, run.label):
            return
        run_files = self.warehouse.read(self.ledger, [run]).where(
            F.col("load_run") == _run_number(run)
        )
        # A lower bound on the load time lets the scan skip documents from earlier runs.
        earliest = run_files.agg(F.min("loaded_at")).first()[0]
        if earliest is None and self.warehouse.has_table(self.table):
            return
        recent = raw.where(
            F.col("loaded_at") >= timestamp_ntz_literal(earliest)
            if earliest
            else F.lit(False)
        )
        other_files = recent.select("source_file_name").join(
            run_files, "source_file_name", "left_anti"
        )
        documents = anti_join(recent, other_files)
        self.warehouse.append(
            self.table, conform(documents, self.fields), label=run.label
        )


class DailySilverTable:
    """A feed's silver rows partitioned by snapshot date, so days can be rebuilt independently."""

    def __init__(self, warehouse: Warehouse, feed: str) -> None:
        schema = f"{_SILVER_SCHEMAS[feed]}, snapshot_date date"
        self.table = DailyTable(warehouse, f"daily_{feed}", "snapshot_date", schema)

    def rebuild(
        self, records: DataFrame, first_day: date = date.min, last_day: date = date.max
    ) -> None:
        """Overwrite a range of date partitions with the matching rows in ``records``.

        Rows without a snapshot timestamp belong to no partition.
        """
        day = day_of(snapshot_time())
        file_name = F.col("source_file_name")
        if (first_day, last_day) != (date.min, date.max):
            # A snapshot timestamp filter cannot be pushed down, but a file name range can.
            files = (
                records.select(file_name)
                .distinct()
                .withColumn("day", prevent_inlining(day))
            )
            in_range = F.col("day").between(
                calendar_day(first_day), calendar_day(last_day)
            )
            bounds = (
                files.where(in_range).agg(F.min(file_name), F.max(file_name)).first()
            )
            records = records.where(file_name.between(*map(F.lit, bounds)))
        dated_records = records.withColumn("snapshot_date", prevent_inlining(day))
        self.table.replace_days(dated_records, first_day, last_day)

    def days(self) -> DataFrame:
        """Return the row and file counts for each snapshot date."""
        return (
            self.table.read()
            .groupBy("snapshot_date")
            .agg(
                F.count("*").alias("record_count"),
                F.count_distinct("source_file_name").alias("file_count"),
            )
        )


def _run_number(run: Commit) -> int:
    return int(run.label.removeprefix(_RUN_LABEL_PREFIX))
