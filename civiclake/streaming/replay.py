"""Replay a data folder's tables through a streaming job until all input is processed."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import islice

from civiclake.plans.loads import (
    DEFAULT_LOADS,
    IDENTITY_COLUMNS,
    Load,
    split_into_loads,
)
from civiclake.session import map_concurrently
from civiclake.sources.files import Folder
from civiclake.sources.inputs import SCHEMAS, input_table_folder
from civiclake.sources.warehouse import Warehouse
from civiclake.streaming.runner import (
    MAX_FILES_PER_BATCH,
    StreamJob,
    read_parquet_stream,
)


class TableStream:
    """Exposes the selected ``columns`` of an input table as the streaming DataFrame ``rows``.

    The table's history is replayed in at least ``loads`` batches. A folder with enough files is
    streamed in place, a few files per batch, to avoid copying. With too few files to split that
    way, rows are staged in the ``inbox`` table in arrival order, each exactly once, including late
    arrivals. Later runs against the same warehouse reuse the mode chosen by the first run.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        data_dir: str,
        table: str,
        inbox: str,
        columns: Sequence[str] = ("*",),
        loads: int = DEFAULT_LOADS,
    ) -> None:
        spark, schema = warehouse.spark, SCHEMAS[table]
        self._inboxes = Warehouse(spark, (warehouse.folder / "_inboxes").path)
        self._inbox = inbox
        self.pending: list[Load] = []

        folder = input_table_folder(spark, data_dir, table)
        in_place_marker = self._inboxes.folder / f"_followed_{inbox}"
        num_files = _count_data_files(folder, up_to=loads * MAX_FILES_PER_BATCH)
        files_per_batch = MAX_FILES_PER_BATCH
        if in_place_marker.exists() or (
            num_files >= loads and not (self._inboxes.folder / inbox).exists()
        ):
            in_place_marker.create()
            files_per_batch = max(num_files // loads, 1)
        else:
            history = spark.read.schema(schema).parquet(
                folder.path, recursiveFileLookup=True
            )
            arrival_column = (
                "fetched_at" if "fetched_at" in history.columns else "loaded_at"
            )
            self.pending = split_into_loads(history, loads, arrival_column)
            schema = history.select(*columns).schema
            folder = self._inboxes.folder / inbox
            folder.create()
        self.rows = read_parquet_stream(
            spark, folder.path, schema, files_per_batch
        ).select(*columns)

    def deliver_next(self) -> None:
        """Stage the next pending load, if any, in the inbox."""
        if self.pending:
            load = self.pending.pop(0)
            new_rows = load.rows_new_to(self._inboxes, self._inbox)
            if new_rows is not None:
                batch = load.identified(new_rows).select(
                    *self.rows.columns, *IDENTITY_COLUMNS
                )
                self._inboxes.append(self._inbox, batch, label=load.label)


def catch_up(job: StreamJob, *inputs: TableStream) -> None:
    """Run ``job`` until its inputs are exhausted, resuming from the checkpoint for each load."""
    while True:
        map_concurrently(job.warehouse.spark, TableStream.deliver_next, inputs)
        job.catch_up()
        if not any(stream.pending for stream in inputs):
            return


def _count_data_files(table: Folder, up_to: int) -> int:
    """Count the table's data files that Spark would read, capped at ``up_to``."""
    if not table.is_folder():
        return 1
    paths = (f"/{name}" for name, _ in table.files())
    return sum(
        1 for _ in islice((p for p in paths if "/_" not in p and "/." not in p), up_to)
    )
