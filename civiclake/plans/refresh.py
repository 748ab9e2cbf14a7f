"""The resumable daily refresh: responses -> archive -> raw -> silver -> gold -> checks."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from civiclake.plans.feeds import SILVER_FIELDS
from civiclake.plans.gold import store_gold
from civiclake.plans.ingest import ingest
from civiclake.plans.raw import load_files, write_raw
from civiclake.plans.silver import write_silver
from civiclake.quality.audits import row_counts
from civiclake.quality.checks import (
    NOT_NULL_COLUMNS,
    check_stored_tables,
    report_failures,
)
from civiclake.sources.archive import Archive
from civiclake.sources.warehouse import Warehouse, validate_label

logger = logging.getLogger(__name__)

CHECK_REPORT_TABLE = "check_report"
ROW_COUNT_TABLE = "row_counts"
CORE_GOLD_TABLES = (
    "requests_by_type",
    "requests_by_status",
    "housing_by_city",
    "housing_by_land_use",
)

Stages = Mapping[str, Callable[[], object]]


class Refresh:
    """A full rebuild of a warehouse.

    Rerunning with the same ``run_id`` resumes the refresh: completed stages are recorded under
    ``_runs`` in the warehouse and skipped, as are tables that an interrupted stage had already
    written. A failed stage is retried up to ``max_retries`` times.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        run_id: str | None = None,
        max_retries: int = 3,
        retry_delay_seconds: float = 10.0,
    ) -> None:
        self.warehouse = warehouse
        self.run_id = validate_label(run_id or uuid.uuid4().hex)
        self.retries = max_retries
        self.retry_delay_seconds = retry_delay_seconds

    def from_responses(
        self, responses: DataFrame, archive: Archive, stop_after: str | None = None
    ) -> list[str]:
        """Ingest ``responses``, rebuild from the whole archive, and return the executed stages."""
        stages = {
            "ingest": lambda: ingest(responses, archive, self.warehouse),
            "raw": lambda: load_files(archive.read, self.warehouse, self.run_id),
        }
        return self._run({**stages, **self._stages_after_raw()}, stop_after)

    def from_documents(
        self, raw_feeds: Mapping[str, DataFrame], stop_after: str | None = None
    ) -> list[str]:
        """Rebuild from previously ingested documents and return the executed stages."""
        stages = {"raw": lambda: write_raw(raw_feeds, self.warehouse, self.run_id)}
        return self._run({**stages, **self._stages_after_raw()}, stop_after)

    def _stages_after_raw(self) -> Stages:
        warehouse, label = self.warehouse, self.run_id
        return {
            "silver": lambda: write_silver(
                _read_layer(warehouse, "raw"), warehouse, label
            ),
            "gold": lambda: store_gold(
                _read_layer(warehouse, "silver"), warehouse, label=label
            ),
            "checks": self._check,
        }

    def _check(self) -> None:
        """Write row counts and check results. Failed checks are reported without a rollback."""
        warehouse = self.warehouse
        tables_to_count = [
            name for name in warehouse.tables() if name.startswith(("raw_", "silver_"))
        ]
        reports = {
            ROW_COUNT_TABLE: row_counts(
                {name: warehouse.read(name) for name in tables_to_count}
            ),
            CHECK_REPORT_TABLE: check_stored_tables(warehouse, NOT_NULL_COLUMNS),
        }
        warehouse.replace_all(reports, label=self.run_id)
        logger.info("Row counts: %s", dict(warehouse.read(ROW_COUNT_TABLE).collect()))
        report_failures(warehouse.read(CHECK_REPORT_TABLE))

    def _run(self, stages: Stages, stop_after: str | None) -> list[str]:
        if stop_after is not None and stop_after not in stages:
            raise ValueError(
                f"Unknown stage {stop_after!r}; choose from {', '.join(stages)}"
            )
        executed_stages = []
        for name, stage in stages.items():
            success_marker = self.warehouse.folder / "_runs" / self.run_id / name
            if success_marker.exists():
                logger.info("Stage %s of run %s is already finished", name, self.run_id)
            else:
                self._attempt(name, stage)
                success_marker.create()
                executed_stages.append(name)
            if name == stop_after:
                break
        return executed_stages

    def _attempt(self, name: str, stage: Callable[[], object]) -> None:
        for retries_left in range(self.retries, -1, -1):
            try:
                stage()
                return
            except Exception:
                if not retries_left:
                    raise
                logger.exception("Stage %s failed; %d retries left", name, retries_left)
                time.sleep(self.retry_delay_seconds)


def rebuild_core_tables(
    raw_feeds: Mapping[str, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Overwrite both silver and the four core gold tables, and return the stored check report."""
    write_silver(raw_feeds, warehouse)
    store_gold(_read_layer(warehouse, "silver"), warehouse, CORE_GOLD_TABLES)
    report = warehouse.publish(
        CHECK_REPORT_TABLE, check_stored_tables(warehouse, NOT_NULL_COLUMNS)
    )
    report_failures(report)
    return report


def _read_layer(warehouse: Warehouse, layer: str) -> dict[str, DataFrame]:
    return {feed: warehouse.read(f"{layer}_{feed}") for feed in SILVER_FIELDS}
