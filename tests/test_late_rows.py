"""Tests that incremental and streaming jobs match a full rebuild when rows arrive late."""

from __future__ import annotations

import shutil
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from civiclake.jobs.catalog import get_all_jobs, load_reference_sql
from tests.comparison import assert_matches_sql
from tests.test_streaming import STREAMS

INCREMENTAL_SOURCE_TABLES = {
    "incremental_gold_merge": ["parcel_records"],
    "upsert_current_requests": ["request_records"],
    **{name: tables for name, (tables, _) in STREAMS.items()},
}


def check(spark, name: str, complete_dir: str, folder: Path) -> None:
    """Assert that a job matches its reference SQL after one partial run and two full runs.

    The partial run omits every third row, which splits nightly loads, files and groups of
    duplicates across runs.
    """
    shutil.copytree(complete_dir, folder / "early")
    for table in INCREMENTAL_SOURCE_TABLES[name]:
        all_rows = pq.read_table(f"{complete_dir}/{table}.parquet")
        on_time_rows = all_rows.filter([i % 3 > 0 for i in range(len(all_rows))])
        pq.write_table(on_time_rows, folder / "early" / f"{table}.parquet")
    for data_dir in (str(folder / "early"), complete_dir, complete_dir):
        result_df = get_all_jobs()[name](
            spark.newSession(), data_dir, str(folder / "warehouse")
        )
    assert_matches_sql(result_df, load_reference_sql(name), complete_dir)


@pytest.fixture(scope="module")
def outcomes(spark, awkward_dir, tmp_path_factory) -> Iterator[dict[str, Future]]:
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            name: pool.submit(
                check, spark, name, awkward_dir, tmp_path_factory.mktemp(name)
            )
            for name in INCREMENTAL_SOURCE_TABLES
        }


@pytest.mark.parametrize("name", INCREMENTAL_SOURCE_TABLES)
def test_late_rows_are_included_and_replay_is_idempotent(outcomes, name):
    outcomes[name].result()
