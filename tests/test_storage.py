"""Tests for the warehouse, keyed and daily tables, the archive and scratch storage."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest
from pyarrow import fs as arrow_fs
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from civiclake.operators.ranking import max_row_per_group
from civiclake.sources import keyed_table
from civiclake.sources.archive import Archive, InvalidArchiveError
from civiclake.sources.daily_table import DailyTable
from civiclake.sources.files import Folder, list_folder_entries
from civiclake.sources.keyed_table import KeyedTable
from civiclake.sources.scratch import CHECKPOINT_SETTING, materialize
from civiclake.sources.warehouse import MissingTableError, Warehouse
from tests.builders import make_dataframe
from tests.comparison import assert_rows_equal

FILES_SCHEMA = "source_file_name string, raw_data string"


def make_failing_df(spark):
    """Return a DataFrame whose last task fails after the other tasks have written their files."""
    failing_col = F.when(F.col("id") == 99, F.raise_error("deliberate")).otherwise(
        F.col("id")
    )
    return spark.range(100).select(failing_col.alias("id"))


def test_read_returns_latest_replace_and_subsequent_appends(spark, warehouse):
    warehouse.append("t", spark.range(1))
    warehouse.replace("t", spark.range(1, 2))
    warehouse.append("t", spark.range(2, 3))

    reopened = Warehouse(spark, warehouse.folder.path)
    assert_rows_equal(reopened.read("t"), [(1,), (2,)])
    assert [Path(path).name for path in reopened.superseded_paths("t")] == [
        "commit=000001.part."
    ]


def test_labelled_write_is_idempotent(spark, warehouse):
    for _ in range(2):
        warehouse.append("t", spark.range(2), label="batch-1")
    assert warehouse.read("t").count() == 2
    with pytest.raises(ValueError, match="label"):
        warehouse.append("t", spark.range(2), label="../elsewhere")


def test_consolidate_preserves_latest_commit_label(spark, warehouse):
    for label in ("first", "second"):
        warehouse.append("t", spark.range(2), label=label)
    warehouse.consolidate("t")
    assert [commit.label for commit in warehouse.live_commits("t")] == ["second"]
    assert (
        warehouse.read("t").count() == 4 and len(warehouse.superseded_paths("t")) == 2
    )


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, warehouse):
    warehouse.replace("t", spark.range(1))
    with pytest.raises(Exception, match="deliberate"):
        warehouse.replace("t", make_failing_df(spark), label="second")
    assert_rows_equal(warehouse.read("t"), [(0,)])

    warehouse.replace("t", spark.range(5, 6), label="second")
    assert_rows_equal(warehouse.read("t"), [(5,)])


def test_commit_without_success_marker_is_ignored(spark, warehouse):
    warehouse.replace("t", spark.range(1))
    (marker,) = Path(warehouse.folder.path).glob("t/*/_SUCCESS")
    marker.unlink()
    assert warehouse.tables() == []
    with pytest.raises(MissingTableError):
        warehouse.read("t")


def test_tables_can_be_queried_by_name(spark, warehouse):
    warehouse.replace("numbers", spark.range(4))
    warehouse.register_views()
    assert spark.sql("SELECT sum(id) FROM numbers").first()[0] == 6


def test_upserts_defer_full_compaction_until_size_threshold(spark, warehouse):
    def make_batch(size: int, version: int):
        return spark.range(0, size, 1, 1).withColumn("version", F.lit(version))

    table = KeyedTable(
        warehouse, "t", lambda df: max_row_per_group(df, ["id"], ["version"])
    )
    for version, size in enumerate([50_000, 10, 30_000, 5]):
        table.upsert(make_batch(size, version), f"batch-{version}")
        assert table.read().count() == 50_000

    commit_kinds = [commit.kind for commit in warehouse.commits(table.storage)]
    assert commit_kinds == ["full", "part", "part", "full"]
    version_counts_df = table.read().groupBy("version").count()
    assert_rows_equal(version_counts_df, [(0, 20_000), (2, 29_995), (3, 5)])
    with pytest.raises(ValueError, match="t_log"):
        warehouse.consolidate(table.storage)


def test_replace_days_overwrites_entire_range_and_preserves_other_days(
    spark, warehouse
):
    def make_daily_df(note: str, *days: str):
        df = make_dataframe(
            spark, "day string, note string", [(day, note) for day in days]
        )
        return df.withColumn("day", F.to_date("day"))

    table = DailyTable(warehouse, "t", "day", "day date, note string")
    table.replace_days(
        make_daily_df("old", "2025-01-30", "2025-01-31", "2025-02-10", "2025-03-02")
    )
    table.replace_days(
        make_daily_df("new", "2025-01-01", "2025-01-31"),
        date(2025, 1, 31),
        date(2025, 3, 1),
    )

    expected = [
        (date(2025, 1, 30), "old"),
        (date(2025, 1, 31), "new"),
        (date(2025, 3, 2), "old"),
    ]
    assert_rows_equal(table.read(), expected)
    assert_rows_equal(table.read(date(2025, 1, 31), date(2025, 2, 28)), expected[1:2])


def test_archive_round_trip(spark, tmp_path):
    files = {
        "raw_data/a/one.json": '{\n  "ID": 1,\n  "Id": "é"\n}',
        "raw_data/a/two words+%41.json": "[1,2]",
        "raw_data/a/deeper/null.json": "null",
    }
    archive = Archive(spark, str(tmp_path / "an archive"))
    assert (
        archive.land(
            make_dataframe(
                spark, FILES_SCHEMA, [*files.items(), ("raw_data/b/x.json", "{}")]
            )
        )
        == 4
    )
    for name, text in files.items():
        assert (tmp_path / "an archive" / name).read_text(encoding="utf-8") == text

    loaded_at = datetime(2025, 1, 2)
    result_df = archive.read("a", loaded_at).withColumn(
        "raw_data", F.to_json("raw_data")
    )
    assert_rows_equal(
        result_df,
        [(name, "".join(text.split()), loaded_at) for name, text in files.items()],
    )
    assert archive.read("never fetched").count() == 0


def test_land_preserves_existing_files_and_prevents_path_traversal(spark, tmp_path):
    archive = Archive(spark, str(tmp_path / "archive"))
    archive.land(make_dataframe(spark, FILES_SCHEMA, [("a.json", "1")]))
    assert (
        archive.land(
            make_dataframe(
                spark, FILES_SCHEMA, [("a.json", "2"), ("../outside.json", "3")]
            )
        )
        == 1
    )
    assert (tmp_path / "archive/a.json").read_text() == "1"
    assert [path.name for path in tmp_path.iterdir()] == ["archive"]


@pytest.mark.parametrize("text", ['{"features": [', "{} junk", "{}\n{}"])
def test_archive_read_fails_on_malformed_json(spark, tmp_path, text):
    (tmp_path / "bad.json").write_text(text)
    with pytest.raises(PySparkException, match="Not a JSON document: bad.json"):
        Archive(spark, str(tmp_path)).read().collect()


def test_archive_read_fails_on_empty_file(spark, tmp_path):
    (tmp_path / "empty.json").touch()
    with pytest.raises(InvalidArchiveError, match="empty.json"):
        Archive(spark, str(tmp_path)).read()


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_small_upserts_are_compacted_without_rewriting_base_commit(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_PENDING_BATCHES", 2)
    table = KeyedTable(
        warehouse, "t", lambda df: df.groupBy("id").agg(F.sum("n").alias("n"))
    )
    for batch_id, size in enumerate([50_000, 1, 1, 1, 1, 1, 1]):
        table.upsert(spark.range(size).withColumn("n", F.lit(1)), f"batch-{batch_id}")

    commit_kinds = [commit.kind for commit in warehouse.commits(table.storage)]
    assert commit_kinds == ["full", "part", "part", "tail", "part", "tail", "part"]
    assert_rows_equal(table.read().groupBy("n").count(), [(7, 1), (1, 49_999)])


def test_partitioned_listing_reads_each_file_once_including_hidden(
    spark, tmp_path, tiny_tasks
):
    names = [
        f"raw_data/a/{prefix}{n}.json"
        for n in range(14)
        for prefix in ("", "_", ".x/.")
    ]
    archive = Archive(spark, str(tmp_path))
    archive.land(make_dataframe(spark, FILES_SCHEMA, [(name, "{}") for name in names]))
    for ignored_name in ("_SUCCESS", ".0.json.crc", "." + "a" * 32):
        (tmp_path / "raw_data/a" / ignored_name).touch()
    assert_rows_equal(archive.read("a").select("source_file_name"), zip(names))
    with pytest.raises(PySparkException, match="_SUCCESS would never be read"):
        archive.land(make_dataframe(spark, FILES_SCHEMA, [("b/_SUCCESS", "{}")]))


def test_archive_is_listed_on_executors_and_partitioned_by_file_size(
    spark, tmp_path, monkeypatch
):
    names = [
        f"{folder}{n}.json" for folder in ("", "a/", "b/", "b/c/d/") for n in range(3)
    ]
    for name in names:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("{}".ljust(128 << 10))
    (tmp_path / "nothing").mkdir()
    with monkeypatch.context() as patch:
        patch.setattr("civiclake.sources.archive._TASK_BYTES", 1 << 20)
        patch.setattr(
            "os.scandir", lambda path: pytest.fail(f"{path} was listed outside a task")
        )
        archive_df = Archive(spark, str(tmp_path)).read()
    assignments = archive_df.select(
        "source_file_name", F.spark_partition_id().alias("task")
    ).collect()
    assert sorted(row.source_file_name for row in assignments) == sorted(names)
    assert sorted(row.task for row in assignments) == [0] * 4 + [1] * 4 + [2] * 4
    assert Archive(spark, str(tmp_path / "nothing")).read().count() == 0


def test_list_folder_entries_is_consistent_across_file_systems(tmp_path):
    (tmp_path / "in/a").mkdir(parents=True)
    (tmp_path / "in/_b").write_text("123")
    (tmp_path / "in/c").touch()
    local_fs = arrow_fs.LocalFileSystem()
    subtree_fs = arrow_fs.SubTreeFileSystem(str(tmp_path), local_fs)
    for file_system, path in [(local_fs, f"{tmp_path}/in"), (subtree_fs, "in")]:
        assert dict(list_folder_entries(file_system, path)) == {
            "a": None,
            "_b": 3,
            "c": 0,
        }


def test_folder_listing_is_consistent_across_local_and_hadoop_file_systems(
    spark, tmp_path
):
    (tmp_path / "a").mkdir()
    (tmp_path / "a/_b").write_text("123")
    (tmp_path / "c").touch()
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.t.link./in", tmp_path.as_uri()
    )
    for path in (str(tmp_path), "viewfs://t/in"):
        assert sorted(Folder(spark, path).files()) == [("a/_b", 3), ("c", 0)]
