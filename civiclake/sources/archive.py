"""The snapshot archive: one JSON document per file, in one folder per feed."""

from __future__ import annotations

import math
import posixpath
import re
from collections.abc import Iterator
from datetime import datetime
from functools import partial, reduce
from itertools import islice

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.conversions import from_epoch_milliseconds
from civiclake.functions.documents import require_parsed_document, parse_single_value
from civiclake.functions.snapshots import ARCHIVE_FOLDER
from civiclake.functions.times import timestamp_ntz_literal
from civiclake.session import (
    allow_duplicate_json_keys,
    max_rows_per_task,
    shuffle_partitions,
)
from civiclake.sources.files import (
    Folder,
    list_folder_entries,
    resolve_task_file_system,
    whole_file,
)
from civiclake.sources.scratch import materialize

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_LISTING_SCHEMA = "name string, length long, work_before long"
_ENTRY_TYPE = pa.struct(
    {"name": pa.string(), "length": pa.int64(), "work_before": pa.int64()}
)
# The only non-document files: temporary files and Hadoop's success markers and checksums.
_IGNORED_FILE_PATTERN = re.compile(
    r"(?s)(?:.*/)?(?:\.[0-9a-f]{32}|_SUCCESS|\.[^/]*\.crc)"
)
# Estimated cost of opening a file, as an equivalent number of bytes read.
_OPEN_COST_BYTES = 128 << 10
_TASK_BYTES = 64 << 20


class InvalidArchiveError(ValueError):
    """The archive contains a file that cannot be read as a JSON document."""


class Archive:
    """An append-only folder of snapshot files."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, root)

    def land(self, files_df: DataFrame) -> int:
        """Write each row's ``raw_data`` to its ``source_file_name`` and return the new file count.

        Files are written on the executors. Existing files are skipped and new ones are written
        atomically, so reruns and task retries are idempotent.
        """
        sanitized_path = F.regexp_replace(
            "source_file_name", r"(?<![^/])\.\.(?![^/])", "%2E%2E"
        )
        output_df = files_df.select(
            sanitized_path.alias("name"), F.col("raw_data").cast("binary")
        )
        counts_df = output_df.mapInArrow(
            partial(_write_files, self.folder.qualified()), "files long"
        )
        return counts_df.agg(F.sum("files")).first()[0] or 0

    def read(
        self, feed: str | None = None, loaded_at: datetime | None = None
    ) -> DataFrame:
        """Read a feed, or the whole archive, as one raw row per file.

        ``raw_data`` is the parsed document, ``source_file_name`` is its path relative to the root
        and ``loaded_at`` defaults to the current UTC time. If a file is not exactly one JSON value,
        the read fails with an error naming the file. File names may start with any character.
        """
        prefix = "" if feed is None else f"{ARCHIVE_FOLDER}/{feed}/"
        load_time = timestamp_ntz_literal(loaded_at) if loaded_at else now_in_utc()
        return self._as_raw(self._scan(prefix), load_time)

    def follow(self, feed: str, max_files_per_batch: int = 100_000) -> DataFrame:
        """Stream a feed with the same schema as :meth:`read`, processing each file once on arrival.

        Uses Spark's built-in file stream source, which ignores names starting with "_" or ".".
        """
        folder = self.folder / ARCHIVE_FOLDER / feed
        folder.create()
        files_df = self.spark.readStream.load(
            folder.path,
            "binaryFile",
            _FILE_SCHEMA,
            maxFilesPerTrigger=max_files_per_batch,
        )
        relative_path = _relative_to(self.folder.qualified(), F.col("path"))
        return self._as_raw(files_df.withColumn("name", relative_path), now_in_utc())

    def _as_raw(self, files_df: DataFrame, load_time: Column) -> DataFrame:
        allow_duplicate_json_keys(self.spark)
        document = require_parsed_document(
            parse_single_value(F.col("content").cast("string")), "name"
        )
        raw_df = files_df.select("name", document, load_time)
        return raw_df.toDF("source_file_name", "raw_data", "loaded_at")

    def _scan(self, prefix: str) -> DataFrame:
        """Read each file's ``name`` and ``content``, balancing tasks by estimated read cost.

        Folders are listed breadth-first on the executors. Only per-task totals are collected.
        """
        folders_df = self.spark.range(1).select(F.lit(prefix).alias("name"))
        num_pending_folders = int((self.folder / prefix).exists())
        level_dfs = []
        total_cost = 0
        while num_pending_folders:
            num_partitions = min(num_pending_folders, shuffle_partitions(self.spark))
            entries_df = self._entries(folders_df.repartition(num_partitions))
            partition_offsets = [0] * num_partitions
            num_pending_folders = 0
            for partition_id, cost, num_subfolders, empty_file in _summarize_listing(
                entries_df
            ).collect():
                if empty_file:
                    raise InvalidArchiveError(
                        f"{empty_file} in {self.folder.path} is empty"
                    )
                partition_offsets[partition_id] = total_cost
                total_cost += cost or 0
                num_pending_folders += num_subfolders
            cumulative_cost = F.lit(partition_offsets)[F.col("lister")] + F.col(
                "work_before"
            )
            task_id = F.floor(cumulative_cost / _TASK_BYTES).cast("int").alias("task")
            level_dfs.append(
                entries_df.where(F.col("length").isNotNull()).select("name", task_id)
            )
            folders_df = entries_df.where(F.col("length").isNull()).select("name")
        if not total_cost:
            return self.spark.sql("SELECT '' AS name, X'' AS content LIMIT 0")
        files_df = reduce(DataFrame.union, level_dfs)
        num_tasks = math.ceil(total_cost / _TASK_BYTES)
        reader = partial(_read_files, self.folder.qualified())
        return files_df.repartitionById(num_tasks, "task").mapInArrow(
            reader, "name string, content binary"
        )

    def _entries(self, folders_df: DataFrame) -> DataFrame:
        """Materialize the listing of ``folders_df``, with each entry's partition id as ``lister``."""
        entries_df = folders_df.mapInArrow(
            partial(
                _list_folders, self.folder.qualified(), max_rows_per_task(self.spark)
            ),
            _LISTING_SCHEMA,
        )
        return materialize(entries_df.withColumn("lister", F.spark_partition_id()))


def now_in_utc() -> Column:
    return from_epoch_milliseconds(F.unix_millis(F.current_timestamp()))


def _relative_to(root: str, path: Column) -> Column:
    return F.substr(path, F.lit(len(root.rstrip("/")) + 2))


def _summarize_listing(entries_df: DataFrame) -> DataFrame:
    """Return the read cost, subfolder count and an empty file's name, if any, per listing task."""
    length = F.col("length")
    return entries_df.groupBy("lister").agg(
        F.sum(length + _OPEN_COST_BYTES),
        F.count_if(length.isNull()),
        F.min(F.when(length == 0, F.col("name"))),
    )


def _list_folders(
    root: str, slice_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List each folder's subfolders and files, with the cumulative read cost before each file."""
    file_system, base_path = resolve_task_file_system(root)

    def iter_entries() -> Iterator[tuple]:
        cumulative_cost = 0
        for folder in (name for batch in batches for name in batch["name"].to_pylist()):
            for name, length in list_folder_entries(
                file_system, f"{base_path}/{folder}".removesuffix("/")
            ):
                if length is None:
                    yield f"{folder}{name}/", None, None
                elif not _IGNORED_FILE_PATTERN.fullmatch(name):
                    yield folder + name, length, cumulative_cost
                    cumulative_cost += length + _OPEN_COST_BYTES

    entries = iter_entries()
    while chunk := list(islice(entries, slice_rows)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, _ENTRY_TYPE))


def _read_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = resolve_task_file_system(root)

    def read_file(name: str) -> bytes:
        with file_system.open_input_file(f"{base_path}/{name}") as stream:
            return stream.read()

    for batch in batches:
        contents = pa.array(map(read_file, batch["name"].to_pylist()), pa.binary())
        yield pa.record_batch({"name": batch["name"], "content": contents})


def _write_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write files with explicit names, which Spark's built-in writers do not support."""
    file_system, base_path = resolve_task_file_system(root)
    created_folders, num_written = set(), 0
    for batch in batches:
        for name, content in zip(batch[0].to_pylist(), batch[1]):
            if _IGNORED_FILE_PATTERN.fullmatch(name):
                raise InvalidArchiveError(f"A file named {name} would never be read")
            path = f"{base_path}/{name}"
            if file_system.get_file_info(path).type != arrow_fs.FileType.NotFound:
                continue
            folder = posixpath.dirname(path)
            if folder not in created_folders:
                file_system.create_dir(folder)
                created_folders.add(folder)
            with whole_file(file_system, path) as stream:
                stream.write(content.as_buffer())
            num_written += 1
    yield pa.record_batch({"files": pa.array([num_written], pa.int64())})
