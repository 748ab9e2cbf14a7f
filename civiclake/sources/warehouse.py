"""Named Parquet tables with atomic, retry-safe writes.

Each write goes to a new commit folder::

    <root>/<table>/commit=000007.full.<label>/    replaces the table
    <root>/<table>/commit=000008.part.<label>/    appends to the table
    <root>/<table>/commit=000009.tail.<label>/    replaces the appended rows

A commit becomes visible once Spark writes its ``_SUCCESS`` marker, and a table consists of its
latest full commit plus subsequent appends. Readers never see a partial write, a failed write leaves
the previous version intact, and no files are overwritten. Each table has one writer at a time.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from civiclake.session import map_concurrently
from civiclake.sources.files import Folder
from civiclake.sources.scratch import scratch_path

logger = logging.getLogger(__name__)

# Suffix for tables whose commits must be merged rather than unioned, such as upsert logs. These
# tables must be read through the class that owns them.
LOG_SUFFIX = "_log"

_LABEL_PATTERN = re.compile(r"[A-Za-z0-9_-]*")
_COMMIT_FOLDER_PATTERN = re.compile(
    rf"commit=(\d+)\.(full|part|tail)\.({_LABEL_PATTERN.pattern})"
)


class MissingTableError(LookupError):
    """Raised when a table has no completed commits."""


@dataclass(frozen=True, order=True)
class Commit:
    """A single write to a table."""

    number: int
    kind: str
    label: str

    @property
    def folder_name(self) -> str:
        return f"commit={self.number:06d}.{self.kind}.{self.label}"


class Warehouse:
    """A folder of tables. ``root`` defaults to a new folder in shared scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.folder = Folder(spark, root or scratch_path(spark, "warehouse"))
        if not root:
            logger.info(
                "No output folder was given, so tables go to %s", self.folder.path
            )
        self._schemas: dict[tuple[str, Commit], StructType] = {}

    def replace(self, table: str, rows: DataFrame, *, label: str = "") -> None:
        """Replace the table with ``rows``. Skip the write if ``label`` is already committed."""
        self._write(table, rows, "full", label, ())

    def append(
        self,
        table: str,
        rows: DataFrame,
        *,
        label: str = "",
        partition_by: Sequence[str] = (),
    ) -> None:
        """Append ``rows`` to the table. Skip the write if ``label`` is already committed."""
        self._write(table, rows, "part", label, partition_by)

    def replace_appended(self, table: str, rows: DataFrame, *, label: str = "") -> None:
        """Replace everything appended since the latest full commit with ``rows``."""
        self._write(table, rows, "tail", label, ())

    def replace_all(self, tables: Mapping[str, DataFrame], *, label: str = "") -> None:
        """Replace several independent tables concurrently."""
        map_concurrently(
            self.spark,
            lambda table: self.replace(table, tables[table], label=label),
            tables,
        )

    def publish(self, table: str, rows: DataFrame) -> DataFrame:
        """Replace the table and read it back from storage."""
        self.replace(table, rows)
        return self.read(table)

    def consolidate(self, table: str, partition_by: Sequence[str] = ()) -> None:
        """Compact the table's live commits into one full commit that inherits the latest label."""
        if table.endswith(LOG_SUFFIX):
            raise ValueError(f"The writes to {table} cannot simply be put together")
        label = self.live_commits(table)[-1].label
        self._commit(table, self.read(table), "full", label, partition_by)

    def read(
        self,
        table: str,
        commits: Sequence[Commit] | None = None,
        schema: StructType | str | None = None,
    ) -> DataFrame:
        """Read the current version of the table, or only the given commits."""
        commits = self.live_commits(table) if commits is None else commits
        if not commits:
            raise MissingTableError(f"No table {table} in {self.folder.path}")
        reader = self.spark.read.option("basePath", (self.folder / table).path)
        schema = schema or self._schemas.get((table, commits[-1]))
        if schema:
            reader = reader.schema(schema)
        paths = [self.folder_of(table, commit).path for commit in commits]
        return reader.parquet(*paths).drop("commit")

    def commits(self, table: str) -> list[Commit]:
        """Return all of the table's completed commits, oldest first."""
        return _parse_commits((self.folder / table).children(holding="_SUCCESS"))

    def live_commits(self, table: str) -> list[Commit]:
        """Return the completed commits in the table's current version, oldest first."""
        live = []
        for commit in self.commits(table):
            if commit.kind != "part":
                live = [
                    prior
                    for prior in live
                    if (prior.kind, commit.kind) == ("full", "tail")
                ]
            live.append(commit)
        return live

    def folder_of(self, table: str, commit: Commit) -> Folder:
        """Return the folder containing a commit's files."""
        return self.folder / table / commit.folder_name

    def has_table(self, table: str) -> bool:
        """Return whether the table has a completed commit."""
        return bool(self.commits(table))

    def has_label(self, table: str, label: str) -> bool:
        """Return whether the table has a completed commit with this label."""
        return any(commit.label == label for commit in self.commits(table))

    def require_labels(self, table: str, prefix: str) -> None:
        """Raise ``ValueError`` unless every live commit's label starts with ``prefix``.

        A job that appends to a table cannot tell which rows another job has already written.
        """
        if not all(
            commit.label.startswith(prefix) for commit in self.live_commits(table)
        ):
            raise ValueError(
                f"{table} in {self.folder.path} was written by another job"
            )

    def tables(self) -> list[str]:
        """Return the names of all readable tables."""
        return [name for name in self.folder.children() if self.has_table(name)]

    def register_views(self) -> None:
        """Register each table, except log tables, as a temporary view of the same name."""
        for table in self.tables():
            if not table.endswith(LOG_SUFFIX):
                self.read(table).createOrReplaceTempView(table)

    def superseded_paths(self, table: str) -> list[str]:
        """Return the paths superseded by later commits, for a retention policy to expire."""
        live = self.live_commits(table)
        return [
            self.folder_of(table, attempt).path
            for attempt in self._attempts(table)
            if live and attempt < live[-1] and attempt not in live
        ]

    def expire_superseded(self) -> int:
        """Delete superseded data written by this instance and return the number of bytes freed.

        Live commits, regardless of age, and data written by other runs are never deleted. Expired
        commits keep their ``_SUCCESS`` marker so that their labels still count as committed. The
        operation is idempotent and safe to interrupt.
        """
        live = {
            table: self.live_commits(table)
            for table in {table for table, _ in self._schemas}
        }
        bytes_freed = 0
        for table, commit in self._schemas:
            folder = self.folder_of(table, commit)
            for name in folder.children() if commit not in live[table] else ():
                if name != "_SUCCESS":
                    bytes_freed += (folder / name).size()
                    file_system, path = (folder / name).resolve()
                    file_system.delete(path, True)
        return bytes_freed

    def _attempts(self, table: str) -> list[Commit]:
        return _parse_commits((self.folder / table).children())

    def _write(
        self,
        table: str,
        rows: DataFrame,
        kind: str,
        label: str,
        partition_by: Sequence[str],
    ) -> None:
        if validate_label(label) and self.has_label(table, label):
            logger.info("%s already holds %s", table, label)
        else:
            self._commit(table, rows, kind, label, partition_by)

    def _commit(
        self,
        table: str,
        rows: DataFrame,
        kind: str,
        label: str,
        partition_by: Sequence[str],
    ) -> None:
        number = (
            max((attempt.number for attempt in self._attempts(table)), default=0) + 1
        )
        commit = Commit(number, kind, label)
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*partition_by).parquet(self.folder_of(table, commit).path)
        self._schemas[table, commit] = rows.schema


def validate_label(label: str) -> str:
    """Return ``label`` if it is valid in a commit folder name, otherwise raise ``ValueError``."""
    if not _LABEL_PATTERN.fullmatch(label):
        raise ValueError(
            f"A label holds only letters, digits, '_' and '-', not {label!r}"
        )
    return label


def _parse_commits(folder_names: Sequence[str]) -> list[Commit]:
    matches = filter(None, map(_COMMIT_FOLDER_PATTERN.fullmatch, folder_names))
    return sorted(Commit(int(match[1]), match[2], match[3]) for match in matches)
