"""Read file streams and run streaming queries with exactly-once batch writes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from civiclake.session import default_settings, overridden_settings
from civiclake.sources.warehouse import Warehouse

MAX_FILES_PER_BATCH = 1000

_BATCH_LABEL_PREFIX = "batch_"

# Per-request state outgrows executor memory, so use RocksDB to keep it on disk.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Read Parquet files under ``path`` recursively as a streaming DataFrame."""
    return spark.readStream.schema(schema).load(
        path,
        "parquet",
        maxFilesPerTrigger=max_files_per_batch,
        recursiveFileLookup=True,
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, ``rows``, and the function that writes each batch to ``table``.

    ``store`` receives the batch and a commit label. After a restart, Spark retries the unfinished
    batch with the same label, and the warehouse skips writes that are already committed. The
    checkpoint is stored in the warehouse because it is only valid together with the table.
    State uses the shuffle partition count; jobs with small state can set ``state_partitions``.
    """

    warehouse: Warehouse
    table: str
    rows: DataFrame
    store: Callable[[DataFrame, str], None]
    output_mode: str = "append"
    state_partitions: int | None = None

    def start(self, interval: str = "1 hour") -> StreamingQuery:
        """Start a long-running query with a processing-time trigger at the given interval."""
        return self._start(processingTime=interval)

    def catch_up(self) -> None:
        """Process all input that has arrived since the last run, then stop."""
        self._start(availableNow=True).awaitTermination()

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        spark = self.warehouse.spark
        partitions = self.state_partitions
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .foreachBatch(self._store_batch)
            .option("checkpointLocation", self._checked_checkpoint())
            .trigger(**trigger)
        )
        conf = {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
        with default_settings(spark, _ROCKSDB_STATE_SETTINGS), overridden_settings(
            spark, conf
        ):
            return writer.start()

    def _checked_checkpoint(self) -> str:
        checkpoint = self.warehouse.folder / "_checkpoints" / self.table
        labels = [commit.label for commit in self.warehouse.commits(self.table)]
        if (
            any(label.startswith(_BATCH_LABEL_PREFIX) for label in labels)
            and not checkpoint.exists()
        ):
            raise ValueError(
                f"{self.table} cannot be continued without {checkpoint.path}"
            )
        if self.output_mode != "complete":
            self.warehouse.require_labels(self.table, _BATCH_LABEL_PREFIX)
        return checkpoint.path

    def _store_batch(self, batch: DataFrame, batch_id: int) -> None:
        label = f"{_BATCH_LABEL_PREFIX}{batch_id}"
        if self.warehouse.has_label(self.table, label):
            # The write will be skipped, but Spark only commits state if the batch is evaluated.
            batch.write.format("noop").mode("append").save()
        self.store(batch, label)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of ``keys`` once, in its first batch. Requires update mode.

    Unlike ``dropDuplicates``, this uses an aggregation, so duplicates of a hot key are combined
    before the shuffle. In a stream, ``current_timestamp`` is the batch timestamp and is stable
    across retries, so a key is new when its minimum and maximum batch timestamps are equal.
    """
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .where("_is_new")
        .select(*keys)
    )
