"""Test helpers for measuring a job's shuffle writes."""

from __future__ import annotations

import json
import random
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

PAYLOAD_BYTES = 60_000


@contextmanager
def shuffled(spark: SparkSession, log_dir: Path) -> Iterator[Counter]:
    """Collect shuffle write metrics for the enclosed block from a Spark event log.

    Yields a counter whose ``bytes`` and ``rows`` totals are populated when the block exits.
    """
    log_dir.mkdir()
    spark_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    listener.start()
    spark_context.listenerBus().waitUntilEmpty()
    spark_context.addSparkListener(listener)
    shuffle_metrics = Counter()
    try:
        yield shuffle_metrics
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (log_dir / "events").read_bytes().splitlines()):
        if write_metrics := event.get("Task Metrics", {}).get("Shuffle Write Metrics"):
            shuffle_metrics["bytes"] += write_metrics["Shuffle Bytes Written"]
            shuffle_metrics["rows"] += write_metrics["Shuffle Records Written"]


def make_incompressible_text(seed: int) -> str:
    """Generate seeded random hex text that compresses poorly."""
    return random.Random(seed).randbytes(PAYLOAD_BYTES // 2).hex()
