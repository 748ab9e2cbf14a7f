"""Shared scratch space for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the cluster's shared checkpoint directory.

    An application's paths are grouped under ``civiclake/<application id>``, which can be
    cleaned up once that application has finished.
    """
    app_id = spark.sparkContext.applicationId
    return (
        f"{_get_checkpoint_dir(spark)}/civiclake/{app_id}/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch space and read it back.

    This truncates the lineage and avoids recomputation when the result is reused. It also gives
    Spark accurate size statistics, so it broadcasts the result only if it is small and can
    otherwise apply skew join optimization when joining against it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="civiclake-"))
    return sc.getCheckpointDir()
