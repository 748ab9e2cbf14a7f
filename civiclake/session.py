"""Spark session setup, scoped settings and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    # Use adaptive query execution to balance joins on skewed keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Maximum rows of one key, group or graph that an operator may process in a single task. Above
# this threshold, operators switch to a distributed algorithm. The value does not affect results.
MAX_ROWS_PER_TASK_SETTING = "spark.civiclake.maxRowsPerTask"
DEFAULT_MAX_ROWS_PER_TASK = 250_000


def build_session(
    app_name: str = "civiclake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session and apply any recommended settings that are not already set."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    for key, value in _missing_settings(spark, RECOMMENDED_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in JSON objects, keeping the last value.

    Spark exposes this only as a session setting that is read at execution time, so all code
    that parses JSON calls this function and the setting is left enabled.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def max_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows of one group that a single task may process."""
    return int(
        spark.conf.get(MAX_ROWS_PER_TASK_SETTING, str(DEFAULT_MAX_ROWS_PER_TASK))
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overridden_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` session-wide and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Temporarily apply the ``settings`` that are not already set on the session."""
    return overridden_settings(spark, _missing_settings(spark, settings))


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark action per item concurrently, so small jobs share the cluster.

    Waits for all actions to finish before raising the first failure, if any.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_actions_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument actions concurrently. See :func:`map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions)


def _missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
