"""Tests for scoped Spark settings and concurrent action execution."""

from __future__ import annotations

import time

import pytest

from civiclake.session import (
    default_settings,
    overridden_settings,
    run_actions_concurrently,
)

OWN = "spark.sql.shuffle.partitions"
UNSET = "spark.sql.files.maxRecordsPerFile"


@pytest.mark.parametrize(
    ("scope", "value"), [(default_settings, "8"), (overridden_settings, "3")]
)
def test_settings_are_restored_on_context_exit(spark, scope, value):
    with scope(spark, {OWN: "3", UNSET: "5"}):
        assert (spark.conf.get(OWN), spark.conf.get(UNSET)) == (value, "5")
    assert (spark.conf.get(OWN), spark.conf.get(UNSET, None)) == ("8", None)


def test_concurrent_actions_finish_before_error_is_raised(spark):
    finished = []

    def slow_action() -> None:
        time.sleep(0.2)
        finished.append(True)

    with pytest.raises(ZeroDivisionError):
        run_actions_concurrently(spark, lambda: 1 / 0, slow_action)
    assert finished
