"""Test Spark session defaults and concurrent job execution."""

import threading
import time
from functools import partial

import pytest

from tests.support import Stop
from tollwake.session import build_session, run_concurrently


def test_defaults_apply_without_overriding_existing_config(spark):
    assert build_session() is spark
    assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "8"


def test_steps_run_concurrently_and_return_results_in_order(spark):
    barrier = threading.Barrier(2, timeout=30)

    def wait_at_barrier(name: str) -> str:
        barrier.wait()
        return name

    assert run_concurrently(
        spark, [partial(wait_at_barrier, "first"), partial(wait_at_barrier, "second")]
    ) == ["first", "second"]


def test_failure_is_raised_after_other_steps_finish(spark):
    finished = []

    def failing_step():
        raise Stop

    def slow_step():
        time.sleep(0.3)
        finished.append(True)

    with pytest.raises(Stop):
        run_concurrently(spark, [failing_step, slow_step])
    assert finished


def test_steps_inherit_caller_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("tollwake.trial", "yes")
    assert run_concurrently(spark, [lambda: sc.getLocalProperty("tollwake.trial")]) == [
        "yes"
    ]
