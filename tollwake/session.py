"""Helpers to build a Spark session tuned for the lakehouse jobs and to run independent jobs concurrently.

The settings only affect performance: results are the same in any session and any time zone.
"""

import os
import sys
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Settings that Spark reads only at startup.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One pipeline run generates more classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Silver is a third smaller than with the default codec, at the same write speed.
    "spark.sql.parquet.compression.codec": "zstd",
    # Each task writes only a few months, so one open writer per month avoids the sort before a partitioned write.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Sketches are grouped by zone and period or by day; that many groups fit in a task's hash table.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
}

# Enough to use the cores that one job leaves idle, without overloading the scheduler on years of monthly files.
_MAX_CONCURRENT_JOBS = 8


def build_session(
    app_name: str = "tollwake",
    master: str | None = None,
    overrides: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. The master and SQL settings passed to ``spark-submit`` override the defaults here."""
    # Python workers must run the same interpreter version as this process.
    os.environ.setdefault("PYSPARK_PYTHON", sys.executable)
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_CONFIG, **(overrides or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in (
        _SQL_DEFAULTS | (_get_local_mode_defaults(spark) if is_local(spark) else {})
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps concurrently and return their results in input order.

    All steps finish before the first failure is raised, so a failed run leaves no writes in progress.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def _get_local_mode_defaults(spark: SparkSession) -> dict[str, str]:
    return {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        # Local files are cheap to open, so even a small monthly file is worth splitting across all cores.
        "spark.sql.files.openCostInBytes": "256k",
    }
