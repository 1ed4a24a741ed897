"""Staging tables in the shared folder, which truncate lineage and survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tollwake.sources.files import Folder, scratch_folder, shared_folder

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame that a lazy result depends on. It is kept for the shared folder's retention period."""
    return _write_and_reload(rows, scratch_folder(rows.sparkSession, purpose))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames for the duration of the ``with`` block."""
    folder = Folder(spark, shared_folder(spark))
    counter = count()
    with folder.staging() as staging_dir:
        yield lambda rows: _write_and_reload(
            rows, folder / f"{staging_dir}/{next(counter)}"
        )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    # Shuffle files aren't needed after the write, and would otherwise remain until garbage collection.
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        rows.write.option("parquet.block.size", 32 << 20).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)
