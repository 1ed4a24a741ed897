"""Quarantine: store rows rejected from silver with the rules they failed. Supports overwriting individual months."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from tollwake.operators.cleaning import quarantine
from tollwake.plans.silver import get_processed_versions
from tollwake.sources.table import PublishHook, Table

# Partition by file name: a rejected row's month can be any string, and an empty one is not a valid partition value.
SOURCE_FILE = "source_file"
_FILE_PREFIX = "yellow_tripdata_"


def get_quarantine_table(
    spark: SparkSession, path: str, before_publish: PublishHook | None = None
) -> Table:
    """Return the table of rejected rows, partitioned by monthly source file."""
    return Table(spark, path, SOURCE_FILE, before_publish)


def replace_all(
    raw: DataFrame, table: Table, editions: Mapping[str, str] | None = None
) -> None:
    """Overwrite the table with the rejected rows of ``raw``. Optional ``editions`` maps months to bronze versions."""
    table.overwrite(_build_quarantine_rows(raw), {"editions": editions or {}})


def replace_months(raw: DataFrame, table: Table, editions: Mapping[str, str]) -> None:
    """Overwrite the partitions for the months in ``editions`` with the rejected rows of ``raw``."""
    partitions = [_FILE_PREFIX + month for month in editions]
    table.replace_partitions(
        _build_quarantine_rows(raw),
        partitions,
        {"editions": get_processed_versions(table) | editions},
    )


def _build_quarantine_rows(raw: DataFrame) -> DataFrame:
    return quarantine(raw).withColumn(
        SOURCE_FILE, concat(lit(_FILE_PREFIX), "source_month")
    )
