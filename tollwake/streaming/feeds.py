"""Streaming file sources that read raw trips from watched directories."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tollwake.functions.frames import union_by_name
from tollwake.sources.layouts import union_with_unified_schema
from tollwake.sources.month_files import extract_month_from_path

# Process a backlog in micro-batches of about this size to limit reprocessing after a failure.
DEFAULT_BATCH_BYTES = 256 * 2**30


def read_trip_stream(
    spark: SparkSession,
    feeds: Mapping[str, str],
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream rows that already have ``source_month`` into the unified schema. ``feeds`` maps paths to schemas."""
    return union_with_unified_schema(
        _read_parquet_stream(spark, path, schema, batch_bytes)
        for path, schema in feeds.items()
    )


def read_month_file_stream(
    spark: SparkSession,
    feeds: Mapping[str, str],
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream monthly files with their source column names, deriving ``source_month`` from each file's path."""
    source_month = extract_month_from_path(col("_metadata.file_path"))
    return union_by_name(
        _read_parquet_stream(
            spark, path, schema, batch_bytes, recursiveFileLookup=True
        ).withColumn("source_month", source_month)
        for path, schema in feeds.items()
    )


def _read_parquet_stream(
    spark: SparkSession, path: str, schema: str, batch_bytes: int, **options: bool
) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .options(maxBytesPerTrigger=batch_bytes, **options)
        .parquet(path)
    )
