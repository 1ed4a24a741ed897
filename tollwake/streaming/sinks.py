"""Streaming sinks with exactly-once semantics.

On restart, Spark replays the in-flight micro-batch. Upserts are idempotent, so replaying them is safe. Appends use
Spark's built-in file sink, whose readers see only files from committed batches.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tollwake.sources.table import Table


def build_foreach_batch_writer(
    stream_df: DataFrame,
    output_mode: str,
    checkpoint_dir: str,
    write_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a writer that calls ``write_batch`` with each micro-batch and its batch ID."""
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
    )


def build_append_writer(
    stream_df: DataFrame, path: str, partition_by: Sequence[str], checkpoint_dir: str
) -> DataStreamWriter:
    """Build a writer that appends rows exactly once, without a shuffle. Read them with ``files.read_file_sink``."""
    writer = stream_df.writeStream.format("parquet").partitionBy(*partition_by)
    return writer.options(path=path, checkpointLocation=checkpoint_dir)


def catch_up(writer: DataStreamWriter) -> None:
    """Process everything that has arrived since the last run, then stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context. Lineage is preserved, so Spark can recompute it after executor loss."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def upsert(table: Table, updates_df: DataFrame, keys: Sequence[str]) -> None:
    """Insert new rows and replace existing ones, matching on ``keys`` with null-safe equality.

    For a partitioned table, only the affected partitions are read and rewritten.
    """
    if not table.exists():
        table.overwrite(updates_df)
        return
    with cached(updates_df):
        existing_df = table.read()
        join_condition = [existing_df[key].eqNullSafe(updates_df[key]) for key in keys]
        merged_df = existing_df.join(
            updates_df, join_condition, "left_anti"
        ).unionByName(updates_df)
        if table.partition_by:
            affected_partitions = [
                value
                for (value,) in updates_df.select(table.partition_by)
                .distinct()
                .collect()
            ]
            replacement_df = merged_df.filter(
                col(table.partition_by).isin(affected_partitions)
            )
            table.replace_partitions(
                replacement_df.hint("rebalance", table.partition_by),
                affected_partitions,
            )
        else:
            table.overwrite(merged_df.hint("rebalance"))


def build_upsert_writer(
    aggregated_df: DataFrame, table: Table, keys: Sequence[str], checkpoint_dir: str
) -> DataStreamWriter:
    """Build a writer that keeps a table in sync with a streaming aggregation by upserting the changed groups."""
    return build_foreach_batch_writer(
        aggregated_df,
        "update",
        checkpoint_dir,
        lambda batch_df, _: upsert(table, batch_df, keys),
    )
