"""Streaming jobs whose final output is independent of arrival order, batching and restarts.

The aggregations deliberately set no watermark: trips that arrive days late must still be counted, and one corrupt
future timestamp would advance a watermark past every valid trip. State has one entry per output row, so it
grows with the date range rather than trip volume. ``cutoff`` is the variant that finalizes hours.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from tollwake.columns import DAY, HOUR, MONTH, ZONE
from tollwake.functions.wallclock import year_month
from tollwake.operators import fees, metrics, quality
from tollwake.operators.cleaning import (
    VALIDATED_SCHEMA,
    SILVER_COLUMNS,
    clean,
    validate_trips,
)
from tollwake.settings import POLICY_START
from tollwake.sources.files import read_file_sink
from tollwake.sources.layouts import UNIFIED_SCHEMA, UNIFIED_TYPES
from tollwake.sources.table import Table
from tollwake.streaming.sinks import (
    build_append_writer,
    build_foreach_batch_writer,
    build_upsert_writer,
)

# The two tables that ``silver_trips`` appends to, and their columns.
APPENDED_TABLES = {"silver": SILVER_COLUMNS, "quarantine": (*UNIFIED_TYPES, "reasons")}

# Optional partition column for the inflow windows table.
WINDOW_MONTH = "window_month"


def silver_trips(
    raw_df: DataFrame, path: str, checkpoint_dir: str, policy_start: date = POLICY_START
) -> DataStreamWriter:
    """Build a writer that appends valid trips to ``<path>/table=silver`` and the rest to ``<path>/table=quarantine``.

    Output is partitioned by month. Each row is read, validated and written once, and each micro-batch is committed
    to both tables atomically.
    """
    target_table = when(col("reasons") == "", "silver").otherwise("quarantine")
    validated_df = validate_trips(raw_df, policy_start).withColumn(
        "table", target_table
    )
    return build_append_writer(validated_df, path, ["table", MONTH], checkpoint_dir)


def read_appended_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one of the tables that ``silver_trips`` has written to ``path``."""
    sink_df = read_file_sink(
        spark, path, f"{UNIFIED_SCHEMA}, {VALIDATED_SCHEMA}, table string"
    )
    return sink_df.filter(col("table") == name).select(*APPENDED_TABLES[name])


def zone_hourly_metrics(
    raw_df: DataFrame,
    table: Table,
    checkpoint_dir: str,
    policy_start: date = POLICY_START,
) -> DataStreamWriter:
    """Build a writer that upserts hourly zone metrics, updating past hours when late trips arrive."""
    hourly_df = metrics.zone_hourly_metrics(clean(raw_df, policy_start))
    return build_upsert_writer(hourly_df, table, [ZONE, DAY, HOUR], checkpoint_dir)


def build_monthly_fee_summary_writer(
    raw_df: DataFrame,
    table: Table,
    checkpoint_dir: str,
    policy_start: date = POLICY_START,
) -> DataStreamWriter:
    """Build a writer that upserts the monthly fee summary, including the month in progress."""
    return build_upsert_writer(
        metrics.monthly_fee_summary(clean(raw_df, policy_start)),
        table,
        [MONTH],
        checkpoint_dir,
    )


def build_demand_shift_writer(
    raw_df: DataFrame,
    lookup_df: DataFrame,
    table: Table,
    checkpoint_dir: str,
    policy_start: date = POLICY_START,
) -> DataStreamWriter:
    """Build a writer that recomputes the demand shift on every micro-batch.

    State holds the trip count per zone and day, so a day split across micro-batches is counted once.
    """

    def write_batch(daily_counts_df: DataFrame, _: int) -> None:
        table.overwrite(metrics.compute_demand_shift(daily_counts_df, lookup_df))

    return build_foreach_batch_writer(
        metrics.count_daily_trips(clean(raw_df, policy_start)),
        "complete",
        checkpoint_dir,
        write_batch,
    )


def build_reject_rate_monitor_writer(
    raw_df: DataFrame, table: Table, checkpoint_dir: str
) -> DataStreamWriter:
    """Build a writer that upserts the reject rate and its alert for each vendor and day."""
    return build_upsert_writer(
        quality.reject_rates(raw_df), table, ["vendor_id", DAY], checkpoint_dir
    )


def toll_inflow_windows(
    raw_df: DataFrame,
    toll_zones_df: DataFrame,
    lookup_df: DataFrame,
    table: Table,
    checkpoint_dir: str,
) -> DataStreamWriter:
    """Build a writer that upserts toll area inflow for each one-hour sliding window and origin borough."""
    windows_df = fees.aggregate_inflow_windows(clean(raw_df), toll_zones_df, lookup_df)
    with_month_df = windows_df.withColumn(
        WINDOW_MONTH, year_month(col("window_start").cast("date"))
    )
    return build_upsert_writer(
        with_month_df, table, ["window_start", "borough"], checkpoint_dir
    )
