"""Hourly zone metrics that are published once as final, with late trips held until a backfill merges them.

Spark's watermark would silently drop late rows, and it advances with every micro-batch based on each meter's clock.
This job uses the server's ingestion time, ``arrived_at``, instead. An hour closes at its end plus the allowed lateness.
A trip is late if it arrived at or after that cutoff, or if an earlier delivery already published its hour. Hours are
published only after a whole delivery is read, so neither its size nor a bad pickup time affects another trip's status.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, unix_date, when

from tollwake.columns import DAY, HOUR, MONTH, IS_POST_POLICY, ZONE
from tollwake.functions.frames import union_by_name
from tollwake.functions.measures import sum_or_zero
from tollwake.functions.wallclock import to_epoch_seconds
from tollwake.operators.cleaning import VALIDATED_SCHEMA, validate_trips
from tollwake.operators.metrics import zone_hourly_metrics
from tollwake.settings import POLICY_START
from tollwake.sources.files import read_file_sink
from tollwake.sources.layouts import UNIFIED_SCHEMA
from tollwake.sources.table import PublishHook, Table
from tollwake.streaming.sinks import build_append_writer, cached, catch_up

_AVG_COLUMNS = ("avg_fare_per_mile", "avg_trip_distance", "avg_duration_minutes")
_ARRIVALS_SCHEMA = f"{UNIFIED_SCHEMA}, arrived_at timestamp_ntz, {VALIDATED_SCHEMA}, verdict string, delivery int"


@dataclass(frozen=True)
class Cutoff:
    """Maintains two tables under ``root``: all ingested rows with their verdict, and the finalized hourly metrics.

    The metrics table commits its processed delivery IDs atomically with its rows. Both ingestion and backfill can
    therefore be interrupted at any point and rerun without losing or duplicating trips.
    """

    spark: SparkSession
    root: str
    allowance: timedelta = timedelta(hours=24)
    policy_start: date = POLICY_START
    before_publish: PublishHook | None = None

    def take_delivery(self, raw_df: DataFrame) -> None:
        """Ingest all new rows from a raw stream with ``arrived_at``, then publish the hours that have closed."""
        metadata = self.final_hours().notes()
        delivery_id = metadata.get("delivered", 0) + 1
        previous_clock = metadata.get("clock")
        is_late = (
            to_epoch_seconds("arrived_at") >= self._closing_time()
        ) | self._is_closed(previous_clock)
        verdict = (
            when(col("reasons") != "", "rejected")
            .when(is_late, "late")
            .otherwise("on_time")
        )
        arrivals_df = validate_trips(raw_df, self.policy_start).withColumns(
            {"verdict": verdict, "delivery": lit(delivery_id)}
        )
        checkpoint_dir = f"{self.root}/progress/arrivals"
        catch_up(
            build_append_writer(
                arrivals_df,
                f"{self.root}/arrivals",
                ["verdict", MONTH, "delivery"],
                checkpoint_dir,
            )
        )

        max_arrival_time = greatest(
            F.max(to_epoch_seconds("arrived_at")), lit(previous_clock)
        )
        current_clock = (
            self.arrivals()
            .filter(col("delivery") == delivery_id)
            .agg(max_arrival_time)
            .first()[0]
        )
        closed_hours_df = zone_hourly_metrics(
            self._waiting(previous_clock).filter(self._is_closed(current_clock))
        )
        self._fold_in(
            closed_hours_df.withColumn("backfilled_trips", lit(0)),
            {"delivered": delivery_id, "clock": current_clock},
        )

    def backfill(self) -> None:
        """Merge late trips received since the last backfill into the hourly metrics, inserting any missing hours."""
        late_metrics_df = zone_hourly_metrics(self.late_trips()).withColumn(
            "backfilled_trips", col("trip_count")
        )
        self._fold_in(
            late_metrics_df,
            {"backfilled": self.final_hours().notes().get("delivered", 0)},
        )

    def final_hours(self) -> Table:
        """The hourly metrics of the closed hours, with the ``backfilled_trips`` among each one's trips."""
        return Table(self.spark, f"{self.root}/final_hours", MONTH, self.before_publish)

    def arrivals(self) -> DataFrame:
        """Return every ingested row with its ``delivery`` ID and ``verdict``: on_time, late or rejected."""
        return read_file_sink(self.spark, f"{self.root}/arrivals", _ARRIVALS_SCHEMA)

    def late_trips(self) -> DataFrame:
        """Return the late trips from completed deliveries that have not been backfilled yet."""
        metadata = self.final_hours().notes()
        needs_backfill = col("delivery").between(
            metadata.get("backfilled", 0) + 1, metadata.get("delivered", 0)
        )
        return self.arrivals().filter((col("verdict") == "late") & needs_backfill)

    def ledger(self) -> DataFrame:
        """Return ``is_final``, the counted trips and revenue, and the late totals awaiting backfill per zone hour."""
        group_keys = (ZONE, DAY, HOUR)
        clock = self.final_hours().notes().get("clock")
        dfs = [
            self.final_hours().read(),
            self._waiting(clock).selectExpr(
                *group_keys, "1 AS trip_count", "total_amount AS total_revenue"
            ),
            self.late_trips().selectExpr(
                *group_keys, "1 AS late_trips", "total_amount AS late_revenue"
            ),
        ]
        sum_exprs = [
            sum_or_zero(name).alias(name)
            for name in ("trip_count", "total_revenue", "late_trips", "late_revenue")
        ]
        return (
            union_by_name(dfs)
            .groupBy(*group_keys)
            .agg(self._is_closed(clock).alias("is_final"), *sum_exprs)
        )

    def _closing_time(self) -> Column:
        hour_end = 3600 * (24 * unix_date(DAY).cast("bigint") + col(HOUR) + 1)
        return hour_end + int(self.allowance.total_seconds())

    def _is_closed(self, clock: int | None) -> Column:
        """Return whether a row's hour is closed as of ``clock``, given in epoch seconds."""
        return lit(False) if clock is None else self._closing_time() <= clock

    def _waiting(self, clock: int | None) -> DataFrame:
        """Return the on-time trips whose hour is still open at ``clock``, pruning files for earlier months and days."""
        pending_df = self.arrivals().filter(
            (col("verdict") == "on_time") & ~self._is_closed(clock)
        )
        if clock is None:
            return pending_df
        first_open_day = date(1970, 1, 1) + (timedelta(seconds=clock) - self.allowance)
        return pending_df.filter(
            (col(MONTH) >= f"{first_open_day:%Y-%m}") & (col(DAY) >= first_open_day)
        )

    def _fold_in(self, hourly_df: DataFrame, metadata: Mapping) -> None:
        """Add hourly metrics to the final hours, rewriting only the months that they fall in."""
        table = self.final_hours()
        trip_count = col("trip_count")
        with cached(hourly_df):
            months = [
                month for (month,) in hourly_df.select(MONTH).distinct().collect()
            ]
            existing_dfs = (
                [table.read().filter(col(MONTH).isin(months))] if table.exists() else []
            )
            merged_df = (
                union_by_name([hourly_df, *existing_dfs])
                .groupBy(ZONE, DAY, HOUR, MONTH, IS_POST_POLICY)
                .agg(
                    *(
                        F.sum(name).alias(name)
                        for name in ("backfilled_trips", "trip_count", "total_revenue")
                    ),
                    *(
                        (F.sum(trip_count * col(name)) / F.sum(trip_count)).alias(name)
                        for name in _AVG_COLUMNS
                    ),
                )
            )
            table.replace_partitions(merged_df, months, metadata)
