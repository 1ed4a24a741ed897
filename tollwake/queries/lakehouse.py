"""End-to-end pipeline queries: initial load, monthly refresh, failure recovery and layer reconciliation."""

from collections.abc import Collection
from contextlib import suppress
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tollwake.functions.frames import union_by_name
from tollwake.plans import reconciliation
from tollwake.plans.gate import Gate
from tollwake.plans.gold import FEES, HOURLY, SHIFT
from tollwake.queries.gold import (
    FEES_CTE,
    GOLD_DEMAND_SHIFT_BY_ZONE_SQL,
    HOURLY_CTE,
    SHIFT_CTE,
)
from tollwake.queries.shared import (
    ORIGINAL_VERSIONS,
    LATEST_VERSIONS,
    TRIPS_CTE,
    build_lakehouse_to_silver,
    create_lakehouse,
    build_trips_cte,
)
from tollwake.session import run_concurrently
from tollwake.sources.dataset import TRIP_TABLES, Dataset
from tollwake.sources.files import checkpoint_dataframe
from tollwake.sources.month_files import get_month_path
from tollwake.sources.table import PublishHook


def lakehouse_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest, transform and aggregate on an empty lakehouse and return row and trip counts per dataset."""
    publication = Dataset(spark, data_dir).publication()
    lake = create_lakehouse(spark)
    lake.run(publication, publication.months)
    return reconciliation.build_dataset_inventory(lake)


LAKEHOUSE_FULL_RUN_SQL = f"""{TRIPS_CTE}, {HOURLY_CTE}, {FEES_CTE}
SELECT 1 AS stage_no, 'bronze_trips' AS dataset, count(*) AS row_count, count(*) AS trips_covered FROM raw
UNION ALL SELECT 1, 'zone_lookup', count(*), NULL FROM zone_lookup
UNION ALL SELECT 2, 'silver_trips', count(*), count(*) FROM trips
UNION ALL SELECT 3, 'zone_hourly_metrics', count(*), coalesce(sum(trip_count), 0)::BIGINT FROM hourly
UNION ALL SELECT 3, 'demand_shift_by_zone', count(*), NULL FROM means
UNION ALL SELECT 3, 'monthly_cbd_fee_summary', count(*), coalesce(sum(total_trips), 0)::BIGINT FROM fees"""


def lakehouse_monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh without and then with the latest month, and return a demand shift snapshot from each refresh."""
    publication = Dataset(spark, data_dir).publication()
    lake = create_lakehouse(spark)
    snapshots = []
    for refresh_no, months in enumerate(
        [publication.months[:-1], publication.months], start=1
    ):
        lake.refresh(publication, months)
        snapshots.append(
            checkpoint_dataframe(lake.gold(SHIFT).read()).select(
                lit(refresh_no).alias("refresh_no"), "*"
            )
        )
    return union_by_name(snapshots)


_EXCLUDE_LATEST_MONTH_SQL = (
    f"FROM ({ORIGINAL_VERSIONS}) QUALIFY source_month < max(source_month) OVER ()"
)

LAKEHOUSE_MONTHLY_REFRESH_SQL = f"""
SELECT 1 AS refresh_no, * FROM ({build_trips_cte(_EXCLUDE_LATEST_MONTH_SQL)}, {SHIFT_CTE} FROM shift)
UNION ALL SELECT 2, * FROM ({GOLD_DEMAND_SHIFT_BY_ZONE_SQL})"""


def lakehouse_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject one failure per pipeline stage, resume to completion, and return monthly row counts per layer.

    Each failure occurs at the worst-case point, when a dataset's files are written but not yet published.
    """
    publication = Dataset(spark, data_dir).publication()
    lake = create_lakehouse(spark)
    bronze_path_groups = [
        [get_month_path(lake.bronze_dir, month)] for month in publication.months[-1:]
    ]
    remaining_gold_paths = [f"{lake.gold_dir}/{name}" for name in (SHIFT, FEES)]
    for failure_paths in (*bronze_path_groups, [lake.silver_dir], remaining_gold_paths):
        with suppress(_SimulatedFailure):
            replace(lake, before_publish=_make_failure_hook(failure_paths)).refresh(
                publication
            )
            raise RuntimeError(f"The chain ended without reaching {failure_paths}")
    lake.refresh(publication)
    return reconciliation.count_rows_by_month(lake)


_ROWS_BY_MONTH_SQL = """
SELECT source_month, count(*) AS bronze_rows, count(*) FILTER (len(broken) = 0) AS silver_rows,
    count(DISTINCT (pickup_zone_id, date_trunc('hour', pickup_datetime))) FILTER (len(broken) = 0) AS hourly_rows,
    silver_rows AS hourly_trips,
    count(*) FILTER (len(broken) = 0 AND pickup_datetime >= '2025-01-05') AS fee_summary_trips
FROM verdicts GROUP BY source_month"""

LAKEHOUSE_RESUME_AFTER_STOP_SQL = TRIPS_CTE + _ROWS_BY_MONTH_SQL


def lakehouse_reissue_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers, backfill the reissued months, and return monthly row counts per layer."""
    dataset = Dataset(spark, data_dir)
    lake = create_lakehouse(spark)
    lake.refresh(dataset.publication())
    lake.backfill(dataset.publication("trips_reissued"), published_on=date.today())
    return reconciliation.count_rows_by_month(lake)


LAKEHOUSE_REISSUE_BACKFILL_SQL = build_trips_cte(LATEST_VERSIONS) + _ROWS_BY_MONTH_SQL


def lakehouse_publish_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate on both years, then the reissues; return each run's verdicts and silver and gold counts."""
    dataset = Dataset(spark, data_dir)
    gate = Gate(create_lakehouse(spark))
    runs = []
    for run_no, table_name in enumerate([*TRIP_TABLES, "trips_reissued"], start=1):
        gate_results = gate.offer(
            dataset.publication(table_name), date.today() + timedelta(days=run_no)
        )
        report = gate_results.join(
            reconciliation.count_rows_by_month(gate.lake), "source_month", "left"
        ).fillna(0)
        gate_columns = ["source_month", "raw_rows", "clean_rows", "verdict"]
        count_columns = ["silver_rows", col("hourly_trips").alias("gold_trips")]
        runs.append(
            checkpoint_dataframe(
                report.select(
                    lit(run_no).alias("run_no"), *gate_columns, *count_columns
                )
            )
        )
    return union_by_name(runs)


def _build_gate_input_sql(run_no: int, table_name: str) -> str:
    return f"""({build_trips_cte(f"FROM {table_name} UNION ALL BY NAME (FROM trips_2025 LIMIT 0)")}
    SELECT {run_no} AS run_no, source_month, count(*) AS raw_rows, count(*) FILTER (len(broken) = 0) AS clean_rows
    FROM verdicts GROUP BY source_month)"""


LAKEHOUSE_PUBLISH_GATE_SQL = f"""
WITH RECURSIVE offers AS (
    FROM {_build_gate_input_sql(1, "trips_2024")} UNION ALL FROM {_build_gate_input_sql(2, "trips_2025")}
    UNION ALL FROM {_build_gate_input_sql(3, "trips_reissued")}),
turns AS (SELECT *, row_number() OVER (PARTITION BY source_month ORDER BY run_no) AS turn FROM offers),
states(source_month, turn, verdict, current_rows, silver_rows) AS (
    SELECT DISTINCT source_month, 0::BIGINT, '', 0::BIGINT, 0::BIGINT FROM offers
    UNION ALL
    SELECT turns.source_month, turns.turn,
        CASE WHEN 2 * clean_rows < raw_rows THEN 'too_many_rejects' WHEN 2 * raw_rows < current_rows THEN 'cut_short'
            ELSE 'published' END AS judged,
        if(judged = 'published', raw_rows, current_rows), if(judged = 'published', clean_rows, silver_rows)
    FROM states JOIN turns ON turns.source_month = states.source_month AND turns.turn = states.turn + 1)
SELECT run_no, source_month, raw_rows, clean_rows, verdict, silver_rows, silver_rows AS gold_trips
FROM turns JOIN states USING (source_month, turn)"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze, quarantine, silver and the hourly table, and reconcile them by month."""
    lake = build_lakehouse_to_silver(spark, data_dir)
    run_concurrently(
        spark, [lake.quarantine_rejects, partial(lake.aggregate, [HOURLY])]
    )
    return reconciliation.reconcile_by_month(lake)


LAYER_RECONCILIATION_SQL = f"""{TRIPS_CTE}
SELECT source_month, count(*) AS bronze_rows, count(*) FILTER (len(broken) > 0) AS quarantine_rows,
    count(*) FILTER (len(broken) = 0) AS silver_rows, silver_rows AS gold_trips,
    coalesce(sum(total_amount), 0) AS bronze_amount,
    coalesce(sum(total_amount) FILTER (len(broken) > 0), 0) AS quarantine_amount,
    coalesce(sum(total_amount) FILTER (len(broken) = 0), 0) AS silver_amount, silver_amount AS gold_revenue,
    true AS rows_balance
FROM verdicts GROUP BY source_month"""


class _SimulatedFailure(Exception):
    """Raised to abort a pipeline run deliberately and exercise failure recovery."""


def _make_failure_hook(failure_paths: Collection[str]) -> PublishHook:
    def inject_failure(path: str) -> None:
        if path in failure_paths:
            raise _SimulatedFailure(path)

    return inject_failure
