"""Gold layer: aggregate silver into the gold tables.

Every gold table records the silver build IDs it was computed from. Comparing them with the current IDs
identifies the months that any job has since added, replaced or dropped, so only those need to be read.
"""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tollwake.columns import MONTH
from tollwake.operators import metrics
from tollwake.operators.cleaning import clean
from tollwake.plans.silver import (
    ALL_MONTHS,
    get_recorded_policy_start,
    get_month_build_ids,
    get_silver_table,
)
from tollwake.session import run_concurrently
from tollwake.settings import POLICY_START
from tollwake.sources.month_files import get_source_months
from tollwake.sources.table import PublishHook, Table
from tollwake.sources.zone_lookup import read_lookup

log = logging.getLogger(__name__)

# Gold table names.
HOURLY = "zone_hourly_metrics"
SHIFT = "demand_shift_by_zone"
FEES = "monthly_cbd_fee_summary"
GOLD_TABLES = (HOURLY, SHIFT, FEES)

# The demand shift is rolled up from the hourly table and must run after it. The fee summary is independent.
_INDEPENDENT_CHAINS = ((HOURLY, SHIFT), (FEES,))


def get_gold_table(
    spark: SparkSession,
    gold_dir: str,
    name: str,
    before_publish: PublishHook | None = None,
) -> Table:
    """Return a gold table by name. Gold tables are small, so none is partitioned."""
    return Table(spark, f"{gold_dir}/{name}", before_publish=before_publish)


def aggregate(
    spark: SparkSession,
    silver_dir: str,
    bronze_dir: str,
    gold_dir: str,
    *,
    tables: Collection[str] = GOLD_TABLES,
    only_changes: bool = False,
    before_publish: PublishHook | None = None,
) -> dict[str, int]:
    """Overwrite the selected gold tables from silver, and return the row count of each table written.

    With ``only_changes``, up-to-date tables are skipped, and the others recompute only the
    months that changed. The result is identical to a full rebuild.
    """
    if unknown := sorted(set(tables) - set(GOLD_TABLES)):
        raise ValueError(
            f"Unknown gold tables {unknown}; the tables are {list(GOLD_TABLES)}"
        )
    silver = get_silver_table(spark, silver_dir)
    run = _GoldRun(
        get_month_build_ids(silver),
        get_recorded_policy_start(silver),
        silver.read(),
        read_lookup(spark, bronze_dir) if SHIFT in tables else None,
        {
            name: get_gold_table(spark, gold_dir, name, before_publish)
            for name in tables
        },
        only_changes,
    )
    results = run_concurrently(
        spark, [partial(run.publish, chain) for chain in _INDEPENDENT_CHAINS]
    )
    return {name: count for row_counts in results for name, count in row_counts.items()}


def merge_reissued_months(
    reissued: DataFrame, hourly: Table, policy_start: date = POLICY_START
) -> None:
    """Idempotently replace months in the hourly table with metrics computed from reissued raw rows.

    Zone-hours with no remaining trips are removed. Rows for other months are copied without reading their trips.
    Merged months persist until silver changes; use ``Lakehouse.backfill`` to apply a reissue to every layer.
    """
    unchanged = hourly.read().filter(~col(MONTH).isin(get_source_months(reissued)))
    hourly.overwrite(
        unchanged.unionByName(
            metrics.zone_hourly_metrics(clean(reissued, policy_start))
        ),
        hourly.notes(),
    )


@dataclass(frozen=True)
class _GoldRun:
    """Inputs and target tables for a single gold run."""

    silver_builds: dict[str, str]
    policy_start: date | None
    trips: DataFrame
    lookup: DataFrame | None
    tables: dict[str, Table]
    only_changes: bool

    def publish(self, chain: Collection[str]) -> dict[str, int]:
        """Write the selected, stale tables of a dependency chain in order, and return their row counts."""
        row_counts = {}
        for name in chain:
            if name in self.tables and self._stale_months(name) != []:
                observation = Observation()
                df = self._rows(name).observe(observation, F.count("*").alias("rows"))
                self.tables[name].overwrite(df, {"silver_builds": self.silver_builds})
                row_counts[name] = observation.get["rows"]
                log.info("Gold: %s holds %d rows", name, row_counts[name])
        return row_counts

    def _rows(self, name: str) -> DataFrame:
        if name == HOURLY:
            return self._month_by_month(name, metrics.zone_hourly_metrics, self.trips)
        if name == FEES:
            return self._month_by_month(
                name, metrics.monthly_fee_summary, self._tolled_months()
            )
        return metrics.compute_demand_shift(self._daily_counts(), self.lookup)

    def _month_by_month(
        self,
        name: str,
        aggregate_fn: Callable[[DataFrame], DataFrame],
        trips: DataFrame,
    ) -> DataFrame:
        """Recompute a table's stale months and union them with the stored rows for the other months."""
        months = self._stale_months(name)
        if months is None:
            return aggregate_fn(trips)
        is_stale = col(MONTH).isin(months)
        return (
            self.tables[name]
            .read()
            .filter(~is_stale)
            .unionByName(aggregate_fn(trips.filter(is_stale)))
        )

    def _stale_months(self, name: str) -> list[str] | None:
        """Return the months that changed in silver since the table was built, or None for a full rebuild."""
        recorded_builds = (
            self.tables[name].notes().get("silver_builds")
            if self.only_changes
            else None
        )
        if not recorded_builds:
            return None
        changed_months = {
            month for month, _ in recorded_builds.items() ^ self.silver_builds.items()
        }
        return None if ALL_MONTHS in changed_months else sorted(changed_months)

    def _daily_counts(self) -> DataFrame:
        if HOURLY in self.tables:
            return metrics.rollup_hourly_to_daily(self.tables[HOURLY].read())
        return metrics.count_daily_trips(self.trips)

    def _tolled_months(self) -> DataFrame:
        """Prune pre-policy partitions; filtering on the post-policy flag alone would still open their files."""
        return (
            self.trips.filter(col(MONTH) >= f"{self.policy_start:%Y-%m}")
            if self.policy_start
            else self.trips
        )
