"""Transform: validate raw months and publish the clean trips, partitioned by month.

The job is one scan and no shuffle. Its row counts are observed during the write, not counted again.
"""

import logging
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tollwake.columns import MONTH
from tollwake.operators.cleaning import clean
from tollwake.settings import POLICY_START
from tollwake.sources.month_files import (
    get_latest_versions,
    read_months,
    get_source_months,
)
from tollwake.sources.table import PublishHook, Table

log = logging.getLogger(__name__)

ALL_MONTHS = "all"


@dataclass(frozen=True)
class RunCounts:
    """Input and output row counts for a single run."""

    raw_count: int
    clean_count: int

    @property
    def rejected_count(self) -> int:
        return self.raw_count - self.clean_count

    @property
    def pct_rejected(self) -> float | None:
        return 100 * self.rejected_count / self.raw_count if self.raw_count else None

    def __str__(self) -> str:
        pct_suffix = "" if self.pct_rejected is None else f" ({self.pct_rejected:.1f}%)"
        return f"read {self.raw_count} rows, kept {self.clean_count}, rejected {self.rejected_count}{pct_suffix}"


def get_silver_table(
    spark: SparkSession, silver_dir: str, before_publish: PublishHook | None = None
) -> Table:
    """The table of clean trips, partitioned by month."""
    return Table(spark, silver_dir, MONTH, before_publish)


def get_month_build_ids(silver: Table) -> dict[str, str]:
    """Return the build ID of each month's last partition overwrite. ``ALL_MONTHS`` maps to the last full overwrite."""
    return silver.notes().get("builds", {})


def get_recorded_policy_start(silver: Table) -> date | None:
    """Return the policy start date used to flag silver's trips, or ``None`` if it wasn't recorded."""
    recorded = silver.notes().get("policy_start")
    return date.fromisoformat(recorded) if recorded else None


def require_policy_start(silver: Table, policy_start: date) -> None:
    """Raise ``ValueError`` if silver was flagged with a different policy start date, to avoid mixing the two."""
    if (stored_start := get_recorded_policy_start(silver)) not in (None, policy_start):
        raise ValueError(
            f"Silver is flagged from {stored_start}. Rebuild all of it to change that to {policy_start}."
        )


def get_processed_versions(table: Table) -> dict[str, str]:
    """Return the version of each month processed into silver or quarantine, including months that produced no rows."""
    return table.notes().get("editions", {})


def get_pending_months(table: Table, landed_versions: Mapping[str, str]) -> list[str]:
    """Return the landed months that are unprocessed or newer than the version in silver or quarantine."""
    processed = get_processed_versions(table)
    return [
        month
        for month, version in landed_versions.items()
        if month not in processed or processed[month] < version
    ]


def transform(
    spark: SparkSession,
    months: Collection[str],
    bronze_dir: str,
    silver_dir: str,
    *,
    keep_other_months: bool = False,
    policy_start: date = POLICY_START,
    before_publish: PublishHook | None = None,
) -> RunCounts:
    """Clean the given bronze months and write them to silver. Fail before writing if any month is missing.

    Overwrites the whole table, or only those months' partitions if ``keep_other_months`` is set.
    """
    versions = get_latest_versions(spark, bronze_dir, months)
    raw_df = read_months(spark, bronze_dir, versions)
    silver = get_silver_table(spark, silver_dir, before_publish)
    publish = replace_months if keep_other_months else replace_all
    return publish(raw_df, silver, versions, policy_start)


def replace_all(
    raw_df: DataFrame,
    silver: Table,
    editions: Mapping[str, str] | None = None,
    policy_start: date = POLICY_START,
) -> RunCounts:
    """Clean ``raw_df`` and overwrite the whole table. ``editions`` optionally maps its bronze months to versions."""
    observed = _ObservedTrips(raw_df, policy_start)
    silver.overwrite(
        observed.trips,
        _build_metadata(editions or {}, {ALL_MONTHS: uuid.uuid4().hex}, policy_start),
    )
    return observed.report()


def replace_months(
    raw_df: DataFrame,
    silver: Table,
    editions: Mapping[str, str],
    policy_start: date = POLICY_START,
) -> RunCounts:
    """Clean ``raw_df`` and overwrite the month partitions in ``editions``. Months with no clean trips end up empty."""
    require_policy_start(silver, policy_start)
    builds = get_month_build_ids(silver) | dict.fromkeys(editions, uuid.uuid4().hex)
    observed = _ObservedTrips(raw_df, policy_start)
    silver.replace_partitions(
        observed.trips,
        editions,
        _build_metadata(
            get_processed_versions(silver) | editions, builds, policy_start
        ),
    )
    return observed.report()


def replace_reissued_months(
    reissued_df: DataFrame,
    silver: Table,
    published_on: date,
    policy_start: date = POLICY_START,
) -> list[str]:
    """Overwrite every month present in the reissued raw data, and return those months.

    This only updates silver. ``Lakehouse.backfill`` also stores the rows in bronze and updates the other tables.
    """
    months = get_source_months(reissued_df)
    replace_months(
        reissued_df,
        silver,
        dict.fromkeys(months, published_on.isoformat()),
        policy_start,
    )
    return months


class _ObservedTrips:
    """Clean trips with observations that count rows before and after cleaning as part of the write."""

    def __init__(self, raw_df: DataFrame, policy_start: date):
        self._read = Observation()
        self._kept = Observation()
        row_count = count("*").alias("rows")
        self.trips = clean(raw_df.observe(self._read, row_count), policy_start).observe(
            self._kept, row_count
        )

    def report(self) -> RunCounts:
        """Log and return the row counts. Blocks until ``trips`` has been written."""
        counts = RunCounts(self._read.get["rows"], self._kept.get["rows"])
        log.info("Silver: %s", counts)
        return counts


def _build_metadata(
    editions: Mapping[str, str], builds: Mapping[str, str], policy_start: date
) -> dict:
    return {
        "editions": dict(editions),
        "builds": dict(builds),
        "policy_start": policy_start.isoformat(),
    }
