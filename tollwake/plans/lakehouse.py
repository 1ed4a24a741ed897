"""Orchestrate the bronze, silver and gold stages under a single data root."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tollwake.plans import bronze, gold, quarantine, silver
from tollwake.session import run_concurrently
from tollwake.settings import POLICY_START, STUDY_MONTHS
from tollwake.sources.month_files import Publication, get_latest_versions, read_months
from tollwake.sources.table import PublishHook, Table
from tollwake.sources.zone_lookup import read_lookup


@dataclass(frozen=True)
class RunReport:
    """Per-stage results of a pipeline run. Skipped stages report no counts."""

    landings: Sequence[bronze.IngestResult]
    silver_counts: silver.RunCounts | None
    gold_rows: dict[str, int]

    def __str__(self) -> str:
        lines = [f"bronze: {result.action} {result.path}" for result in self.landings]
        lines.append(f"silver: {self.silver_counts or 'up to date'}")
        lines += [
            f"gold: {name} holds {count} rows" for name, count in self.gold_rows.items()
        ] or ["gold: up to date"]
        return "\n".join(lines)


@dataclass(frozen=True)
class Lakehouse:
    """The bronze, silver, quarantine and gold layers under ``root``.

    Every dataset is published atomically, so a run can be interrupted at any point and safely restarted.
    ``before_publish`` is called with each dataset's path just before publishing, and can abort the run by raising.
    """

    spark: SparkSession
    root: str
    policy_start: date = POLICY_START
    before_publish: PublishHook | None = None

    @property
    def bronze_dir(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver_dir(self) -> str:
        return f"{self.root}/silver"

    @property
    def quarantine_dir(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def gold_dir(self) -> str:
        return f"{self.root}/gold"

    def run(
        self, publication: Publication, months: Sequence[str] = STUDY_MONTHS
    ) -> RunReport:
        """Ingest ``months`` and rebuild the downstream layers from only those months. A failed stage aborts the run."""
        ingest_results = self.ingest(publication, months)

        def rebuild_silver_and_gold() -> RunReport:
            return RunReport(ingest_results, self.transform(months), self.aggregate())

        return run_concurrently(
            self.spark,
            [rebuild_silver_and_gold, partial(self.quarantine_rejects, months)],
        )[0]

    def refresh(
        self, publication: Publication, months: Sequence[str] | None = None
    ) -> RunReport:
        """Incrementally load ``months``, which defaults to all published months.

        Each stage detects pending work by comparing stored layers, so this handles both the monthly load
        and resuming an interrupted run.
        """
        months = publication.months if months is None else months
        return self.carry_forward(months, self.ingest(publication, months))

    def backfill(self, reissue: Publication, published_on: date) -> RunReport:
        """Ingest reissued months alongside their earlier versions, and replace only those months in every table.

        Rerunning with the same date resumes an interrupted backfill and is otherwise a no-op.
        """
        ingest_results = bronze.ingest_reissue(
            self.spark,
            reissue,
            published_on,
            self.bronze_dir,
            before_publish=self.before_publish,
        )
        return self.carry_forward(reissue.months, ingest_results)

    def carry_forward(
        self,
        months: Collection[str] | None = None,
        ingest_results: Sequence[bronze.IngestResult] = (),
    ) -> RunReport:
        """Incrementally update silver, quarantine and gold from the given bronze months (default: all)."""
        bronze_versions = get_latest_versions(self.spark, self.bronze_dir, months)

        def get_months_to_process(table: Table) -> list[str] | None:
            pending = silver.get_pending_months(table, bronze_versions)
            return pending if pending or not table.exists() else None

        def update_silver_and_gold() -> RunReport:
            pending = get_months_to_process(self.silver())
            counts = (
                None
                if pending is None
                else self.transform(pending, keep_other_months=True)
            )
            return RunReport(ingest_results, counts, self.aggregate(only_changes=True))

        def update_quarantine() -> None:
            if (pending := get_months_to_process(self.quarantine())) is not None:
                self.quarantine_rejects(pending, keep_other_months=True)

        return run_concurrently(
            self.spark, [update_silver_and_gold, update_quarantine]
        )[0]

    def ingest(
        self, publication: Publication, months: Sequence[str] = STUDY_MONTHS
    ) -> list[bronze.IngestResult]:
        """Run the bronze stage: ingest the zone lookup and any missing months."""
        return bronze.ingest(
            self.spark,
            publication,
            months,
            self.bronze_dir,
            before_publish=self.before_publish,
        )

    def transform(
        self, months: Collection[str] = STUDY_MONTHS, keep_other_months: bool = False
    ) -> silver.RunCounts:
        """Run the silver stage: clean the given bronze months and write them to silver."""
        return silver.transform(
            self.spark,
            months,
            self.bronze_dir,
            self.silver_dir,
            keep_other_months=keep_other_months,
            policy_start=self.policy_start,
            before_publish=self.before_publish,
        )

    def aggregate(
        self, tables: Collection[str] = gold.GOLD_TABLES, only_changes: bool = False
    ) -> dict[str, int]:
        """Run the gold stage: publish gold tables from silver, and return their row counts."""
        return gold.aggregate(
            self.spark,
            self.silver_dir,
            self.bronze_dir,
            self.gold_dir,
            tables=tables,
            only_changes=only_changes,
            before_publish=self.before_publish,
        )

    def quarantine_rejects(
        self, months: Collection[str] | None = None, keep_other_months: bool = False
    ) -> None:
        """Quarantine rejected rows from ``months`` (default: all), overwriting the whole table or only those months."""
        versions = get_latest_versions(self.spark, self.bronze_dir, months)
        publish = (
            quarantine.replace_months if keep_other_months else quarantine.replace_all
        )
        publish(
            read_months(self.spark, self.bronze_dir, versions),
            self.quarantine(),
            versions,
        )

    def raw_trips(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the latest version of the given bronze months (default: all) with the unified schema."""
        return read_months(
            self.spark,
            self.bronze_dir,
            get_latest_versions(self.spark, self.bronze_dir, months),
        )

    def zone_lookup(self) -> DataFrame:
        """Read the zone lookup from bronze, with all columns as strings."""
        return read_lookup(self.spark, self.bronze_dir)

    def silver(self) -> Table:
        """Return the silver table of cleaned trips."""
        return silver.get_silver_table(self.spark, self.silver_dir, self.before_publish)

    def quarantine(self) -> Table:
        """Return the quarantine table of rejected rows."""
        return quarantine.get_quarantine_table(
            self.spark, self.quarantine_dir, self.before_publish
        )

    def gold(self, name: str) -> Table:
        """Return a gold table by name."""
        return gold.get_gold_table(self.spark, self.gold_dir, name, self.before_publish)
