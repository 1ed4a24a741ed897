"""Pre-ingestion data quality gate that prevents a bad version of a month from overwriting a good one.

Rejected versions are stored unchanged under ``<root>/held/<date>``, where no job reads them. Every validation result
is recorded with its row counts in the ``<root>/verdicts`` table.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from tollwake.functions.frames import literal_frame
from tollwake.operators.cleaning import passes_rules
from tollwake.plans import bronze
from tollwake.plans.lakehouse import Lakehouse
from tollwake.sources.month_files import (
    Publication,
    get_version_dir,
    get_latest_versions,
)
from tollwake.sources.table import Table

PUBLISHED = "published"


@dataclass(frozen=True)
class Gate:
    """Data quality checks that a version of a month must pass to be published.

    At least ``min_clean_share`` of its rows must be valid, and its row count must be at least ``min_size_share`` of
    the row count of the version it would replace.
    """

    lake: Lakehouse
    min_clean_share: float = 0.5
    min_size_share: float = 0.5

    def offer(self, publication: Publication, submitted_on: date) -> DataFrame:
        """Validate each submitted month, load those that pass into all layers, and return the validation results.

        A submission is identified by its date. Retrying it resumes with the originally stored validation results.
        """
        lake, day = self.lake, submitted_on.isoformat()
        if not self.verdicts().exists() or self._verdicts_of(day).isEmpty():
            self.verdicts().replace_partitions(
                self.judge(publication).withColumn("offered_on", lit(day)), [day]
            )
        results = self._verdicts_of(day).collect()
        if sorted(row.source_month for row in results) != publication.months:
            raise ValueError(
                f"Other months were already offered on {day}. Give this offer a date of its own."
            )

        rejected = [row.source_month for row in results if row.verdict != PUBLISHED]
        accepted = {
            row.source_month: row.replaces
            for row in results
            if row.verdict == PUBLISHED
        }
        lake.ingest(
            publication, [month for month, replaces in accepted.items() if not replaces]
        )
        for months, target_dir in [
            (
                [month for month, replaces in accepted.items() if replaces],
                get_version_dir(lake.bronze_dir, day),
            ),
            (rejected, f"{lake.root}/held/{day}"),
        ]:
            files = Publication(publication.layouts)
            bronze.ingest(
                lake.spark,
                files,
                months,
                target_dir,
                before_publish=lake.before_publish,
            )
        lake.carry_forward(accepted)
        return self._verdicts_of(day)

    def judge(self, publication: Publication) -> DataFrame:
        """Return each month's raw and valid row counts, the ``current_rows`` it would replace, and its ``verdict``."""
        lake = self.lake
        existing_months = sorted(
            get_latest_versions(lake.spark, lake.bronze_dir).keys()
            & set(publication.months)
        )
        incoming_trips = (
            publication.raw_trips() if publication.layouts else lake.raw_trips([])
        )
        incoming_counts = incoming_trips.groupBy("source_month").agg(
            count("*").alias("raw_rows"), count_if(passes_rules()).alias("clean_rows")
        )
        current_counts = (
            lake.raw_trips(existing_months)
            .groupBy("source_month")
            .agg(count("*").alias("current_rows"))
        )
        verdict = (
            when(
                col("clean_rows") < self.min_clean_share * col("raw_rows"),
                "too_many_rejects",
            )
            .when(
                col("raw_rows") < self.min_size_share * col("current_rows"), "cut_short"
            )
            .otherwise(PUBLISHED)
        )
        # Start from the month list so that empty files are validated too.
        incoming_months = [
            (month, month in existing_months) for month in publication.months
        ]
        return (
            literal_frame(
                lake.spark, incoming_months, "source_month string, replaces boolean"
            )
            .join(incoming_counts, "source_month", "left")
            .join(current_counts, "source_month", "left")
            .fillna(0)
            .withColumn("verdict", verdict)
        )

    def verdicts(self) -> Table:
        """Return the table of all recorded validation results."""
        return Table(
            self.lake.spark,
            f"{self.lake.root}/verdicts",
            "offered_on",
            self.lake.before_publish,
        )

    def _verdicts_of(self, day: str) -> DataFrame:
        return self.verdicts().read().filter(col("offered_on") == day)
