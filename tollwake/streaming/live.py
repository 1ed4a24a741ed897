"""Named streaming jobs that read a dataset's trip directories and write to tables under a common root."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tollwake.columns import MONTH
from tollwake.settings import POLICY_START
from tollwake.sources.dataset import Dataset
from tollwake.sources.table import PublishHook, Table
from tollwake.streaming import jobs, sinks
from tollwake.streaming.feeds import DEFAULT_BATCH_BYTES, read_trip_stream

# Tables whose rows get updated, mapped to their partition column. Tables that grow hourly are partitioned by
# month, so a micro-batch rewrites only the affected months.
_UPSERTED_TABLES = {
    "zone_hourly_metrics": MONTH,
    "demand_shift_by_zone": None,
    "monthly_cbd_fee_summary": None,
    "reject_rates": None,
    "toll_inflow_windows": jobs.WINDOW_MONTH,
}

# Each job is named after its target table.
STREAMING_TABLES = ("silver", *_UPSERTED_TABLES)


@dataclass(frozen=True)
class LiveLakehouse:
    """Streaming tables under ``root``, each with its own checkpoint so that jobs start and stop independently."""

    data: Dataset
    root: str
    policy_start: date = POLICY_START
    batch_bytes: int = DEFAULT_BATCH_BYTES
    before_publish: PublishHook | None = None

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a streaming table, or of 'quarantine', which the silver job also writes."""
        if name in jobs.APPENDED_TABLES:
            return jobs.read_appended_table(self.data.spark, f"{self.root}/trips", name)
        return self._table(name).read()

    def catch_up(self, name: str) -> DataFrame:
        """Process the files that have arrived since the job last ran, then read its table."""
        sinks.catch_up(self.writer(name))
        return self.read(name)

    def writer(self, name: str) -> DataStreamWriter:
        """Build the stream writer for a table without starting it."""
        dataset = self.data
        table = self._table(name)
        checkpoint_dir = f"{self.root}/progress/{name}"
        raw_df = read_trip_stream(dataset.spark, dataset.trip_feeds(), self.batch_bytes)
        match name:
            case "silver":
                return jobs.silver_trips(
                    raw_df, f"{self.root}/trips", checkpoint_dir, self.policy_start
                )
            case "zone_hourly_metrics":
                return jobs.zone_hourly_metrics(
                    raw_df, table, checkpoint_dir, self.policy_start
                )
            case "demand_shift_by_zone":
                return jobs.build_demand_shift_writer(
                    raw_df,
                    dataset.table("zone_lookup"),
                    table,
                    checkpoint_dir,
                    self.policy_start,
                )
            case "monthly_cbd_fee_summary":
                return jobs.build_monthly_fee_summary_writer(
                    raw_df, table, checkpoint_dir, self.policy_start
                )
            case "reject_rates":
                return jobs.build_reject_rate_monitor_writer(
                    raw_df, table, checkpoint_dir
                )
            case "toll_inflow_windows":
                toll_zones_df = dataset.table("toll_zones")
                lookup_df = dataset.table("zone_lookup")
                return jobs.toll_inflow_windows(
                    raw_df, toll_zones_df, lookup_df, table, checkpoint_dir
                )
        raise ValueError(
            f"Unknown live table {name}; the tables are {list(STREAMING_TABLES)}"
        )

    def _table(self, name: str) -> Table:
        return Table(
            self.data.spark,
            f"{self.root}/{name}",
            _UPSERTED_TABLES.get(name),
            self.before_publish,
        )
