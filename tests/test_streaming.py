"""Test the streaming jobs across micro-batches, late data, failures and restarts."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import cities
from tests.support import (
    Stop,
    assert_matches_sql,
    assert_same_rows,
    assert_same_tables,
    snapshot_file_mtimes,
    publish,
    collect_rows,
    make_silver_df,
    make_interrupt_hook,
    trip,
    write_parquet,
)
from tollwake.columns import FEE
from tollwake.operators.cleaning import quarantine
from tollwake.operators.metrics import zone_hourly_metrics
from tollwake.plans.lakehouse import Lakehouse
from tollwake.queries import streams
from tollwake.sources.dataset import TABLE_SCHEMAS, TRIP_TABLES, Dataset
from tollwake.sources.month_files import Publication, read_streamed_rows
from tollwake.streaming import chain, jobs
from tollwake.streaming.cutoff import Cutoff
from tollwake.streaming.feeds import DEFAULT_BATCH_BYTES, read_trip_stream
from tollwake.streaming.live import LiveLakehouse

BATCH_RESULTS = {
    "silver": streams.STREAM_SILVER_TRIPS_SQL,
    "zone_hourly_metrics": streams.STREAM_ZONE_HOURLY_METRICS_SQL,
    "demand_shift_by_zone": streams.STREAM_DEMAND_SHIFT_SQL,
    "monthly_cbd_fee_summary": streams.STREAM_MONTHLY_FEE_SUMMARY_SQL,
    "reject_rates": streams.STREAM_REJECT_RATE_MONITOR_SQL,
    "toll_inflow_windows": streams.STREAM_TOLL_INFLOW_WINDOWS_SQL,
}


@pytest.fixture
def live(spark, tmp_path) -> LiveLakehouse:
    """Create a streaming lakehouse with the edge-case zone tables and no trips."""
    dataset = Dataset(spark, str(tmp_path / "data"))
    for name in ("zone_lookup", "toll_zones"):
        write_parquet(
            Path(dataset.table_path(name)),
            TABLE_SCHEMAS[name],
            cities.awkward_tables()[name],
        )
    for name in (*TRIP_TABLES, "trip_feed"):
        Path(dataset.table_path(name)).mkdir()
    return LiveLakehouse(dataset, str(tmp_path / "live"))


def write_stream_input(
    live: LiveLakehouse, rows: list[dict], table: str = "trips_2025"
) -> Path:
    folder = Path(live.data.table_path(table))
    path = folder / f"delivery-{len(list(folder.iterdir()))}.parquet"
    write_parquet(path, TABLE_SCHEMAS[table], rows)
    return path


@contextmanager
def failing_in_mid_batch(path: Path) -> Iterator[None]:
    """Temporarily corrupt a file to simulate an outage, and expect the stream to fail mid-batch."""
    original_bytes = path.read_bytes()
    path.write_bytes(bytes(len(original_bytes)))
    with pytest.raises(StreamingQueryException):
        yield
    path.write_bytes(original_bytes)


def make_trip_event(pickup: str, arrival: str, **columns) -> dict:
    return trip(
        f"2025-01-{pickup}",
        arrived_at=datetime.fromisoformat(f"2025-01-{arrival}"),
        **columns,
    )


@pytest.mark.parametrize("name", BATCH_RESULTS)
def test_stream_matches_batch_after_late_data_and_restart(live, awkward_city, name):
    tables = cities.awkward_tables()
    write_stream_input(live, tables["trips_2025"][::2])
    live.catch_up(name)

    write_stream_input(live, tables["trips_2025"][1::4])
    last_file = write_stream_input(live, tables["trips_2025"][3::4])
    with (
        failing_in_mid_batch(last_file)
        if name == "silver"
        else pytest.raises(StreamingQueryException, match="Stop")
    ):
        replace(live, before_publish=make_interrupt_hook(name)).catch_up(name)

    write_stream_input(live, tables["trips_2024"], "trips_2024")
    assert_matches_sql(
        live.catch_up(name).drop(jobs.WINDOW_MONTH), awkward_city, BATCH_RESULTS[name]
    )
    if name == "silver":
        assert_same_rows(live.read("quarantine"), quarantine(live.data.raw_trips()))


def test_micro_batch_rewrites_only_affected_partitions(live):
    write_stream_input(live, [trip("2025-01-10 08:00"), trip("2025-02-10 08:00")])
    live.catch_up("zone_hourly_metrics")
    january_partition = Path(
        live.root, "zone_hourly_metrics", "pickup_year_month=2025-01"
    )
    mtimes_before = snapshot_file_mtimes(january_partition)

    write_stream_input(live, [trip("2025-02-10 08:30")])
    hourly_metrics = live.catch_up("zone_hourly_metrics")
    assert collect_rows(hourly_metrics, "pickup_year_month", "trip_count") == [
        ("2025-01", 1),
        ("2025-02", 2),
    ]
    assert snapshot_file_mtimes(january_partition) == mtimes_before != {}


def test_silver_and_quarantine_share_one_read_per_file(live):
    write_stream_input(live, [trip(), trip(fare_amount=0.0)])
    write_stream_input(live, [trip()] * 3)
    query = (
        replace(live, batch_bytes=1).writer("silver").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    assert sorted(progress.numInputRows for progress in query.recentProgress) == [2, 3]
    assert (live.read("silver").count(), live.read("quarantine").count()) == (4, 1)


def test_backlog_is_processed_in_micro_batches_and_alert_clears(live):
    write_stream_input(live, [trip(passenger_count=None)] * 20)
    assert collect_rows(live.catch_up("reject_rates"), "raw_rows", "alert") == [
        (20, True)
    ]
    for _ in range(2):
        write_stream_input(live, [trip()] * 10)
    assert collect_rows(
        replace(live, batch_bytes=1).catch_up("reject_rates"), "raw_rows", "alert"
    ) == [(40, False)]
    assert len(list(Path(live.root, "_reject_rates", "replaced").iterdir())) == 3


def test_writer_rejects_unknown_table(live):
    with pytest.raises(ValueError, match="platinum"):
        live.writer("platinum")


def test_interrupted_ingestion_resumes_and_pipeline_matches_batch_run(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path / "the lake"))
    months = list(cities.PUBLISHED_MONTHS.items())
    source_dir = publish(tmp_path / "drop", {})
    assert chain.process_new_files(lake, source_dir).silver_counts.raw_count == 0
    publish(tmp_path / "drop", dict(months[:1]))
    chain.process_new_files(lake, source_dir)

    publish(tmp_path / "drop", dict(months[1:]))
    with failing_in_mid_batch(Path(source_dir, "yellow_tripdata_2025-01.parquet")):
        chain.process_new_files(lake, source_dir)
    assert lake.raw_trips().count() == 3
    assert chain.process_new_files(lake, source_dir).silver_counts.raw_count == 7
    assert chain.process_new_files(lake, source_dir).silver_counts is None
    fee_counts = (
        read_streamed_rows(spark, lake.bronze_dir)
        .groupBy("run_no", "source_month")
        .agg({FEE: "count"})
    )
    assert collect_rows(fee_counts) == [
        (1, "2024-12", 0),
        (2, "2025-01", 3),
        (2, "2025-02", 4),
    ]

    batch_lake = Lakehouse(spark, str(tmp_path / "batch"))
    publication = Publication.from_folder(spark, source_dir)
    batch_lake.refresh(publication)
    assert {landing.action for landing in lake.refresh(publication).landings} == {
        "skipped"
    }
    assert chain.process_new_files(batch_lake, source_dir).silver_counts is None
    assert_same_tables(lake, batch_lake)


@pytest.mark.parametrize("batch_bytes", [1, DEFAULT_BATCH_BYTES])
def test_batch_size_and_clock_skew_do_not_mark_other_trips_late(
    spark, live, batch_bytes
):
    job = Cutoff(spark, live.root, allowance=timedelta(hours=2))
    future_dated_event = make_trip_event("31 23:00", "10 08:00")
    write_stream_input(
        live, [future_dated_event, make_trip_event("10 10:50", "10 11:00")], "trip_feed"
    )
    write_stream_input(
        live,
        [
            make_trip_event("10 08:10", "10 10:59"),
            make_trip_event("10 09:10", "10 09:30"),
        ],
        "trip_feed",
    )
    write_stream_input(live, [make_trip_event("10 08:20", "10 11:00")], "trip_feed")
    job.take_delivery(
        read_trip_stream(spark, live.data.trip_feeds("trip_feed"), batch_bytes)
    )
    assert collect_rows(
        job.ledger(), "pickup_hour", "is_final", "trip_count", "late_trips"
    ) == [
        (8, True, 1, 1),
        (9, False, 1, 0),
        (10, False, 1, 0),
        (23, False, 1, 0),
    ]


def test_hours_are_published_and_late_trips_backfilled_exactly_once_across_restarts(
    spark, live
):
    job = Cutoff(spark, live.root, allowance=timedelta(hours=2))
    failing_job = replace(job, before_publish=make_interrupt_hook("final_hours"))
    stream = read_trip_stream(spark, live.data.trip_feeds("trip_feed"))

    def read_final_hours() -> list[tuple]:
        return collect_rows(
            job.final_hours().read(), "pickup_hour", "trip_count", "backfilled_trips"
        )

    first_batch = [
        make_trip_event("10 08:10", "10 08:30"),
        make_trip_event("10 09:10", "10 09:30"),
        make_trip_event("10 07:00", "10 11:00"),
    ]
    write_stream_input(live, first_batch, "trip_feed")
    job.take_delivery(stream)
    assert read_final_hours() == [(8, 1, 0)]
    job.backfill()

    # The first event reached the server on time, but its file arrives after its hour was published.
    second_batch = [
        make_trip_event("10 08:20", "10 08:40", trip_distance=4.0),
        make_trip_event("10 09:20", "10 12:00", total_amount=None),
    ]
    write_stream_input(live, second_batch, "trip_feed")
    with pytest.raises(Stop):
        failing_job.take_delivery(stream)
    job.take_delivery(stream)
    with pytest.raises(Stop):
        failing_job.backfill()
    assert read_final_hours() == [(7, 1, 1), (8, 1, 0), (9, 1, 0)]
    for _ in range(2):
        job.backfill()
        assert read_final_hours() == [(7, 1, 1), (8, 2, 1), (9, 2, 1)]
    expected = zone_hourly_metrics(make_silver_df(spark, first_batch + second_batch))
    assert_same_rows(job.final_hours().read().drop("backfilled_trips"), expected)
