"""Integration tests for the batch pipeline, from monthly source files to the gold tables."""

import logging
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from tests.cities import PUBLISHED_MONTHS, REISSUED_MONTHS
from tests.support import (
    Stop,
    assert_same_rows,
    assert_same_tables,
    snapshot_file_mtimes,
    publish,
    make_raw_df,
    collect_rows,
    make_interrupt_hook,
    trip,
)
from tollwake.plans import reconciliation
from tollwake.plans.gate import Gate
from tollwake.plans.gold import FEES, GOLD_TABLES, HOURLY, SHIFT, merge_reissued_months
from tollwake.plans.lakehouse import Lakehouse
from tollwake.plans.report import build_report
from tollwake.plans.silver import (
    RunCounts,
    get_processed_versions,
    replace_all,
    replace_reissued_months,
)
from tollwake.sources.month_files import Publication, list_stored_months
from tollwake.sources.table import MissingTableError

MONTHS = list(PUBLISHED_MONTHS)
REISSUED_ON = date(2025, 4, 10)


@pytest.fixture(scope="module")
def publication(spark, tmp_path_factory):
    return Publication.from_folder(
        spark, publish(tmp_path_factory.mktemp("published"), PUBLISHED_MONTHS)
    )


@pytest.fixture(scope="module")
def reissue(spark, tmp_path_factory):
    return Publication.from_folder(
        spark, publish(tmp_path_factory.mktemp("reissued"), REISSUED_MONTHS)
    )


@pytest.fixture(scope="module")
def finished(spark, publication, tmp_path_factory):
    """Return a lakehouse built by one uninterrupted run. Tests must treat it as read-only."""
    lake = Lakehouse(spark, str(tmp_path_factory.mktemp("finished")))
    lake.run(publication, MONTHS)
    return lake


@pytest.fixture(scope="module")
def reissued(spark, tmp_path_factory):
    """Return a lakehouse built by one run on the latest source versions. Tests must treat it as read-only."""
    lake = Lakehouse(spark, str(tmp_path_factory.mktemp("latest")))
    latest_by_month = PUBLISHED_MONTHS | REISSUED_MONTHS
    lake.run(
        Publication.from_folder(
            spark, publish(tmp_path_factory.mktemp("new"), latest_by_month)
        ),
        MONTHS,
    )
    return lake


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path / "the lake"))


def list_months(table) -> list[str]:
    return sorted(
        {month for (month,) in collect_rows(table.read(), "pickup_year_month")}
    )


def data_files(*directories: str) -> set[Path]:
    return {
        path for directory in directories for path in Path(directory).rglob("*.parquet")
    }


def test_run_writes_all_datasets(finished):
    assert collect_rows(reconciliation.build_dataset_inventory(finished)) == [
        (1, "bronze_trips", 10, 10),
        (1, "zone_lookup", 2, None),
        (2, "silver_trips", 7, 7),
        (3, SHIFT, 2, None),
        (3, FEES, 2, 4),
        (3, HOURLY, 5, 7),
    ]


def test_ingest_lands_months_unchanged_and_reports_in_requested_order(
    lake, publication
):
    landings = lake.ingest(publication, ["2025-01", "2024-12"])
    assert [(landing.month, landing.action) for landing in landings] == [
        ("2025-01", "landed"),
        ("2024-12", "landed"),
    ]
    assert list_stored_months(lake.spark, lake.bronze_dir) == ["2024-12", "2025-01"]
    for landing in landings:
        source_df = publication.layouts[MONTHS.index(landing.month)].rows
        assert lake.spark.read.parquet(landing.path).dtypes == source_df.dtypes
        assert_same_rows(source_df, pq.read_table(landing.path))


def test_ingest_skips_existing_months_even_if_source_changed(
    lake, publication, reissue
):
    lake.ingest(publication, MONTHS)
    mtimes_before = snapshot_file_mtimes(lake.bronze_dir)
    assert {landing.action for landing in lake.ingest(reissue, reissue.months)} == {
        "skipped"
    }
    assert snapshot_file_mtimes(lake.bronze_dir) == mtimes_before


def test_ingest_writes_nothing_if_any_month_is_missing(lake, publication):
    with pytest.raises(MissingTableError, match="2030-01"):
        lake.ingest(publication, ["2025-01", "2030-01"])
    assert not Path(lake.root).exists()


def test_corrupt_file_does_not_block_ingest_of_other_months(spark, lake, tmp_path):
    source_dir = publish(tmp_path / "source", PUBLISHED_MONTHS)
    # Simulate a partial upload that contains only the Parquet magic bytes.
    Path(source_dir, "yellow_tripdata_2025-03.parquet").write_bytes(b"PAR1")
    lake.ingest(Publication.from_folder(spark, source_dir, only=MONTHS), MONTHS)
    assert list_stored_months(spark, lake.bronze_dir) == MONTHS


def test_run_handles_empty_month(spark, lake, tmp_path):
    report = lake.run(
        Publication.from_folder(spark, publish(tmp_path / "source", {"2025-01": []})),
        ["2025-01"],
    )
    assert (report.silver_counts, report.silver_counts.pct_rejected) == (
        RunCounts(0, 0),
        None,
    )
    assert report.gold_rows == dict.fromkeys(GOLD_TABLES, 0)


def test_transform_reports_counts_and_overwrites_entire_table(
    lake, publication, caplog
):
    lake.ingest(publication, MONTHS)
    with caplog.at_level(logging.INFO, "tollwake"):
        assert lake.transform(MONTHS) == RunCounts(raw_count=10, clean_count=7)
    assert "read 10 rows, kept 7, rejected 3 (30.0%)" in caplog.text
    assert {path.parent.name for path in data_files(lake.silver_dir)} == {
        f"pickup_year_month={m}" for m in MONTHS
    }

    with pytest.raises(MissingTableError, match="2025-03"):
        lake.transform(["2025-01", "2025-03"])
    assert list_months(lake.silver()) == MONTHS

    lake.transform(["2025-01"])
    assert list_months(lake.silver()) == ["2025-01"]


def test_task_retry_does_not_duplicate_rows_or_inflate_counts(spark, lake):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("A made-up loss of the executor")

    raw_df = make_raw_df(
        spark, [trip()] * 40 + [trip(fare_amount=0.0)] * 10
    ).repartition(2)
    assert replace_all(
        raw_df.mapInArrow(fail_first_attempt, raw_df.schema), lake.silver()
    ) == RunCounts(50, 40)
    assert lake.silver().read().count() == 40


def test_incremental_transform_rejects_mismatched_policy_start(lake, publication):
    early_policy_lake = replace(lake, policy_start=date(2024, 12, 1))
    early_policy_lake.run(publication, MONTHS)
    assert list_months(early_policy_lake.gold(FEES)) == MONTHS
    with pytest.raises(ValueError, match="2024-12-01"):
        lake.transform(["2025-01"], keep_other_months=True)


def test_aggregate_raises_on_missing_silver_or_unknown_table(lake):
    with pytest.raises(MissingTableError, match="silver"):
        lake.aggregate()
    with pytest.raises(ValueError, match="platinum"):
        lake.aggregate(["platinum"])


def test_refresh_processes_only_pending_months(lake, publication, finished):
    lake.refresh(publication, MONTHS[:-1])
    existing_files = data_files(lake.silver_dir, lake.quarantine_dir)

    report = lake.refresh(publication)
    assert [landing.action for landing in report.landings] == [
        "skipped",
        "skipped",
        "landed",
    ]
    assert report.silver_counts.raw_count == len(PUBLISHED_MONTHS[MONTHS[-1]])
    assert existing_files < data_files(lake.silver_dir, lake.quarantine_dir)
    assert_same_tables(lake, finished)

    mtimes_before = snapshot_file_mtimes(lake.root)
    noop_report = lake.refresh(publication)
    assert (
        noop_report.silver_counts,
        noop_report.gold_rows,
        snapshot_file_mtimes(lake.root),
    ) == (None, {}, mtimes_before)


def test_gold_drops_months_removed_from_silver(lake, publication):
    lake.run(publication, MONTHS)
    lake.transform(["2025-01"])
    lake.aggregate(only_changes=True)
    assert list_months(lake.gold(HOURLY)) == list_months(lake.gold(FEES)) == ["2025-01"]


def test_pipeline_interrupted_at_each_stage_matches_uninterrupted_run(
    spark, lake, publication, finished
):
    def interrupt_refresh_at(dataset: str) -> None:
        with pytest.raises(Stop):
            replace(lake, before_publish=make_interrupt_hook(dataset)).refresh(
                publication
            )

    interrupt_refresh_at("taxi_zone_lookup.csv")
    assert snapshot_file_mtimes(lake.root) == {}

    interrupt_refresh_at("2025-02.parquet")
    assert list_stored_months(spark, lake.bronze_dir) == MONTHS[:-1]
    assert not Path(lake.silver_dir).exists()
    bronze_mtimes = snapshot_file_mtimes(lake.bronze_dir)

    interrupt_refresh_at("silver")
    assert not lake.silver().exists()
    assert not Path(lake.gold_dir).exists()

    interrupt_refresh_at(SHIFT)
    assert (lake.gold(HOURLY).exists(), lake.gold(SHIFT).exists()) == (True, False)

    report = lake.refresh(publication)
    assert (report.silver_counts, list(report.gold_rows)) == (None, [SHIFT])
    assert bronze_mtimes.items() <= snapshot_file_mtimes(lake.bronze_dir).items()
    assert_same_tables(lake, finished)


def test_backfill_matches_fresh_run_on_latest_versions(
    lake, publication, reissue, reissued
):
    lake.run(publication, MONTHS)
    bronze_mtimes = snapshot_file_mtimes(lake.bronze_dir)

    with pytest.raises(Stop):
        replace(lake, before_publish=make_interrupt_hook("silver")).backfill(
            reissue, REISSUED_ON
        )
    assert lake.backfill(reissue, REISSUED_ON).silver_counts == RunCounts(
        raw_count=2, clean_count=1
    )
    assert list_months(lake.silver()) == ["2025-01", "2025-02"]
    assert bronze_mtimes.items() <= snapshot_file_mtimes(lake.bronze_dir).items()
    assert_same_tables(lake, reissued)

    # Neither a late-arriving older version nor a full rebuild restores the superseded rows.
    assert (
        lake.backfill(
            Publication(publication.layouts[-1:]), date(2025, 3, 1)
        ).silver_counts
        is None
    )
    lake.run(publication, MONTHS)
    assert_same_tables(lake, reissued)


def test_reconciliation_detects_month_missing_from_silver(lake, publication):
    lake.run(publication, MONTHS)
    lake.transform(MONTHS[1:])
    actual = collect_rows(
        reconciliation.reconcile_by_month(lake), "source_month", "rows_balance"
    )
    assert actual == [("2024-12", False), ("2025-01", True), ("2025-02", True)]


def test_reissue_merge_into_silver_and_gold_is_idempotent_and_matches_rebuild(
    lake, publication, reissue, reissued
):
    lake.run(publication, MONTHS)
    for _ in range(2):
        merge_reissued_months(reissue.raw_trips(), lake.gold(HOURLY))
        replace_reissued_months(reissue.raw_trips(), lake.silver(), REISSUED_ON)
        assert_same_rows(lake.gold(HOURLY).read(), reissued.gold(HOURLY).read())
        assert_same_rows(lake.silver().read(), reissued.silver().read())
    assert get_processed_versions(lake.silver()) == {
        "2024-12": "2025-04-10",
        "2025-01": "",
        "2025-02": "2025-04-10",
    }
    assert lake.refresh(publication).silver_counts is None


def test_quality_gate_holds_failed_versions_and_excludes_them_from_rebuilds(
    spark, lake, publication, reissue, finished
):
    Gate(lake).offer(publication, date(2025, 3, 1))
    verdicts_df = Gate(lake).offer(reissue, REISSUED_ON)
    assert collect_rows(verdicts_df, "source_month", "verdict") == [
        ("2024-12", "too_many_rejects"),
        ("2025-02", "cut_short"),
    ]
    held_publication = Publication.from_folder(spark, f"{lake.root}/held/{REISSUED_ON}")
    assert_same_rows(held_publication.raw_trips(), reissue.raw_trips())
    assert_same_tables(lake, finished)
    assert_same_rows(lake.raw_trips(), finished.raw_trips())

    with pytest.raises(Stop):
        Gate(
            replace(lake, before_publish=make_interrupt_hook("silver")),
            min_size_share=0.25,
        ).offer(reissue, date(2025, 5, 1))
    Gate(lake).offer(reissue, date(2025, 5, 1))
    assert collect_rows(
        reconciliation.count_rows_by_month(lake), "source_month", "hourly_trips"
    ) == list(zip(MONTHS, [2, 2, 1]))
    assert Gate(lake).verdicts().read().count() == 7
    with pytest.raises(ValueError, match="already offered"):
        Gate(lake).offer(publication, REISSUED_ON)


def test_report_applies_borough_filter_and_warns_on_unknown_borough(
    spark, finished, caplog
):
    report_df = build_report(
        spark, finished.gold_dir, ["Centre", "centre"], min_baseline=1
    )
    assert "['centre']" in caplog.text
    assert collect_rows(report_df) == [
        ("borough_change", 1, "Centre", None, None, -33.3),
        ("boroughs", 1, "Centre", None, None, None),
        ("boroughs", 2, "Harbour", None, None, None),
        ("gains", 1, "Centre", 100, "Mint | Quay", -33.3),
        ("losses", 1, "Centre", 100, "Mint | Quay", -33.3),
    ]
