"""End-to-end tests for the CLI, invoked as a scheduler or an analyst would."""

import pyarrow.parquet as pq
import pytest

from tests.cities import PUBLISHED_MONTHS, REISSUED_MONTHS
from tests.support import publish
from tollwake.cli import main
from tollwake.queries.catalog import discover_queries


@pytest.fixture
def tollwake(spark, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns its stdout lines."""

    def run(*args) -> list[str]:
        main([str(arg) for arg in args])
        return capsys.readouterr().out.splitlines()

    return run


@pytest.fixture
def root(tmp_path) -> tuple:
    return "--root", tmp_path / "lake"


@pytest.fixture
def source(tmp_path) -> tuple:
    return "--source", publish(tmp_path / "published", PUBLISHED_MONTHS)


def test_stages_run_individually_and_feed_dashboard(tollwake, root, source):
    month_args = "--months", *PUBLISHED_MONTHS
    assert [
        line.split()[0] for line in tollwake("ingest", *root, *source, *month_args)
    ] == ["landed"] * 3
    assert tollwake("transform", *root, *month_args) == [
        "read 10 rows, kept 7, rejected 3 (30.0%)"
    ]
    assert tollwake("aggregate", *root) == [
        "zone_hourly_metrics 5",
        "demand_shift_by_zone 2",
        "monthly_cbd_fee_summary 2",
    ]
    assert tollwake("refresh", *root, *source)[-2:] == [
        "silver: up to date",
        "gold: up to date",
    ]

    dashboard_lines = tollwake(
        "dashboard", *root, "--boroughs", "Centre", "--min-baseline", 1
    )
    assert (
        r"| 1 | 100 | Centre | Mint \| Quay | 1.50 | 1.00 | -33.30 |" in dashboard_lines
    )
    assert [line for line in dashboard_lines if "Harbour" in line] == [
        "| 2 | Harbour |"
    ]
    assert pq.read_table(root[1] / "gold" / "monthly_cbd_fee_summary").num_rows == 2
    assert pq.read_table(root[1] / "quarantine").num_rows == 3


def test_reissue_is_compared_backfilled_and_audited(tollwake, root, source, tmp_path):
    reissue_args = "--source", publish(tmp_path / "reissued", REISSUED_MONTHS)
    tollwake("run", *root, *source, "--months", *PUBLISHED_MONTHS)
    assert any(
        "cut_short" in line
        for line in tollwake(
            "offer", *root, *reissue_args, "--published-on", "2025-04-10"
        )
    )
    assert "| 2025-02 | 4 | 1 | 1 | 3 | 0 | 36.00 | 0.00 |" in tollwake(
        "compare", *root, *reissue_args
    )
    backfill_lines = tollwake(
        "backfill", *root, *reissue_args, "--published-on", "2025-04-10"
    )
    assert "silver: read 2 rows, kept 1, rejected 1 (50.0%)" in backfill_lines
    assert sum(line.endswith("| True |") for line in tollwake("audit", *root)) == 3

    tollwake("transform", *root, "--months", "2025-02")
    with pytest.raises(SystemExit, match="2025-01"):
        tollwake("audit", *root)


def test_missing_input_exits_with_error_message(tollwake, root, tmp_path):
    with pytest.raises(
        SystemExit, match="No table is published at .*demand_shift_by_zone"
    ):
        tollwake("dashboard", *root)
    with pytest.raises(SystemExit, match="yellow_tripdata"):
        tollwake("refresh", *root, "--source", tmp_path / "mistyped")
    with pytest.raises(SystemExit, match="no query named"):
        tollwake("query", "nonsense", "--data", tmp_path)


def test_queries_are_listed_and_run(tollwake, small_city, tmp_path):
    assert [line.partition(":")[0] for line in tollwake("queries")] == list(
        discover_queries()
    )
    tollwake(
        "query",
        "reject_counts_by_rule",
        "--data",
        small_city,
        "--output",
        tmp_path / "result",
    )
    assert pq.read_table(tmp_path / "result").num_rows == 6 * 7


def test_rerunning_stream_without_new_data_adds_no_rows(tollwake, root, small_city):
    first_output, second_output = (
        tollwake("stream", "silver", "--data", small_city, *root) for _ in range(2)
    )
    assert first_output == second_output != ["silver 0"]


def test_landed_files_feed_batch_stages(tollwake, root, source):
    tollwake("land", *root, "--drop", source[1])
    assert tollwake("transform", *root, "--months", "2025-02") == [
        "read 4 rows, kept 3, rejected 1 (25.0%)"
    ]
    assert "silver: read 6 rows, kept 4, rejected 2 (33.3%)" in tollwake(
        "follow", *root, "--drop", source[1]
    )


def test_late_trips_stay_pending_until_merged(tollwake, root, small_city):
    [before] = tollwake("cutoff", "--data", small_city, *root)
    tollwake("fold", *root)
    [after] = tollwake("cutoff", "--data", small_city, *root)
    assert [line.endswith(" 0 late trips waiting") for line in (before, after)] == [
        False,
        True,
    ]
