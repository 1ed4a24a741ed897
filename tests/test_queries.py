"""Compare queries with their reference SQL on typical, edge-case and empty datasets."""

import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, assert_same_rows, collect_rows
from tollwake.plans.lakehouse import Lakehouse
from tollwake.queries.catalog import discover_queries, sql_of
from tollwake.sources.dataset import Dataset
from tollwake.sources.table import MissingTableError

QUERIES = discover_queries()

GOLD_QUERIES = [
    *(name for name in QUERIES if name.startswith("dashboard_")),
    "zone_daily_counts",
    "borough_month_rollup",
]

# Rebuilding selected months is expected to fail on an empty dataset.
EXPECTED_FAILURE = ("silver_rebuild_selected_months", "empty_city")

COMPARISONS = [
    (name, tables)
    for tables in ("city", "awkward_city", "empty_city")
    for name, query in QUERIES.items()
    if sql_of(query) and (name, tables) != EXPECTED_FAILURE
]


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected queries concurrently, since a single query on small tables leaves most cores idle."""

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.obj is test_query_matches_its_sql
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), COMPARISONS)
def test_query_matches_its_sql(results, request, name, tables):
    assert_matches_sql(
        results[name, tables].result(),
        request.getfixturevalue(tables),
        sql_of(QUERIES[name]),
    )


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if not sql_of(query)]
)
def test_estimate_returns_no_rows_for_empty_input(spark, empty_city, name):
    assert QUERIES[name](spark, empty_city).collect() == []


@pytest.fixture(scope="module")
def built_lakehouse(spark, awkward_city, tmp_path_factory) -> str:
    lakehouse = Lakehouse(spark, str(tmp_path_factory.mktemp("lake")))
    lakehouse.refresh(Dataset(spark, awkward_city).publication())
    shutil.copy(f"{awkward_city}/toll_zones.parquet", lakehouse.root)
    return lakehouse.root


@pytest.mark.parametrize(
    "name",
    [
        "demand_shift_by_route",
        "fee_burden_by_zone",
        "toll_crossing_flows",
        "reject_counts_by_rule",
    ],
)
def test_lakehouse_query_matches_sql_on_source_data(
    spark, built_lakehouse, awkward_city, name
):
    assert_matches_sql(
        QUERIES[name](spark, built_lakehouse), awkward_city, sql_of(QUERIES[name])
    )


@pytest.mark.parametrize("name", GOLD_QUERIES)
def test_gold_query_does_not_scan_trips_and_requires_gold_tables(
    spark, built_lakehouse, awkward_city, tmp_path, name
):
    result_df = QUERIES[name](spark, built_lakehouse)
    assert all(
        f"{built_lakehouse}/gold/" in file or "lookup" in file
        for file in result_df.inputFiles()
    )
    assert_matches_sql(result_df, awkward_city, sql_of(QUERIES[name]))

    shutil.copytree(
        built_lakehouse, tmp_path / "lake", ignore=shutil.ignore_patterns("gold")
    )
    with pytest.raises(MissingTableError, match="gold"):
        QUERIES[name](spark, str(tmp_path / "lake"))


def test_dashboard_rankings_and_chart_filter_by_borough(spark, built_lakehouse):
    for name in (
        "dashboard_top_losses",
        "dashboard_top_gains",
        "dashboard_borough_change",
    ):
        assert collect_rows(
            QUERIES[name](spark, built_lakehouse, ["Île"], min_baseline=1), "borough"
        ) == [("Île",)]


def test_lakehouse_sample_matches_source_sample(spark, built_lakehouse, awkward_city):
    sample_query = QUERIES["stratified_trip_sample"]
    assert_same_rows(
        sample_query(spark, built_lakehouse), sample_query(spark, awkward_city)
    )


def test_rebuilding_unpublished_months_raises_missing_table_error(spark, request):
    name, tables = EXPECTED_FAILURE
    with pytest.raises(MissingTableError, match="2024-12"):
        QUERIES[name](spark, request.getfixturevalue(tables))
