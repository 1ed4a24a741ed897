"""Test the physical plan properties that the jobs need to scale on a large cluster."""

import io
import re
from contextlib import redirect_stdout
from itertools import takewhile

import pytest

from tests.support import assert_same_rows, make_input_df, make_silver_df, trip
from tollwake.functions.frames import broadcast_if_small
from tollwake.models.duration import DurationModel
from tollwake.operators import (
    audits,
    demand,
    fees,
    metrics,
    network,
    revenue,
    series,
    summaries,
    toll_area,
    zones,
)
from tollwake.plans.silver import replace_all, get_silver_table
from tollwake.queries.shared import clean_trips
from tollwake.settings import ROUTE_COUNT
from tollwake.sources.dataset import Dataset

NARROW_OPERATORS = (
    "FileScan",
    "Filter",
    "Project",
    "CollectMetrics",
    "BroadcastHashJoin",
)
AGGREGATES = ("HashAggregate", "ObjectHashAggregate")
END_OF_PLAN = "AdaptiveSparkPlan"

# Operators over silver and the toll zones, each with its expected number of trip scans, including checkpoints. An exact
# quantile requires two scans.
OPERATORS = {
    "hourly metrics": (lambda trips, _: metrics.zone_hourly_metrics(trips), 1),
    "zone shift": (
        lambda trips, _: metrics.compute_zone_shift(metrics.count_daily_trips(trips)),
        1,
    ),
    "fee summary": (lambda trips, _: metrics.monthly_fee_summary(trips), 1),
    "change points": (
        lambda trips, _: series.detect_change_points(metrics.count_daily_trips(trips)),
        1,
    ),
    "repeated rides": (lambda trips, _: audits.find_duplicate_rides(trips), 2),
    "flow rank": (lambda trips, _: network.flow_rank(trips), 1),
    "travel times": (lambda trips, _: network.compute_travel_times(trips), 2),
    "quantile sketches": (lambda trips, _: summaries.estimate_trip_quantiles(trips), 1),
    "route shift": (lambda trips, _: demand.compute_route_shift(trips), 2),
    "zone economics": (lambda trips, _: revenue.compute_zone_economics(trips), 2),
    "fare outliers": (lambda trips, _: audits.fare_outliers(trips), 3),
    "sample": (lambda trips, _: summaries.draw_stratified_sample(trips), 2),
    "crossing flows": (fees.crossing_flows, 1),
    "trips in progress": (series.trips_in_progress, 1),
    "hours of the week": (toll_area.shift_by_hour_of_week, 1),
    "placebo dates": (toll_area.difference_in_differences, 1),
    "median speeds": (toll_area.speed_by_hour, 2),
}


@pytest.fixture(scope="module")
def silver(spark, small_city, tmp_path_factory):
    table = get_silver_table(spark, str(tmp_path_factory.mktemp("silver")))
    replace_all(Dataset(spark, small_city).raw_trips(), table)
    return table.read()


def explain_plan(df, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def paths_from_trip_scans(plan: str) -> list[list[str]]:
    """Return the operator path from each trip scan to the root of the plan."""
    paths, ancestors = [], []
    for line in plan.splitlines()[1:]:
        node = line.lstrip(" :+-")
        ancestors[(len(line) - len(node)) // 3 :] = [node]
        if node.startswith("FileScan") and "pickup_year_month" in node:
            paths.append(ancestors[::-1])
    return paths


@pytest.fixture
def all_plans(silver, monkeypatch):
    """Return a function that concatenates the recorded checkpoint plans and a DataFrame's own plan."""
    plans = []
    original_checkpoint = type(silver).checkpoint

    def checkpoint_spy(df):
        plans.append(explain_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(type(silver), "checkpoint", checkpoint_spy)
    return lambda df: "".join([*plans, explain_plan(df)])


def test_duplicate_detection_shuffles_all_trips_only_once(silver, all_plans):
    count_path, fetch_path = paths_from_trip_scans(
        all_plans(audits.find_duplicate_rides(silver))
    )
    assert sum(node.startswith("Exchange") for node in count_path) == 1
    assert any(
        "LeftSemi" in node
        for node in takewhile(
            lambda node: node.startswith(NARROW_OPERATORS), fetch_path
        )
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_trips_are_aggregated_before_any_shuffle(
    spark, small_city, silver, all_plans, name
):
    operator, expected_scans = OPERATORS[name]
    plan = all_plans(operator(silver, Dataset(spark, small_city).table("toll_zones")))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    paths = paths_from_trip_scans(plan)
    assert len(paths) == expected_scans
    for path in paths:
        first_non_narrow_node = next(
            node for node in path if not node.startswith(NARROW_OPERATORS)
        )
        assert first_non_narrow_node.startswith((*AGGREGATES, END_OF_PLAN))


def test_cleaning_pushes_down_predicates_and_does_not_shuffle(spark, small_city):
    plan = explain_plan(
        clean_trips(spark, small_city).select("pickup_date"), "formatted"
    )
    assert "Exchange" not in plan
    assert (
        plan.count("GreaterThan(fare_amount,0.0)")
        == plan.count("LessThanOrEqual(PULocationID,263)")
        == 2
    )
    assert "tip_amount" not in plan


def test_fee_summary_skips_pre_toll_raw_files(spark, small_city):
    plan = explain_plan(
        metrics.monthly_fee_summary(clean_trips(spark, small_city)), "formatted"
    )
    assert plan.count("GreaterThanOrEqual(source_month,2025-01)") == 2


def test_silver_scan_prunes_partitions_and_columns(silver):
    plan = explain_plan(
        metrics.count_daily_trips(silver.filter("pickup_year_month = '2025-02'")),
        "formatted",
    )
    assert re.search(r"PartitionFilters: .*pickup_year_month#\d+ = 2025-02", plan)
    assert (
        "ReadSchema: struct<pickup_zone_id:bigint,pickup_date:date,is_post_congestion_pricing:boolean>"
        in plan
    )


def test_duration_scoring_does_not_shuffle(silver):
    assert not re.search(
        r"\bExchange", explain_plan(DurationModel.fit(silver).predict(silver))
    )


@pytest.mark.parametrize(
    ("most_rows", "join"),
    [(ROUTE_COUNT, "BroadcastHashJoin"), (10**9, "SortMergeJoin")],
)
def test_broadcasts_only_within_row_threshold(spark, most_rows, join):
    right_df = spark.range(10**10).filter(f"id < {most_rows}")
    assert join in explain_plan(
        spark.range(10**10).join(broadcast_if_small(right_df, most_rows), "id")
    )


def test_duplicate_toll_zones_do_not_fan_out_trips(spark):
    toll_zones = make_input_df(
        spark, "toll_zones", [(zone, "full") for zone in range(100, 5000)] * 2
    )
    flagged = zones.with_toll_endpoint_flags(
        make_silver_df(spark, [trip(origin=1, to=100)]), toll_zones
    )
    assert_same_rows(flagged.select("starts_inside", "ends_inside"), [(False, True)])
