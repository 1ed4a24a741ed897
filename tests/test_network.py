"""Test the zone network operators against independent reference algorithms."""

import heapq
from collections import defaultdict
from itertools import combinations, permutations

import numpy as np
import pandas as pd

from tests.support import (
    assert_same_rows,
    clean_trips_in_pandas,
    make_input_df,
    collect_rows,
    run_sql,
    make_silver_df,
    trip,
)
from tollwake.operators.network import detect_zone_communities, compute_travel_times
from tollwake.queries.network import (
    zone_flow_communities,
    zone_flow_rank,
    zone_travel_time_matrix,
)


def flow_matrix(trips: pd.DataFrame) -> pd.DataFrame:
    zones = np.union1d(trips.pickup_zone_id, trips.dropoff_zone_id)
    return pd.crosstab(trips.pickup_zone_id, trips.dropoff_zone_id).reindex(
        index=zones, columns=zones, fill_value=0
    )


def test_flow_rank_matches_pagerank_stationary_distribution(spark, any_city):
    expected = []
    for tolled, trips in clean_trips_in_pandas(any_city).groupby("tolled"):
        flows = flow_matrix(trips)
        uniform_prob = 1 / len(flows)
        transition_matrix = (
            0.85 * flows.div(flows.sum(axis=1), axis=0) + 0.15 * uniform_prob
        ).fillna(uniform_prob)
        pagerank = np.linalg.matrix_power(transition_matrix, 512)[0]
        expected += [
            (tolled, *row)
            for row in zip(
                flows.index, flows.sum(axis=1), flows.sum(), pagerank, strict=True
            )
        ]
    assert_same_rows(zone_flow_rank(spark, any_city), expected)


def dijkstra(
    graph: dict[int, dict[int, float]], origin: int
) -> dict[int, tuple[float, int]]:
    shortest_paths, frontier = {}, [(0.0, 0, origin)]
    while frontier:
        seconds, legs, zone = heapq.heappop(frontier)
        if zone not in shortest_paths:
            shortest_paths[zone] = seconds, legs
            for neighbour, cost in graph.get(zone, {}).items():
                heapq.heappush(frontier, (seconds + cost, legs + 1, neighbour))
    del shortest_paths[origin]
    return shortest_paths


def test_travel_times_are_shortest_paths(spark, any_city):
    expected = []
    for tolled, trips in clean_trips_in_pandas(any_city).groupby("tolled"):
        graph = defaultdict(dict)
        routes = trips.groupby(["pickup_zone_id", "dropoff_zone_id"]).seconds.agg(
            ["count", "median"]
        )
        for (origin, dest), cost in routes[routes["count"] >= 3]["median"].items():
            graph[origin][dest] = cost
        for origin in graph:
            paths = dijkstra(graph, origin)
            expected += [
                (tolled, origin, dest, *path_cost, graph[origin].get(dest))
                for dest, path_cost in paths.items()
            ]
    assert_same_rows(zone_travel_time_matrix(spark, any_city), expected)


def test_shortest_path_ties_are_broken_by_fewest_legs(spark):
    edges = [(1, 2, 100), (2, 3, 100), (1, 3, 200), (3, 4, 50), (1, 4, 300)]
    rows = [
        trip(origin=origin, to=dest, seconds=seconds) for origin, dest, seconds in edges
    ] * 3
    rows += [trip(origin=1, to=5)] * 2
    from_zone_1 = compute_travel_times(make_silver_df(spark, rows)).where(
        "from_zone_id = 1"
    )
    actual = collect_rows(
        from_zone_1, "to_zone_id", "best_seconds", "legs", "direct_seconds"
    )
    assert actual == [(2, 100.0, 1, 100.0), (3, 200.0, 1, 200.0), (4, 250.0, 2, 300.0)]


def test_no_node_move_or_community_merge_improves_modularity(spark, any_city):
    flows = flow_matrix(
        clean_trips_in_pandas(any_city).query("pickup_zone_id != dropoff_zone_id")
    )
    weights = (flows + flows.T).to_numpy()
    actual = (
        zone_flow_communities(spark, any_city)
        .toArrow()
        .to_pandas()
        .sort_values("zone_id")
    )
    toll_zones = run_sql(any_city, "FROM toll_zones")["zone_id"].to_pylist()
    assert list(actual.zone_id) == list(flows.index)
    assert list(actual.link_trips) == list(weights.sum(axis=1))
    assert list(actual.in_toll_area) == list(flows.index.isin(toll_zones))
    assert list(actual.community_id) == list(
        actual.groupby("community_id").zone_id.transform("min")
    )

    membership = actual.community_id.to_numpy()
    total_weight = weights.sum()
    strengths = weights.sum(axis=1)
    sources, targets = weights.nonzero()

    def modularity(labels: np.ndarray) -> float:
        internal_weight = weights[sources, targets] @ (
            labels[sources] == labels[targets]
        )
        return (
            internal_weight / total_weight
            - ((np.bincount(labels, strengths) / total_weight) ** 2).sum()
        )

    moves = [
        np.where(actual.zone_id == zone, label, membership)
        for zone in actual.zone_id
        for label in set(membership)
    ]
    merges = [
        np.where(membership == left, right, membership)
        for left, right in combinations(set(membership), 2)
    ]
    candidates = [*moves, *merges, actual.in_toll_area.to_numpy(int)]
    assert max(map(modularity, candidates)) <= modularity(membership) + 1e-9


def test_detects_communities_spanning_toll_boundary(spark):
    pairs = [*permutations((1, 2, 3), 2), *permutations((4, 5, 6), 2)] * 5 + [
        (3, 4),
        (7, 7),
    ]
    trips = make_silver_df(
        spark, [trip(origin=origin, to=dest) for origin, dest in pairs]
    )
    communities = detect_zone_communities(
        trips, make_input_df(spark, "toll_zones", [(3, "full"), (4, "full")])
    )
    assert collect_rows(communities, "zone_id", "community_id") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (5, 4),
        (6, 4),
    ]
