"""Graph analysis with zones as nodes and the trips between them as edges.

Only the aggregation to routes scales with trip volume. It yields a matrix of at most ``ROUTE_COUNT``
cells per period. Iterating over that with joins would launch hundreds of near-empty stages, so each
matrix is solved in a single executor task instead.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tollwake.columns import DROPOFF_ZONE, ROUTE_KEY, IS_POST_POLICY, ZONE
from tollwake.functions.solvers import solve_per_group
from tollwake.functions.wallclock import trip_seconds
from tollwake.operators.quantiles import compute_exact_medians
from tollwake.operators.zones import with_toll_endpoint_flags

# Smaller modularity gains are floating-point noise, and accepting them could prevent convergence.
_MIN_MODULARITY_GAIN = 1e-12


def flow_rank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute outbound trips, inbound trips and trip-weighted PageRank per period and zone."""

    def compute_pagerank(routes: pd.DataFrame) -> pd.DataFrame:
        zones, flows = _build_adjacency_matrix(routes, "count", absent=0)
        out_trips = flows.sum(axis=1)
        transition_matrix = flows / np.maximum(out_trips, 1)[:, None]
        # Teleportation is uniform, including from dangling nodes, so it only scales the solution.
        scores = np.linalg.solve(
            np.eye(len(zones)) - damping * transition_matrix.T, np.ones(len(zones))
        )
        return pd.DataFrame(
            {
                IS_POST_POLICY: routes[IS_POST_POLICY].iloc[0],
                "zone_id": zones,
                "out_trips": out_trips,
                "in_trips": flows.sum(axis=0),
                "flow_rank": scores / scores.sum(),
            }
        )

    schema = f"{IS_POST_POLICY} boolean, zone_id bigint, out_trips bigint, in_trips bigint, flow_rank double"
    return solve_per_group(
        trips.groupBy(IS_POST_POLICY, *ROUTE_KEY).count(),
        [IS_POST_POLICY],
        compute_pagerank,
        schema,
    )


def compute_travel_times(trips: DataFrame, min_link_trips: int = 3) -> DataFrame:
    """Compute the shortest-path travel time and number of legs between connected zones, per period.

    An edge requires at least ``min_link_trips`` trips and is weighted by their exact median duration.
    """
    edges = compute_exact_medians(
        _filter_interzone_trips(trips), [IS_POST_POLICY, *ROUTE_KEY], trip_seconds()
    )
    schema = (
        f"{IS_POST_POLICY} boolean, from_zone_id bigint, to_zone_id bigint, "
        "best_seconds double, legs int, direct_seconds double"
    )
    return solve_per_group(
        edges.where(col("trip_count") >= min_link_trips),
        [IS_POST_POLICY],
        _compute_shortest_paths,
        schema,
    )


def _compute_shortest_paths(edges: pd.DataFrame) -> pd.DataFrame:
    """Run Floyd-Warshall on (seconds, legs). Medians are whole or half seconds, so sums and ties are exact."""
    zones, direct_seconds = _build_adjacency_matrix(edges, "median", absent=np.inf)
    seconds = direct_seconds
    legs = np.ones(direct_seconds.shape, dtype=np.int32)
    for via in range(len(zones)):
        seconds_via = seconds[:, [via]] + seconds[[via], :]
        legs_via = legs[:, [via]] + legs[[via], :]
        is_shorter = (seconds_via < seconds) | (
            (seconds_via == seconds) & (legs_via < legs)
        )
        seconds = np.where(is_shorter, seconds_via, seconds)
        legs = np.where(is_shorter, legs_via, legs)
    reachable_pairs = np.nonzero(np.isfinite(seconds) & ~np.eye(len(zones), dtype=bool))
    return pd.DataFrame(
        {
            IS_POST_POLICY: edges[IS_POST_POLICY].iloc[0],
            "from_zone_id": zones[reachable_pairs[0]],
            "to_zone_id": zones[reachable_pairs[1]],
            "best_seconds": seconds[reachable_pairs],
            "legs": legs[reachable_pairs],
            "direct_seconds": np.where(
                np.isfinite(direct_seconds), direct_seconds, np.nan
            )[reachable_pairs],
        }
    )


def detect_zone_communities(trips: DataFrame, toll_zones: DataFrame) -> DataFrame:
    """Detect communities of zones densely connected by trips, each labeled with its lowest zone ID.

    The result is a local maximum of modularity. The search runs once from singleton communities and once from
    the toll boundary split and keeps the better result, so its modularity is never lower than that split's.
    """
    routes = with_toll_endpoint_flags(
        _filter_interzone_trips(trips).groupBy(*ROUTE_KEY).count(), toll_zones
    )
    schema = (
        "zone_id bigint, link_trips bigint, in_toll_area boolean, community_id bigint"
    )
    return solve_per_group(routes, [], _assign_communities, schema)


def _assign_communities(routes: pd.DataFrame) -> pd.DataFrame:
    zones, flows = _build_adjacency_matrix(routes, "count", absent=0)
    weights = flows + flows.T
    in_toll_area = np.isin(
        zones,
        [
            *routes[ZONE][routes["starts_inside"]],
            *routes[DROPOFF_ZONE][routes["ends_inside"]],
        ],
    )
    normalized_weights = weights / weights.sum()
    # Modularity is the sum of this matrix over all pairs of zones in the same community.
    modularity_matrix = normalized_weights - np.outer(
        normalized_weights.sum(axis=1), normalized_weights.sum(axis=1)
    )
    candidates = [
        _optimize_modularity(modularity_matrix, labels)
        for labels in (np.arange(len(zones)), in_toll_area.astype(int))
    ]
    communities = max(
        candidates,
        key=lambda labels: modularity_matrix[labels[:, None] == labels].sum(),
    )
    nodes = pd.DataFrame(
        {
            "zone_id": zones,
            "link_trips": weights.sum(axis=1),
            "in_toll_area": in_toll_area,
        }
    )
    return nodes.assign(
        community_id=nodes["zone_id"].groupby(communities).transform("min")
    )


def _optimize_modularity(
    modularity_matrix: np.ndarray, initial_communities: np.ndarray
) -> np.ndarray:
    """Greedily reassign zones, then merge the best pair of communities, until neither step improves modularity."""
    num_zones = len(initial_communities)
    affinity = modularity_matrix - np.diag(np.diag(modularity_matrix))
    communities = initial_communities.copy()
    while True:
        moved = False
        for zone in range(num_zones):
            community_scores = np.bincount(
                communities, affinity[zone], minlength=num_zones
            )
            if (
                community_scores.max() - community_scores[communities[zone]]
                > _MIN_MODULARITY_GAIN
            ):
                communities[zone], moved = community_scores.argmax(), True
        if moved:
            continue
        labels = np.unique(communities)
        membership = (communities == labels[:, None]).astype(float)
        merge_gains = np.triu(membership @ affinity @ membership.T, k=1)
        if merge_gains.max() <= _MIN_MODULARITY_GAIN:
            return communities
        target, source = np.unravel_index(merge_gains.argmax(), merge_gains.shape)
        communities[communities == labels[source]] = labels[target]


def _filter_interzone_trips(trips: DataFrame) -> DataFrame:
    return trips.where(col(ZONE) != col(DROPOFF_ZONE))


def _build_adjacency_matrix(
    routes: pd.DataFrame, column: str, absent: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted zone IDs and an origin-destination matrix of ``column``, with ``absent`` for missing edges."""
    zones = np.union1d(routes[ZONE], routes[DROPOFF_ZONE])
    matrix = np.full((len(zones), len(zones)), absent, dtype=routes[column].dtype)
    matrix[
        zones.searchsorted(routes[ZONE]), zones.searchsorted(routes[DROPOFF_ZONE])
    ] = routes[column]
    return zones, matrix
