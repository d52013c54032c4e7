"""Tests comparing graph jobs with brute-force reference implementations."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product

import pytest

from fareweather.operators.graph.communities import communities
from fareweather.operators.graph.components import connected_components
from fareweather.plans.network import flows
from tests import brute_force, rows
from tests.compare import assert_rows, create_df
from tests.rows import july, trip, zone


@pytest.fixture(scope="module")
def districts_dir(tmp_path_factory):
    """Graph with three cross-borough communities, a directed path, an isolated pair and a sink."""
    rng = random.Random(2)
    routes = [(None, 1), (3, 3), (30, 31), (31, 30), *pairwise([0, *range(40, 52)])]
    for origin in rng.choices(range(18), k=500):
        neighbour = origin // 6 * 6 + rng.randrange(6)
        routes.append((origin, neighbour if rng.random() < 0.9 else rng.randrange(18)))
    trips = [trip(july(), july(rng.randrange(1, 9) / 4), *route) for route in routes]
    zones = [
        zone(n, "Oak", ["North", "South", None][n % 3])
        for n in (*range(18), 30, 31, 99)
    ]
    tables_dir = tmp_path_factory.mktemp("districts")
    return rows.write_tables(tables_dir, taxi_trips=trips, taxi_zones=zones)


@pytest.fixture(params=["awkward_dir", "districts_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_connected_components_handles_long_chains(spark):
    rng = random.Random(4)
    chain = rng.sample(range(-100, 100), 200)
    random_edges = [
        (rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)
    ]
    edges = [
        *pairwise(chain),
        *random_edges,
        *random_edges,
        (500, 500),
        *((999, n) for n in range(600, 650)),
    ]
    result_df = connected_components(create_df(spark, "src long, dst long", edges))
    assert_rows(result_df, list(brute_force.components(edges).items()))


def test_flow_rank_matches_reference_pagerank(spark, data_dir):
    routes = brute_force.route_counts(rows.read_rows(data_dir, "taxi_trips"))
    pickups, dropoffs = (
        Counter(route[i] for route in routes.elements()) for i in (0, 1)
    )
    result = {
        row.location_id: row for row in flows.zone_flow_rank(spark, data_dir).collect()
    }
    scores = brute_force.pagerank(routes)
    assert {node: row.score for node, row in result.items()} == pytest.approx(
        scores, abs=1e-9
    )
    assert all(
        (row.pickups, row.dropoffs) == (pickups[n], dropoffs[n])
        for n, row in result.items()
    )


def test_fastest_paths_minimise_duration_then_hop_count(spark, data_dir):
    durations = defaultdict(list)
    for row in rows.read_rows(data_dir, "taxi_trips"):
        route, minutes = (
            row["pu_location_id"],
            row["do_location_id"],
        ), brute_force.trip_duration_minutes(row)
        if None not in (*route, minutes) and route[0] != route[1] and minutes >= 1:
            durations[route].append(minutes)
    edge_weights = {
        route: statistics.median_low(values) for route, values in durations.items()
    }
    shortest_paths = brute_force.shortest_paths(edge_weights)
    expected = [
        (*route, *shortest_paths[route], edge_weights.get(route))
        for route in shortest_paths
    ]
    assert_rows(flows.zone_fastest_paths(spark, data_dir), expected)


def test_no_node_move_or_community_merge_improves_modularity(
    spark, data_dir, districts_dir
):
    zones = rows.read_rows(data_dir, "taxi_zones")
    boroughs = {row["location_id"]: row["boro_name"] for row in zones}
    routes = brute_force.route_counts(rows.read_rows(data_dir, "taxi_trips"))
    valid_routes = Counter(
        {
            route: n
            for route, n in routes.items()
            if len(boroughs.keys() & set(route)) == 2
        }
    )
    result = flows.zone_flow_communities(spark, data_dir).collect()
    membership = {row.location_id: row.community_id for row in result}
    modularity = brute_force.modularity(valid_routes, membership)

    assert {row.location_id: row.trips for row in result} == Counter(
        sum(valid_routes.elements(), ())
    )
    assert [row.modularity for row in result] == pytest.approx(
        [modularity] * len(result)
    )
    assert all(membership[label] == label <= node for node, label in membership.items())
    assert modularity >= brute_force.modularity(valid_routes, boroughs)
    labels = set(membership.values())
    for node, label in product(membership, labels):
        assert (
            brute_force.modularity(valid_routes, membership | {node: label})
            <= modularity + 0.001
        )
    for target, source in combinations(labels, 2):
        merged = {
            node: target if label == source else label
            for node, label in membership.items()
        }
        assert brute_force.modularity(valid_routes, merged) <= modularity + 0.001
    if data_dir == districts_dir:
        assert membership == {node: node // 6 * 6 for node in membership}


def test_communities_are_never_worse_than_the_baseline(spark):
    triangles = [(0, 1), (1, 2), (0, 2), (3, 4), (4, 5), (3, 5), (2, 3)]
    edges_df = create_df(
        spark, "src int, dst int, weight int", [(*edge, 1) for edge in triangles]
    )
    baseline = [(node, node // 3 * 3) for node in range(6)]
    # No modularity gain can reach this tolerance, so the search alone would return singletons.
    result_df = communities(
        edges_df, create_df(spark, "node int, community int", baseline), tolerance=5
    )
    assert_rows(result_df.drop("strength"), [(*row, 6 / 7 - 0.5) for row in baseline])
