"""Test the graph algorithms against dense-matrix reference implementations."""

from itertools import combinations, pairwise

import numpy as np
import pytest

from meterhouse import crosscheck
from meterhouse.network import queries
from meterhouse.network.balancing import balanced_matrix
from meterhouse.network.communities import service_areas
from meterhouse.network.pagerank import hub_scores
from meterhouse.network.travel_times import shortest_times
from meterhouse.warehouse.tables import DIM_ZONE, FACT
from tests.support.compare import to_sorted_rows, run_sql
from tests.support.trips import fact, make_df

LEG_SCHEMA = "from_zone_key bigint, to_zone_key bigint, direct_minutes bigint"


def read_routes(data_dir: str) -> list[tuple]:
    statement = crosscheck.expand_sql_references(
        "SELECT pickup_zone_key, dropoff_zone_key FROM ${fact_trip}"
    )
    return to_sorted_rows(run_sql(data_dir, statement))


def make_route_facts(spark, routes: list[tuple]):
    rows = [fact("", pickup_zone_key=src, dropoff_zone_key=dst) for src, dst in routes]
    return make_df(spark, FACT.ddl, rows)


def trip_matrix(routes: list[tuple]) -> tuple[list[int], np.ndarray]:
    zones = sorted({zone for route in routes for zone in route})
    index = {zone: position for position, zone in enumerate(zones)}
    matrix = np.zeros((len(zones), len(zones)))
    for src, dst in routes:
        matrix[index[src], index[dst]] += src != dst
    return zones, matrix


def assert_is_pagerank(result, routes: list[tuple]) -> None:
    zones, trips = trip_matrix(routes)
    n = len(zones)
    out_degrees = trips.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degrees > 0, trips / np.maximum(out_degrees, 1), 1 / n
    )
    fixed_point = np.linalg.solve(
        np.eye(n) - 0.85 * transition_matrix.T, np.full(n, 0.15 / n)
    )
    rows = to_sorted_rows(result)
    assert [row[:3] for row in rows] == list(
        zip(zones, trips.sum(axis=1), trips.sum(axis=0))
    )
    assert np.abs([row[3] for row in rows] - fixed_point).sum() < 1e-9


def assert_locally_optimal_communities(
    result, routes: list[tuple], boroughs: dict[int, str]
) -> None:
    zones, trips = trip_matrix([(src, dst) for src, dst in routes if src != dst])
    adjacency = trips + trips.T
    degrees = adjacency.sum(axis=1)
    modularity_matrix = (
        adjacency - np.outer(degrees, degrees) / degrees.sum()
    ) / degrees.sum()

    def compute_modularity(labels: np.ndarray) -> float:
        return modularity_matrix[labels[:, None] == labels[None, :]].sum()

    rows = to_sorted_rows(result)
    labels = np.array([community for _, _, community, _ in rows])
    modularity = compute_modularity(labels)
    assert [row[:2] for row in rows] == list(zip(zones, degrees))
    assert all(label == zones[list(labels).index(label)] for label in labels)
    assert [row[3] for row in rows] == pytest.approx([modularity] * len(zones))
    assert (
        modularity
        >= max(0, compute_modularity(np.array([boroughs[zone] for zone in zones])))
        - 1e-12
    )

    moves = (
        np.where(np.array(zones) == zone, dst, labels)
        for zone in zones
        for dst in set(labels)
    )
    merges = (
        np.where(labels == src, dst, labels)
        for src, dst in combinations(set(labels), 2)
    )
    assert max(map(compute_modularity, (*moves, *merges))) <= modularity + 0.001 + 1e-12


def test_pagerank_query_matches_reference(spark, data_dir):
    assert_is_pagerank(queries.zone_pagerank(spark, data_dir), read_routes(data_dir))


def test_pagerank_handles_dangling_and_isolated_nodes(spark):
    routes = [(1, 2), (1, 2), (1, 3), (2, 3), (2, 1), (4, 1), (4, 6), (5, 5)]
    assert_is_pagerank(hub_scores(make_route_facts(spark, routes)), routes)


def test_communities_query_is_locally_optimal(spark, data_dir):
    boroughs = dict(
        to_sorted_rows(run_sql(data_dir, "SELECT locationid, borough FROM zone_lookup"))
    )
    assert_locally_optimal_communities(
        queries.zone_communities(spark, data_dir), read_routes(data_dir), boroughs
    )


def test_detects_communities_that_span_boroughs(spark, dimensions):
    routes = [*combinations(range(4), 2), *combinations(range(4, 8), 2), (3, 4)]
    boroughs = {zone: "ab"[zone % 2] for zone in range(8)}
    zones = make_df(spark, DIM_ZONE.ddl, boroughs.items())
    result = service_areas(
        make_route_facts(spark, routes), dimensions._replace(zone=zones)
    ).toArrow()
    assert_locally_optimal_communities(result, routes, boroughs)
    assert [row[2] for row in to_sorted_rows(result)] == [0, 0, 0, 0, 4, 4, 4, 4]


def test_shortest_times_finds_long_paths_and_breaks_ties_by_fewest_legs(spark):
    legs = [(src, dst, 1) for src, dst in pairwise(range(20))] + [
        (0, 2, 2),
        (0, 19, 50),
    ]
    paths = {
        row[:2]: row[2:]
        for row in to_sorted_rows(shortest_times(make_df(spark, LEG_SCHEMA, legs)))
    }
    assert set(paths) == set(combinations(range(20), 2))
    assert (paths[0, 2], paths[0, 19], paths[1, 19]) == (
        (2, 1, 2),
        (19, 18, 50),
        (18, 18, None),
    )


def test_results_are_empty_without_edges_or_prior_month(spark, dimensions):
    assert hub_scores(make_route_facts(spark, [])).count() == 0
    assert service_areas(make_route_facts(spark, [(1, 1)]), dimensions).count() == 0
    assert shortest_times(make_df(spark, LEG_SCHEMA, [])).count() == 0
    assert balanced_matrix(make_route_facts(spark, [(1, 2)]), passes=1).count() == 0
