"""Tests comparing the graph algorithms and network analyses with reference implementations."""

import heapq
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest

from faremart.operators import graph
from faremart.plans.analytics import network, queries
from faremart.sql_text import load_sql
from tests.builders import parse_ts, make_df, leg, table
from tests.comparing import assert_same_rows, rows_of, fetch_sql_rows


@pytest.fixture(params=["small_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def reference_pagerank(weights):
    nodes = sorted({node for edge in weights for node in edge})
    adjacency = np.array(
        [[weights.get((src, dst), 0) for dst in nodes] for src in nodes]
    )
    out_weights = adjacency.sum(axis=1, keepdims=True)
    n = len(nodes)
    transitions = np.where(
        out_weights > 0, adjacency / np.maximum(out_weights, 1), 1 / n
    )
    scores = np.linalg.solve(np.eye(n) - 0.85 * transitions.T, np.full(n, 0.15 / n))
    return list(zip(nodes, out_weights.ravel().tolist(), scores.tolist(), strict=True))


def test_airport_pagerank_matches_exact_solution(spark, data_dir):
    flights = fetch_sql_rows(data_dir, load_sql("dated_flights"))
    weights = Counter((src, dst) for _, src, dst, _, _ in flights if src != dst)
    ranks = rows_of(queries.airport_pagerank(spark, data_dir))
    assert_same_rows(ranks, reference_pagerank(weights), tolerance=1e-7)


@pytest.mark.parametrize(
    "weights",
    [{(0, leaf): leaf for leaf in range(1, 30)}, {(0, 1): 1, (1, 2): 1, (2, 1): 1}],
    ids=["mostly dead ends", "swinging cycle"],
)
def test_pagerank_converges_with_dangling_nodes_or_periodic_cycles(spark, weights):
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges = make_df(spark, "source int, target int, weight bigint", rows)
    assert_same_rows(
        rows_of(graph.pagerank(edges)), reference_pagerank(weights), tolerance=1e-7
    )


def test_cheapest_ticket_chains_match_dijkstra(spark, data_dir):
    median_fares_sql = f"""
        SELECT origin, destination, quantile_disc(price, 0.5) FROM ({load_sql("first_leg_offers")})
        WHERE origin <> destination AND destination <> 'unknown' AND price > 0 GROUP BY ALL
    """
    fares = defaultdict(dict)
    for origin, destination, price in fetch_sql_rows(data_dir, median_fares_sql):
        fares[origin][destination] = price
    expected = []
    for origin in list(fares):
        visited, heap = set(), [(0, 0, origin)]
        while heap:
            cost, hops, airport = heapq.heappop(heap)
            if airport not in visited:
                visited.add(airport)
                expected.append(
                    (origin, airport, cost, hops, fares[origin].get(airport))
                )
                for next_airport, price in fares[airport].items():
                    heapq.heappush(heap, (cost + price, hops + 1, next_airport))
    chains = rows_of(queries.cheapest_ticket_chains(spark, data_dir))
    assert_same_rows(chains, [row for row in expected if row[0] != row[1]])


def test_shortest_paths_break_cost_ties_by_hop_count(spark):
    chain = [(node, node + 1, 1) for node in range(6)]
    shortcuts = [(0, 2, 2), (0, 6, 7), (3, 3, 1)]
    edges = make_df(spark, "source int, target int, cost bigint", [*chain, *shortcuts])
    paths = graph.all_pairs_shortest_paths(edges).where(
        "source = 0 AND target IN (2, 6)"
    )
    assert_same_rows(rows_of(paths), [(0, 2, 2, 1), (0, 6, 6, 5)])


def test_earliest_arrivals_match_breadth_first_search(spark, data_dir):
    unvisited = {
        flight[1:] for flight in fetch_sql_rows(data_dir, load_sql("dated_flights"))
    }
    frontier = {
        f for f in unvisited if f[0] == "CDG" and f[2] >= parse_ts("2025-10-01")
    }
    arrivals, hops = defaultdict(list), 0
    while frontier:
        unvisited, hops = unvisited - frontier, hops + 1
        for _, airport, _, arrival in frontier:
            arrivals[airport].append((arrival, hops))
        min_layover = timedelta(hours=1)
        frontier = {
            f
            for f in unvisited
            if any(f[2] >= t + min_layover for t, _ in arrivals.get(f[0], []))
        }
    arrivals.pop("CDG", None)
    expected = [
        (code, *map(min, zip(*visits, strict=True)))
        for code, visits in arrivals.items()
    ]
    assert_same_rows(rows_of(queries.earliest_arrival(spark, data_dir)), expected)


def test_local_arrival_before_departure_allows_earlier_connections(spark):
    def build_flight(route, departure, arrival):
        return leg(
            route=route,
            departure_datetime=parse_ts(departure),
            arrival_datetime=parse_ts(arrival),
        )

    flights = [
        build_flight("AKL-HNL", "2025-10-01 09:00", "2025-09-30 19:00"),
        build_flight("HNL-LAX", "2025-09-30 20:00", "2025-10-01 04:00"),
        build_flight("HNL-SFO", "2025-09-30 19:59", "2025-10-01 04:00"),
        build_flight("AKL-LAX", "2025-10-05 09:00", "2025-10-05 01:00"),
    ]
    arrivals = network.earliest_arrival(
        table(spark, "flights", flights), "AKL", parse_ts("2025-10-01")
    )
    expected = [
        ("HNL", parse_ts("2025-09-30 19:00"), 1),
        ("LAX", parse_ts("2025-10-01 04:00"), 1),
    ]
    assert_same_rows(rows_of(arrivals), expected)


def test_partner_groups_match_disjoint_set_reference(spark, data_dir):
    legs = {
        row[:3]: row[3] for row in fetch_sql_rows(data_dir, load_sql("distinct_legs"))
    }
    groups = {airline: {airline} for airline in legs.values() if airline is not None}
    partners = defaultdict(set)
    for (search_id, token, leg_number), airline in legs.items():
        next_airline = legs.get((search_id, token, leg_number + 1))
        if None not in (airline, next_airline) and airline != next_airline:
            partners[airline].add(next_airline)
            partners[next_airline].add(airline)
            merged = groups[airline] | groups[next_airline]
            groups |= dict.fromkeys(merged, merged)
    expected = [
        (name, min(group), len(group), len(partners[name]))
        for name, group in groups.items()
    ]
    assert_same_rows(rows_of(queries.airline_partner_groups(spark, data_dir)), expected)


def test_connected_components_converge_on_long_chains(spark):
    nodes = random.Random(5).sample(range(300), 300)
    chains = [nodes[:200], nodes[200:]]
    edges = make_df(
        spark, "source int, target int", [edge for c in chains for edge in pairwise(c)]
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_same_rows(rows_of(graph.connected_components(edges)), expected)
