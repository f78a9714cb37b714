"""Tests for self-transfer connection counts, using synthetic flight schedules."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import product

import pytest

from faremart.plans.analytics.connections import self_transfer_connections
from tests.builders import parse_ts, leg, table
from tests.comparing import assert_same_rows, rows_of

MINUTE = timedelta(minutes=1)


def collect_connections(spark, flights, *window):
    legs = [
        leg(
            route=route,
            flight_number=flight_number,
            departure_datetime=departure,
            arrival_datetime=arrival,
        )
        for flight_number, route, departure, arrival in flights
    ]
    return rows_of(self_transfer_connections(table(spark, "flights", legs), *window))


def brute_force_connections(flights, min_wait, max_wait):
    connections_by_path = defaultdict(list)
    for (_, inbound, in_departure, in_arrival), (
        _,
        outbound,
        out_departure,
        _,
    ) in product(set(flights), repeat=2):
        (origin, hub), (out_origin, destination) = inbound.split("-"), outbound.split(
            "-"
        )
        wait = (out_departure - in_arrival) / MINUTE
        if hub == out_origin and origin != destination and min_wait <= wait <= max_wait:
            connections_by_path[origin, hub, destination].append(
                (in_departure.date(), int(wait))
            )
    return [
        (
            *path,
            len(pairs),
            len({day for day, _ in pairs}),
            min(wait for _, wait in pairs),
        )
        for path, pairs in connections_by_path.items()
    ]


@pytest.mark.usefixtures("any_group_size")
@pytest.mark.parametrize("window", [(60, 360), (0, 1500)])
def test_skewed_hub_connections_match_brute_force(spark, window):
    rng, flights = random.Random(3), []
    airports = ["HUB", "HUB", "HUB", "AAA", "BBB", "CCC", "DDD"]
    for _ in range(400):
        departure = parse_ts("1969-12-30") + 30 * MINUTE * rng.randrange(200)
        arrival = departure + 30 * MINUTE * rng.choice([-3, 2, 5, 9, 100])
        route = "-".join(rng.choices(airports, k=2))
        flights += [
            (flight_number, route, departure, arrival)
            for flight_number in rng.choices("xy", k=2)
        ]
    assert_same_rows(
        collect_connections(spark, flights, *window),
        brute_force_connections(flights, *window),
    )


def test_window_bounds_are_inclusive_at_microsecond_precision(spark):
    arrival = parse_ts("2999-12-31 23:00")
    microsecond = timedelta(microseconds=1)
    waits = {
        "A": 60 * MINUTE - microsecond,
        "B": 60 * MINUTE,
        "C": 360 * MINUTE,
        "D": 360 * MINUTE + microsecond,
    }
    flights = [
        ("out", f"HUB-{code}", arrival + wait, arrival) for code, wait in waits.items()
    ]
    assert_same_rows(
        collect_connections(spark, [("in", "CDG-HUB", arrival, arrival), *flights]),
        [("CDG", "HUB", "B", 1, 1, 60), ("CDG", "HUB", "C", 1, 1, 360)],
    )
