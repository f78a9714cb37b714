"""Itinerary tracking across repeated searches of a trip.

Tokens are not stable across searches, so itineraries are matched by routing: their flight
numbers in leg order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faremart.operators.ordered import with_previous
from faremart.operators.skew import join_many_to_one
from faremart.plans.analytics.entities import (
    LEG_KEY,
    TRIP_KEY,
    aggregate_per_search,
    with_trips,
)
from faremart.schemas import ITINERARY_KEY
from faremart.sources.scratch import materialize

_SEARCH_ORDER = ("seen_ts", "search_id")


def _min_price_per_routing(flights: DataFrame) -> DataFrame:
    """Return the minimum positive price per search and routing, or null if there is none."""
    legs = flights.groupBy(*LEG_KEY).agg(
        F.max("flight_number").alias("flight_number"),
        F.min(F.when(F.col("price_euros") > 0, F.col("price_euros"))).alias("price"),
    )
    # Legs are already deduplicated, so the list has one entry per leg of the routing.
    sorted_legs = F.sort_array(F.collect_list(F.struct("leg_number", "flight_number")))
    itineraries = legs.groupBy(*ITINERARY_KEY).agg(
        F.array_join(sorted_legs["flight_number"], ">").alias("routing"),
        F.bool_and(F.isnotnull("flight_number")).alias("is_complete"),
        F.min("price").alias("price"),
    )
    complete_itineraries = itineraries.where("is_complete")
    return complete_itineraries.groupBy("search_id", "routing").agg(
        F.min("price").alias("price")
    )


def _searches_with_trips(flights: DataFrame, search_parameters: DataFrame) -> DataFrame:
    """Return one row per search with its trip and earliest search timestamp."""
    first_seen = flights.groupBy("search_id").agg(
        F.min("search_timestamp").alias("seen_ts")
    )
    return with_trips(first_seen, search_parameters)


def itinerary_price_changes(
    flights: DataFrame, search_parameters: DataFrame
) -> DataFrame:
    """Detect changes in a routing's price since the previous search of the trip that priced it."""
    prices = aggregate_per_search(flights, _min_price_per_routing).where(
        "price IS NOT NULL"
    )
    observations = join_many_to_one(
        prices, _searches_with_trips(flights, search_parameters), ["search_id"]
    )
    return (
        with_previous(observations, [*TRIP_KEY, "routing"], _SEARCH_ORDER, ["price"])
        .where("price != previous.price")
        .selectExpr(
            "search_id",
            "routing",
            "seen_ts",
            "price",
            "previous.search_id AS previous_search_id",
            "previous.price AS previous_price",
        )
    )


def offer_churn(flights: DataFrame, search_parameters: DataFrame) -> DataFrame:
    """Count each search's routings kept, added and removed since the trip's previous search."""
    routings = materialize(
        aggregate_per_search(flights, _min_price_per_routing).select(
            "search_id", "routing"
        )
    )
    routing_counts = routings.groupBy("search_id").agg(F.count("*").alias("size"))
    searches = routing_counts.join(
        _searches_with_trips(flights, search_parameters), "search_id"
    )
    search_pairs = (
        with_previous(searches, TRIP_KEY, _SEARCH_ORDER, ["size"])
        .where("previous IS NOT NULL")
        .selectExpr(
            "search_id",
            "previous.search_id AS previous_search_id",
            "size",
            "previous.size AS previous_size",
        )
    )
    prev_routings = routings.selectExpr(
        "search_id AS previous_search_id", "routing", "true AS is_kept"
    )
    return (
        routings.join(search_pairs, "search_id")
        .join(prev_routings, ["previous_search_id", "routing"], "left")
        .groupBy(*search_pairs.columns)
        .agg(F.count("is_kept").alias("kept"))
        .selectExpr(
            "search_id",
            "previous_search_id",
            "kept",
            "size - kept AS added",
            "previous_size - kept AS removed",
        )
    )
