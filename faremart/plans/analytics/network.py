"""Flight network analyses: airport PageRank, ticket chains, earliest arrivals and alliances."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremart.functions import times
from faremart.operators import graph
from faremart.operators.ordered import MEDIAN, exact_quantiles
from faremart.operators.skew import join_many_to_one
from faremart.plans.analytics.connections import MIN_TRANSFER_MINUTES
from faremart.plans.analytics.entities import (
    ROUTE_KEY,
    dated_flights,
    distinct_legs,
    offers,
    aggregate_per_search,
    filter_priced_offers,
)
from faremart.schemas import AMOUNT, ITINERARY_KEY, UNKNOWN_CITY
from faremart.sources.scratch import materialize


def _minutes_after(timestamp_col: str, minutes: int) -> Column:
    return F.timestamp_add("MINUTE", F.lit(minutes), timestamp_col)


def airport_pagerank(flights: DataFrame) -> DataFrame:
    """Compute each airport's PageRank, weighting routes by their number of dated flights."""
    routes = (
        dated_flights(flights)
        .where("origin != destination")
        .groupBy(F.col("origin").alias("source"), F.col("destination").alias("target"))
        .agg(F.count("*").alias("weight"))
    )
    ranks = graph.pagerank(routes)
    return ranks.selectExpr("node AS airport_id", "out_weight AS departures", "score")


def cheapest_ticket_chains(flights: DataFrame) -> DataFrame:
    """Return the cheapest chain of separate tickets and the through fare for each airport pair.

    Each route's edge cost is its median offer price.
    """
    fares = filter_priced_offers(offers(flights)).where(
        F.col("destination") != UNKNOWN_CITY
    )
    tickets = exact_quantiles(fares, ROUTE_KEY, "price", through_price=MEDIAN).drop(
        "value_count"
    )
    edges = tickets.select(
        F.col("origin").alias("source"),
        F.col("destination").alias("target"),
        F.col("through_price").cast(AMOUNT).alias("cost"),
    )
    shortest_paths = graph.all_pairs_shortest_paths(edges).selectExpr(
        "source AS origin",
        "target AS destination",
        "cost AS total_price",
        "hops AS tickets",
    )
    return shortest_paths.join(tickets, list(ROUTE_KEY), "left")


def earliest_arrival(
    flights: DataFrame,
    origin: str,
    start: datetime,
    min_layover: int = MIN_TRANSFER_MINUTES,
) -> DataFrame:
    """Compute the earliest arrival and minimum flight count from `origin` to each airport.

    Iteration n relaxes every flight departing after an arrival improved in iteration n - 1. An
    earlier arrival can make every connection that a later one can, so the state only needs one
    arrival time per airport.
    """
    edges = materialize(dated_flights(flights).drop("flight_number"))
    # Seed the origin with an arrival `min_layover` minutes early to allow a departure at `start`.
    seed = flights.sparkSession.range(1, numPartitions=1).select(
        F.lit(origin).alias("airport_id"),
        F.timestamp_add(
            "MINUTE", F.lit(-min_layover), times.timestamp_literal(start)
        ).alias("landed"),
        F.lit(0).alias("fewest_flights"),
        F.lit(True).alias("improved"),
    )

    def relax_edges(state: DataFrame, hops: int) -> DataFrame:
        frontier = state.where("improved").select(
            F.col("airport_id").alias("origin"),
            _minutes_after("landed", min_layover).alias("ready"),
        )
        candidates = (
            edges.join(frontier, "origin")
            .where("departure >= ready")
            .selectExpr(
                "destination AS airport_id", "arrival", f"{hops} AS fewest_flights"
            )
        )
        best_arrival = F.min("landed")
        new_arrival = F.min("arrival")
        return (
            state.unionByName(candidates, allowMissingColumns=True)
            .groupBy("airport_id")
            .agg(
                F.least(best_arrival, new_arrival).alias("landed"),
                F.min("fewest_flights").alias("fewest_flights"),
                F.coalesce(new_arrival < best_arrival, F.isnull(best_arrival)).alias(
                    "improved"
                ),
            )
        )

    arrivals = graph.iterate_until_converged(seed, relax_edges).where(
        F.col("airport_id") != origin
    )
    return arrivals.selectExpr(
        "airport_id", "landed AS earliest_arrival", "fewest_flights"
    )


def airline_partner_groups(flights: DataFrame) -> DataFrame:
    """Group airlines into connected components, linking those on consecutive legs of an offer."""
    pairs = materialize(
        aggregate_per_search(flights, _airline_pairs_at_stops).distinct()
    )
    airlines = (
        pairs.withColumn("airline", F.explode(F.array("source", "target")))
        .groupBy("airline")
        .agg(F.expr("count_if(source != target)").alias("partners"))
    )
    components = graph.connected_components(pairs).withColumnRenamed("node", "airline")
    members = airlines.join(components, "airline", "left").selectExpr(
        "airline", "coalesce(component, airline) AS group_name", "partners"
    )
    group_sizes = members.groupBy("group_name").agg(F.count("*").alias("group_size"))
    members_with_size = join_many_to_one(members, group_sizes, ["group_name"])
    return members_with_size.select("airline", "group_name", "group_size", "partners")


def _airline_pairs_at_stops(flights: DataFrame) -> DataFrame:
    """Pair the airlines at each stop by exploding every leg to the stops before and after it.

    Itinerary endpoints produce self-pairs, so airlines without partners are also included.
    """
    leg_number = F.col("leg_number").cast("bigint")
    return (
        distinct_legs(flights)
        .where("airline IS NOT NULL")
        .withColumn("stop", F.explode(F.array(leg_number - 1, leg_number)))
        .groupBy(*ITINERARY_KEY, "stop")
        .agg(F.min("airline").alias("source"), F.max("airline").alias("target"))
        .select("source", "target")
    )
