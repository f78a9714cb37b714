"""Route pricing analyses by travel date, booking lead time, stops and competition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faremart.functions.numbers import mean
from faremart.operators.ordered import MEDIAN, exact_quantiles
from faremart.operators.skew import join_many_to_one
from faremart.plans.analytics.entities import (
    ROUTE_KEY,
    TRIP_KEY,
    lead_days,
    offers,
    offers_with_stops,
    aggregate_per_search,
    filter_priced_offers,
    with_trips,
)
from faremart.schemas import ITINERARY_KEY
from faremart.sources.scratch import materialize


def route_fare_calendar(flights: DataFrame, search_parameters: DataFrame) -> DataFrame:
    """Compute the all-time minimum and median fare per route and pair of travel dates."""
    fares = (
        offers(flights).where("price > 0").select(*ITINERARY_KEY, "price", "airline")
    )
    fares = materialize(with_trips(fares, search_parameters))
    trip_stats = fares.groupBy(*TRIP_KEY).agg(
        F.count_distinct("search_id").alias("searches"),
        F.min(F.struct("price", *ITINERARY_KEY, "airline")).alias("cheapest"),
    )
    medians = exact_quantiles(fares, TRIP_KEY, "price", median_price=MEDIAN)
    return join_many_to_one(trip_stats, medians, TRIP_KEY).selectExpr(
        *TRIP_KEY,
        "searches",
        "value_count AS offers",
        "cheapest.price AS min_price",
        "median_price",
        "cheapest.search_id AS cheapest_search_id",
        "cheapest.airline AS cheapest_airline",
    )


def booking_lead_time_curve(flights: DataFrame) -> DataFrame:
    """Compute the mean fare and price index per destination and lead time in whole weeks.

    The index normalizes each fare by its route's mean, so that a week with more long-haul
    origins doesn't appear more expensive.
    """
    weekly_totals = (
        filter_priced_offers(offers(flights))
        .where(lead_days() >= 0)
        .groupBy(*ROUTE_KEY, F.floor(lead_days() / 7).cast("int").alias("lead_weeks"))
        .agg(
            F.count("*").alias("offers"),
            F.sum("price").cast("double").alias("price_sum"),
        )
    )
    route_window = Window.partitionBy(*ROUTE_KEY)
    route_mean = F.sum("price_sum").over(route_window) / F.sum("offers").over(
        route_window
    )
    return (
        weekly_totals.withColumn("index_sum", F.col("price_sum") / route_mean)
        .groupBy("destination", "lead_weeks")
        .agg(
            F.sum("offers").alias("offers"),
            (F.sum("price_sum") / F.sum("offers")).alias("avg_price"),
            (F.sum("index_sum") / F.sum("offers")).alias("price_index"),
        )
    )


def direct_flight_premium(flights: DataFrame) -> DataFrame:
    """Compare each search's cheapest non-stop and connecting offers, aggregated by route."""
    return (
        _cheapest_direct_and_connecting(flights)
        .groupBy(*ROUTE_KEY)
        .agg(
            F.count("*").alias("searches"),
            mean("direct.price").alias("avg_direct_price"),
            mean("connecting.price").alias("avg_connecting_price"),
            F.expr("avg(connecting.duration_min - direct.duration_min)").alias(
                "avg_minutes_saved"
            ),
            F.expr("count_if(direct.price < connecting.price)").alias("direct_cheaper"),
        )
    )


def _cheapest_direct_and_connecting(flights: DataFrame) -> DataFrame:
    """Return the cheapest non-stop and connecting offers per search and route that has both."""

    def cheapest_where(condition: Column) -> Column:
        return F.min(F.when(condition, F.struct("price", "duration_min")))

    return (
        filter_priced_offers(offers_with_stops(flights))
        .where("duration_min > 0")
        .groupBy("search_id", *ROUTE_KEY)
        .agg(
            cheapest_where(F.col("stops") == 0).alias("direct"),
            cheapest_where(F.col("stops") > 0).alias("connecting"),
        )
        .dropna(subset=["direct", "connecting"])
    )


def _airline_offer_stats(flights: DataFrame) -> DataFrame:
    """Count offers per search, route and airline, and flag the cheapest airline, including ties."""
    min_price = F.min("price").over(Window.partitionBy("search_id", *ROUTE_KEY))
    return (
        filter_priced_offers(offers(flights))
        .where("airline IS NOT NULL")
        .groupBy("search_id", *ROUTE_KEY, F.upper("airline").alias("airline"))
        .agg(F.count("*").alias("offers"), F.min("price").alias("price"))
        .withColumn("is_cheapest", F.col("price") == min_price)
    )


def route_airline_share(flights: DataFrame) -> DataFrame:
    """Compute each airline's offer share, how often it is cheapest, and route concentration (HHI).

    Both windows run on data already aggregated to one row per route and airline.
    """
    airlines = (
        aggregate_per_search(flights, _airline_offer_stats)
        .groupBy(*ROUTE_KEY, "airline")
        .agg(
            F.sum("offers").alias("offers"),
            F.count_if("is_cheapest").alias("cheapest_searches"),
        )
    )
    route_window = Window.partitionBy(*ROUTE_KEY)
    return airlines.withColumn(
        "share", F.col("offers") / F.sum("offers").over(route_window)
    ).select(
        *ROUTE_KEY,
        "airline",
        "offers",
        "share",
        "cheapest_searches",
        F.sum(F.col("share") ** 2).over(route_window).alias("concentration"),
    )
