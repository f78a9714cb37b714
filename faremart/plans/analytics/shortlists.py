"""Offer shortlists: best value, lowest emissions, Pareto-optimal offers and price outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faremart.functions import times
from faremart.functions.numbers import price_per_minute
from faremart.operators.ordered import MEDIAN, exact_quantiles, top_n_per_group
from faremart.operators.skew import join_many_to_one
from faremart.operators.skyline import pareto_front
from faremart.plans.analytics.entities import (
    ROUTE_KEY,
    offers,
    offers_with_stops,
    filter_priced_offers,
)
from faremart.schemas import FARE, ITINERARY_KEY
from faremart.sources.scratch import materialize


def best_value_per_route(flights: DataFrame, n: int = 3) -> DataFrame:
    """Return the `n` offers with the lowest price per minute, by route and departure month."""
    scored = (
        filter_priced_offers(offers_with_stops(flights))
        .where("departure IS NOT NULL AND duration_min > 0")
        .withColumn("departure_month", times.month_key("departure"))
        .withColumn("eur_per_min", price_per_minute("price", "duration_min"))
    )
    group_keys = [*ROUTE_KEY, "departure_month"]
    best = top_n_per_group(
        scored, group_keys, ["eur_per_min", "stops", "price", *ITINERARY_KEY], n
    )
    return best.select(
        *group_keys,
        "position",
        *ITINERARY_KEY,
        "price",
        "duration_min",
        "stops",
        "eur_per_min",
    )


def greenest_offers_per_route(flights: DataFrame, n: int = 3) -> DataFrame:
    """Return each route's `n` lowest-CO2 offers, with extra cost and CO2 saved vs. its cheapest."""
    valid_offers = filter_priced_offers(offers(flights)).where("co2 > 0")
    valid_offers = materialize(
        valid_offers.select(*ROUTE_KEY, *ITINERARY_KEY, "co2", "price")
    )
    cheapest = valid_offers.groupBy(*ROUTE_KEY).agg(
        F.min(F.struct("price", "co2")).alias("cheapest")
    )
    lowest_co2 = top_n_per_group(
        valid_offers, ROUTE_KEY, ["co2", "price", *ITINERARY_KEY], n
    )
    return lowest_co2.join(cheapest, list(ROUTE_KEY)).select(
        *ROUTE_KEY,
        "position",
        *ITINERARY_KEY,
        "co2",
        "price",
        (F.col("price") - F.col("cheapest.price")).cast(FARE).alias("extra_price"),
        (F.col("cheapest.co2") - F.col("co2")).alias("co2_saved"),
    )


def pareto_offers(flights: DataFrame) -> DataFrame:
    """Return the Pareto-optimal offers on price, duration and CO2 per route and departure date."""
    measures = ("price", "duration_min", "co2")
    valid_offers = (
        filter_priced_offers(offers(flights))
        .where("departure IS NOT NULL AND duration_min > 0 AND co2 > 0")
        .select(
            *ITINERARY_KEY,
            *ROUTE_KEY,
            F.to_date("departure").alias("departure_date"),
            *measures,
        )
    )
    return pareto_front(
        materialize(valid_offers), [*ROUTE_KEY, "departure_date"], measures
    )


def fare_outliers(
    flights: DataFrame, factor: int = 3, min_offers: int = 20
) -> DataFrame:
    """Return offers priced more than `factor` times below or above their route and cabin median."""
    group_keys = [*ROUTE_KEY, "cabin"]
    fares = materialize(
        filter_priced_offers(offers(flights))
        .where("cabin IS NOT NULL")
        .select(*ITINERARY_KEY, *ROUTE_KEY, F.upper("cabin").alias("cabin"), "price")
    )
    medians = exact_quantiles(fares, group_keys, "price", median_price=MEDIAN)
    medians = materialize(
        medians.where(F.col("value_count") >= min_offers).drop("value_count")
    )

    price = F.col("price")
    median = F.col("median_price")
    kind = F.when(price * factor < median, "low").when(price > median * factor, "high")
    return (
        join_many_to_one(fares, medians, group_keys)
        .withColumn("kind", kind)
        .dropna(subset="kind")
    )
