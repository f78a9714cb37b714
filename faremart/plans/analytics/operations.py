"""Airline operations metrics derived from offers: hubs, fleets, amenities and timetables."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremart.functions import times
from faremart.functions.numbers import mean, fraction_where
from faremart.operators.ordered import MEDIAN, exact_quantiles
from faremart.operators.skew import join_many_to_one, split_skewed_groups
from faremart.plans.analytics.entities import (
    LEG_KEY,
    ROUTE_KEY,
    dated_flights,
    distinct_legs,
    filter_valid_itinerary_keys,
    offers,
)
from faremart.schemas import ITINERARY_KEY
from faremart.sources.scratch import materialize

CENTIMETRES_PER_INCH = 2.54

_LEGROOM_PATTERN = r"\A(\d+) (?:cm|in)\z"


def hub_layover_profile(layovers: DataFrame) -> DataFrame:
    """Compute layover counts, duration statistics and overnight share per transfer airport."""
    deduplicated = (
        filter_valid_itinerary_keys(layovers)
        .groupBy(*ITINERARY_KEY, "layover_number")
        .agg(
            F.max("layover_airport_id").alias("airport_id"),
            F.max("arrival_city").alias("destination"),
            F.max("layover_duration").alias("minutes"),
            F.max("is_overnight").alias("is_overnight"),
        )
    )
    counts = materialize(
        deduplicated.where("airport_id IS NOT NULL")
        .groupBy("airport_id", "destination", "minutes")
        .agg(F.count("*").alias("waits"), F.count_if("is_overnight").alias("nights"))
    )
    airport_stats = counts.groupBy("airport_id").agg(
        F.sum("waits").alias("layovers"),
        F.count_distinct("destination").alias("destinations"),
        F.expr("sum(double(minutes) * waits)").alias("minutes"),
        F.sum("nights").alias("nights"),
    )
    probabilities = {"median_minutes": MEDIAN, "p90_minutes": Fraction(9, 10)}
    quantiles = exact_quantiles(
        counts, ["airport_id"], "minutes", copies="waits", **probabilities
    )
    return airport_stats.join(quantiles, "airport_id", "left").selectExpr(
        "airport_id",
        "layovers",
        "destinations",
        "minutes / value_count AS avg_minutes",
        *probabilities,
        "nights / layovers AS overnight_share",
    )


def airline_fleet_profile(flights: DataFrame) -> DataFrame:
    """Summarize legs, flight time, delay warnings and legroom per airline and aircraft type."""
    legs = distinct_legs(
        flights, "airplane_type", "flight_duration", "often_delayed", "legroom"
    )
    legroom_value = F.regexp_extract("legroom", _LEGROOM_PATTERN, 1).try_cast("double")
    cm_per_unit = F.when(
        F.col("legroom").endswith("in"), CENTIMETRES_PER_INCH
    ).otherwise(1.0)
    return legs.groupBy("airline", F.upper("airplane_type").alias("airplane_type")).agg(
        F.count("*").alias("legs"),
        F.avg("flight_duration").alias("avg_minutes"),
        fraction_where("often_delayed").alias("delayed_share"),
        F.avg(legroom_value * cm_per_unit).alias("avg_legroom_cm"),
    )


def airline_carbon_rating(flights: DataFrame) -> DataFrame:
    """Compare offer emissions with the typical emissions of their routes, per first-leg airline.

    A `carbon_index` below 1 means lower emissions than typical, regardless of route length.
    """
    valid_offers = offers(flights).where(
        "airline IS NOT NULL AND co2 > 0 AND typical_co2 > 0"
    )
    return valid_offers.groupBy(F.upper("airline").alias("airline")).agg(
        F.count("*").alias("offers"),
        mean("co2").alias("avg_co2"),
        (mean("co2") / mean("typical_co2")).alias("carbon_index"),
        fraction_where(F.col("co2") < F.col("typical_co2")).alias("greener_share"),
    )


def amenity_prevalence(flights: DataFrame) -> DataFrame:
    """Compute the number and share of each airline's legs that list each amenity."""
    counts = materialize(
        _leg_amenities(flights)
        .where("airline IS NOT NULL")
        .groupBy("airline", "amenity")
        .agg(F.count("*").alias("legs"))
    )
    totals = counts.where("amenity = ''").selectExpr("airline", "legs AS all_legs")
    counts_with_totals = join_many_to_one(
        counts.where("amenity != ''"), totals, ["airline"]
    )
    return counts_with_totals.selectExpr(
        "airline", "amenity", "legs", "legs / all_legs AS share"
    )


def _leg_amenities(flights: DataFrame) -> DataFrame:
    """Explode legs into (airline, amenity) rows, adding a '' sentinel so every leg is counted.

    Non-skewed legs have few duplicates, so their amenities are collected into one list. Skewed
    legs are exploded and deduplicated instead, to avoid building large lists.
    """

    def explode_amenities(entries: Column) -> Column:
        cleaned = F.transform(
            F.coalesce(entries, F.array()), lambda text: F.lower(F.trim(text))
        )
        return F.explode(F.array_union(cleaned, F.array(F.lit("")))).alias("amenity")

    non_skewed, skewed = split_skewed_groups(
        filter_valid_itinerary_keys(flights), LEG_KEY
    )
    legs = non_skewed.groupBy(*LEG_KEY).agg(
        F.upper(F.max("airline")).alias("airline"),
        F.collect_list("extensions").alias("lists"),
    )
    amenities = legs.select("airline", explode_amenities(F.flatten("lists")))
    if skewed is None:
        return amenities
    exploded = skewed.select(
        *LEG_KEY, explode_amenities(F.col("extensions"))
    ).distinct()
    return amenities.unionByName(
        join_many_to_one(exploded, distinct_legs(skewed), LEG_KEY).drop(*LEG_KEY)
    )


def flight_timetable(flights: DataFrame) -> DataFrame:
    """Return the operating days and most common departure time per flight number and route."""
    day = F.to_date("departure")
    minute = times.minute_of_day("departure")
    mode = F.mode(minute, deterministic=True)
    # Set sizes are bounded by the possible dates, weekdays and minutes, not by the row count.
    return (
        dated_flights(flights)
        .groupBy("flight_number", *ROUTE_KEY)
        .agg(
            F.size(F.collect_set(day)).cast("bigint").alias("days_seen"),
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
            F.sort_array(F.collect_set(F.weekday(day) + 1)).alias("weekdays"),
            F.format_string("%02d:%02d", F.floor(mode / 60), mode % 60).alias(
                "usual_departure"
            ),
            F.size(F.collect_set(minute)).cast("bigint").alias("departure_times"),
        )
    )
