"""Shared entity definitions for the analytics queries.

The cleansed zone contains duplicates, because searches are delivered and cleansed more than once.
Most entities here deduplicate by key, taking the maximum non-null value of each column.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremart.operators.skew import join_many_to_one, apply_within_groups
from faremart.schemas import ITINERARY_KEY

ROUTE_KEY = ("origin", "destination")
LEG_KEY = (*ITINERARY_KEY, "leg_number")
TRIP_KEY = ("departure_id", "arrival_id", "outbound_date", "return_date")

# Maps each offer column to its source column on the first leg.
_OFFER_COLUMNS = {
    "origin": "departure_airport_id",
    "destination": "arrival_city",
    "departure": "departure_datetime",
    "seen_ts": "search_timestamp",
    "price": "price_euros",
    "duration_min": "total_itinerary_duration",
    "co2": "carbon_emissions",
    "typical_co2": "typical_carbon_emissions",
    "airline": "airline",
    "cabin": "travel_class",
    "trip_type": "trip_type",
}


def filter_valid_itinerary_keys(df: DataFrame) -> DataFrame:
    """Keep rows whose itinerary key columns are all non-null."""
    return df.where("search_id IS NOT NULL AND departure_token IS NOT NULL")


def aggregate_per_search(
    flights: DataFrame, agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run a multi-step aggregation per search on rows with valid keys, using a single shuffle."""
    return apply_within_groups(
        filter_valid_itinerary_keys(flights), ["search_id"], agg_fn
    )


def offers(flights: DataFrame) -> DataFrame:
    """Return one row per valid itinerary key, built from first-leg rows only."""
    first_legs = filter_valid_itinerary_keys(flights).where("leg_number = 0")
    agg_exprs = [F.max(column).alias(name) for name, column in _OFFER_COLUMNS.items()]
    return first_legs.groupBy(*ITINERARY_KEY).agg(*agg_exprs)


def offers_with_stops(flights: DataFrame) -> DataFrame:
    """Return `offers` plus the `is_best` flag and `stops`, which requires reading all legs."""
    is_first_leg = F.col("leg_number") == 0
    columns = {name: F.col(column) for name, column in _OFFER_COLUMNS.items()}
    columns["is_best"] = F.col("flight_type") == "best"
    itineraries = (
        filter_valid_itinerary_keys(flights)
        .groupBy(*ITINERARY_KEY)
        .agg(
            *[
                F.max(F.when(is_first_leg, column)).alias(name)
                for name, column in columns.items()
            ],
            F.max("leg_number").alias("stops"),
            F.bool_or(is_first_leg).alias("has_first_leg"),
        )
    )
    return itineraries.where("has_first_leg").drop("has_first_leg")


def filter_priced_offers(offers_df: DataFrame) -> DataFrame:
    """Keep offers with a non-null origin and a positive price."""
    return offers_df.where("origin IS NOT NULL AND price > 0")


def lead_days() -> Column:
    """Return the number of calendar days from an offer's search date to its departure."""
    return F.datediff(F.to_date("departure"), F.to_date("seen_ts"))


def select_price_quotes(flights: DataFrame) -> DataFrame:
    """Select the offer columns from first-leg rows with a positive price, keeping duplicates."""
    first_legs = flights.where("leg_number = 0 AND price_euros > 0")
    return first_legs.select(
        *[F.col(c).alias(name) for name, c in _OFFER_COLUMNS.items()]
    )


def distinct_legs(flights: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate legs that have a valid itinerary key and uppercase their airline."""
    agg_exprs = [F.max(name).alias(name) for name in columns]
    airline = F.upper(F.max("airline")).alias("airline")
    return (
        filter_valid_itinerary_keys(flights).groupBy(*LEG_KEY).agg(airline, *agg_exprs)
    )


def dated_flights(flights: DataFrame) -> DataFrame:
    """Return distinct flights by number, route and times, dropping rows with any of these null."""
    legs = flights.selectExpr(
        "flight_number",
        "departure_airport_id AS origin",
        "arrival_airport_id AS destination",
        "departure_datetime AS departure",
        "arrival_datetime AS arrival",
    )
    return legs.dropna().distinct()


def get_search_trips(search_parameters: DataFrame) -> DataFrame:
    """Return the requested route and travel dates for each search."""
    searches = search_parameters.where("search_id IS NOT NULL").groupBy("search_id")
    return searches.agg(*[F.max(name).alias(name) for name in TRIP_KEY])


def with_trips(df: DataFrame, search_parameters: DataFrame) -> DataFrame:
    """Join the trip columns on `search_id`, dropping rows with no matching search."""
    return join_many_to_one(df, get_search_trips(search_parameters), ["search_id"])
