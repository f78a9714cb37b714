"""The three fact tables and the layover bridge table.

`offers` are the staged itineraries with their `itinerary_offer_key`. Dimension lookups never add
or drop rows: values that are missing from a dimension, or match only a closed row, get a null key.
Legs and snapshots get their surrogate keys at write time.

Offers are partitioned by departure month, which reports filter on. The other facts are partitioned
by the month of the cleansing run, which is a column of their staged rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremart.functions import times
from faremart.operators.keys import DerivedKeys, with_lookups
from faremart.operators.skew import join_many_to_one, join_many_to_many
from faremart.plans.warehouse.dimensions import AIRPORT_COLUMNS
from faremart.plans.warehouse.staging import RUN_MONTH
from faremart.schemas import AMOUNT, ITINERARY_KEY

OFFER_KEY = "itinerary_offer_key"
DEPARTURE_MONTH = "departure_month"
# Internal columns stored for later loads, in addition to the declared fact columns.
WORKING_COLUMNS = (*AIRPORT_COLUMNS, DEPARTURE_MONTH, RUN_MONTH)


def _build_key_lookup(dim_df: DataFrame, join_key: Column, key_col: str) -> DataFrame:
    current_df = (
        dim_df.where("is_current") if "is_current" in dim_df.columns else dim_df
    )
    return current_df.select(join_key.alias("match"), F.col(key_col).alias("found"))


def _with_airport_keys(
    df: DataFrame, dim_airport: DataFrame, **id_cols: str
) -> DataFrame:
    lookup_df = _build_key_lookup(dim_airport, F.col("airport_id"), "airport_key")
    return with_lookups(
        df, lookup_df, **{key_col: F.col(id_col) for key_col, id_col in id_cols.items()}
    )


def _with_key_by_name(df: DataFrame, dim_df: DataFrame, name_col: str) -> DataFrame:
    """Add a dimension key by name, ignoring case. `dim_df` must start with its key and name."""
    key_col, dim_name_col = dim_df.columns[:2]
    return with_lookups(
        df,
        _build_key_lookup(dim_df, F.upper(dim_name_col), key_col),
        **{key_col: F.upper(name_col)},
    )


def calendar_keys(departure_col: str, arrival_col: str) -> list[Column]:
    """Derive the departure and arrival date and time keys without a dimension lookup."""
    return [
        times.date_key(departure_col).alias("departure_date_key"),
        times.date_key(arrival_col).alias("arrival_date_key"),
        times.time_key(departure_col).alias("departure_time_key"),
        times.time_key(arrival_col).alias("arrival_time_key"),
    ]


def offer_measures() -> list[Column | str]:
    """Return the offer fact columns that depend only on the staged itinerary."""
    return [
        *calendar_keys("origin_departure_ts", "dest_arrival_ts"),
        "total_itinerary_duration",
        "stops_count",
        F.col("price_eur").cast(AMOUNT).alias("price_eur"),
        "itinerary_price_raw",
        "flight_type",
        "trip_type",
        "offer_created_ts",
    ]


def build_offer_fact(
    offers: DataFrame,
    dim_search: DataFrame,
    dim_airport: DataFrame,
    dim_airline: DataFrame,
    dim_cabin: DataFrame,
) -> DataFrame:
    """Build the offer fact: one row per itinerary, with the airline and cabin of its first leg.

    Each file is sorted by departure date so that date range filters can skip Parquet pages.
    """
    search_lookup_df = _build_key_lookup(dim_search, F.col("search_id"), "search_key")
    keyed_df = with_lookups(offers, search_lookup_df, search_key=F.col("search_id"))
    keyed_df = _with_airport_keys(
        keyed_df,
        dim_airport,
        departure_airport_key="origin_airport_id",
        arrival_airport_key="dest_airport_id",
    )
    keyed_df = _with_key_by_name(keyed_df, dim_airline, "airline_name")
    keyed_df = _with_key_by_name(keyed_df, dim_cabin, "cabin_name")
    return keyed_df.select(
        OFFER_KEY,
        *ITINERARY_KEY,
        "search_key",
        "departure_airport_key",
        "arrival_airport_key",
        "airline_key",
        "cabin_key",
        *offer_measures(),
        *AIRPORT_COLUMNS,
        F.zeroifnull(times.month_key("origin_departure_ts")).alias(DEPARTURE_MONTH),
    ).sortWithinPartitions(DEPARTURE_MONTH, "departure_date_key")


def build_leg_fact(
    legs: DataFrame,
    offer_keys: DerivedKeys,
    dim_aircraft: DataFrame,
    dim_airport: DataFrame,
    dim_airline: DataFrame,
    dim_cabin: DataFrame,
) -> DataFrame:
    """Build the leg fact. Legs without a search id or token have no offer and are dropped.

    The offers were aggregated from these same legs, so offer keys can be added without a shuffle.
    """
    keyed_df = _with_airport_keys(
        offer_keys.add_to(
            legs.where("search_id IS NOT NULL AND departure_token IS NOT NULL")
        ),
        dim_airport,
        departure_airport_key="departure_airport_id",
        arrival_airport_key="arrival_airport_id",
    )
    keyed_df = _with_key_by_name(keyed_df, dim_aircraft, "airplane_type")
    keyed_df = _with_key_by_name(keyed_df, dim_airline, "airline")
    keyed_df = _with_key_by_name(keyed_df, dim_cabin, "travel_class")
    return keyed_df.select(
        OFFER_KEY,
        "leg_number",
        "flight_number",
        "aircraft_key",
        "airline_key",
        "departure_airport_key",
        "arrival_airport_key",
        *calendar_keys("departure_datetime", "arrival_datetime"),
        "cabin_key",
        "flight_duration",
        "often_delayed",
        "legroom",
        "carbon_emissions",
        "typical_carbon_emissions",
        F.col("carbon_difference_percent").alias("carbon_diff_percent"),
        RUN_MONTH,
    )


def build_layover_bridge(
    layovers: DataFrame, offers: DataFrame, dim_airport: DataFrame
) -> DataFrame:
    """Build the offer-to-layover bridge table, dropping layovers with no matching offer."""
    keyed_df = _with_airport_keys(
        layovers, dim_airport, layover_airport_key="layover_airport_id"
    )
    return keyed_df.join(
        offers.select(OFFER_KEY, *ITINERARY_KEY), list(ITINERARY_KEY)
    ).select(
        OFFER_KEY,
        "layover_seq",
        "layover_airport_key",
        "layover_duration",
        "is_overnight",
        RUN_MONTH,
    )


def build_snapshot_fact(observations: DataFrame, offers: DataFrame) -> DataFrame:
    """Build the snapshot fact: one row per price observation and offer of the same search."""
    offers = offers.select("search_id", OFFER_KEY)
    return join_many_to_many(
        offers, _select_snapshot_measures(observations), "search_id"
    ).drop("search_id")


def build_weighted_snapshots(observations: DataFrame, offers: DataFrame) -> DataFrame:
    """Build snapshots without join fan-out: one row per observation, with its offer count as `copies`."""
    by_search = offers.dropna(subset="search_id").groupBy("search_id")
    offer_counts_df = by_search.agg(F.count("*").alias("copies"))
    return join_many_to_one(
        _select_snapshot_measures(observations), offer_counts_df, ["search_id"]
    ).drop("search_id")


def _select_snapshot_measures(observations: DataFrame) -> DataFrame:
    return observations.select(
        "search_id",
        times.date_key("snapshot_ts").alias("snapshot_date_key"),
        times.time_key("snapshot_ts").alias("snapshot_time_key"),
        "price_amount",
        "snapshot_ts",
        "source",
        RUN_MONTH,
    )
