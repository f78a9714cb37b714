"""Named analytics queries over the cleansed tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from faremart.plans.analytics import (
    connections,
    dashboards,
    history,
    markets,
    network,
    operations,
    shortlists,
    summaries,
    tracking,
)
from faremart.plans.warehouse import dimensions, facts
from faremart.plans.warehouse.resolve import resolve_offers
from faremart.plans.warehouse.staging import Staging
from faremart.sources.scratch import scratch_folder
from faremart.sources.table_set import TableSet
from faremart.sources.tables import read_table, read_tables


def _read_offer_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return Staging.over(spark, data_dir).itineraries().select(*facts.offer_measures())


def fare_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate offers by destination, airline and cabin, including all subtotals."""
    columns = [
        "search_id",
        "dest_id",
        "airline_name",
        "cabin_name",
        "stops_count",
        "price_eur",
    ]
    return dashboards.fare_rollup(
        resolve_offers(read_table(spark, data_dir, "flights"), columns)
    )


def departure_slot_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fares by quarter, weekday and hour of departure."""
    dim_date = dimensions.build_dim_date(spark)
    dim_time = dimensions.build_dim_time(spark)
    return dashboards.departure_slot_fares(
        _read_offer_measures(spark, data_dir), dim_date, dim_time
    )


def departure_day_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full date dimension with departure counts and fares per day."""
    return dashboards.departure_day_fares(
        _read_offer_measures(spark, data_dir), dimensions.build_dim_date(spark)
    )


def departure_minute_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full time dimension with departure counts and fares per minute."""
    dim_time = dimensions.build_dim_time(spark)
    return dashboards.departure_minute_fares(
        _read_offer_measures(spark, data_dir), dim_time
    )


def snapshot_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare offer prices with their searches' price snapshots, per destination and month."""
    columns = ["search_id", "dest_id", "price_eur"]
    offers = resolve_offers(read_table(spark, data_dir, "flights"), columns)
    return dashboards.snapshot_price_gap(
        offers, Staging.over(spark, data_dir).observations()
    )


def best_value_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three offers with the lowest price per minute, by route and departure month."""
    return shortlists.best_value_per_route(read_table(spark, data_dir, "flights"))


def greenest_offers_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three lowest-emission offers per route and their premium over the cheapest."""
    return shortlists.greenest_offers_per_route(read_table(spark, data_dir, "flights"))


def pareto_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pareto-optimal offers on price, duration and CO2 per route and departure date."""
    return shortlists.pareto_offers(read_table(spark, data_dir, "flights"))


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely mistake fares and price spikes."""
    return shortlists.fare_outliers(read_table(spark, data_dir, "flights"))


def route_fare_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and median fare per route and pair of travel dates."""
    tables = read_tables(spark, data_dir, "flights", "search_parameters")
    return markets.route_fare_calendar(*tables)


def booking_lead_time_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fares by destination and booking lead time in weeks."""
    return markets.booking_lead_time_curve(read_table(spark, data_dir, "flights"))


def direct_flight_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the price and duration of non-stop and connecting offers per route."""
    return markets.direct_flight_premium(read_table(spark, data_dir, "flights"))


def route_airline_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute airline offer shares and market concentration per route."""
    return markets.route_airline_share(read_table(spark, data_dir, "flights"))


def price_history_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the price histories of each trip's searches into one daily series."""
    tables = read_tables(spark, data_dir, "price_history", "search_parameters")
    return history.consolidate_histories(*tables)


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a forward-filled daily series of each destination's lowest fare."""
    return history.price_trend(read_table(spark, data_dir, "price_history"))


def offer_versus_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each offer with its trip's historical fare as of the search time."""
    tables = read_tables(
        spark, data_dir, "flights", "price_history", "search_parameters"
    )
    return history.offer_versus_history(*tables)


def itinerary_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price changes for the same routing between searches of a trip."""
    tables = read_tables(spark, data_dir, "flights", "search_parameters")
    return tracking.itinerary_price_changes(*tables)


def offer_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the itineraries kept, added and removed between consecutive searches of a trip."""
    tables = read_tables(spark, data_dir, "flights", "search_parameters")
    return tracking.offer_churn(*tables)


def hub_layover_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize layover counts and durations per transfer airport."""
    return operations.hub_layover_profile(read_table(spark, data_dir, "layovers"))


def airline_fleet_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize legroom and delay warnings per airline and aircraft type."""
    return operations.airline_fleet_profile(read_table(spark, data_dir, "flights"))


def airline_carbon_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airline's emissions with the typical emissions of its routes."""
    return operations.airline_carbon_rating(read_table(spark, data_dir, "flights"))


def amenity_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each airline's legs that list each amenity."""
    return operations.amenity_prevalence(read_table(spark, data_dir, "flights"))


def flight_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the operating schedule of each flight number."""
    return operations.flight_timetable(read_table(spark, data_dir, "flights"))


def self_transfer_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feasible one-stop connections between observed flights, whether offered or not."""
    return connections.self_transfer_connections(read_table(spark, data_dir, "flights"))


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank in the network of observed flights."""
    return network.airport_pagerank(read_table(spark, data_dir, "flights"))


def cheapest_ticket_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest chain of separate tickets for each airport pair."""
    return network.cheapest_ticket_chains(read_table(spark, data_dir, "flights"))


def earliest_arrival(
    spark: SparkSession,
    data_dir: str,
    origin: str = "CDG",
    start: datetime = datetime(2025, 10, 1),
) -> DataFrame:
    """Compute the earliest arrival and minimum flight count from `origin` to each airport."""
    return network.earliest_arrival(
        read_table(spark, data_dir, "flights"), origin, start
    )


def airline_partner_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer alliances from airlines that operate consecutive legs."""
    return network.airline_partner_groups(read_table(spark, data_dir, "flights"))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per destination and overall."""
    return summaries.fare_bands(read_table(spark, data_dir, "flights"))


def approx_distinct_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write HLL sketches per destination and month, then estimate distinct flights from them."""
    tables = TableSet(spark, scratch_folder(spark, "summaries"))
    sketches = summaries.build_flight_sketches(read_table(spark, data_dir, "flights"))
    tables.replace("flight_sketches", sketches)
    tables.publish()
    return summaries.estimate_distinct_flights(tables.read("flight_sketches"))


def approx_frequent_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent flights across all offers."""
    return summaries.frequent_flights(read_table(spark, data_dir, "flights"))
