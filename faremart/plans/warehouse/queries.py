"""Named queries for the warehouse's views, merges, loads and reports over a data directory.

Queries that load tables write to a new temporary warehouse and read their result back from it.
"""

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faremart.operators.keys import max_key
from faremart.plans import DEFAULT_RUN_TIME
from faremart.plans.warehouse import reports, staging
from faremart.plans.warehouse.airport_history import airport_history
from faremart.plans.warehouse.end_to_end import run_all_stages
from faremart.plans.warehouse.load import WarehouseLoad, build_warehouse
from faremart.plans.warehouse.published import catalog_inventory, publish_views
from faremart.plans.warehouse.reports import DEFAULT_SCOPE, ReportScope
from faremart.plans.warehouse.resolve import resolve_offers
from faremart.plans.warehouse.staging import Staging
from faremart.schemas import STORED_DIMENSIONS
from faremart.sources.scratch import scratch_folder
from faremart.sources.table_set import TableSet
from faremart.sources.tables import read_table, table_location


def _scratch_load(spark: SparkSession, data_dir: str, name: str) -> WarehouseLoad:
    tables = TableSet(spark, scratch_folder(spark, "warehouse"))
    return WarehouseLoad(
        Staging.over(spark, data_dir), tables, DEFAULT_RUN_TIME, only=[name]
    )


def _merge_stored_dimension(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Merge staged data into an existing dimension; `stored_key` is null for inserted rows."""
    existing_df = read_table(spark, data_dir, STORED_DIMENSIONS[name])
    load = _scratch_load(spark, data_dir, name)
    load.adopt(name, existing_df)
    key, *attributes = existing_df.columns
    is_existing = F.col(key) <= max_key(existing_df, key)
    merged_df = load.run().table(name)
    return merged_df.select(
        key, F.when(is_existing, F.col(key)).alias("stored_key"), *attributes
    )


def stg_flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all legs with ascending and descending row numbers within each itinerary."""
    return staging.numbered_legs(read_table(spark, data_dir, "flights"))


def stg_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate legs to one row per offered itinerary."""
    return Staging.over(spark, data_dir).itineraries()


def stg_layovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all layovers staged for the bridge table, including those with no matching offer."""
    return Staging.over(spark, data_dir).layovers()


def stg_price_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed observations from price history and search parameters, tagged by source."""
    return Staging.over(spark, data_dir).observations()


def dim_airport_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `stored_airports` after merging in itinerary origins and destinations."""
    return _merge_stored_dimension(spark, data_dir, "dim_airport")


def dim_airline_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `stored_airlines` after inserting new first-leg airlines."""
    return _merge_stored_dimension(spark, data_dir, "dim_airline")


def dim_aircraft_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `stored_aircraft` after inserting new aircraft types."""
    return _merge_stored_dimension(spark, data_dir, "dim_aircraft")


def dim_cabin_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `stored_cabins` after inserting new cabin classes."""
    return _merge_stored_dimension(spark, data_dir, "dim_cabin")


def dim_search_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `stored_searches` after upserting every observed search."""
    return _merge_stored_dimension(spark, data_dir, "dim_search")


def dim_airport_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name history of every airport, including transfer airports."""
    return airport_history(read_table(spark, data_dir, "flights"))


def fact_itinerary_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the offer fact table and return it with foreign keys resolved."""
    return (
        _scratch_load(spark, data_dir, "fact_itinerary_offer")
        .run()
        .offers_with_searches()
    )


def fact_flight_leg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the leg fact table and return it with foreign keys resolved."""
    load = _scratch_load(spark, data_dir, "fact_flight_leg")
    return load.run().legs(load.offers())


def bridge_itinerary_layover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the layover bridge table and return it with foreign keys resolved."""
    load = _scratch_load(spark, data_dir, "bridge_itinerary_layover")
    return load.run().layovers(load.offers())


def fact_price_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshot fact table and return it with each offer's natural key."""
    load = _scratch_load(spark, data_dir, "fact_price_snapshot")
    return load.run().snapshots(load.offers())


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full star schema and return each table's row counts and control total."""
    star = build_warehouse(
        spark, data_dir, scratch_folder(spark, "warehouse"), DEFAULT_RUN_TIME
    )
    return star.control_totals().drop("unresolved_offers")


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, publish its views and inventory the catalog from a new session."""
    warehouse = scratch_folder(spark, "warehouse")
    schema = f"faremart_{uuid4().hex}"
    build_warehouse(spark, data_dir, warehouse, DEFAULT_RUN_TIME)
    publish_views(spark, data_dir, warehouse, schema)
    return catalog_inventory(spark.newSession(), schema)


def answers_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over `raw_answers` and return the written airline report."""
    source = table_location(spark, data_dir, "raw_answers")
    output = scratch_folder(spark, "mart")
    tables = run_all_stages(
        spark, source, output, DEFAULT_RUN_TIME, DEFAULT_SCOPE, "parquet"
    )
    return tables.read("airline_price_duration").orderBy(
        F.asc_nulls_last("avg_price_eur")
    )


def airline_price_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price and duration per airline, cheapest first."""
    return reports.airline_price_duration(stg_itineraries(spark, data_dir))


def stops_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price and duration by number of stops."""
    return reports.stops_impact(stg_itineraries(spark, data_dir))


def route_value_ranking(
    spark: SparkSession, data_dir: str, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Rank the offers for one route and date range by price per minute."""
    flights = read_table(spark, data_dir, "flights")
    predicate = scope.departs_in_range() & (F.col("origin_airport_id") == scope.origin)
    predicate &= F.col("dest_airport_id") == scope.destination
    offers = resolve_offers(flights, reports.ROUTE_LIST_COLUMNS, predicate)
    return reports.route_value_ranking(offers, scope)


def direct_offers(
    spark: SparkSession, data_dir: str, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the non-stop offers in a date range, fastest first."""
    flights = read_table(spark, data_dir, "flights")
    predicate = scope.departs_in_range() & (F.col("stops_count") == 0)
    offers = resolve_offers(flights, reports.ROUTE_LIST_COLUMNS, predicate)
    return reports.direct_offers(offers, scope)


def lowest_co2_offers(
    spark: SparkSession, data_dir: str, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the offers in a date range with the lowest summed carbon emissions."""
    flights = read_table(spark, data_dir, "flights")
    top_n = partial(reports.least_carbon, scope=scope)
    offers = resolve_offers(
        flights, reports.CARBON_LIST_COLUMNS, scope.departs_in_range(), top_n
    )
    return reports.lowest_co2_offers(offers, scope)
