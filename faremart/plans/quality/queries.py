"""Audits and maintenance jobs as named queries over the cleansed tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from faremart.plans import DEFAULT_RUN_TIME
from faremart.plans.quality import audits, monitoring, profiles, retention, upkeep
from faremart.plans.warehouse.facts import build_weighted_snapshots
from faremart.plans.warehouse.load import WarehouseLoad
from faremart.plans.warehouse.staging import Staging, run_month
from faremart.plans.warehouse.star import STAR_TABLES
from faremart.schemas import CLEANSED_TABLES, ITINERARY_KEY
from faremart.sources import files
from faremart.sources.scratch import scratch_folder
from faremart.sources.table_set import TableSet
from faremart.sources.tables import repartition_for_parallelism, read_table, read_tables


def _cleansed_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in CLEANSED_TABLES}


def cleansed_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the flights table into a new zone and return the compacted rows."""
    compacted_df = upkeep.compact_flights(
        spark, data_dir, scratch_folder(spark, "compacted")
    )
    return compacted_df.select(
        *ITINERARY_KEY,
        "leg_number",
        "flight_type",
        "flight_number",
        "itinerary_price",
        "search_timestamp",
        "arrival_city",
    )


def cleansed_retention(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 8, 1)
) -> DataFrame:
    """Archive expired searches, copy the rest to a new zone, and return an inventory of both."""
    zone_dir = scratch_folder(spark, "cleansed")
    archive_dir = scratch_folder(spark, "archive")
    retention.archive_old_searches(
        spark, data_dir, archive_dir, cutoff, successor=zone_dir
    )
    return retention.store_inventory(spark, {"zone": zone_dir, "archive": archive_dir})


def cleansed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the five cleansed tables by search."""
    return audits.reconcile_searches(_cleansed_tables(spark, data_dir))


def cleansed_column_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per cleansed column and month."""
    return profiles.profile_column_completeness(_cleansed_tables(spark, data_dir))


def stray_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airline, aircraft and cabin names that differ from the usual form only in whitespace."""
    return profiles.find_whitespace_variants(read_table(spark, data_dir, "flights"))


def itinerary_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itineraries with inconsistent legs and layovers."""
    return audits.find_itinerary_violations(
        *read_tables(spark, data_dir, "flights", "layovers")
    )


def warehouse_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a temporary warehouse and count null and orphaned foreign keys in its fact tables.

    The snapshot fact is by far the largest table, so it is audited without being written.
    """
    staging = Staging.over(spark, data_dir)
    tables = TableSet(spark, scratch_folder(spark, "trial"))
    tables_to_write = set(STAR_TABLES) - {"fact_price_snapshot"}
    load = WarehouseLoad(staging, tables, DEFAULT_RUN_TIME, only=tables_to_write)
    star = load.run()
    snapshots_df = build_weighted_snapshots(
        staging.observations(run_month()), load.offers()
    )
    return audits.audit_foreign_keys(star, fact_price_snapshot=snapshots_df)


def fetch_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find time intervals with no searches for a destination."""
    return monitoring.fetch_gaps(read_table(spark, data_dir, "search_metadata"))


def search_service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed, empty, slow and late searches per day."""
    return monitoring.service_health(
        *read_tables(spark, data_dir, "search_metadata", "flights")
    )


def cleansing_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report searches that have been fetched but not yet cleansed, per destination."""
    responses_df, metadata_df = read_tables(
        spark, data_dir, "raw_answers", "search_metadata"
    )
    return monitoring.cleansing_backlog(
        repartition_for_parallelism(responses_df), metadata_df
    )
