"""Maintenance of the cleansed zone, where half-hourly runs produce many small files."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faremart.functions import times
from faremart.operators.folders import merge_by_partition
from faremart.operators.skew import join_many_to_one, broadcast_if_small
from faremart.schemas import CLEANSED_TABLES
from faremart.session import run_concurrently
from faremart.sources import files
from faremart.sources.cleansed_zone import read_city, write_by_city
from faremart.sources.scratch import materialize, scratch_scope
from faremart.sources.tables import read_table


def latest_runs(df: DataFrame) -> DataFrame:
    """Return deduplicated rows from each search's latest run, plus those without a search id.

    Flights have a run timestamp. Other tables derive it, to the minute, from partition columns.
    The result is already partitioned by city, so writing it needs no additional shuffle.
    """
    if "search_timestamp" in df.columns:
        run_ts = F.col("search_timestamp")
    else:
        run_ts = times.parse_partition_time("date", "time")
    # Few searches are reprocessed, so they can usually be broadcast to avoid a shuffle.
    reprocessed_df = materialize(
        df.dropna(subset="search_id")
        .groupBy("search_id")
        .agg(F.min(run_ts).alias("first"), F.max(run_ts).alias("latest"))
        .where("first < latest")
        .select("search_id", "latest")
    )
    joined_df = join_many_to_one(
        df, broadcast_if_small(reprocessed_df), ["search_id"], "left"
    )
    latest_df = joined_df.where(F.isnull("latest") | (run_ts == F.col("latest"))).drop(
        "latest"
    )
    return merge_by_partition(latest_df, "arrival_city", ["search_id"])


def compact_zone(
    spark: SparkSession,
    cleansed: str,
    target_dir: str,
    table_names: Collection[str] = CLEANSED_TABLES,
) -> None:
    """Write the `latest_runs` of each table to a new zone, partitioned by city.

    Output goes to `<table>.parquet`, so later runs can append to `<table>`, which has more
    partition levels.
    """

    def compact_table(name: str) -> None:
        latest_df = latest_runs(read_table(spark, cleansed, name))
        write_by_city(
            latest_df, files.join(target_dir, f"{name}.parquet"), arranged=True
        )

    with scratch_scope(spark):
        run_concurrently(
            spark, {name: partial(compact_table, name) for name in table_names}
        )


def compact_flights(spark: SparkSession, cleansed: str, target_dir: str) -> DataFrame:
    """Compact only the flights table of a zone and read back the result."""
    compact_zone(spark, cleansed, target_dir, ["flights"])
    # Spark reads an empty partition value as null.
    return read_table(spark, target_dir, "flights").fillna("", ["arrival_city"])


def summarize_city_runs(
    spark: SparkSession, cleansed: str, city: str, start_date: date, end_date: date
) -> DataFrame:
    """Return leg count, search count and minimum price per run for a destination and date range."""
    legs_df = read_city(spark, cleansed, "flights", city)
    return (
        legs_df.withColumn("batch_ts", times.parse_partition_time("date", "time"))
        .where(F.to_date("batch_ts").between(start_date, end_date))
        .groupBy("batch_ts")
        .agg(
            F.count("*").alias("leg_rows"),
            F.count_distinct("search_id").alias("searches"),
            F.min("price_euros").alias("min_price"),
        )
    )
