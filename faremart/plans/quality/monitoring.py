"""Monitor the reliability of the half-hourly fetch job and the upstream search service."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faremart.functions import times
from faremart.operators.ordered import MEDIAN, exact_quantiles
from faremart.operators.skew import join_many_to_one
from faremart.plans.ingest.documents import (
    SEARCH_SECTIONS,
    arrival_city,
    read_documents,
)
from faremart.sources.scratch import materialize

SUCCESS = "Success"


def _searches_with_valid_time(search_metadata: DataFrame) -> DataFrame:
    """Deduplicate searches across cleansing runs and drop those without a valid creation time."""
    return (
        search_metadata.dropna(subset="search_id")
        .groupBy("search_id")
        .agg(
            F.min(times.parse_service_time("created_at")).alias("created"),
            F.max("arrival_city").alias("arrival_city"),
            (F.count_if(F.col("status") == SUCCESS) == 0).alias("failed"),
            F.max("total_time_taken").alias("seconds"),
        )
        .dropna(subset="created")
    )


def fetch_gaps(search_metadata: DataFrame) -> DataFrame:
    """Find runs of missed half-hour fetch slots between searches for each destination."""
    search_slots = _searches_with_valid_time(search_metadata).select(
        "arrival_city", times.fetch_slot("created").alias("slot")
    )
    # Window partitions stay small: at most 48 distinct slots per city per day at any search volume.
    next_slot = F.lead("slot").over(Window.partitionBy("arrival_city").orderBy("slot"))
    first_missed = F.col("slot") + 1
    gaps = search_slots.distinct().select(
        "arrival_city",
        times.fetch_slot_start(first_missed).alias("gap_start"),
        times.fetch_slot_start(next_slot).alias("gap_end"),
        (next_slot - first_missed).alias("missed_slots"),
    )
    return gaps.where("missed_slots > 0")


def service_health(
    search_metadata: DataFrame, flights: DataFrame, late_after_minutes: int = 60
) -> DataFrame:
    """Count failed, empty and late-cleansed searches per day, with median and p95 latency."""
    cleanse_times = flights.groupBy("search_id").agg(
        F.min("search_timestamp").alias("cleansed")
    )
    deadline = F.timestamp_add("MINUTE", F.lit(late_after_minutes), "created")
    searches = materialize(
        _searches_with_valid_time(search_metadata)
        .join(cleanse_times, "search_id", "left")
        .select(
            F.to_date("created").alias("search_date"),
            "failed",
            F.isnull("cleansed").alias("without_flights"),
            (F.col("cleansed") > deadline).alias("late"),
            "seconds",
        )
    )
    counts = searches.groupBy("search_date").agg(
        F.count("*").alias("searches"),
        *[
            F.count_if(flag).alias(flag)
            for flag in ("failed", "without_flights", "late")
        ],
    )
    latencies = exact_quantiles(
        searches,
        ["search_date"],
        "seconds",
        median_seconds=MEDIAN,
        p95_seconds=Fraction(95, 100),
    )
    return counts.join(latencies.drop("value_count"), "search_date", "left")


def cleansing_backlog(responses: DataFrame, search_metadata: DataFrame) -> DataFrame:
    """Summarise, per destination, the fetched documents whose search is not yet cleansed.

    Documents without a search id can't be matched and are excluded.
    """
    fetched = read_documents(responses, SEARCH_SECTIONS).select(
        F.col("search_metadata.id").alias("search_id"),
        arrival_city().alias("arrival_city"),
        "fetched_at",
    )
    cleansed_ids = search_metadata.select("search_id").distinct()
    backlog = join_many_to_one(
        fetched.dropna(subset="search_id"), cleansed_ids, ["search_id"], "left_anti"
    )
    return backlog.groupBy("arrival_city").agg(
        F.count("*").alias("documents"),
        F.count_distinct("search_id").alias("searches"),
        F.min("fetched_at").alias("oldest_fetch"),
        F.max("fetched_at").alias("newest_fetch"),
    )
