"""Streaming jobs that cleanse, deduplicate and monitor fetched responses."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faremart.functions import times
from faremart.plans.ingest.cleansing import cleanse
from faremart.plans.ingest.documents import (
    OFFER_SECTIONS,
    is_accepted,
    itinerary_count,
    parse_responses,
)
from faremart.sources import files
from faremart.sources.cleansed_zone import CleansingRun, run_record
from faremart.sources.raw_zone import SOURCE_FILE, with_listing
from faremart.sources.table_set import TableSet
from faremart.streaming.sink import (
    KeyedTable,
    append_batch,
    for_each_batch,
    start_table_sink,
    query_id,
)
from faremart.streaming.weeks import WEEK, read_weekly

NO_SEARCH_ID = "no_search_id"

_RESPONSES = "answers"
_SEARCHES = KeyedTable(
    "searches",
    ("search_id",),
    dated_by="earliest.fetched_at",
    settled_per="search_id",
    combined={"earliest": F.min, "copies": F.sum},
)
_SLOT_ROUTES = KeyedTable(
    "slot_routes",
    ("slot_start", "departure", "arrival"),
    dated_by="slot_start",
    combined=dict.fromkeys(["answers", "rejected", "without_offers", "late"], F.sum),
)
_FETCH_MONITOR = "fetch_monitor"


def start_cleansing(
    answers: DataFrame, zone: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append incoming responses to a cleansed zone, with one resumable run per micro-batch."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        run = _get_or_create_batch_run(batch.sparkSession, zone, checkpoint, batch_id)
        cleanse(batch, run, distinct_searches=False).require_complete()

    answers = with_listing(answers) if SOURCE_FILE in answers.columns else answers
    return for_each_batch(
        answers.drop("date", "time"), checkpoint, process_batch, interval
    )


def _get_or_create_batch_run(
    spark: SparkSession, zone: str, checkpoint: str, batch_id: int
) -> CleansingRun:
    """Return a micro-batch's run, persisting its time first so replays use the same partitions."""
    run_id = f"{query_id(spark, checkpoint)}-{batch_id}"
    location = run_record(zone, run_id, "started.json")
    start_record = files.read_record(spark, location)
    if start_record is None:
        start_record = {"run_time": datetime.now(UTC).isoformat()}
        files.create_record(spark, location, start_record)
    return CleansingRun(
        spark, zone, run_id, datetime.fromisoformat(start_record["run_time"])
    )


def start_search_dedup(
    answers: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate responses by search ID, keeping the earliest and counting all copies."""
    search_id = F.col("search_metadata.id")
    is_missing_id = is_accepted() & F.isnull(search_id)
    validated_df = parse_responses(answers, OFFER_SECTIONS).select(
        *answers.columns,
        search_id.alias("search_id"),
        itinerary_count().alias("itineraries"),
        F.when(is_missing_id, NO_SEARCH_ID)
        .otherwise(F.col("verdict"))
        .alias("verdict"),
    )
    return start_table_sink(validated_df, folder, _upsert_earliest_searches, interval)


def _upsert_earliest_searches(tables: TableSet, batch: DataFrame) -> None:
    # Response bodies are written once and never shuffled; searches reference them by fetch_id.
    accepted_df = append_batch(tables, _RESPONSES, batch).where(is_accepted())
    searches_df = accepted_df.groupBy("search_id").agg(
        F.min(F.struct("fetched_at", "fetch_id", "arrival", "itineraries")).alias(
            "earliest"
        ),
        F.count("*").alias("copies"),
    )
    _SEARCHES.upsert(tables, searches_df)


def read_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per search, with its earliest fetch and its response count."""
    searches_df = read_weekly(spark, folder, _SEARCHES.name).select(
        "search_id", "earliest.*", "copies"
    )
    return searches_df.select(
        "search_id", "fetch_id", "fetched_at", "arrival", "itineraries", "copies"
    )


def read_kept_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each search's earliest response, with its body, ready for landing or cleansing."""
    tables = TableSet(spark, folder)
    earliest_ids_df = tables.read(_SEARCHES.name).select("earliest.fetch_id")
    return tables.read(_RESPONSES).join(earliest_ids_df, "fetch_id", "left_semi")


def read_quarantined_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quarantined responses, with the rejection reason in `verdict`."""
    return TableSet(spark, folder).read(_RESPONSES).where(~is_accepted())


def start_fetch_monitor(
    answers: DataFrame,
    folder: str,
    interval: str | None = None,
    late_after_minutes: int = 30,
) -> StreamingQuery:
    """Count total, rejected, empty and late responses per half-hour slot.

    Each batch is added to stored counts per slot and route, so no streaming state is needed.
    """
    created_at = times.parse_service_time("search_metadata.created_at")
    deadline = F.timestamp_add("MINUTE", F.lit(late_after_minutes), created_at)
    slot_start = times.fetch_slot_start(times.fetch_slot("fetched_at"))
    flags = {
        "answers": F.lit(True),
        "rejected": ~is_accepted(),
        "without_offers": is_accepted() & (itinerary_count() == 0),
        "late": is_accepted() & (F.col("fetched_at") > deadline),
    }
    flagged_df = parse_responses(answers, OFFER_SECTIONS).withColumns(
        {"slot_start": slot_start, **flags}
    )
    return start_table_sink(
        flagged_df.select(*_SLOT_ROUTES.keys, *flags),
        folder,
        _update_response_counts,
        interval,
    )


def _update_response_counts(tables: TableSet, batch: DataFrame) -> None:
    count_exprs = [F.count_if(name).alias(name) for name in _SLOT_ROUTES.combined]
    weeks, route_counts_df = _SLOT_ROUTES.upsert(
        tables, batch.groupBy(*_SLOT_ROUTES.keys).agg(*count_exprs)
    )
    slot_counts_df = route_counts_df.groupBy("slot_start", WEEK).agg(
        F.sum("answers").alias("answers"),
        F.sum("rejected").alias("rejected"),
        F.count("*").alias("routes"),
        F.sum("without_offers").alias("without_offers"),
        F.sum("late").alias("late"),
    )
    weeks.replace(_FETCH_MONITOR, slot_counts_df)


def read_fetch_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fetch metrics per half-hour slot, including the number of routes fetched."""
    return read_weekly(spark, folder, _FETCH_MONITOR)
