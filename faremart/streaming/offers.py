"""Streaming jobs that incrementally load and enrich offers from cleansed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faremart.functions.times import parse_folder_date
from faremart.operators.skew import apply_within_groups
from faremart.plans.analytics.entities import TRIP_KEY
from faremart.plans.warehouse import staging
from faremart.plans.warehouse.facts import OFFER_KEY
from faremart.schemas import ITINERARY_KEY
from faremart.sources.scratch import materialize
from faremart.sources.table_set import TableSet
from faremart.streaming.sink import KeyedTable, start_table_sink
from faremart.streaming.weeks import WEEK, AffectedWeeks, read_weekly, week_of

_OFFERS = KeyedTable(
    "offers",
    ITINERARY_KEY,
    dated_by="search_timestamp",
    settled_per="search_id",
    combined=staging.SUMMARY_AGGREGATES,
    surrogate_key=OFFER_KEY,
)

_RUN_KEY = ["search_id", "date", "time"]
_OFFER_VALUE_COLUMNS = ["departure_token", "price_euros", "search_timestamp"]
_ARRIVALS = "arrivals"
_ENRICHED = "enriched_offers"


def start_offer_load(
    flights: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Aggregate legs into offers as the warehouse does, upserting for late or redelivered legs.

    There are too many offers to keep in streaming state indefinitely. Instead, each batch is
    aggregated independently and merged into the stored row for each offer.
    """

    def upsert_offers(tables: TableSet, batch: DataFrame) -> None:
        _OFFERS.upsert(
            tables, apply_within_groups(batch, ["search_id"], staging.summarise_legs)
        )

    return start_table_sink(
        flights.select(*staging.SUMMARISED_COLUMNS), folder, upsert_offers, interval
    )


def read_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Return staged itineraries for all legs processed so far, each with a stable surrogate key."""
    offers_df = staging.as_itineraries(
        read_weekly(spark, folder, _OFFERS.name), OFFER_KEY
    )
    return offers_df.select(OFFER_KEY, *offers_df.columns[:-1])


def start_offer_enrichment(
    flights: DataFrame,
    search_parameters: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Join each first leg to its search parameters from the same run, regardless of arrival order.

    Spark's stream-stream outer join requires a watermark, which would drop late rows. Instead, both
    sides are stored partitioned by run week, and each batch recomputes the join for affected weeks.
    """
    offers_df = flights.where("leg_number = 0").selectExpr(
        *_RUN_KEY, *_OFFER_VALUE_COLUMNS, "true AS is_offer"
    )
    requests_df = search_parameters.selectExpr(
        *_RUN_KEY, *TRIP_KEY, "false AS is_offer"
    )
    events_df = offers_df.unionByName(requests_df, allowMissingColumns=True)
    events_df = events_df.withColumn(WEEK, week_of(parse_folder_date("date")))
    return start_table_sink(events_df, folder, _enrich, interval)


def _enrich(tables: TableSet, batch: DataFrame) -> None:
    weeks = AffectedWeeks(tables, materialize(batch))
    events_df = weeks.replace(_ARRIVALS, weeks.with_stored(_ARRIVALS))
    offers_df = events_df.where("is_offer").select(
        *_RUN_KEY, *_OFFER_VALUE_COLUMNS, WEEK
    )
    requests_df = (
        events_df.where("NOT is_offer")
        .select(*_RUN_KEY, *TRIP_KEY, "is_offer")
        .distinct()
    )
    enriched_df = offers_df.join(requests_df, _RUN_KEY, "left").withColumn(
        "matched", F.isnotnull("is_offer")
    )
    weeks.replace(
        _ENRICHED,
        enriched_df.select(
            "search_id", *_OFFER_VALUE_COLUMNS, "matched", *TRIP_KEY, WEEK
        ),
    )


def read_enriched_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per first leg and matching request, or one unmatched row if none exists."""
    return read_weekly(spark, folder, _ENRICHED)
