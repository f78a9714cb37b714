"""Streaming jobs over cleansed flights: windowed fare metrics, a fare board and price alerts."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faremart.functions.numbers import mean
from faremart.functions.ordering import nulls_last_key
from faremart.functions.times import timestamp_literal
from faremart.operators.ordered import with_previous
from faremart.plans.analytics.entities import ROUTE_KEY, select_price_quotes
from faremart.sources.table_set import TableSet
from faremart.streaming.sink import KeyedTable, start_table_sink, start_aggregation_sink
from faremart.streaming.weeks import WEEK, read_weekly

_ROUTE_DAY_KEY = (*ROUTE_KEY, "departure_date")

_WINDOWS = KeyedTable("fare_windows", ("arrival_city", "window_start"), "window_start")
_BOARD = KeyedTable("fare_board", _ROUTE_DAY_KEY, "departure_date")
_OBSERVATIONS = KeyedTable(
    "fare_observations",
    (*_ROUTE_DAY_KEY, "seen_ts"),
    "departure_date",
    combined={"price": F.min},
)
_ALERTS = "price_drops"


def _quotes_with_departure_date(flights: DataFrame) -> DataFrame:
    quotes_df = select_price_quotes(flights).where(
        "origin IS NOT NULL AND departure IS NOT NULL"
    )
    return quotes_df.withColumn("departure_date", F.to_date("departure"))


def start_fare_windows(
    flights: DataFrame,
    folder: str,
    interval: str | None = None,
    length: str = "24 hours",
    slide: str = "6 hours",
) -> StreamingQuery:
    """Maintain quote counts and price statistics per destination over sliding windows."""
    metrics_df = (
        select_price_quotes(flights)
        .groupBy(
            F.col("destination").alias("arrival_city"),
            F.window("seen_ts", length, slide),
        )
        .agg(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            F.count("*").alias("quotes"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            mean("price").alias("avg_price"),
        )
    )
    return start_aggregation_sink(metrics_df.drop("window"), folder, _WINDOWS, interval)


def read_fare_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per destination and non-empty window, including windows still open."""
    return read_weekly(spark, folder, _WINDOWS.name)


def start_fare_board(
    flights: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest and lowest fare for each route and departure date.

    The latest quote is chosen by event time, not arrival order. Ties are broken by lowest price.
    """
    quotes_df = _quotes_with_departure_date(flights).withColumn(
        "age", timestamp_literal(datetime.max) - F.col("seen_ts")
    )
    latest_quote = F.min(nulls_last_key("age", "price", "airline"))
    board_df = quotes_df.groupBy(*_ROUTE_DAY_KEY).agg(
        F.max("seen_ts").alias("seen_ts"),
        latest_quote["price"].alias("latest_price"),
        latest_quote["airline"].alias("airline"),
        F.min("price").alias("lowest_price"),
    )
    return start_aggregation_sink(board_df, folder, _BOARD, interval)


def read_fare_board(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fare board, with one row per route and departure date."""
    return read_weekly(spark, folder, _BOARD.name)


def start_price_watch(
    flights: DataFrame,
    folder: str,
    interval: str | None = None,
    min_drop: Decimal = Decimal("0.1"),
) -> StreamingQuery:
    """Alert when the lowest fare for a route and date drops by at least the fraction `min_drop`.

    A late quote can lower an observed price or fall between two observations, creating or
    retracting an alert. Each batch therefore recomputes alerts for the affected departure weeks.
    """

    def update_alerts(tables: TableSet, batch: DataFrame) -> None:
        min_prices_df = batch.groupBy(*_OBSERVATIONS.keys).agg(
            F.min("price").alias("price")
        )
        weeks, observations_df = _OBSERVATIONS.upsert(tables, min_prices_df)
        lagged_df = with_previous(
            observations_df, _ROUTE_DAY_KEY, ["seen_ts"], ["price"]
        )
        drops_df = lagged_df.where(
            F.col("price") <= F.col("previous.price") * (1 - min_drop)
        )
        output_exprs = [
            "price",
            "previous.seen_ts AS previous_ts",
            "previous.price AS previous_price",
        ]
        weeks.replace(
            _ALERTS, drops_df.selectExpr(*_OBSERVATIONS.keys, *output_exprs, WEEK)
        )

    quotes_df = _quotes_with_departure_date(flights).select(
        *_OBSERVATIONS.keys, "price"
    )
    return start_table_sink(quotes_df, folder, update_alerts, interval)


def read_price_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active alerts, each pairing an observation with the previous, higher price."""
    return read_weekly(spark, folder, _ALERTS)
