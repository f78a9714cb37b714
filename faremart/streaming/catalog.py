"""Registry of the streaming jobs that maintain live tables, for lookup by name."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from faremart.streaming import answers, fares, offers


class LiveTable(NamedTuple):
    """A streaming job's source tables and the functions that start it and read its output."""

    follows: tuple[str, ...]
    start: Callable[..., StreamingQuery]
    read: Callable[[SparkSession, str], DataFrame]


LIVE_TABLES = {
    "searches": LiveTable(
        ("raw_answers",), answers.start_search_dedup, answers.read_searches
    ),
    "fetch_monitor": LiveTable(
        ("raw_answers",), answers.start_fetch_monitor, answers.read_fetch_monitor
    ),
    "offers": LiveTable(("flights",), offers.start_offer_load, offers.read_offers),
    "enriched_offers": LiveTable(
        ("flights", "search_parameters"),
        offers.start_offer_enrichment,
        offers.read_enriched_offers,
    ),
    "fare_windows": LiveTable(
        ("flights",), fares.start_fare_windows, fares.read_fare_windows
    ),
    "fare_board": LiveTable(
        ("flights",), fares.start_fare_board, fares.read_fare_board
    ),
    "price_drops": LiveTable(
        ("flights",), fares.start_price_watch, fares.read_price_drops
    ),
}
