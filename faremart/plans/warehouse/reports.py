"""The five standard reports.

Each takes offers with foreign keys resolved, either from a warehouse (`Star.offers`) or directly
from the cleansed flights (`resolve_offers`).
"""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremart.functions.numbers import mean, price_per_minute
from faremart.plans.warehouse.facts import DEPARTURE_MONTH
from faremart.plans.warehouse.star import Star
from faremart.schemas import ITINERARY_KEY
from faremart.session import run_concurrently
from faremart.sources.table_set import TableSet

# Offer columns required by the two route reports and the carbon report.
_COMMON_LIST_COLUMNS = (
    *ITINERARY_KEY,
    "airline_name",
    "departure_date_key",
    "total_itinerary_duration",
    "price_eur",
)
ROUTE_LIST_COLUMNS = (*_COMMON_LIST_COLUMNS, "origin_id", "dest_id", "stops_count")
CARBON_LIST_COLUMNS = (*_COMMON_LIST_COLUMNS, "total_co2")


@dataclass(frozen=True)
class ReportScope:
    """Report parameters: the route, the departure date range and the top-N limit."""

    origin: str = "CDG"
    destination: str = "NSI"
    first_day: date = date(2025, 10, 1)
    last_day: date = date(2025, 10, 31)
    top: int = 20

    def departs_in_range(self) -> Column:
        """Return a date key predicate that is pushed down to the offer fact table scan."""
        bounds = [int(f"{day:%Y%m%d}") for day in (self.first_day, self.last_day)]
        return F.col("departure_date_key").between(*bounds)

    def stored_offers(self) -> Column:
        """Return `departs_in_range` plus a month filter that prunes offer fact partitions."""
        months = [int(f"{day:%Y%m}") for day in (self.first_day, self.last_day)]
        return F.col(DEPARTURE_MONTH).between(*months) & self.departs_in_range()


DEFAULT_SCOPE = ReportScope()


def _duration() -> Column:
    return F.col("total_itinerary_duration").alias("duration_min")


def airline_price_duration(offers: DataFrame) -> DataFrame:
    """Return mean price and duration per first-leg airline (case-insensitive), cheapest first."""
    averages_df = (
        offers.dropna(subset="airline_name")
        .groupBy(F.upper("airline_name").alias("airline"))
        .agg(
            F.min("airline_name").alias("airline_name"),
            mean("price_eur").alias("avg_price_eur"),
            mean("total_itinerary_duration").alias("avg_duration_min"),
        )
    )
    return averages_df.drop("airline").orderBy(F.asc_nulls_last("avg_price_eur"))


def stops_impact(offers: DataFrame) -> DataFrame:
    """Return the offer count, mean price and mean duration by number of stops."""
    return (
        offers.groupBy("stops_count")
        .agg(
            F.count("*").alias("nb_itins"),
            mean("price_eur").alias("avg_price"),
            mean("total_itinerary_duration").alias("avg_duration"),
        )
        .orderBy("stops_count")
    )


def route_value_ranking(offers: DataFrame, scope: ReportScope) -> DataFrame:
    """Rank one route's offers by price per minute, then stops, excluding null airlines."""
    on_route = (F.col("origin_id") == scope.origin) & (
        F.col("dest_id") == scope.destination
    )
    return (
        offers.where(on_route & scope.departs_in_range() & F.isnotnull("airline_name"))
        .select(
            "airline_name",
            *ITINERARY_KEY,
            "price_eur",
            _duration(),
            price_per_minute("price_eur", "total_itinerary_duration").alias(
                "eur_per_min"
            ),
            "stops_count",
        )
        .orderBy(F.asc_nulls_last("eur_per_min"), "stops_count")
    )


def direct_offers(offers: DataFrame, scope: ReportScope) -> DataFrame:
    """Return non-stop offers between resolved airports, ordered by duration, then price."""
    return (
        offers.where((F.col("stops_count") == 0) & scope.departs_in_range())
        .where(F.isnotnull("origin_id") & F.isnotnull("dest_id"))
        .select(
            *ITINERARY_KEY,
            F.col("origin_id").alias("origin"),
            F.col("dest_id").alias("dest"),
            "airline_name",
            _duration(),
            "price_eur",
        )
        .orderBy(F.asc_nulls_last("duration_min"), F.asc_nulls_last("price_eur"))
    )


def lowest_co2_offers(offers: DataFrame, scope: ReportScope) -> DataFrame:
    """Return the offers with the lowest `total_co2`, breaking ties by lowest price.

    `total_co2` counts the itinerary's emissions once per leg and treats nulls as zero. The
    `greenest_offers_per_route` analysis counts them once and excludes offers with null emissions.
    """
    return least_carbon(offers, scope).select(
        *ITINERARY_KEY, "airline_name", "price_eur", _duration(), "total_co2"
    )


def least_carbon(offers: DataFrame, scope: ReportScope) -> DataFrame:
    """Return the sorted top-N rows for `lowest_co2_offers`, independent of dimension lookups."""
    has_key = F.isnotnull("search_id") & F.isnotnull("departure_token")
    sort_keys = ["total_co2", F.asc_nulls_last("price_eur"), *ITINERARY_KEY]
    return (
        offers.where(has_key & scope.departs_in_range())
        .orderBy(*sort_keys)
        .limit(scope.top)
    )


def standard_reports(star: Star, scope: ReportScope) -> dict[str, DataFrame]:
    """Return all five reports for a warehouse, keyed by name."""
    offers = star.offers(scope.stored_offers())
    return {
        "airline_price_duration": airline_price_duration(star.offers()),
        "stops_impact": stops_impact(star.table("fact_itinerary_offer")),
        "route_value_ranking": route_value_ranking(offers, scope),
        "direct_offers": direct_offers(offers, scope),
        "lowest_co2_offers": lowest_co2_offers(
            star.offers_with_carbon(scope.stored_offers()), scope
        ),
    }


def write_reports(star: Star, target: TableSet, scope: ReportScope) -> None:
    """Write the five reports and publish them together."""
    reports = standard_reports(star, scope)
    write_jobs = {
        name: partial(target.replace, name, df) for name, df in reports.items()
    }
    run_concurrently(target.spark, write_jobs)
    target.publish()
