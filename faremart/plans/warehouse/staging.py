"""Staging views that convert the cleansed tables to the star schema's grain and data types."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faremart.functions import times
from faremart.functions.ordering import nulls_last_key
from faremart.operators.ordered import with_window_aggregates, group_sum, sum_before
from faremart.schemas import AMOUNT, ITINERARY_KEY
from faremart.session import shared
from faremart.sources.tables import read_table

# The cleansed tables that the warehouse reads.
STAGED_TABLES = ("flights", "layovers", "price_history", "search_parameters")
# Columns of the staged legs view, in output order.
LEG_COLUMNS = (
    *ITINERARY_KEY,
    "leg_number",
    "flight_number",
    "airplane_type",
    "airline",
    "travel_class",
    "departure_airport_id",
    "departure_airport_name",
    "arrival_airport_id",
    "arrival_airport_name",
    "departure_datetime",
    "arrival_datetime",
    "flight_duration",
    "often_delayed",
    "legroom",
    "carbon_emissions",
    "typical_carbon_emissions",
    "carbon_difference_percent",
    "trip_type",
    "flight_type",
    "price_euros",
    "itinerary_price",
    "total_itinerary_duration",
    "search_timestamp",
)
# Sort keys for selecting an itinerary's first leg (minimum) and last leg (maximum).
FIRST_LEG_COLUMNS = (
    "leg_number",
    "departure_datetime",
    "departure_airport_id",
    "departure_airport_name",
    "airline",
    "travel_class",
)
LAST_LEG_COLUMNS = (
    "leg_number",
    "arrival_datetime",
    "arrival_airport_id",
    "arrival_airport_name",
)
# Itinerary-level attributes, repeated on every leg.
ITINERARY_LEVEL_COLUMNS = (
    "trip_type",
    "flight_type",
    "total_itinerary_duration",
    "price_euros",
    "itinerary_price",
    "search_timestamp",
)
SUMMARISED_COLUMNS = tuple(
    dict.fromkeys(
        [
            *ITINERARY_KEY,
            *FIRST_LEG_COLUMNS,
            *LAST_LEG_COLUMNS,
            *ITINERARY_LEVEL_COLUMNS,
        ]
    )
)
# Aggregate function for each summary column. The same functions merge partial aggregates.
SUMMARY_AGGREGATES = {
    "first_leg": F.min,
    "last_leg": F.max,
    "legs": F.sum,
    **dict.fromkeys(ITINERARY_LEVEL_COLUMNS, F.max),
}
# Projection from leg summaries to the staged itineraries view.
ITINERARY_COLUMNS = (
    *ITINERARY_KEY,
    "trip_type",
    "flight_type",
    "total_itinerary_duration",
    "price_euros AS price_eur",
    "itinerary_price AS itinerary_price_raw",
    "legs - 1 AS stops_count",
    "first_leg.departure_airport_id AS origin_airport_id",
    "first_leg.departure_airport_name AS origin_airport_name",
    "first_leg.departure_datetime AS origin_departure_ts",
    "last_leg.arrival_airport_id AS dest_airport_id",
    "last_leg.arrival_airport_name AS dest_airport_name",
    "last_leg.arrival_datetime AS dest_arrival_ts",
    "first_leg.airline AS airline_name",
    "first_leg.travel_class AS cabin_name",
    "search_timestamp AS offer_created_ts",
)
LAYOVER_COLUMNS = (
    *ITINERARY_KEY,
    "layover_number AS layover_seq",
    "layover_duration",
    "layover_airport_id",
    "layover_airport_name",
    "is_overnight",
)
RUN_MONTH = "run_month"
LOAD_UNIT = "unit"


def run_month() -> Column:
    """Return the run month as yyyyMM, or 0 if the `date` partition value can't be parsed."""
    year_month = F.concat(F.substring("date", 7, 4), F.substring("date", 4, 2))
    return F.zeroifnull(year_month.try_cast("int")).alias(RUN_MONTH)


def load_unit(df: DataFrame) -> Column:
    """Hash the key that groups rows for loading: `search_id`, or the token if that is null."""
    token = F.col("departure_token") if "departure_token" in df.columns else F.lit(None)
    return F.xxhash64(F.coalesce("search_id", token))


def legs(flights: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the flight columns used by the warehouse."""
    return flights.select(*LEG_COLUMNS, *extra_columns)


def numbered_legs(flights: DataFrame) -> DataFrame:
    """Return legs with ascending and descending row numbers and a leg count per itinerary."""
    one = F.lit(1)
    counted_df = with_window_aggregates(
        legs(flights),
        ITINERARY_KEY,
        ["leg_number"],
        before=sum_before(one),
        leg_cnt=group_sum(one),
    )
    preceding_count = F.zeroifnull("before")
    return counted_df.select(
        *LEG_COLUMNS,
        (preceding_count + 1).cast("int").alias("rn_asc"),
        (F.col("leg_cnt") - preceding_count).cast("int").alias("rn_desc"),
        "leg_cnt",
    )


def itineraries(flights: DataFrame, **extra_measures: Column) -> DataFrame:
    """Return one row per search and token with its departure, arrival, stop count and price.

    Null keys are grouped together, and duplicate rows count as stops.
    """
    return as_itineraries(summarise_legs(flights, **extra_measures), *extra_measures)


def summarise_legs(flights: DataFrame, **extra_measures: Column) -> DataFrame:
    """Aggregate legs by search and token using `SUMMARY_AGGREGATES`.

    The first and last legs are selected with `min` and `max` instead of a window, so each task
    partially aggregates its legs before the shuffle, however many an itinerary has.
    """
    legs_df = flights.withColumns(
        {
            "first_leg": nulls_last_key(*FIRST_LEG_COLUMNS),
            "last_leg": nulls_last_key(*LAST_LEG_COLUMNS),
            "legs": F.lit(1),
        }
    )
    measures = {name: aggregate(name) for name, aggregate in SUMMARY_AGGREGATES.items()}
    return legs_df.groupBy(*ITINERARY_KEY).agg(
        *[measure.alias(name) for name, measure in (measures | extra_measures).items()]
    )


def as_itineraries(summaries: DataFrame, *extra_columns: str) -> DataFrame:
    """Project fully aggregated leg summaries to the staged itineraries schema."""
    return summaries.selectExpr(*ITINERARY_COLUMNS, *extra_columns)


def layovers(cleansed_layovers: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the layover columns used to load the bridge table."""
    return cleansed_layovers.select(*map(F.expr, LAYOVER_COLUMNS), *extra_columns)


def history_points(price_history: DataFrame, *extra_columns: Column) -> DataFrame:
    """Convert price history rows to price observations."""
    snapshot_ts = times.from_epoch(F.col("timestamp"))
    return price_history.select(
        *_observation_columns(snapshot_ts, "PRICE_HISTORY"), *extra_columns
    )


def first_observations(
    search_parameters: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Return each search's price observation, preferring its ISO timestamp to epoch seconds."""
    snapshot_ts = F.coalesce(
        times.parse_iso_time("date_time"), times.from_epoch(F.col("timestamp"))
    )
    return search_parameters.select(
        *_observation_columns(snapshot_ts, "SEARCH_PARAMETERS"), *extra_columns
    )


def price_observations(
    price_history: DataFrame, search_parameters: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Union the price observations from both tables, tagged by `source`."""
    history_df = history_points(price_history, *extra_columns)
    return history_df.unionByName(first_observations(search_parameters, *extra_columns))


def _observation_columns(snapshot_ts: Column, source: str) -> list[Column]:
    return [
        F.col("search_id"),
        snapshot_ts.alias("snapshot_ts"),
        F.col("price").try_cast(AMOUNT).alias("price_amount"),
        F.lit(source).alias("source"),
    ]


@dataclass(frozen=True)
class Staging:
    """Staging views over one cleansed zone; `table` returns a cleansed table by name."""

    table: Callable[[str], DataFrame]

    @classmethod
    def over(cls, spark: SparkSession, cleansed_dir: str) -> "Staging":
        """Create staging views over the cleansed zone at `cleansed_dir`.

        Each table's files are listed once, on first use, so all views read the same snapshot of it
        even while cleansing runs append data.
        """
        return cls(shared(partial(read_table, spark, cleansed_dir)))

    def where(self, predicate: Column) -> "Staging":
        """Return views over filtered tables; predicates on partition columns prune partitions."""
        return Staging(lambda name: self.table(name).where(predicate))

    def ledger(self) -> DataFrame:
        """Count rows across the staged tables by `load_unit` and cleansing date."""
        tables = map(self.table, STAGED_TABLES)
        units_df = reduce(
            DataFrame.union,
            [df.select(load_unit(df).alias(LOAD_UNIT), "date") for df in tables],
        )
        return (
            units_df.groupBy(LOAD_UNIT, "date")
            .agg(F.count("*").alias("rows"))
            .select("*", run_month())
        )

    def legs(self, *extra_columns: Column) -> DataFrame:
        """Return one row per leg."""
        return legs(self.table("flights"), *extra_columns)

    def itineraries(self) -> DataFrame:
        """Return one row per offered itinerary."""
        return itineraries(self.table("flights"))

    def layovers(self, *extra_columns: Column) -> DataFrame:
        """Return one row per layover."""
        return layovers(self.table("layovers"), *extra_columns)

    def observations(self, *extra_columns: Column) -> DataFrame:
        """Return one row per price observation from either source."""
        sources = self.table("price_history"), self.table("search_parameters")
        return price_observations(*sources, *extra_columns)

    def register_views(self) -> None:
        """Register temp views for the cleansed tables (`ext_*`) and staging views (`vw_stg_*`)."""
        views = {
            **{f"ext_{name}": self.table(name) for name in STAGED_TABLES},
            "vw_stg_flight_legs": self.legs(),
            "vw_stg_itineraries": self.itineraries(),
            "vw_stg_layovers": self.layovers(),
            "vw_stg_price_history": history_points(self.table("price_history")),
            "vw_stg_search_parameters": first_observations(
                self.table("search_parameters")
            ),
        }
        for name, view in views.items():
            view.createOrReplaceTempView(name)
