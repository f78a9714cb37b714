"""Read the tables of a published star schema and resolve their foreign keys."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faremart.plans.warehouse.facts import OFFER_KEY, WORKING_COLUMNS
from faremart.schemas import ITINERARY_KEY
from faremart.sources.table_set import TableSet

CALENDAR_DIMENSIONS = ("dim_date", "dim_time")
DIMENSIONS = (
    *CALENDAR_DIMENSIONS,
    "dim_airport",
    "dim_airline",
    "dim_aircraft",
    "dim_cabin",
    "dim_search",
)
# Maps each fact table to the measure summed for its control total.
CONTROL_MEASURES = {
    "fact_itinerary_offer": "price_eur",
    "fact_flight_leg": "flight_duration",
    "bridge_itinerary_layover": "layover_duration",
    "fact_price_snapshot": "price_amount",
}
FACTS = tuple(CONTROL_MEASURES)
STAR_TABLES = (*DIMENSIONS, *FACTS)


def summed_carbon() -> Column:
    """Sum carbon emissions over an offer's legs, each of which repeats the itinerary total."""
    return F.sum(F.zeroifnull("carbon_emissions"))


class Star:
    """A consistent snapshot of the warehouse, isolated from loads published later.

    Legs, layovers and price snapshots look up their search and token in the offer fact table. For
    a data mart without that table, pass the `offers` from its load.
    """

    def __init__(self, tables: TableSet) -> None:
        self._tables = tables

    @classmethod
    def open(cls, spark: SparkSession, warehouse_dir: str) -> "Star":
        """Open the latest published version in a warehouse directory."""
        return cls(TableSet(spark, warehouse_dir))

    def table(self, name: str) -> DataFrame:
        """Read a dimension, fact or bridge table with only its declared columns."""
        return self._tables.read(name).drop(*WORKING_COLUMNS)

    def register_views(self) -> None:
        """Register all eleven tables as temp views under their own names."""
        for name in STAR_TABLES:
            self.table(name).createOrReplaceTempView(name)

    def offers(self, predicate: Column | str = "true") -> DataFrame:
        """Return the offers matching `predicate`, with airport codes, airline and cabin.

        An airport resolves if its code has a current row, regardless of which version the offer
        was loaded with. A predicate on `departure_month` enables partition pruning.
        """
        offers = self._tables.read("fact_itinerary_offer").where(predicate)
        current_airports = self.table("dim_airport").where("is_current")
        codes = current_airports.selectExpr(
            "airport_id AS code", "airport_id"
        ).distinct()
        for role, prefix in (("departure", "origin"), ("arrival", "dest")):
            key = f"{role}_airport_key"
            attributes = {f"{prefix}_id": "airport_id"}
            offers = _join_dimension_attributes(
                offers.withColumn(key, F.col(f"{prefix}_airport_id")),
                key,
                codes,
                **attributes,
            )
        return self._show_names(
            offers.drop(*WORKING_COLUMNS), "dim_airline", "dim_cabin"
        )

    def offers_with_searches(self) -> DataFrame:
        """Return `offers` with a `dim_search` match flag and the search's creation timestamp."""
        attributes = {"search_known": "search_key", "search_created_ts": "created_ts"}
        offers = _join_dimension_attributes(
            self.offers(), "search_key", self.table("dim_search"), **attributes
        )
        return offers.withColumn("search_known", F.isnotnull("search_known"))

    def offers_with_carbon(self, predicate: Column | str = "true") -> DataFrame:
        """Return `offers` that have legs, with `total_co2`. Legs are filtered before summing."""
        offer_keys = (
            self._tables.read("fact_itinerary_offer").where(predicate).select(OFFER_KEY)
        )
        legs = self.table("fact_flight_leg").join(offer_keys, OFFER_KEY, "semi")
        co2_totals = legs.groupBy(OFFER_KEY).agg(summed_carbon().alias("total_co2"))
        return self.offers(predicate).join(co2_totals, OFFER_KEY)

    def legs(self, offers: DataFrame | None = None) -> DataFrame:
        """Return the leg fact table with each offer's search and token and dimension attributes."""
        legs = self._with_offer("fact_flight_leg", offers)
        airports = self._airports()
        legs = _join_dimension_attributes(
            legs, "departure_airport_key", airports, departure_airport_id="airport_id"
        )
        legs = _join_dimension_attributes(
            legs, "arrival_airport_key", airports, arrival_airport_id="airport_id"
        )
        return self._show_names(legs, "dim_aircraft", "dim_airline", "dim_cabin")

    def layovers(self, offers: DataFrame | None = None) -> DataFrame:
        """Return the bridge table with each offer's search and token and airport code and name."""
        layovers = self._with_offer("bridge_itinerary_layover", offers)
        attributes = {
            "layover_airport_id": "airport_id",
            "layover_airport_name": "airport_name",
        }
        return _join_dimension_attributes(
            layovers, "layover_airport_key", self._airports(), **attributes
        )

    def snapshots(self, offers: DataFrame | None = None) -> DataFrame:
        """Return the snapshot fact table with each offer's search and token."""
        return self._with_offer("fact_price_snapshot", offers)

    def control_totals(self) -> DataFrame:
        """Return each table's row count, current row count and control total for reconciliation."""
        return reduce(DataFrame.union, [self._totals(name) for name in STAR_TABLES])

    def _totals(self, name: str) -> DataFrame:
        df, null = self.table(name), F.lit(None)
        current_count = F.count_if("is_current") if "is_current" in df.columns else null
        measure = F.col(CONTROL_MEASURES[name]) if name in FACTS else null
        missing_airport = F.isnull("departure_airport_key") | F.isnull(
            "arrival_airport_key"
        )
        unresolved_count = (
            F.count_if(missing_airport) if name == "fact_itinerary_offer" else null
        )
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            current_count.cast("bigint").alias("current_rows"),
            F.sum(measure.cast("decimal(28,2)")).alias("control_total"),
            unresolved_count.cast("bigint").alias("unresolved_offers"),
        )

    def _airports(self) -> DataFrame:
        """Map all keys of airports with a current row, including expired keys, to its name."""
        airports = self.table("dim_airport")
        current_by_id = airports.where("is_current").groupBy("airport_id")
        names_df = current_by_id.agg(
            F.max_by("airport_name", "airport_key").alias("airport_name")
        )
        joined_df = airports.drop("airport_name").join(names_df, "airport_id")
        return joined_df.select("airport_key", *names_df.columns)

    def _with_offer(self, name: str, offers: DataFrame | None) -> DataFrame:
        offers = self.table("fact_itinerary_offer") if offers is None else offers
        return _join_dimension_attributes(
            self.table(name), OFFER_KEY, offers, **{c: c for c in ITINERARY_KEY}
        )

    def _show_names(self, df: DataFrame, *dimensions: str) -> DataFrame:
        """Replace foreign keys with names; each dimension's columns must start with (key, name)."""
        for dimension in map(self.table, dimensions):
            key, name_col = dimension.columns[:2]
            df = _join_dimension_attributes(df, key, dimension, **{name_col: name_col})
        return df


def _join_dimension_attributes(
    df: DataFrame, key: str, target: DataFrame, **attributes: str
) -> DataFrame:
    """Left join the current rows of `target` and replace the foreign `key` with `attributes`."""
    if "is_current" in target.columns:
        target = target.where("is_current")
    lookup_df = target.selectExpr(
        f"{target.columns[0]} AS {key}",
        *[f"{column} AS {alias}" for alias, column in attributes.items()],
    )
    key_index = df.columns.index(key)
    columns = [*df.columns[:key_index], *attributes, *df.columns[key_index + 1 :]]
    return df.join(lookup_df, key, "left").select(*columns)
