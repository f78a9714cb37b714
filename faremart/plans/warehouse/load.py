"""The warehouse job, which loads a cleansed zone into the star schema."""

from collections.abc import Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from faremart.operators.keys import DerivedKeys, write_with_surrogate_keys
from faremart.operators.skew import apply_within_groups
from faremart.plans.warehouse import dimensions, facts
from faremart.plans.warehouse.published import refresh_views
from faremart.plans.warehouse.staging import RUN_MONTH, Staging, itineraries, run_month
from faremart.plans.warehouse.star import (
    CALENDAR_DIMENSIONS,
    DIMENSIONS,
    FACTS,
    STAR_TABLES,
    Star,
)
from faremart.schemas import BIGINT, ITINERARY_KEY, MERGED_DIMENSIONS, STORED_DIMENSIONS
from faremart.session import run_concurrently, shared
from faremart.sources.scratch import materialize, scratch_scope
from faremart.sources.table_set import TableSet
from faremart.sources.tables import empty_table, read_table

# Control table that tracks how many cleansed rows the warehouse has loaded.
LEDGER = "loaded_rows"

# The dimensions that each fact needs for its foreign key lookups.
_DIMENSION_LOOKUPS = {
    "fact_itinerary_offer": ("dim_search", "dim_airport", "dim_airline", "dim_cabin"),
    "fact_flight_leg": ("dim_aircraft", "dim_airport", "dim_airline", "dim_cabin"),
    "bridge_itinerary_layover": ("dim_airport",),
    "fact_price_snapshot": (),
}
_SURROGATE_KEYS = {
    "fact_flight_leg": "flight_leg_key",
    "fact_price_snapshot": "price_snapshot_key",
}
# The staged itinerary columns that each table needs. The offer fact needs all of them.
_ITINERARY_COLUMNS = {
    "dim_airport": dimensions.AIRPORT_COLUMNS,
    "dim_airline": ("airline_name",),
    "fact_flight_leg": ITINERARY_KEY,
    "bridge_itinerary_layover": ITINERARY_KEY,
    "fact_price_snapshot": ITINERARY_KEY,
}


class WarehouseLoad:
    """Merges the dimensions, loads the facts, and publishes all tables atomically.

    A load always starts from the last published state. A failed load is invisible to readers, and
    the next load merges into that same state, so each merge is applied exactly once.

    Pass `only` to load a subset of tables and the dimensions they depend on, e.g. for a data mart.
    With `ledger_changes`, the staged searches are appended to the existing facts, which must not
    already contain them.
    """

    def __init__(
        self,
        staging: Staging,
        tables: TableSet,
        load_time: datetime,
        *,
        only: Collection[str] = STAR_TABLES,
        ledger_changes: DataFrame | None = None,
    ) -> None:
        if unknown_tables := set(only) - set(STAR_TABLES):
            raise ValueError(
                f"The star schema has no table {', '.join(sorted(unknown_tables))}"
            )
        self.staging = staging
        self.tables = tables
        self.load_time = load_time
        self._due = set(only).union(
            *[_DIMENSION_LOOKUPS.get(name, ()) for name in only]
        )
        if ledger_changes is None and (
            facts_to_reload := self._due.intersection(FACTS)
        ):
            for name in (*facts_to_reload, LEDGER):
                tables.drop(name)
        if self._due.issuperset(STAR_TABLES):
            self._due.add(LEDGER)
        self._ledger_changes = ledger_changes
        self._kept_offers = tables.read(FACTS[0]) if FACTS[0] in tables else None
        self._adopted: dict[str, DataFrame] = {}
        self._itineraries = shared(self._roll_up)
        self._offer_keys = shared(self._settle_offer_keys)
        self._written = shared(self._write)

    def adopt(self, name: str, dim_df: DataFrame) -> None:
        """Use an external dimension as the merge target, preserving its surrogate keys."""
        self._adopted[name] = dim_df

    def run(self) -> Star:
        """Write and publish the tables."""
        self.write(self._due)
        self.tables.publish(load_time=self.load_time.isoformat())
        refresh_views(self.tables)
        return Star(self.tables)

    def write(self, names: Collection[str]) -> None:
        """Write tables without publishing them. Each starts once its dependencies are ready."""
        run_concurrently(
            self.tables.spark, {name: partial(self._written, name) for name in names}
        )

    def offers(self) -> DataFrame:
        """Return the staged itineraries with the offer keys shared by all facts in this load."""
        return self._offer_keys().add_to(self._itineraries())

    def _roll_up(self) -> DataFrame:
        # Legs are sorted only after the shuffle, and offers of the same search stay co-located.
        itineraries_df = apply_within_groups(
            self.staging.legs(), ["search_id"], itineraries
        )
        if "fact_itinerary_offer" not in self._due:
            required_cols = {
                column
                for name in self._due
                for column in _ITINERARY_COLUMNS.get(name, ())
            }
            itineraries_df = itineraries_df.select(*sorted(required_cols))
        # Dimensions need only the distinct values, which are far fewer than the itineraries.
        return materialize(
            itineraries_df.distinct() if self._due.isdisjoint(FACTS) else itineraries_df
        )

    def _settle_offer_keys(self) -> DerivedKeys:
        if self._kept_offers is None:
            existing_keys_df = empty_table(
                self.tables.spark, StructType().add(facts.OFFER_KEY, BIGINT)
            )
        else:
            existing_keys_df = self._kept_offers.select(facts.OFFER_KEY)
        return DerivedKeys(self._itineraries(), ITINERARY_KEY, existing_keys_df)

    def _write(self, name: str) -> DataFrame:
        if name in CALENDAR_DIMENSIONS and self.tables.row_count(name) > 0:
            return self.tables.read(name)
        if name in DIMENSIONS:
            return self.tables.replace(name, self._dimension(name))
        partition_col = (
            facts.DEPARTURE_MONTH if name == "fact_itinerary_offer" else RUN_MONTH
        )
        append = partial(self.tables.replace_partitions, name, column=partition_col)
        if name == LEDGER:
            return append(
                self.staging.ledger()
                if self._ledger_changes is None
                else self._ledger_changes
            )
        if name in _SURROGATE_KEYS:
            return write_with_surrogate_keys(
                self.tables, self._fact(name), _SURROGATE_KEYS[name], append
            )
        return append(self._fact(name))

    def _airport_sightings(self) -> DataFrame:
        """Return the airports of staged and existing offers, as names are chosen across both."""
        staged_df = self._itineraries().select(*dimensions.AIRPORT_COLUMNS)
        if self._ledger_changes is None:
            return staged_df
        return staged_df.union(self._kept_offers.select(staged_df.columns))

    def _stored(self, name: str) -> DataFrame:
        if name in self._adopted:
            return self._adopted[name]
        if name in self.tables:
            return self.tables.read(name)
        return empty_table(self.tables.spark, MERGED_DIMENSIONS[name])

    def _dimension(self, name: str) -> DataFrame:
        if name == "dim_date":
            return dimensions.build_dim_date(self.tables.spark)
        if name == "dim_time":
            return dimensions.build_dim_time(self.tables.spark)
        stored_df = self._stored(name)
        if name == "dim_airport":
            return dimensions.merge_airports(
                stored_df, self._airport_sightings(), self.load_time
            )
        if name == "dim_airline":
            return dimensions.merge_airlines(
                stored_df, self._itineraries(), self.load_time
            )
        if name == "dim_aircraft":
            return dimensions.merge_aircraft(stored_df, self.staging.legs())
        if name == "dim_cabin":
            return dimensions.merge_cabins(stored_df, self.staging.legs())
        return dimensions.merge_searches(stored_df, self.staging.observations())

    def _fact(self, name: str) -> DataFrame:
        offers = self.offers()
        lookups = {
            dimension: self._written(dimension)
            for dimension in _DIMENSION_LOOKUPS[name]
        }
        if name == "fact_itinerary_offer":
            return facts.build_offer_fact(offers, **lookups)
        if name == "fact_flight_leg":
            return facts.build_leg_fact(
                self.staging.legs(run_month()), self._offer_keys(), **lookups
            )
        if name == "bridge_itinerary_layover":
            return facts.build_layover_bridge(
                self.staging.layovers(run_month()), offers, **lookups
            )
        return facts.build_snapshot_fact(self.staging.observations(run_month()), offers)


def build_warehouse(
    spark: SparkSession,
    cleansed: str,
    warehouse: str,
    load_time: datetime,
    seed_dir: str | None = None,
) -> Star:
    """Build the star schema from scratch, replacing any previously published version.

    Dimensions start empty, or are seeded from the `stored_*` tables in `seed_dir`.
    """
    tables = TableSet(spark, warehouse)
    tables.start_over()
    load = WarehouseLoad(Staging.over(spark, cleansed), tables, load_time)
    if seed_dir:
        for name, stored_table in STORED_DIMENSIONS.items():
            load.adopt(name, read_table(spark, seed_dir, stored_table))
    with scratch_scope(spark):
        return load.run()


def refresh_warehouse(
    spark: SparkSession, cleansed: str, warehouse: str, load_time: datetime
) -> Star:
    """Reload the full cleansed zone, preserving dimension keys and not duplicating fact rows."""
    load = WarehouseLoad(
        Staging.over(spark, cleansed), TableSet(spark, warehouse), load_time
    )
    with scratch_scope(spark):
        return load.run()
