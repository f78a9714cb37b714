"""Resolve offers as an initial load would, for queries that don't justify building a warehouse."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremart.operators.keys import with_lookups
from faremart.operators.merge import distinct_ignore_case
from faremart.plans.warehouse import facts, staging
from faremart.plans.warehouse.dimensions import AIRPORT_COLUMNS, airport_names
from faremart.plans.warehouse.star import summed_carbon
from faremart.schemas import ITINERARY_KEY
from faremart.session import run_concurrently
from faremart.sources.scratch import materialize

# Maps each resolved column to the staged itinerary columns it is derived from.
_RESOLUTION_COLUMNS = {
    "origin_id": AIRPORT_COLUMNS,
    "dest_id": AIRPORT_COLUMNS,
    "airline_name": ("airline_name",),
    "cabin_name": ("cabin_name",),
}


def resolve_offers(
    flights: DataFrame,
    columns: Sequence[str] | None = None,
    predicate: Column | None = None,
    pre_lookup_filter: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Emulate `Star.offers` after an initial load, with `total_co2` and no surrogate keys.

    Dimension lookups are built from all offers in `flights`. Offers that match `predicate` are
    materialized with the requested `columns`; the rest contribute only distinct dimension values.
    Lookups are then applied to the rows returned by `pre_lookup_filter`.
    """
    resolved_cols = [
        name for name in _RESOLUTION_COLUMNS if columns is None or name in columns
    ]
    dim_cols = sorted(
        {column for name in resolved_cols for column in _RESOLUTION_COLUMNS[name]}
    )
    itineraries = staging.itineraries(flights, total_co2=summed_carbon())
    offers = itineraries.select(
        *dim_cols, *ITINERARY_KEY, *facts.offer_measures(), "total_co2"
    )
    fact_cols = [
        c for c in offers.drop(*dim_cols).columns if columns is None or c in columns
    ]
    if predicate is None:
        offers = df = materialize(offers.select(*dim_cols, *fact_cols))
    else:
        matched_offer = F.when(
            predicate, F.struct(*dict.fromkeys([*ITINERARY_KEY, *fact_cols]))
        )
        offers = materialize(
            offers.select(*dim_cols, matched_offer.alias("offer")).distinct()
        )
        df = offers.where("offer IS NOT NULL").select(*dim_cols, "offer.*")

    df = pre_lookup_filter(df) if pre_lookup_filter else df
    for name, lookup_df in _build_dimension_lookups(offers, flights).items():
        if name == "airport":
            keys = {
                "origin_id": F.col("origin_airport_id"),
                "dest_id": F.col("dest_airport_id"),
            }
        else:
            keys = {name: F.upper(name)}
        df = with_lookups(df, lookup_df, **keys)
    return df.select(*fact_cols, *resolved_cols)


def _build_dimension_lookups(
    offers: DataFrame, flights: DataFrame
) -> dict[str, DataFrame]:
    """Build a lookup table for each dimension whose columns are present in `offers`.

    The lookups are materialized; otherwise Spark would estimate them as large as their source.
    """
    lookups = {}
    if "origin_airport_id" in offers.columns:
        lookups["airport"] = _current_airports(offers)
    if "airline_name" in offers.columns:
        lookups["airline_name"] = _canonical_name_lookup(offers, "airline_name")
    if "cabin_name" in offers.columns:
        lookups["cabin_name"] = _canonical_name_lookup(flights, "travel_class")
    jobs = {
        name: partial(materialize, lookup_df) for name, lookup_df in lookups.items()
    }
    return run_concurrently(offers.sparkSession, jobs)


def _canonical_name_lookup(df: DataFrame, column: str) -> DataFrame:
    return distinct_ignore_case(df, column).select(
        F.upper(column).alias("match"), F.col(column).alias("found")
    )


def _current_airports(itineraries: DataFrame) -> DataFrame:
    """Return current airports; an initial load expires only origin/destination name conflicts."""
    names_differ = F.expr(
        "is_origin AND is_dest AND nvl(origin_name, '') != nvl(dest_name, '')"
    )
    current_df = airport_names(itineraries).where(~names_differ)
    return current_df.selectExpr("airport_id AS match", "airport_id AS found")
