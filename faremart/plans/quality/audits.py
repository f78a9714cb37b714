"""Audit integrity constraints that neither Parquet nor the star schema enforces."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faremart.operators.skew import apply_within_groups
from faremart.plans.warehouse.star import DIMENSIONS, Star
from faremart.schemas import ITINERARY_KEY

_SEARCH_RUN_KEY = ("search_id", "date", "time")
# Cleansed table -> output column for its row count.
_ROW_COUNT_COLUMNS = {
    "search_metadata": "metadata_rows",
    "search_parameters": "parameter_rows",
    "price_history": "history_rows",
    "flights": "leg_rows",
    "layovers": "layover_rows",
}

_SHARED_FOREIGN_KEYS = {
    "departure_airport_key": "dim_airport",
    "arrival_airport_key": "dim_airport",
    "airline_key": "dim_airline",
    "cabin_key": "dim_cabin",
    "departure_date_key": "dim_date",
    "arrival_date_key": "dim_date",
    "departure_time_key": "dim_time",
    "arrival_time_key": "dim_time",
}
# Fact table -> foreign key column -> referenced dimension.
FOREIGN_KEYS = {
    "fact_itinerary_offer": {**_SHARED_FOREIGN_KEYS, "search_key": "dim_search"},
    "fact_flight_leg": {**_SHARED_FOREIGN_KEYS, "aircraft_key": "dim_aircraft"},
    "bridge_itinerary_layover": {"layover_airport_key": "dim_airport"},
    "fact_price_snapshot": {
        "snapshot_date_key": "dim_date",
        "snapshot_time_key": "dim_time",
    },
}


def reconcile_searches(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Reconcile each search's row counts across the five cleansed tables.

    `mismatch` indicates a failed write; `repeated` indicates a search cleansed more than once.
    """

    def tag_with_source(name: str) -> DataFrame:
        follows_layover = F.col("leg_number") > 0 if name == "flights" else F.lit(False)
        return tables[name].select(
            *_SEARCH_RUN_KEY,
            F.lit(name).alias("table"),
            follows_layover.alias("follows"),
        )

    counts = {
        column: F.count_if(F.col("table") == name)
        for name, column in _ROW_COUNT_COLUMNS.items()
    }
    counts["expected_layovers"] = F.count_if("follows")
    searches = (
        reduce(DataFrame.union, map(tag_with_source, _ROW_COUNT_COLUMNS))
        .dropna(subset="search_id")
        .groupBy(*_SEARCH_RUN_KEY)
        .agg(*[count.alias(name) for name, count in counts.items()])
        .groupBy("search_id")
        .agg(*[F.sum(name).alias(name) for name in counts], F.count("*").alias("runs"))
    )
    mismatch = F.expr(
        "metadata_rows = 0 OR metadata_rows != parameter_rows OR layover_rows != expected_layovers"
    )
    status = F.when(mismatch, "mismatch").when(F.col("metadata_rows") > 1, "repeated")
    return searches.withColumn("status", status.otherwise("ok"))


def find_itinerary_violations(flights: DataFrame, layovers: DataFrame) -> DataFrame:
    """Validate legs and layovers, returning one row per itinerary and violated rule.

    Rows are grouped by stop: stop n covers leg n's arrival, layover n and leg n + 1's departure.
    Two aggregations can then compare adjacent legs without collecting or sorting an itinerary.
    """
    # Expand each row into one or two stop events: (stop, type, airport, minutes, reported total).
    fields = "(stop, kind, airport, minutes, total)"
    leg_events = flights.selectExpr(
        *ITINERARY_KEY,
        "stack(2, bigint(leg_number), 'landing', arrival_airport_id,"
        " flight_duration, total_itinerary_duration,"
        f" leg_number - 1L, 'take-off', departure_airport_id, 0L, NULL) AS {fields}",
    )
    layover_events = layovers.selectExpr(
        *ITINERARY_KEY,
        "bigint(layover_number)",
        "'wait'",
        "NULL",
        "layover_duration",
        "NULL",
    )
    events = leg_events.union(layover_events).where(
        "search_id IS NOT NULL AND departure_token IS NOT NULL"
    )
    return apply_within_groups(events, ["search_id"], _rule_violations)


def _rule_violations(calls: DataFrame) -> DataFrame:
    event_type = F.col("kind")
    arrival_airport, departure_airport = (
        F.max(F.when(event_type == name, F.col("airport")))
        for name in ("landing", "take-off")
    )
    stops = calls.groupBy(*ITINERARY_KEY, "stop").agg(
        F.count_if(event_type == "landing").alias("legs"),
        F.count_if(event_type == "wait").alias("waits"),
        (arrival_airport != departure_airport).alias("changes_airport"),
        F.sum(F.col("minutes").cast("decimal(20,0)")).alias("minutes"),
        F.bool_and(F.isnotnull("minutes")).alias("timed"),
        F.max("total").alias("total"),
    )
    itineraries = stops.groupBy(*ITINERARY_KEY).agg(
        F.expr("sum(legs) = 0").alias("no_legs"),
        F.expr("max(greatest(legs, waits)) > 1").alias("repeated"),
        F.expr("sum(waits) != sum(legs) - 1").alias("layover_count"),
        F.expr("bool_or(changes_airport)").alias("broken_chain"),
        F.expr("bool_and(timed) AND sum(minutes) != max(total)").alias(
            "duration_mismatch"
        ),
    )

    can_validate = ~F.col("no_legs") & ~F.col("repeated")
    dependent_rules = ("layover_count", "broken_chain", "duration_mismatch")
    results = itineraries.withColumns(
        {rule: can_validate & F.col(rule) for rule in dependent_rules}
    )
    return (
        results.unpivot(ITINERARY_KEY, None, "rule", "broken")
        .where("broken")
        .drop("broken")
    )


def audit_foreign_keys(star: Star, **fact_overrides: DataFrame) -> DataFrame:
    """Count the rows with null or orphaned foreign keys per fact table and key column.

    Each fact table is scanned once and pre-aggregated by key value before the join. A fact table
    that isn't stored can be passed by name, as a DataFrame with row counts in a `copies` column.
    """
    stored_facts = [fact for fact in FOREIGN_KEYS if fact not in fact_overrides]
    facts = {
        fact: star.table(fact).withColumn("copies", F.lit(1)) for fact in stored_facts
    } | fact_overrides
    key_counts = reduce(
        DataFrame.union, [_count_foreign_keys(fact, df) for fact, df in facts.items()]
    )
    dimension_keys = reduce(
        DataFrame.union, [_dimension_keys(star, dimension) for dimension in DIMENSIONS]
    )
    is_orphan = F.isnotnull("key") & F.isnull("known")
    return (
        key_counts.join(dimension_keys, ["dimension", "key"], "left")
        .groupBy("table_name", "key_column")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.isnull("key"), F.col("count")).otherwise(0)).alias(
                "null_keys"
            ),
            F.sum(F.when(is_orphan, F.col("count")).otherwise(0)).alias("orphan_keys"),
        )
    )


def _count_foreign_keys(fact: str, df: DataFrame) -> DataFrame:
    keys = FOREIGN_KEYS[fact]
    key_counts = (
        df.unpivot("copies", list(keys), "key_column", "key")
        .groupBy("key_column", "key")
        .agg(F.sum("copies").alias("count"))
    )
    # A zero-count row keeps each key column in the audit when the fact table is empty.
    zero_counts = df.sparkSession.range(1).select(
        F.explode(F.lit(list(keys))), F.lit(None), F.lit(0)
    )
    dimension_by_key = F.map_from_arrays(F.lit(list(keys)), F.lit(list(keys.values())))
    return key_counts.union(zero_counts).withColumns(
        {"table_name": F.lit(fact), "dimension": dimension_by_key[F.col("key_column")]}
    )


def _dimension_keys(star: Star, dimension: str) -> DataFrame:
    table = star.table(dimension)
    return table.selectExpr(
        f"'{dimension}' AS dimension", f"{table.columns[0]} AS key", "true AS known"
    )
