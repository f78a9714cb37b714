"""Compact market summaries: price quantiles, distinct flight counts and most frequent flights."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faremart.functions import times
from faremart.plans.analytics.entities import ROUTE_KEY, select_price_quotes
from faremart.sources.scratch import materialize

PRICE_BANDS = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# 2**14 HyperLogLog (HLL) registers: 8 KB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14


def fare_bands(flights: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate price quantiles per destination, plus an overall row with a null destination.

    Each quantile is an observed price, with a relative rank error of about 1 / `accuracy`.
    """
    prices = select_price_quotes(flights).selectExpr(
        "destination AS arrival_city", "price"
    )
    summaries = prices.rollup("arrival_city").agg(
        F.count("*").alias("quotes"),
        F.percentile_approx("price", list(PRICE_BANDS.values()), accuracy).alias(
            "bands"
        ),
    )
    quantile_cols = [
        F.get("bands", index).alias(name) for index, name in enumerate(PRICE_BANDS)
    ]
    return summaries.where("quotes > 0").select(
        "arrival_city", "quotes", *quantile_cols
    )


def build_flight_sketches(flights: DataFrame) -> DataFrame:
    """Count leg rows and build an HLL sketch of dated flights per destination and search month."""
    flight_hash = F.xxhash64("flight_number", "departure_datetime")
    return (
        flights.where("flight_number IS NOT NULL AND departure_datetime IS NOT NULL")
        .groupBy(
            "arrival_city", times.month_key("search_timestamp").alias("search_month")
        )
        .agg(
            F.count("*").alias("leg_rows"),
            F.hll_sketch_agg(flight_hash, SKETCH_PRECISION).alias("sketch"),
        )
    )


def estimate_distinct_flights(sketches: DataFrame) -> DataFrame:
    """Estimate distinct flights from sketches by destination and month, destination and overall."""
    totals = sketches.rollup("arrival_city", "search_month").agg(
        F.sum("leg_rows").alias("leg_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_flights"),
    )
    return totals.where("leg_rows > 0")


def frequent_flights(flights: DataFrame, support_denominator: int = 2000) -> DataFrame:
    """Return flights that account for at least 1 / `support_denominator` of all legs.

    Counts are exact. Legs far outnumber distinct flights, so partial aggregation shuffles no
    more data than a sketch would, and it avoids merging all sketches in a single task.
    """
    legs = flights.selectExpr(
        "flight_number",
        "departure_airport_id AS origin",
        "arrival_airport_id AS destination",
    )
    counts = legs.dropna().groupBy("flight_number", *ROUTE_KEY)
    counts = materialize(counts.agg(F.count("*").alias("estimated_rows")))
    total = counts.select(F.sum("estimated_rows")).scalar()
    return counts.where(F.col("estimated_rows") * support_denominator >= total)
