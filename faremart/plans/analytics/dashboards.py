"""Dashboard aggregates over star schema offers, read from the warehouse or resolved on the fly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremart.functions import times
from faremart.functions.numbers import mean
from faremart.operators.ordered import with_window_aggregates, group_sum, sum_before
from faremart.sources.scratch import materialize


def fare_rollup(offers: DataFrame) -> DataFrame:
    """Aggregate offers, searches and prices over a cube of destination, airline and cabin.

    `grain` is the grouping id, where bits 4, 2 and 1 mark the respective column as rolled up.
    Offers are pre-aggregated per search, so fewer rows are expanded into the eight grouping sets.
    """
    dimensions = ["dest_id", "airline_name", "cabin_name"]
    per_search = offers.groupBy(*dimensions, "search_id").agg(
        F.count("*").alias("offers"),
        F.count_if(F.col("stops_count") == 0).alias("direct_offers"),
        F.count("price_eur").alias("prices"),
        F.sum(F.col("price_eur").cast("double")).alias("price_sum"),
        F.min("price_eur").alias("min_price"),
        F.max("price_eur").alias("max_price"),
    )
    metrics = {
        "offers": F.sum("offers"),
        "searches": F.count_distinct("search_id"),
        "direct_offers": F.sum("direct_offers"),
        "min_price": F.min("min_price"),
        "avg_price": F.try_divide(F.sum("price_sum"), F.sum("prices")),
        "max_price": F.max("max_price"),
    }
    totals = per_search.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("grain"),
        *[metric.alias(name) for name, metric in metrics.items()],
    )
    return totals.select("grain", *dimensions, *metrics)


def _fare_metrics() -> list[Column]:
    return [
        F.count("*").alias("offers"),
        mean("price_eur").alias("avg_price"),
        F.min("price_eur").alias("min_price"),
    ]


def departure_day_fares(offers: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Aggregate fares by departure date, including dates in `dim_date` with no offers."""
    daily_fares = offers.groupBy(F.col("departure_date_key").alias("date_key")).agg(
        *_fare_metrics()
    )
    return dim_date.join(daily_fares, "date_key", "left").fillna(0, ["offers"])


def departure_minute_fares(offers: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Aggregate fares by departure time truncated to the minute, including minutes with no offers."""
    minute_key = (
        F.col("departure_time_key") - F.col("departure_time_key") % 100
    ).alias("time_key")
    minute_fares = offers.groupBy(minute_key).agg(*_fare_metrics())
    return dim_time.join(minute_fares, "time_key", "left").fillna(0, ["offers"])


def departure_slot_fares(
    offers: DataFrame, dim_date: DataFrame, dim_time: DataFrame
) -> DataFrame:
    """Aggregate fares by departure quarter, weekday and hour, for offers matching both dimensions."""
    return (
        offers.join(dim_date, F.col("departure_date_key") == F.col("date_key"))
        .join(dim_time, F.col("departure_time_key") == F.col("time_key"))
        .groupBy(
            "year_num",
            "quarter_num",
            "day_of_week",
            "day_name",
            "is_weekend",
            "hour_num",
        )
        .agg(*_fare_metrics())
    )


def snapshot_price_gap(offers: DataFrame, observations: DataFrame) -> DataFrame:
    """Compare offers with the price observations of the same search, per destination and month.

    This is equivalent to aggregating the snapshot fact table, but avoids its many-to-many join.
    Each search's offers and observations are unioned and sorted by price, and a running count
    gives the number of cheaper offers for each observation.
    """
    search_keys = ["search_id", "dest_id"]
    offer_prices = materialize(
        offers.where("search_id IS NOT NULL AND price_eur IS NOT NULL")
        .groupBy(*search_keys, F.col("price_eur").alias("price"))
        .agg(F.count("*").alias("offers"))
    )
    observed_prices = (
        observations.dropna(subset=["search_id", "snapshot_ts", "price_amount"])
        .groupBy(
            "search_id",
            times.month_key("snapshot_ts").alias("snapshot_month"),
            F.col("price_amount").alias("price"),
        )
        .agg(F.count("*").alias("points"))
        .join(offer_prices.select(*search_keys).distinct(), "search_id")
    )

    # Observations have null `offers` and sort first on ties, so equal prices don't count as cheaper.
    price = F.col("price").cast("double")
    compared = with_window_aggregates(
        materialize(
            offer_prices.unionByName(observed_prices, allowMissingColumns=True)
        ),
        search_keys,
        ["price", "offers"],
        cheaper=sum_before("offers"),
        search_offers=group_sum("offers"),
        offer_price_sum=group_sum(F.col("offers") * price),
    ).where("offers IS NULL")

    observation_count = F.col("points")
    per_search = compared.groupBy(*search_keys, "snapshot_month").agg(
        F.sum(observation_count * F.col("search_offers")).alias("pairs"),
        F.max("search_offers").alias("offers"),
        F.sum(observation_count * F.col("search_offers") * price).alias(
            "snapshot_price_sum"
        ),
        F.sum(observation_count * F.col("offer_price_sum")).alias("offer_price_sum"),
        F.sum(observation_count * F.zeroifnull("cheaper")).alias("cheaper_pairs"),
    )
    pair_count = F.sum("pairs")
    return per_search.groupBy("dest_id", "snapshot_month").agg(
        pair_count.alias("snapshots"),
        F.sum("offers").alias("offers"),
        (F.sum("snapshot_price_sum") / pair_count).alias("avg_snapshot_price"),
        (F.sum("offer_price_sum") / pair_count).alias("avg_offer_price"),
        (F.sum("cheaper_pairs") / pair_count).alias("cheaper_share"),
    )
