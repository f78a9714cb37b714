"""Fare history analyses: consolidation, price trends and comparison with offers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faremart.functions import times
from faremart.operators.ordered import as_of_join
from faremart.operators.skew import join_many_to_one
from faremart.plans.analytics.entities import TRIP_KEY, offers, with_trips
from faremart.plans.warehouse.dimensions import CALENDAR_END, CALENDAR_START
from faremart.schemas import ITINERARY_KEY
from faremart.sources.scratch import materialize


def filter_valid_price_points(price_history: DataFrame) -> DataFrame:
    """Keep rows with a price and a valid timestamp, adding the UTC date as `price_date`."""
    points = price_history.withColumn(
        "price_date", times.epoch_date(F.col("timestamp"))
    )
    return points.where("price IS NOT NULL AND price_date IS NOT NULL")


def consolidate_histories(
    price_history: DataFrame, search_parameters: DataFrame
) -> DataFrame:
    """Merge the price histories of each trip's searches into one daily series.

    Each day uses its latest price point. Ties go to the search whose history ends latest, then
    to the lower price.
    """
    points = filter_valid_price_points(price_history).where("search_id IS NOT NULL")
    max_timestamps = points.groupBy("search_id").agg(F.max("timestamp").alias("reach"))
    searches = materialize(with_trips(max_timestamps, search_parameters))
    daily_prices = points.groupBy("search_id", "price_date").agg(
        F.min(F.struct((-F.col("timestamp")).alias("age"), "price")).alias("latest"),
        F.min("price").alias("low_price"),
        F.max("price").alias("high_price"),
    )
    sort_key = F.struct("latest.age", -F.col("reach"), "latest.price")
    return (
        join_many_to_one(daily_prices, searches, ["search_id"])
        .groupBy(*TRIP_KEY, "price_date")
        .agg(
            F.min(sort_key)["price"].alias("price"),
            F.min("low_price").alias("low_price"),
            F.max("high_price").alias("high_price"),
            F.count("*").alias("searches"),
        )
    )


def price_trend(price_history: DataFrame) -> DataFrame:
    """Compute each destination's daily lowest fare, 7-day average, 7-day change and record lows.

    Gaps are forward-filled. Dates are limited to the warehouse calendar to bound window size.
    """
    daily_lows = (
        filter_valid_price_points(price_history)
        .where(
            (F.col("price") > 0)
            & F.col("price_date").between(CALENDAR_START, CALENDAR_END)
        )
        .groupBy("arrival_city", F.col("price_date").alias("observed_on"))
        .agg(F.min("price").alias("low_price"))
    )
    city_window = Window.partitionBy("arrival_city")
    fill_end = F.date_sub(
        F.lead("observed_on").over(city_window.orderBy("observed_on")), 1
    )
    filled = daily_lows.withColumn(
        "holds_until", F.coalesce(fill_end, "observed_on")
    ).withColumn(
        "day",
        F.explode(F.sequence(F.unix_date("observed_on"), F.unix_date("holds_until"))),
    )

    day_window = city_window.orderBy("day")
    low_price = F.col("low_price")
    previous_min = F.min(low_price).over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return filled.select(
        "arrival_city",
        F.date_from_unix_date("day").alias("price_date"),
        (F.col("day") == F.unix_date("observed_on")).alias("observed"),
        low_price,
        F.avg(low_price).over(day_window.rowsBetween(-6, 0)).alias("avg_7d"),
        (low_price - F.lag(low_price, 7).over(day_window)).alias("change_7d"),
        F.coalesce(low_price < previous_min, F.lit(True)).alias("record_low"),
    )


def offer_versus_history(
    flights: DataFrame, price_history: DataFrame, search_parameters: DataFrame
) -> DataFrame:
    """Compare each priced offer with its trip's latest historical fare as of the search time.

    Offers from the same search run share that fare, so the as-of join looks it up once per run.
    """
    join_keys = ["search_id", "timestamp"]
    fares = materialize(
        offers(flights)
        .where("price > 0")
        .select(*ITINERARY_KEY, "price", times.to_epoch("seen_ts").alias("timestamp"))
    )
    points = (
        with_trips(
            price_history.where("price > 0 AND timestamp IS NOT NULL"),
            search_parameters,
        )
        .groupBy(*TRIP_KEY, "timestamp")
        .agg(F.min("price").alias("price"))
    )
    search_runs = with_trips(fares.select(*join_keys).distinct(), search_parameters)
    as_of_fares = as_of_join(search_runs, points, TRIP_KEY, "timestamp").select(
        *join_keys, "point"
    )
    return join_many_to_one(fares, as_of_fares, join_keys).selectExpr(
        *ITINERARY_KEY,
        "price",
        "point.timestamp AS history_epoch",
        "point.price AS history_price",
        "double(price) / point.price AS ratio",
    )
