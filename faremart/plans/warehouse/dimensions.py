"""The seven dimensions: two generated calendar dimensions and five that are merged on each load.

Each merge takes the stored dimension and returns the full updated table. Existing rows keep their
surrogate keys.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faremart.functions import times
from faremart.operators import merge
from faremart.operators.keys import fill_missing_keys, max_key
from faremart.sources.scratch import materialize

CALENDAR_START = date(2023, 1, 1)
CALENDAR_END = date(2027, 12, 31)
MINUTES_PER_DAY = 24 * 60

# The roles of an airport in an itinerary, in merge order.
_AIRPORT_ROLES = ("origin", "dest")
AIRPORT_COLUMNS = tuple(
    f"{role}_airport_{field}" for role in _AIRPORT_ROLES for field in ("id", "name")
)


def build_dim_date(
    spark: SparkSession,
    start_date: date = CALENDAR_START,
    end_date: date = CALENDAR_END,
) -> DataFrame:
    """Build the date dimension, one row per day. Monday is weekday 1 and weeks follow ISO 8601."""
    offsets_df = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    dates_df = offsets_df.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("full_date")
    )
    day = F.col("full_date")
    return dates_df.select(
        times.date_key(day).alias("date_key"),
        day,
        (F.weekday(day) + 1).alias("day_of_week"),
        F.dayname(day).alias("day_name"),
        F.dayofmonth(day).alias("day_of_month"),
        F.weekofyear(day).alias("week_of_year"),
        F.month(day).alias("month_num"),
        F.monthname(day).alias("month_name"),
        F.quarter(day).alias("quarter_num"),
        F.year(day).alias("year_num"),
        (F.weekday(day) >= 5).alias("is_weekend"),
    )


def build_dim_time(spark: SparkSession) -> DataFrame:
    """Build the time dimension, one row per minute of the day."""
    minute_ts = times.from_epoch(F.col("id") * 60)
    return spark.range(0, MINUTES_PER_DAY, numPartitions=1).select(
        times.time_key(minute_ts).alias("time_key"),
        F.hour(minute_ts).alias("hour_num"),
        F.minute(minute_ts).alias("minute_num"),
        F.second(minute_ts).alias("second_num"),
        times.minute_of_day(minute_ts).alias("minute_of_day"),
    )


def airport_names(itineraries: DataFrame) -> DataFrame:
    """Return each airport's `is_origin` and `is_dest` flags and lexicographic max name per role."""
    occurrences_df = itineraries.selectExpr(
        "stack(2, 'origin', origin_airport_id, origin_airport_name,"
        " 'dest', dest_airport_id, dest_airport_name) AS (role, airport_id, name)"
    )
    agg_exprs = []
    for role in _AIRPORT_ROLES:
        has_role = F.col("role") == role
        agg_exprs.append(F.bool_or(has_role).alias(f"is_{role}"))
        agg_exprs.append(F.max(F.when(has_role, F.col("name"))).alias(f"{role}_name"))
    return (
        occurrences_df.dropna(subset="airport_id")
        .distinct()
        .groupBy("airport_id")
        .agg(*agg_exprs)
    )


def merge_airports(
    stored: DataFrame, itineraries: DataFrame, load_time: datetime
) -> DataFrame:
    """Merge origin and then destination airports (SCD Type 2), closing rows whose name changed.

    A pass that closes a row does not insert a new version. An airport renamed in the destination
    pass therefore has no current row until the next load, and its offers get a null airport key.
    """
    names_df = materialize(airport_names(itineraries))
    merged_df = stored
    for role in _AIRPORT_ROLES:
        source_df = names_df.where(f"is_{role}").selectExpr(
            "airport_id", f"{role}_name AS airport_name"
        )
        merged_df = merge.scd2_close_or_insert(
            merged_df,
            source_df,
            "airport_id",
            "airport_name",
            times.timestamp_literal(load_time),
        )
    return _assign_surrogate_keys(merged_df, stored)


def merge_airlines(
    stored: DataFrame, itineraries: DataFrame, load_time: datetime
) -> DataFrame:
    """Insert the first-leg airlines that match no current row, ignoring case."""
    source_df = merge.distinct_ignore_case(itineraries, "airline_name").withColumns(
        {"effective_ts": times.timestamp_literal(load_time), "is_current": F.lit(True)}
    )
    merged_df = merge.insert_if_not_matched(
        stored, source_df, "airline_name", matchable=F.col("is_current")
    )
    return _assign_surrogate_keys(merged_df, stored)


def merge_aircraft(stored: DataFrame, legs: DataFrame) -> DataFrame:
    """Insert the aircraft types that match no existing row, ignoring case."""
    source_df = merge.distinct_ignore_case(
        legs.selectExpr("airplane_type AS aircraft_type"), "aircraft_type"
    )
    return _assign_surrogate_keys(
        merge.insert_if_not_matched(stored, source_df, "aircraft_type"), stored
    )


def merge_cabins(stored: DataFrame, legs: DataFrame) -> DataFrame:
    """Insert the cabin classes that match no existing row, ignoring case."""
    source_df = merge.distinct_ignore_case(
        legs.selectExpr("travel_class AS cabin_name"), "cabin_name"
    )
    return _assign_surrogate_keys(
        merge.insert_if_not_matched(stored, source_df, "cabin_name"), stored
    )


def merge_searches(stored: DataFrame, observations: DataFrame) -> DataFrame:
    """Upsert every search with the timestamp of its earliest price observation."""
    source_df = (
        observations.dropna(subset="search_id")
        .groupBy("search_id")
        .agg(F.min("snapshot_ts").alias("created_ts"))
    )
    return _assign_surrogate_keys(merge.upsert(stored, source_df, "search_id"), stored)


def _assign_surrogate_keys(merged_df: DataFrame, stored: DataFrame) -> DataFrame:
    key_col = stored.columns[0]
    return fill_missing_keys(merged_df, key_col, max_key(stored, key_col))
