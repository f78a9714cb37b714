"""A gap-free history of airport names that complements the airport dimension.

The dimension covers only origins and destinations, and has a validity gap after each name change.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def airport_history(flights: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each airport's most frequent daily name.

    Occurrences are aggregated to one row per airport and day before the window sort.
    """
    occurrences_df = flights.selectExpr(
        "to_date(search_timestamp) AS day",
        "stack(2, departure_airport_id, departure_airport_name,"
        " arrival_airport_id, arrival_airport_name) AS (airport_id, airport_name)",
    ).dropna()
    most_frequent_name = F.min(F.struct(-F.col("count"), "airport_name"))[
        "airport_name"
    ]
    daily_names_df = (
        occurrences_df.groupBy("airport_id", "day", "airport_name")
        .count()
        .groupBy("airport_id", "day")
        .agg(most_frequent_name.alias("airport_name"))
    )

    airport_window = Window.partitionBy("airport_id").orderBy("day")
    name_changed = ~F.equal_null(
        "airport_name", F.lag("airport_name").over(airport_window)
    )
    next_start = F.lead("day").over(airport_window)
    return (
        daily_names_df.withColumn("renamed", name_changed)
        .where("renamed")
        .select(
            "airport_id",
            F.row_number().over(airport_window).alias("version"),
            "airport_name",
            F.col("day").alias("valid_from"),
            next_start.alias("valid_to"),
            F.isnull(next_start).alias("is_current"),
        )
    )
