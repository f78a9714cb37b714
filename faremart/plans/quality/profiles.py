"""Profile the cleansed data for column completeness and inconsistent name spellings."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faremart.functions import times
from faremart.operators.skew import join_many_to_one
from faremart.schemas import CLEANSED_PARTITION_COLUMNS
from faremart.sources.scratch import materialize

# Dimensions matched by name, mapped to the `flights` column that holds the name.
NAME_COLUMNS = {
    "dim_airline": "airline",
    "dim_aircraft": "airplane_type",
    "dim_cabin": "travel_class",
}


def profile_column_completeness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and nulls per cleansed table, column and run month.

    With a declared schema, a field renamed upstream is read as null instead of failing, so it
    shows up as a jump in `null_share`. Runs with an invalid date have a null month.
    """

    def count_nulls(name: str) -> DataFrame:
        columns = tables[name].drop(*CLEANSED_PARTITION_COLUMNS).columns
        null_counts = [F.count_if(F.isnull(column)).alias(column) for column in columns]
        daily_counts = (
            tables[name]
            .groupBy("date")
            .agg(F.count("*").alias("row_count"), *null_counts)
        )
        month = times.month_key(times.parse_folder_date("date")).alias("run_month")
        id_cols = [F.lit(name).alias("table_name"), month, "row_count"]
        return daily_counts.unpivot(id_cols, columns, "column_name", "nulls")

    return (
        reduce(DataFrame.union, map(count_nulls, tables))
        .groupBy("table_name", "column_name", "run_month")
        .agg(F.sum("row_count").alias("row_count"), F.sum("nulls").alias("nulls"))
        .withColumn("null_share", F.col("nulls") / F.col("row_count"))
    )


def find_whitespace_variants(flights: DataFrame) -> DataFrame:
    """Find names that differ from their canonical `usual_name` only in spacing, ignoring case.

    Dimension matching ignores case but not spaces, so these variants split report totals. The
    canonical name is the spelling used on the most legs, with ties broken by lowest sort order.
    """
    names = flights.select(
        *[F.col(column).alias(name) for name, column in NAME_COLUMNS.items()]
    )
    normalized_name = F.upper(F.trim(F.regexp_replace("name", " +", " ")))
    spellings = materialize(
        names.unpivot([], None, "dimension", "name")
        .dropna()
        .groupBy("dimension", "name")
        .agg(F.count("*").alias("legs"))
        .withColumn("tidied", normalized_name)
    )
    most_frequent = F.min(F.struct(-F.col("legs"), "name"))["name"]
    canonical_names = spellings.groupBy("dimension", "tidied").agg(
        most_frequent.alias("usual_name")
    )
    return (
        join_many_to_one(spellings, canonical_names, ["dimension", "tidied"])
        .where("upper(name) != upper(usual_name)")
        .select("dimension", "name", "usual_name", "legs")
    )
