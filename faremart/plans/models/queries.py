"""Models exposed as named queries over the cleansed tables in a data directory."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from faremart.plans.models import predictions, series, structure
from faremart.sources.tables import read_table, read_tables

# By default, models train on data observed before this time and score the rest.
DEFAULT_CUTOFF = datetime(2025, 9, 1)


def _daily_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.daily_fares(
        *read_tables(spark, data_dir, "price_history", "search_parameters")
    )


def fare_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on offers seen before `cutoff` and predict the fares of the remaining offers."""
    return predictions.predict_fares(read_table(spark, data_dir, "flights"), cutoff)


def best_offer_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the probability that each offer seen at or after `cutoff` is listed as best."""
    return predictions.score_best_offers(read_table(spark, data_dir, "flights"), cutoff)


def delay_flag_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the probability that each newly seen flight is flagged as often delayed."""
    return predictions.score_delay_warnings(
        read_table(spark, data_dir, "flights"), cutoff
    )


def price_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each tracked trip's daily fare for the two weeks starting at `cutoff`."""
    return series.forecast_fares(
        _daily_fares(spark, data_dir), cutoff.date() - timedelta(days=1)
    )


def fare_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the dates of sustained level shifts in each trip's fare."""
    return series.detect_level_shifts(_daily_fares(spark, data_dir))


def fare_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of stops, duration and booking lead time on fares per destination."""
    return structure.fare_coefficients(read_table(spark, data_dir, "flights"))


def route_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster routes into five market segments."""
    return structure.route_segments(read_table(spark, data_dir, "flights"))
