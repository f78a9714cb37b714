"""Predict offer fares, best-offer listings and flight delay warnings."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremart.functions import times
from faremart.operators.skew import join_many_to_one
from faremart.plans.analytics.entities import ROUTE_KEY, lead_days, offers_with_stops
from faremart.plans.models.linear import (
    categorical_feature,
    fit_predict_classification,
    build_model_dataset,
    fit_predict_regression,
)
from faremart.schemas import ITINERARY_KEY
from faremart.sources.scratch import materialize


def _seen_before(cutoff: datetime) -> Column:
    return F.col("seen_ts") < times.timestamp_literal(cutoff)


def _normalize_name(column: str) -> Column:
    return F.upper(F.trim(column))


def predict_fares(flights: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the fare of each priced offer seen at or after `cutoff`.

    The model is linear in log price, so feature effects are multiplicative.
    """
    offers = offers_with_stops(flights).where("price > 0")
    features = {
        "route": categorical_feature(*ROUTE_KEY),
        "origin": categorical_feature("origin"),
        "destination": categorical_feature("destination"),
        "airline": categorical_feature(_normalize_name("airline")),
        "cabin": categorical_feature(_normalize_name("cabin")),
        "trip_type": categorical_feature("trip_type"),
        "stops": categorical_feature("stops"),
        "lead_weeks": categorical_feature(F.floor(lead_days() / 7)),
        "month": categorical_feature(F.month("departure")),
        "weekday": categorical_feature(F.weekday("departure")),
        "log_duration": F.log(F.col("duration_min") / 480),
    }
    output_cols = [*ITINERARY_KEY, "price"]
    predicted = fit_predict_regression(
        build_model_dataset(
            offers, output_cols, features, F.log("price"), _seen_before(cutoff)
        )
    )
    return predicted.select(*output_cols, F.exp("prediction").alias("predicted_price"))


def score_best_offers(flights: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the probability that each offer seen at or after `cutoff` is listed as best.

    The label is relative, so features compare each offer with the others in the same search.
    """
    metrics = {
        "log_price": F.log("price"),
        "log_duration": F.log("duration_min"),
        "stops": F.col("stops").cast("double"),
    }
    offers = offers_with_stops(flights).withColumns(metrics)
    offers = materialize(offers.select(*ITINERARY_KEY, "is_best", "seen_ts", *metrics))
    search_stats = offers.groupBy("search_id").agg(
        F.count("*").alias("rivals"),
        *[F.min(name).alias(f"least_{name}") for name in metrics],
        *[F.avg(name).alias(f"mean_{name}") for name in metrics],
    )
    features = {"log_rivals": F.log("rivals")}
    for name in metrics:
        features[f"{name}_over_least"] = F.sqrt(F.col(name) - F.col(f"least_{name}"))
        features[f"{name}_over_mean"] = F.col(name) - F.col(f"mean_{name}")
        features[f"{name}_missing"] = F.isnull(name)

    enriched = join_many_to_one(offers, search_stats, ["search_id"])
    output_cols = [*ITINERARY_KEY, "is_best"]
    scored = fit_predict_classification(
        build_model_dataset(
            enriched, output_cols, features, F.col("is_best"), _seen_before(cutoff)
        )
    )
    return scored.withColumnRenamed("prediction", "score")


def score_delay_warnings(flights: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the probability of an often-delayed flag per flight first seen from `cutoff` on."""
    flight_key = ["flight_number", "departure_airport_id", "departure_datetime"]
    departures = (
        flights.dropna(subset=flight_key)
        .groupBy(*flight_key)
        .agg(
            (F.count_if("often_delayed") > 0).alias("flagged"),
            F.min("search_timestamp").alias("seen_ts"),
            F.max("airline").alias("airline"),
        )
    )
    features = {
        "airline": categorical_feature(_normalize_name("airline")),
        "carrier_code": categorical_feature(F.substring_index("flight_number", " ", 1)),
        "airport": categorical_feature("departure_airport_id"),
        "hours_after_noon": (F.hour("departure_datetime") - 12) / 12,
    }
    output_cols = [*flight_key, "flagged"]
    scored = fit_predict_classification(
        build_model_dataset(
            departures, output_cols, features, F.col("flagged"), _seen_before(cutoff)
        )
    )
    return scored.withColumnRenamed("prediction", "score")
