"""Market structure models: per-destination fare regression and route clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremart.functions.numbers import mean, fraction_where
from faremart.operators.regression import fit_least_squares
from faremart.plans.analytics.entities import (
    ROUTE_KEY,
    lead_days,
    offers_with_stops,
    filter_priced_offers,
)
from faremart.sources.scratch import materialize

_KMEANS_PARAMS = {"seed": 1, "maxIter": 200, "tol": 0.0}


def fare_coefficients(flights: DataFrame, min_offers: int = 50) -> DataFrame:
    """Regress log fare on stops, travel hours and lead days for each destination."""
    features = {
        "per_stop": F.col("stops"),
        "per_hour": F.col("duration_min") / 60,
        "per_lead_day": lead_days(),
    }
    training = (
        offers_with_stops(flights)
        .where("price > 0 AND duration_min > 0 AND departure IS NOT NULL")
        .withColumns({**features, "log_price": F.log("price")})
    )
    coefficients = fit_least_squares(
        training, ["destination"], "log_price", list(features)
    )
    return coefficients.withColumnRenamed("row_count", "offers").where(
        F.col("offers") >= min_offers
    )


def route_segments(flights: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster routes with k-means on mean fare, mean travel time and non-stop share."""
    routes = materialize(
        filter_priced_offers(offers_with_stops(flights))
        .where("duration_min > 0")
        .groupBy(*ROUTE_KEY)
        .agg(
            mean("price").alias("avg_price"),
            mean("duration_min").alias("avg_minutes"),
            fraction_where(F.col("stops") == 0).alias("direct_share"),
        )
    )
    features = [F.log("avg_price"), F.log("avg_minutes"), F.col("direct_share")]
    feature_stats = routes.agg(
        *[_scaling_stats(feature) for feature in features]
    ).first()
    standardised = [
        (feature - stats.centre) / stats.spread
        for feature, stats in zip(features, feature_stats, strict=True)
        if stats.varies
    ]
    if not standardised:
        return routes.withColumn("segment", F.lit(0))

    route_vectors = routes.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )
    model = KMeans(k=num_segments, predictionCol="segment", **_KMEANS_PARAMS).fit(
        route_vectors
    )
    return model.transform(route_vectors).drop("features")


def _scaling_stats(feature: Column) -> Column:
    return F.struct(
        F.avg(feature).alias("centre"),
        F.stddev_pop(feature).alias("spread"),
        (F.min(feature) < F.max(feature)).alias("varies"),
    )
