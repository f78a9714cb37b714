"""Tests for model accuracy on held-out data, data leakage, and edge cases."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from faremart.plans.models import predictions, queries, series, structure
from faremart.plans.models.queries import DEFAULT_CUTOFF
from faremart.sources.tables import read_table, read_tables
from faremart.sql_text import load_sql
from tests.builders import parse_ts, make_df, leg, table
from tests.comparing import assert_same_rows, rows_of, fetch_sql_rows

OFFERS_SUBQUERY = f"({load_sql('first_leg_offers')})"
FARES_SCHEMA = (
    "departure_id string, arrival_id string, outbound_date string, return_date string, "
    "price_date date, fare double"
)


def mean_absolute_log_error(predicted, actual):
    return np.abs(
        np.log(np.asarray(predicted, float) / np.asarray(actual, float))
    ).mean()


def area_under_curve(rows):
    positives = np.array([score for *_, label, score in rows if label])
    negatives = np.sort([score for *_, label, score in rows if not label])
    ranks = [np.searchsorted(negatives, positives, side) for side in ("left", "right")]
    return np.mean(ranks) / len(negatives)


def test_fare_model_outperforms_median_baseline(spark, small_dir):
    rows = rows_of(queries.fare_model(spark, small_dir))
    priced_sql = f"FROM {OFFERS_SUBQUERY} WHERE price > 0 AND seen_ts"
    holdout_sql = (
        f"SELECT search_id, departure_token, price {priced_sql} >= '2025-09-01'"
    )
    holdout_rows = fetch_sql_rows(small_dir, holdout_sql)
    [(median,)] = fetch_sql_rows(
        small_dir, f"SELECT median(price) {priced_sql} < '2025-09-01'"
    )
    assert_same_rows([row[:3] for row in rows], holdout_rows)
    _, _, prices, predicted = zip(*rows, strict=True)
    assert mean_absolute_log_error(predicted, prices) <= 0.5 * mean_absolute_log_error(
        median, prices
    )


def test_best_offer_classifier_meets_auc_threshold(spark, small_dir):
    rows = rows_of(queries.best_offer_classifier(spark, small_dir))
    columns = "search_id, departure_token, is_best"
    holdout_sql = (
        f"SELECT {columns} FROM {OFFERS_SUBQUERY} WHERE seen_ts >= '2025-09-01'"
    )
    assert_same_rows([row[:3] for row in rows], fetch_sql_rows(small_dir, holdout_sql))
    assert area_under_curve(rows) >= 0.85


def test_delay_flag_model_meets_auc_threshold(spark, large_dir):
    rows = rows_of(queries.delay_flag_model(spark, large_dir))
    holdout_sql = """
        FROM (
            SELECT flight_number, departure_airport_id, departure_datetime,
                count(*) FILTER (often_delayed) > 0 AS flagged
            FROM flights GROUP BY ALL HAVING min(search_timestamp) >= '2025-09-01'
        ) WHERE COLUMNS(*) IS NOT NULL
    """
    assert_same_rows([row[:4] for row in rows], fetch_sql_rows(large_dir, holdout_sql))
    assert area_under_curve(rows) >= 0.75


@pytest.mark.parametrize(
    ("model", "outcome", "forged"),
    [
        (predictions.predict_fares, "price_euros", "sign(price_euros)"),
        (predictions.score_best_offers, "flight_type", "'other'"),
        (predictions.score_delay_warnings, "often_delayed", "true"),
    ],
)
def test_predictions_ignore_holdout_labels_and_duplicate_rows(
    spark, messy_dir, model, outcome, forged
):
    flights = read_table(spark, messy_dir, "flights")
    # Keep the splits disjoint: an offer or flight spanning the cutoff would alter the training data.
    train_df = flights.where("search_timestamp < '2025-08-01'")
    holdout_df = flights.where("search_timestamp >= '2025-09-02'").withColumns(
        {
            name: F.concat(F.lit("late "), name)
            for name in ("search_id", "flight_number")
        }
    )
    altered_df = holdout_df.withColumn(
        outcome, F.expr(forged).cast(holdout_df.schema[outcome].dataType)
    )

    def predict(df):
        return [(*row[:-2], row[-1]) for row in rows_of(model(df, DEFAULT_CUTOFF))]

    baseline = predict(train_df.union(holdout_df))
    assert baseline
    assert all(math.isfinite(row[-1]) and row[-1] > 0 for row in baseline)
    assert_same_rows(
        predict(altered_df.union(train_df).union(altered_df)), baseline, tolerance=1e-6
    )


def test_scores_nothing_when_training_set_is_empty_or_single_class(spark):
    flights = table(
        spark,
        "flights",
        [leg("s1"), leg("s2", search_timestamp=parse_ts("2025-09-05"))],
    )
    assert predictions.score_best_offers(flights, DEFAULT_CUTOFF).count() == 0
    assert predictions.predict_fares(flights, parse_ts("2025-01-01")).count() == 0
    [(predicted,)] = rows_of(
        predictions.predict_fares(flights, DEFAULT_CUTOFF), "predicted_price"
    )
    assert predicted == pytest.approx(100)


def test_forecast_outperforms_last_price_baseline(spark, large_dir):
    forecast_df = queries.price_forecast(spark, large_dir).dropna(subset="actual_price")
    last, actual, predicted = zip(
        *[row[-3:] for row in rows_of(forecast_df)], strict=True
    )
    assert mean_absolute_log_error(predicted, actual) <= 0.9 * mean_absolute_log_error(
        last, actual
    )


def test_forecast_covers_two_weeks_per_trip_and_ignores_future_fares(spark, messy_dir):
    fares = series.daily_fares(
        *read_tables(spark, messy_dir, "price_history", "search_parameters")
    )
    cutoff = date(2025, 8, 31)
    rows = rows_of(series.forecast_fares(fares, cutoff))
    expected_sql = f"""
        WITH fares AS (
            SELECT t.* EXCLUDE (search_id), make_timestamp("timestamp" * 1000000)::DATE AS seen,
                avg(price) AS fare
            FROM price_history JOIN ({load_sql("search_trips")}) AS t USING (search_id)
            WHERE price > 0 AND abs("timestamp") < 1e10 GROUP BY ALL
        )
        SELECT a.* EXCLUDE (trip, seen, fare), a.seen + ahead::INTEGER, a.fare, b.fare
        FROM fares AS a JOIN range(1, 15) AS horizon (ahead) ON a.seen = '2025-08-31'
        LEFT JOIN fares AS b ON b.trip = a.trip AND b.seen = a.seen + ahead::INTEGER
    """
    assert_same_rows(
        [row[:-1] for row in rows], fetch_sql_rows(messy_dir, expected_sql)
    )
    assert rows
    assert all(math.isfinite(row[-1]) and row[-1] > 0 for row in rows)
    history_only = rows_of(
        series.forecast_fares(fares.where(F.col("price_date") <= cutoff), cutoff)
    )
    assert_same_rows(
        [(*r[:-2], r[-1]) for r in history_only], [(*r[:-2], r[-1]) for r in rows]
    )


def test_level_shift_detection_ignores_noise_short_sales_and_trends(spark):
    rng = random.Random(3)
    start_date = date(2025, 5, 1)
    multipliers = {
        "UP": lambda day: 1.25 if day >= 40 else 1,
        "DOWN": lambda day: 0.8 if day >= 95 else 1,
        "SALE": lambda day: 0.6 if 50 <= day < 54 else 1,
        "DRIFT": lambda day: 1.007**day,
        **{f"CALM{n}": lambda day: 1 for n in range(30)},
        **{f"CLIMB{n}": lambda day: 1.007**day for n in range(3)},
        **{f"SLIDE{n}": lambda day: 0.993**day for n in range(3)},
    }

    def simulate_fare(multiplier, day):
        lead_time_trend = 0.6 * math.exp((day - 120) / 25)
        return 300 * multiplier(day) * math.exp(lead_time_trend + rng.gauss(0, 0.015))

    outbound_date = str(start_date + timedelta(120))
    fares = [
        (
            "CDG",
            city,
            outbound_date,
            None,
            start_date + timedelta(day),
            simulate_fare(multiplier, day),
        )
        for city, multiplier in multipliers.items()
        for day in range(118)
    ]
    shifts = series.detect_level_shifts(make_df(spark, FARES_SCHEMA, fares))
    assert_same_rows(
        rows_of(shifts, "arrival_id", "shift_date", "direction", "change"),
        [
            ("UP", start_date + timedelta(40), "up", 0.25),
            ("DOWN", start_date + timedelta(95), "down", -0.2),
        ],
        tolerance=0.15,
    )


def test_fare_coefficients_match_numpy_least_squares(spark, small_dir):
    training_sql = f"""
        SELECT destination,
            list([ln(price), 1, stops, duration_min / 60, departure::DATE - seen_ts::DATE])
        FROM {OFFERS_SUBQUERY} WHERE price > 0 AND duration_min > 0 AND departure IS NOT NULL
        GROUP BY destination HAVING count(*) >= 50
    """
    expected = []
    for destination, rows in fetch_sql_rows(small_dir, training_sql):
        matrix = np.array(rows)
        solution, _, rank, _ = np.linalg.lstsq(matrix[:, 1:], matrix[:, 0])
        expected.append(
            (destination, len(rows), *(solution.tolist() if rank == 4 else [None] * 4))
        )
    assert_same_rows(
        rows_of(queries.fare_drivers(spark, small_dir)), expected, tolerance=1e-7
    )


@pytest.mark.parametrize(
    "lead_per_offer", [0, 1], ids=["constant lead", "lead tied to duration"]
)
def test_fare_coefficients_are_null_for_collinear_features(spark, lead_per_offer):
    flights = [
        leg(
            token=f"t{n}",
            number=leg_number,
            price=100 + n * n,
            total_itinerary_duration=70 + 7 * n,
            departure_datetime=parse_ts("2025-10-01") + timedelta(n * lead_per_offer),
        )
        for n in range(50)
        for leg_number in range(n % 3 + 1)
    ]
    coefficients = structure.fare_coefficients(table(spark, "flights", flights))
    assert rows_of(coefficients) == [("NSI", 50, None, None, None, None)]


@pytest.mark.parametrize("folder", ["small_dir", "large_dir"])
def test_route_segments_are_converged_k_means_clusters_with_low_inertia(
    spark, request, folder
):
    segments_df = queries.route_segments(spark, request.getfixturevalue(folder))
    routes = np.array([row[2:] for row in rows_of(segments_df)])
    features = np.column_stack([np.log(routes[:, :2]), routes[:, 2]])
    segments = routes[:, 3].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).all()
    assert distances.min(axis=1).sum() <= 0.4 * (features**2).sum()


@pytest.mark.parametrize("prices", [[100], [100, 100], [100, 900]])
def test_assigns_segments_with_fewer_routes_than_clusters(spark, prices):
    flights = [
        leg(token=f"t{n}", route=f"CDG-X{n}", price=price)
        for n, price in enumerate(prices)
    ]
    segments = rows_of(
        structure.route_segments(table(spark, "flights", flights)), "segment"
    )
    assert len(segments) == len(prices)
    assert len(set(segments)) == len(set(prices))


def test_lead_time_trend_is_fitted_on_fares_with_long_lead_times(spark):
    start_date = date(2025, 1, 1)
    fares = [
        ("CDG", "NSI", "2026-01-01", None, start_date + timedelta(n), 1.2**n)
        for n in range(91)
    ]
    trend = series.UsualRise.learn(make_df(spark, FARES_SCHEMA, fares))
    assert trend.per_day[-1] == pytest.approx(0.9 * math.log(1.2))


def test_detected_level_shifts_are_consistent_with_daily_fares(spark, large_dir):
    fares = series.daily_fares(
        *read_tables(spark, large_dir, "price_history", "search_parameters")
    )
    fare_lookup = {row[:-1]: row[-1] for row in rows_of(fares)}
    shifts = rows_of(queries.fare_level_shifts(spark, large_dir))
    assert shifts
    for *trip, day, direction, before, after, change in shifts:
        assert after / before - 1 == pytest.approx(change)
        assert abs(math.log1p(change)) >= math.log(1.08) and (change > 0) == (
            direction == "up"
        )
        for level, offsets in ((before, range(-14, 0)), (after, range(14))):
            observed = [
                fare_lookup[key]
                for n in offsets
                if (key := (*trip, day + timedelta(n))) in fare_lookup
            ]
            assert len(observed) >= 10 and level == pytest.approx(
                np.median(observed), rel=0.25
            )


def test_route_segment_features_match_sql(spark, small_dir):
    features_sql = f"""
        SELECT origin, destination, avg(price), avg(duration_min), avg((stops = 0)::INT)
        FROM {OFFERS_SUBQUERY} WHERE origin IS NOT NULL AND price > 0 AND duration_min > 0 GROUP BY ALL
    """
    features_df = queries.route_segments(spark, small_dir).drop("segment")
    assert_same_rows(rows_of(features_df), fetch_sql_rows(small_dir, features_sql))
