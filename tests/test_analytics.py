"""Tests for fare analytics against hand-computed results."""

from datetime import UTC, date

from faremart.plans.analytics import dashboards, history, shortlists, tracking
from faremart.plans.warehouse.resolve import resolve_offers
from faremart.plans.warehouse.staging import history_points
from tests.builders import parse_ts, leg, point, request, table
from tests.comparing import assert_same_rows, rows_of


def to_epoch_seconds(text):
    return int(parse_ts(text).replace(tzinfo=UTC).timestamp())


def create_same_trip_searches_df(spark, search_ids):
    return table(
        spark, "search_parameters", [request(search_id) for search_id in search_ids]
    )


def test_conflicting_prices_resolve_to_the_history_with_the_latest_point(spark):
    first_ts = to_epoch_seconds("2025-06-01 22:00")
    second_ts = to_epoch_seconds("2025-06-02 22:00")
    points = [
        point("a", first_ts, 90),
        point("b", first_ts, 110),
        point("b", first_ts - 60, 150),
    ]
    points = table(
        spark, "price_history", [*points, *points, point("b", second_ts, 120)]
    )
    series_df = history.consolidate_histories(
        points, create_same_trip_searches_df(spark, "ab")
    )
    assert sorted(row[4:] for row in rows_of(series_df)) == [
        (date(2025, 6, 1), 110, 90, 150, 2),
        (date(2025, 6, 2), 120, 120, 120, 1),
    ]


def test_price_trend_forward_fills_days_without_valid_prices(spark):
    fares = {"2025-06-01": 100, "2025-06-02": 0, "2025-06-03": 70}
    points = [
        point(timestamp=to_epoch_seconds(day), price=price)
        for day, price in fares.items()
    ]
    trend_df = history.price_trend(table(spark, "price_history", points)).orderBy(
        "price_date"
    )
    assert rows_of(trend_df, "observed", "low_price", "avg_7d", "record_low") == [
        (True, 100, 100.0, True),
        (False, 100, 100.0, False),
        (True, 70, 90.0, True),
    ]


def test_offer_ratio_uses_point_in_time_history_from_all_searches_of_the_trip(spark):
    search_ts = to_epoch_seconds("2025-07-01 08:00")
    points = [
        point("a", search_ts - 1, 10),
        point("b", search_ts, 50),
        point("b", search_ts + 1, 20),
    ]
    flights = [leg("a"), leg("a", "early", search_timestamp=parse_ts("2025-01-01"))]
    ratios_df = history.offer_versus_history(
        table(spark, "flights", flights),
        table(spark, "price_history", points),
        create_same_trip_searches_df(spark, "ab"),
    )
    assert_same_rows(
        rows_of(ratios_df, "departure_token", "ratio"), [("t1", 2.0), ("early", None)]
    )


def test_itineraries_are_tracked_across_searches_regardless_of_departure_token(spark):
    prices_by_search = {
        "a": {"X": 100, "Y": 50},
        "b": {"X": 0, "Z": 70},
        "c": {"X": 120, "Y": 50},
    }
    flights = [
        leg(
            search_id,
            search_id + flight_number,
            price=price,
            flight_number=flight_number,
        )
        for search_id, prices in prices_by_search.items()
        for flight_number, price in prices.items()
    ]
    input_dfs = table(spark, "flights", flights), create_same_trip_searches_df(
        spark, "abc"
    )
    changes_df = tracking.itinerary_price_changes(*input_dfs).drop("seen_ts")
    assert rows_of(changes_df) == [("c", "X", 120, "a", 100)]
    churn = rows_of(tracking.offer_churn(*input_dfs))
    assert_same_rows(churn, [("b", "a", 1, 1, 1), ("c", "b", 1, 1, 1)])


def test_offer_at_snapshot_price_is_not_counted_as_cheaper(spark):
    flights_df = table(
        spark, "flights", [leg(token=str(price), price=price) for price in (80, 100)]
    )
    points_df = table(
        spark, "price_history", [point(price=100), point(price=100), point(price=70)]
    )
    gaps_df = dashboards.snapshot_price_gap(
        resolve_offers(flights_df), history_points(points_df)
    )
    assert_same_rows(rows_of(gaps_df), [("NSI", 202506, 6, 2, 90.0, 90.0, 2 / 6)])


def test_outliers_differ_from_median_by_more_than_a_factor_of_three(spark):
    prices = [29.99, 30, *[90] * 16, 270, 270.01]
    flights = [leg(token=str(index), price=price) for index, price in enumerate(prices)]
    outliers_df = shortlists.fare_outliers(table(spark, "flights", flights))
    assert_same_rows(
        rows_of(outliers_df, "departure_token", "kind"), [("0", "low"), ("19", "high")]
    )
    assert shortlists.fare_outliers(table(spark, "flights", flights[1:])).isEmpty()
