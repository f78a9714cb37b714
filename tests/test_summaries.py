"""Test that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from faremart.plans.analytics import queries
from faremart.plans.analytics.summaries import PRICE_BANDS
from tests.comparing import rows_of, fetch_sql_rows


@pytest.fixture(params=["large_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_prices_within_rank_tolerance(spark, data_dir):
    prices_sql = """
        SELECT arrival_city, list(price_euros ORDER BY price_euros) FROM flights
        WHERE leg_number = 0 AND price_euros > 0 GROUP BY ROLLUP (arrival_city)
    """
    prices_by_city = dict(fetch_sql_rows(data_dir, prices_sql))
    for city, count, *quantiles in rows_of(
        queries.approx_fare_quantiles(spark, data_dir)
    ):
        sorted_prices = prices_by_city.pop(city)
        assert count == len(sorted_prices)
        assert quantiles == sorted(quantiles)
        for probability, price in zip(PRICE_BANDS.values(), quantiles, strict=True):
            ranks = range(
                bisect_left(sorted_prices, price) + 1,
                bisect_right(sorted_prices, price) + 1,
            )
            assert any(
                abs(rank - probability * count) <= 0.005 * count + 1 for rank in ranks
            )
    assert not prices_by_city


def test_approx_distinct_flights_counts_each_flight_once_in_rollups(spark, data_dir):
    exact_counts_sql = """
        SELECT arrival_city, strftime(search_timestamp, '%Y%m')::INTEGER AS search_month,
            count(*), count(DISTINCT (flight_number, departure_datetime))
        FROM flights WHERE flight_number IS NOT NULL AND departure_datetime IS NOT NULL
        GROUP BY ROLLUP (arrival_city, search_month)
    """
    exact_counts = {
        row[:2]: row[2:] for row in fetch_sql_rows(data_dir, exact_counts_sql)
    }
    for city, month, leg_count, estimate in rows_of(
        queries.approx_distinct_flights(spark, data_dir)
    ):
        exact_leg_count, exact_flight_count = exact_counts.pop((city, month))
        assert leg_count == exact_leg_count
        assert abs(estimate - exact_flight_count) <= 0.05 * exact_flight_count + 2
    assert not exact_counts
