"""Tests comparing named queries with their reference SQL on regular, messy and empty tables."""

import pytest

from faremart.plans.catalog import NAMED_QUERIES
from faremart.plans.warehouse.staging import LEG_COLUMNS
from faremart.sql_text import load_sql
from tests.comparing import assert_matches_sql

# These queries are tested separately, against brute-force results or held-out data.
QUERIES_WITHOUT_SQL = {
    "stg_flight_legs",
    "airport_pagerank",
    "cheapest_ticket_chains",
    "earliest_arrival",
    "airline_partner_groups",
    "approx_fare_quantiles",
    "approx_distinct_flights",
    "fare_model",
    "best_offer_classifier",
    "delay_flag_model",
    "price_forecast",
    "fare_level_shifts",
    "fare_drivers",
    "route_segments",
}
QUERIES_WITH_SQL = [name for name in NAMED_QUERIES if name not in QUERIES_WITHOUT_SQL]

SORT_COLUMNS_BY_QUERY = {
    "airline_price_duration": ["avg_price_eur"],
    "answers_to_reports": ["avg_price_eur"],
    "stops_impact": ["stops_count"],
    "route_value_ranking": ["eur_per_min", "stops_count"],
    "direct_offers": ["duration_min", "price_eur"],
    "lowest_co2_offers": ["total_co2", "price_eur", "search_id", "departure_token"],
}
EMPTY_INPUT_ROW_COUNTS = {
    "warehouse_build": 11,
    "warehouse_catalog": 16,
    "warehouse_key_audit": 21,
    "departure_day_fares": 1826,
    "departure_minute_fares": 1440,
}


def assert_query_matches_sql(spark, name, data_dir):
    result_df = NAMED_QUERIES[name](spark, data_dir)
    rows = assert_matches_sql(result_df, data_dir, load_sql(name))
    sort_indices = [
        result_df.columns.index(column)
        for column in SORT_COLUMNS_BY_QUERY.get(name, [])
    ]
    sort_keys = [
        [(row[index] is None, row[index]) for index in sort_indices] for row in rows
    ]
    assert sort_keys == sorted(sort_keys)
    return rows


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_regular_tables(spark, small_dir, side_by_side):
    assert side_by_side(lambda name: assert_query_matches_sql(spark, name, small_dir))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_with_large_table_plans(spark, tiny_dir, side_by_side):
    side_by_side(lambda name: assert_query_matches_sql(spark, name, tiny_dir))


@pytest.mark.usefixtures("small_crowds")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_messy_tables_with_skewed_groups(spark, messy_dir, side_by_side):
    side_by_side(lambda name: assert_query_matches_sql(spark, name, messy_dir))


@pytest.mark.parametrize("name", NAMED_QUERIES)
def test_returns_expected_row_count_on_empty_tables(
    spark, empty_dir, side_by_side, name
):
    rows = side_by_side(lambda query: NAMED_QUERIES[query](spark, empty_dir).collect())
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.usefixtures("any_group_size")
def test_leg_numbering_preserves_rows_and_assigns_each_position_once(spark, messy_dir):
    legs = NAMED_QUERIES["stg_flight_legs"](spark, messy_dir)
    positions = legs.select(*LEG_COLUMNS[:3], "rn_asc", "rn_desc", "leg_cnt")
    assert_matches_sql(positions, messy_dir, load_sql("leg_positions"))
    source_sql = f"SELECT {', '.join(LEG_COLUMNS)} FROM flights"
    assert_matches_sql(legs.select(*LEG_COLUMNS), messy_dir, source_sql)
