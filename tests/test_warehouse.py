from datetime import date
from decimal import Decimal

import pytest

from faremart.operators import keys
from faremart.plans.quality.audits import audit_foreign_keys
from faremart.plans.warehouse import reports, staging
from faremart.plans.warehouse.increment import extend_warehouse
from faremart.plans.warehouse.load import (
    WarehouseLoad,
    build_warehouse,
    refresh_warehouse,
)
from faremart.plans.warehouse.published import STAGING_VIEWS, publish_views
from faremart.plans.warehouse.reports import ReportScope
from faremart.plans.warehouse.resolve import resolve_offers
from faremart.plans.warehouse.staging import Staging
from faremart.plans.warehouse.star import (
    CALENDAR_DIMENSIONS,
    DIMENSIONS,
    FACTS,
    STAR_TABLES,
    Star,
)
from faremart.sources.table_set import TableSet
from faremart.sources.tables import read_table
from faremart.sql_text import load_sql
from tests.builders import (
    RUN_TIME,
    parse_ts,
    layover,
    leg,
    point,
    request,
    table,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows, rows_of

INITIAL_LEGS = [leg("s1", route="CDG-HUB"), leg("s1", number=1, route="HUB-NSI")]
INCREMENTAL_LEGS = [leg("s2", airline="New Air", arrival_airport_name="Renamed")]
OFFER_KEY_COLUMNS = ("itinerary_offer_key", "search_id", "departure_token")


@pytest.fixture(scope="module")
def messy_star(spark, messy_dir, tmp_path_factory):
    return build_warehouse(
        spark, messy_dir, str(tmp_path_factory.mktemp("star")), RUN_TIME
    )


@pytest.fixture
def zones(tmp_path):
    others = {"layovers": [layover("s1")], "price_history": [point("s1"), point("s2")]}
    first = write_tables(tmp_path / "first", flights=INITIAL_LEGS, **others)
    return first, write_tables(
        tmp_path / "grown", flights=INITIAL_LEGS + INCREMENTAL_LEGS, **others
    )


def assert_key_integrity(star):
    for name in {*STAR_TABLES} - {"bridge_itinerary_layover"}:
        stored = star.table(name)
        assert (
            stored.select(stored.columns[0]).dropna().distinct().count()
            == stored.count()
        )
    looked_up = audit_foreign_keys(star).where("key_column NOT RLIKE '(date|time)_key'")
    assert looked_up.where("orphan_keys > 0").isEmpty()
    offers = star.table("fact_itinerary_offer")
    for name in FACTS[1:]:
        assert (
            star.table(name).join(offers, "itinerary_offer_key", "left_anti").isEmpty()
        )


def test_every_looked_up_key_points_to_exactly_one_row(messy_star):
    assert_key_integrity(messy_star)


def test_the_audit_of_the_stored_facts_equals_its_sql(messy_star, messy_dir):
    assert_matches_sql(
        audit_foreign_keys(messy_star), messy_dir, load_sql("warehouse_key_audit")
    )


def test_reports_from_the_star_equal_their_sql(messy_star, messy_dir):
    for name, report in reports.standard_reports(messy_star, ReportScope()).items():
        rows = assert_matches_sql(report, messy_dir, load_sql(name))
        assert rows or name == "route_value_ranking"


def test_resolving_offers_directly_equals_loading_them(spark, messy_star, messy_dir):
    direct = resolve_offers(read_table(spark, messy_dir, "flights")).drop("total_co2")
    assert_same_rows(rows_of(direct), rows_of(messy_star.offers(), *direct.columns))


def test_tables_and_staging_views_answer_plain_sql(spark, messy_star, messy_dir):
    messy_star.register_views()
    Staging.over(spark, messy_dir).register_views()
    missing = spark.sql(
        "SELECT search_id, departure_token, stops_count FROM vw_stg_itineraries"
        " EXCEPT SELECT search_id, departure_token, stops_count FROM fact_itinerary_offer"
    )
    assert missing.isEmpty()


def test_a_stopped_refresh_shows_nothing_and_its_restart_merges_once(
    spark, zones, tmp_path
):
    first, grown = zones
    folder = str(tmp_path / "warehouse")
    before = build_warehouse(spark, first, folder, parse_ts("2025-08-01"))
    totals_before = rows_of(before.control_totals())
    calendar_parts = [
        TableSet(spark, folder).parts(name) for name in CALENDAR_DIMENSIONS
    ]

    stopped = WarehouseLoad(
        Staging.over(spark, grown), TableSet(spark, folder), RUN_TIME
    )
    stopped.write([*DIMENSIONS, "fact_flight_leg"])
    assert_same_rows(rows_of(Star.open(spark, folder).control_totals()), totals_before)

    after = refresh_warehouse(spark, grown, folder, RUN_TIME)
    # A second merge would have opened a new row for the renamed airport.
    airports = rows_of(after.table("dim_airport"), "airport_id", "end_ts")
    assert_same_rows(airports, [("CDG", None), ("NSI", RUN_TIME)])
    assert set(rows_of(before.table("dim_airline"))) < set(
        rows_of(after.table("dim_airline"))
    )
    offers_before, offers_after = (
        rows_of(star.offers(), *OFFER_KEY_COLUMNS) for star in (before, after)
    )
    assert set(offers_before) < set(offers_after)
    assert [after.table(name).count() for name in FACTS] == [2, 3, 1, 2]
    assert [
        TableSet(spark, folder).parts(name) for name in CALENDAR_DIMENSIONS
    ] == calendar_parts
    assert_same_rows(rows_of(before.control_totals()), totals_before)


def test_extending_adds_each_new_search_once_and_rewrites_no_fact(
    spark, zones, tmp_path
):
    first, grown = zones
    folder = str(tmp_path / "warehouse")
    build_warehouse(spark, first, folder, parse_ts("2025-08-01"))
    first_parts = [TableSet(spark, folder).parts(name) for name in FACTS]

    after_all_runs = extend_warehouse(
        spark, grown, folder, RUN_TIME, since=date(2025, 7, 2)
    )
    assert [after_all_runs.table(name).count() for name in FACTS] == [1, 2, 1, 1]
    for _ in range(2):
        star = extend_warehouse(spark, grown, folder, RUN_TIME, since=date(2025, 6, 30))
        assert [star.table(name).count() for name in FACTS] == [2, 3, 1, 2]
    assert [TableSet(spark, folder).parts(name)[:1] for name in FACTS] == first_parts
    airlines = rows_of(star.offers(), "search_id", "airline_name")
    assert_same_rows(airlines, [("s1", "Air Abc"), ("s2", "New Air")])


@pytest.mark.usefixtures("as_if_large")
def test_a_search_with_both_kinds_of_observation_is_added_once(spark, tmp_path):
    for count in (2, 20):
        searches = [f"s{n}" for n in range(count)]
        rows = {"flights": leg, "price_history": point, "search_parameters": request}
        rows = {name: list(map(row_of, searches)) for name, row_of in rows.items()}
        zone = write_tables(tmp_path / f"zone-{count}", **rows)
        star = extend_warehouse(spark, zone, str(tmp_path / "warehouse"), RUN_TIME)
    assert_same_rows(rows_of(star.table("dim_search"), "search_id"), zip(searches))


def test_added_offers_never_take_the_keys_of_stored_ones(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keys, "HASH_BITS", 3)
    flights = [leg(f"s{n}", flight_number=f"s{n}") for n in range(12)]
    for count in (6, 12):
        zone = write_tables(tmp_path / f"zone-{count}", flights=flights[:count])
        star = extend_warehouse(spark, zone, str(tmp_path / "warehouse"), RUN_TIME)
    assert_key_integrity(star)
    legs = rows_of(star.legs(), "search_id", "flight_number")
    assert_same_rows(legs, [(f"s{n}", f"s{n}") for n in range(12)])


def test_a_rebuild_forgets_what_the_warehouse_held(spark, zones, tmp_path):
    first, grown = zones
    build_warehouse(spark, grown, str(tmp_path / "warehouse"), RUN_TIME)
    build_warehouse(spark, first, str(tmp_path / "warehouse"), RUN_TIME)
    star = Star.open(spark, str(tmp_path / "warehouse"))
    assert rows_of(star.table("dim_airline"), "airline_name") == [("Air Abc",)]
    ends = rows_of(star.legs(), "departure_airport_id", "arrival_airport_id")
    assert_same_rows(ends, [("CDG", None), (None, "NSI")])


def test_ambiguous_adopted_dimensions_multiply_no_fact_rows(spark, zones, tmp_path):
    cabins = [
        {"cabin_key": 3, "cabin_name": "economy"},
        {"cabin_key": 8, "cabin_name": "ECONOMY"},
    ]
    load = WarehouseLoad(
        Staging.over(spark, zones[0]), TableSet(spark, str(tmp_path)), RUN_TIME
    )
    load.adopt("dim_cabin", table(spark, "stored_cabins", cabins))
    assert rows_of(load.run().table("fact_flight_leg"), "cabin_key") == [(8,), (8,)]


def test_offers_whose_hashes_collide_keep_their_own_rows(
    spark, messy_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(keys, "HASH_BITS", 10)
    star = build_warehouse(spark, messy_dir, str(tmp_path), RUN_TIME)
    offers = assert_matches_sql(
        star.offers_with_searches(), messy_dir, load_sql(FACTS[0])
    )
    assert {key < 0 for key, *_ in offers} == {True, False}
    assert_matches_sql(star.legs(), messy_dir, load_sql("fact_flight_leg"))
    assert_matches_sql(star.layovers(), messy_dir, load_sql("bridge_itinerary_layover"))
    assert_matches_sql(star.snapshots(), messy_dir, load_sql("fact_price_snapshot"))


def test_a_data_mart_gets_its_fact_and_the_dimensions_behind_it(spark, zones, tmp_path):
    views = Staging.over(spark, zones[0])
    tables = TableSet(spark, str(tmp_path))
    WarehouseLoad(views, tables, RUN_TIME, only=["bridge_itinerary_layover"]).run()
    written = {name: tables.row_count(name) for name in STAR_TABLES if name in tables}
    assert written == {"dim_airport": 2, "bridge_itinerary_layover": 1}
    with pytest.raises(ValueError, match="dim_weather"):
        WarehouseLoad(views, tables, RUN_TIME, only=["dim_weather"])


def test_a_second_writer_cannot_publish_the_same_version(spark, tmp_path):
    winner = TableSet(spark, str(tmp_path))
    loser = TableSet(spark, str(tmp_path))
    winner.replace("numbers", spark.range(1))
    loser.replace("numbers", spark.range(2))
    winner.publish()
    with pytest.raises(FileExistsError):
        loser.publish()
    assert TableSet(spark, str(tmp_path)).read("numbers").count() == 1


def test_null_ranks_above_every_value_when_legs_tie(spark):
    untimed = leg(route="AAA-BBB", departure_datetime=None, arrival_datetime=None)
    rolled_up = staging.itineraries(
        table(spark, "flights", [untimed, leg(route="CDG-NSI")])
    )
    ends = rows_of(rolled_up, "origin_airport_id", "dest_airport_id", "stops_count")
    assert ends == [("CDG", "BBB", 1)]


def test_reports_follow_their_scope_and_round_halves_up(spark):
    may = {"route": "LYS-DLA", "departure_datetime": parse_ts("2026-05-31 23:59")}
    flights = [
        leg(token="half", price=201, total_itinerary_duration=200, **may),
        leg(token="instant", total_itinerary_duration=0, carbon_emissions=None, **may),
        leg(token="october"),
    ]
    offers = resolve_offers(table(spark, "flights", flights))
    scope = ReportScope("LYS", "DLA", date(2026, 5, 1), date(2026, 5, 31), top=1)
    ranking = rows_of(
        reports.route_value_ranking(offers, scope), "departure_token", "eur_per_min"
    )
    assert ranking == [("half", Decimal("1.01")), ("instant", None)]
    assert rows_of(reports.direct_offers(offers, scope), "duration_min") == [
        (0,),
        (200,),
    ]
    assert rows_of(reports.lowest_co2_offers(offers, scope), "total_co2") == [(0,)]


def test_extending_by_late_rows_ends_as_a_refresh_does(spark, tmp_path):
    june = {"date": "01-06-2025"}
    august = {"date": "02-08-2025"}
    in_june = {**june, "departure_datetime": parse_ts("2025-06-20")}
    first = {
        "flights": [
            leg("old", route="LYS-CDG", **in_june),
            leg("calm"),
            leg("late leg", number=1, route="HUB-NSI"),
            leg("late history", route="CDG-DLA"),
            leg(None, "t1"),
            leg(None, "t2"),
        ],
        "price_history": [
            point("old", **june),
            point("late history"),
            point("early history"),
        ],
        "layovers": [layover("early history")],
    }
    more = {
        "flights": [
            leg(
                "late leg", route="CDG-HUB", departure_airport_name="Renamed", **august
            ),
            leg(
                "early history",
                route="NSI-CDG",
                arrival_airport_name="Renamed",
                **august,
            ),
            leg(None, "t1", price=7, **august),
            leg(None, None, **august),
        ],
        "price_history": [point("late history", 1_700_000_000), point(None, **august)],
        "layovers": [layover("late leg", **august)],
    }
    before = write_tables(tmp_path / "before", **first)
    after = write_tables(
        tmp_path / "after", **{name: first[name] + more[name] for name in first}
    )
    stars = []
    for load in (extend_warehouse, refresh_warehouse):
        folder = str(tmp_path / load.__name__)
        build_warehouse(spark, before, folder, parse_ts("2025-08-01"))
        stars.append(load(spark, after, folder, RUN_TIME))

    def shown(star):
        tables = [
            star.control_totals().drop("unresolved_offers"),
            star.offers_with_searches(),
        ]
        tables += [
            star.legs().drop("flight_leg_key"),
            star.snapshots().drop("price_snapshot_key"),
        ]
        return map(
            rows_of, [*tables, *reports.standard_reports(star, ReportScope()).values()]
        )

    for extended, refreshed in zip(*map(shown, stars), strict=True):
        assert_same_rows(extended, refreshed)
    assert rows_of(stars[0].offers("search_id = 'calm'"), "origin_id") == [("CDG",)]
    assert not list((tmp_path / "extend_warehouse").glob("*/*v2-*/*_month=202506"))


def test_published_names_serve_another_session_and_follow_later_loads(
    spark, messy_dir, zones, tmp_path
):
    folder = str(tmp_path / "warehouse")
    reader = spark.newSession()
    spark.sql(f"CREATE SCHEMA published LOCATION '{tmp_path}/schema'")
    build_warehouse(spark, zones[0], folder, RUN_TIME)
    for _ in range(2):
        publish_views(spark, messy_dir, folder, "published")
    assert TableSet(spark, folder).version == 2
    assert reader.table("published.fact_flight_leg").count() == 2

    star = extend_warehouse(spark, zones[1], folder, RUN_TIME)
    star.register_views()
    Staging.over(spark, messy_dir).register_views()
    for name in (*STAR_TABLES, *STAGING_VIEWS):
        assert reader.table(f"published.{name}").dtypes == spark.table(name).dtypes
        assert_same_rows(
            rows_of(reader.table(f"published.{name}")), rows_of(spark.table(name))
        )
