from datetime import date, timedelta

from faremart.plans.warehouse import dimensions
from faremart.sources.scratch import materialize
from tests.builders import RUN_TIME, parse_ts, make_df, table
from tests.comparing import assert_same_rows, rows_of

ROUTE_ENDPOINTS_SCHEMA = (
    "origin_airport_id string, origin_airport_name string, "
    "dest_airport_id string, dest_airport_name string"
)


def merge_and_check_keys(dim_df, merge_fn, *sources):
    """Merge each source, asserting surrogate keys are unique, stable and increase across loads."""
    for source in sources:
        before = dict(row[:2] for row in dim_df.collect())
        dim_df = materialize(merge_fn(dim_df, *source))
        after = dict(row[:2] for row in dim_df.collect())
        assert len(after) == dim_df.count()
        assert before.items() <= after.items()
        assert all(key > max(before, default=0) for key in after.keys() - before.keys())
    return [row[1:] for row in rows_of(dim_df)]


def test_date_dimension_matches_python_calendar(spark):
    days = [date(2023, 1, 1) + timedelta(n) for n in range(1826)]
    assert rows_of(dimensions.build_dim_date(spark)) == [
        (
            int(f"{day:%Y%m%d}"),
            day,
            day.isoweekday(),
            f"{day:%a}",
            day.day,
            day.isocalendar().week,
            day.month,
            f"{day:%b}",
            (day.month + 2) // 3,
            day.year,
            day.isoweekday() > 5,
        )
        for day in days
    ]


def test_time_dimension_has_one_row_per_minute(spark):
    expected = [
        (h * 10_000 + m * 100, h, m, 0, h * 60 + m)
        for h in range(24)
        for m in range(60)
    ]
    assert rows_of(dimensions.build_dim_time(spark)) == expected


def test_renamed_airport_is_expired_and_gets_a_new_version_on_a_later_load(spark):
    first_ts, second_ts, third_ts = (
        parse_ts(f"2025-0{month}-01") for month in (6, 7, 8)
    )
    loads = {
        first_ts: [("CDG", "Paris", "NSI", "Yao"), (None, "nowhere", "DLA", None)],
        second_ts: [
            ("CDG", "Paris CDG", "DLA", ""),
            ("NSI", "Yao 2", "CDG", "Paris CDG"),
        ],
        third_ts: [("NSI", "Yao 2", "DLA", "Douala")],
    }
    sources = [
        (make_df(spark, ROUTE_ENDPOINTS_SCHEMA, rows), load_time)
        for load_time, rows in loads.items()
    ]
    assert_same_rows(
        merge_and_check_keys(
            table(spark, "stored_airports", []), dimensions.merge_airports, *sources
        ),
        [
            ("CDG", "Paris", first_ts, second_ts, False),
            ("CDG", "Paris CDG", second_ts, None, True),
            ("NSI", "Yao", first_ts, second_ts, False),
            ("NSI", "Yao 2", third_ts, None, True),
            ("DLA", None, first_ts, third_ts, False),
        ],
    )


def test_airline_merge_matches_only_current_rows_and_normalizes_only_case(spark):
    initial_ts = parse_ts("2025-01-01")
    existing_rows = [
        {
            "airline_key": 40,
            "airline_name": "air abc",
            "effective_ts": initial_ts,
            "is_current": True,
        },
        {
            "airline_key": 7,
            "airline_name": "Gone",
            "effective_ts": initial_ts,
            "is_current": False,
        },
    ]
    names = ["AIR ABC", "Air Abc ", "gone", "été", "Été", "Ete", None]
    source = (
        make_df(spark, "airline_name string", [(name,) for name in names]),
        RUN_TIME,
    )
    airlines_df = table(spark, "stored_airlines", existing_rows)
    merged_rows = merge_and_check_keys(
        airlines_df, dimensions.merge_airlines, source, source
    )
    inserted_names = [
        name for name, effective_ts, *_ in merged_rows if effective_ts == RUN_TIME
    ]
    assert sorted(inserted_names) == ["Air Abc ", "Ete", "gone", "Été"]


def test_search_upsert_overwrites_timestamp_even_if_null_or_later(spark):
    early_ts = parse_ts("2025-06-01")
    late_ts = parse_ts("2025-07-01")
    loads = [
        [
            ("a", early_ts),
            ("b", late_ts),
            ("b", early_ts),
            ("c", early_ts),
            (None, early_ts),
        ],
        [("b", None), ("c", late_ts), ("d", late_ts)],
    ]
    schema = "search_id string, snapshot_ts timestamp_ntz"
    sources = [(make_df(spark, schema, rows),) for rows in loads]
    searches_df = table(spark, "stored_searches", [])
    merged_rows = merge_and_check_keys(
        searches_df, dimensions.merge_searches, *sources, sources[-1]
    )
    assert_same_rows(
        merged_rows, [("a", early_ts), ("b", None), ("c", late_ts), ("d", late_ts)]
    )
