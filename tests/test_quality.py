"""Tests for data quality audits and monitors, using synthetic defects and hand-computed results."""

from faremart.plans.quality import audits, monitoring, profiles, upkeep
from tests.builders import (
    RUN_PARTITION_VALUES,
    build_raw_answers,
    parse_ts,
    build_search_document,
    layover,
    leg,
    point,
    table,
)
from tests.comparing import assert_same_rows, rows_of


def build_search_metadata(search_id, time_of_day="08:00:00", **overrides):
    return {
        "search_id": search_id,
        "created_at": f"2025-07-01 {time_of_day} UTC",
        **RUN_PARTITION_VALUES,
        **overrides,
    }


def test_itinerary_audit_reports_only_violated_rules(spark):
    def build_legs(token, second_route="HUB-NSI", duration=300):
        return [
            leg(
                token=token,
                number=leg_number,
                route=route,
                total_itinerary_duration=duration,
            )
            for leg_number, route in enumerate(["CDG-HUB", second_route])
        ]

    flights = (
        build_legs("sound")
        + build_legs("twice", duration=1) * 2
        + build_legs("jump", "ORY-NSI")
        + build_legs("no wait")
    )
    layovers = [layover(token=token) for token in ("sound", "twice", "jump", "alone")]
    violations = audits.find_itinerary_violations(
        table(spark, "flights", flights), table(spark, "layovers", layovers)
    )
    assert_same_rows(
        rows_of(violations, "departure_token", "rule"),
        [
            ("twice", "repeated"),
            ("jump", "broken_chain"),
            ("no wait", "layover_count"),
            ("no wait", "duration_mismatch"),
            ("alone", "no_legs"),
        ],
    )


def test_fetch_gap_spans_consecutive_empty_half_hour_windows(spark):
    search_times = {
        "a": "08:29:59",
        "b": "08:30:00",
        "c": "10:10:00",
        "d": "25:00:00",
        None: "09:15:00",
    }
    searches = table(
        spark,
        "search_metadata",
        [build_search_metadata(*search) for search in search_times.items()],
    )
    assert rows_of(monitoring.fetch_gaps(searches)) == [
        ("NSI", parse_ts("2025-07-01 09:00"), parse_ts("2025-07-01 10:00"), 2)
    ]


def test_backlog_excludes_cleansed_searches_and_missing_search_ids(spark):
    raw_rows = build_raw_answers(
        build_search_document("done"),
        build_search_document("open"),
        build_search_document(search=None),
        "{}",
    )
    raw_rows += build_raw_answers(
        build_search_document("open"), fetched_at=parse_ts("2025-10-03")
    )
    cleansed_df = table(
        spark,
        "search_metadata",
        [
            build_search_metadata("done"),
            build_search_metadata("done"),
            build_search_metadata(None),
        ],
    )
    backlog = monitoring.cleansing_backlog(
        table(spark, "raw_answers", raw_rows), cleansed_df
    )
    assert rows_of(backlog) == [
        ("NSI", 2, 1, parse_ts("2025-10-01 08:30"), parse_ts("2025-10-03"))
    ]


def test_completeness_profile_reports_null_share_by_month(spark):
    points = [
        point(),
        point(price=None, date="02-07-2025"),
        point(price=None, date="01-08-2025"),
    ]
    profile_df = profiles.profile_column_completeness(
        {"price_history": table(spark, "price_history", points)}
    )
    price_stats = rows_of(
        profile_df.where("column_name = 'price'"),
        "run_month",
        "row_count",
        "null_share",
    )
    assert_same_rows(price_stats, [(202507, 2, 0.5), (202508, 1, 1.0)])


def test_reports_whitespace_variants_but_not_case_variants(spark):
    names = ["Air Abc", "Air Abc", "AIR ABC", "air  abc ", "Air Abd", None]
    flights = table(spark, "flights", [leg(airline=name) for name in names])
    assert rows_of(profiles.find_whitespace_variants(flights)) == [
        ("dim_airline", "air  abc ", "Air Abc", 1)
    ]


def test_compaction_keeps_latest_run_and_distinct_rows_with_null_search_id(spark):
    later_run = {"search_timestamp": parse_ts("2025-07-02")}
    flights = [
        leg(price=1),
        leg(price=2, **later_run),
        leg(price=2, **later_run),
        leg(price=3, **later_run),
    ]
    flights += [leg(None, price=4), leg(None, price=4), leg(None, price=5, **later_run)]
    latest_df = upkeep.latest_runs(table(spark, "flights", flights))
    assert sorted(rows_of(latest_df, "itinerary_price")) == [(2,), (3,), (4,), (5,)]
