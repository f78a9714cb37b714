from datetime import date

import pytest
from pyspark.sql import functions as F

from faremart.functions import times
from tests.builders import parse_ts, make_df, settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"], autouse=True)
def either_ansi_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def assert_column_mapping(spark, column_fn, input_type, expected):
    input_df = make_df(spark, f"value {input_type}", [(value,) for value in expected])
    assert (
        dict(input_df.select("value", column_fn(F.col("value"))).collect()) == expected
    )


def test_parse_iso_time_ignores_offset_and_returns_null_for_invalid_input(spark):
    valid = {
        "2026-03-08 02:30": parse_ts("2026-03-08 02:30"),
        "2026-03-15T10:05:07+02:00": parse_ts("2026-03-15 10:05:07"),
    }
    out_of_range = ["2025-02-30 10:05", "2025-10-12 25:10", "0000-01-01 00:00"]
    invalid = [None, "", "2025", "10:05", *out_of_range]
    assert_column_mapping(
        spark, times.parse_iso_time, "string", valid | dict.fromkeys(invalid)
    )


def test_parse_service_time_requires_exact_format(spark):
    invalid = [
        "2025-03-09 02:30:00",
        "2025-03-09 02:30 UTC",
        "2025-03-09 02:30:00 UTC\n",
    ]
    expected = {
        "2025-03-09 02:30:00 UTC": parse_ts("2025-03-09 02:30")
    } | dict.fromkeys(invalid)
    assert_column_mapping(spark, times.parse_service_time, "string", expected)


def test_parse_folder_date_returns_date_or_null(spark):
    expected = {"01-08-2025": date(2025, 8, 1), "31-02-2025": None, "2025-08-01": None}
    assert_column_mapping(spark, times.parse_folder_date, "string", expected)


def test_epoch_conversions_support_years_1_to_9999(spark):
    min_epoch, max_epoch = times.EPOCH_RANGE
    valid = {
        min_epoch: parse_ts("0001-01-01"),
        -1: parse_ts("1969-12-31 23:59:59"),
        max_epoch: parse_ts("9999-12-31 23:59:59"),
    }
    out_of_range = dict.fromkeys([min_epoch - 1, max_epoch + 1, 2**63 - 1, None])
    assert_column_mapping(spark, times.from_epoch, "bigint", valid | out_of_range)
    dates = {seconds: timestamp.date() for seconds, timestamp in valid.items()}
    assert_column_mapping(spark, times.epoch_date, "bigint", dates | out_of_range)
    assert_column_mapping(
        spark, times.to_epoch, "timestamp_ntz", {t: s for s, t in valid.items()}
    )


def test_date_and_time_keys_use_wall_clock_time_even_in_dst_gap(spark):
    dst_gap = parse_ts("2026-03-08 02:30:07")
    after_midnight = parse_ts("2025-01-02 00:05")
    assert_column_mapping(
        spark,
        times.time_key,
        "timestamp_ntz",
        {dst_gap: 23007, after_midnight: 500, None: None},
    )
    assert_column_mapping(
        spark,
        times.date_key,
        "timestamp_ntz",
        {dst_gap: 20260308, after_midnight: 20250102},
    )
