"""Tests for archiving old searches. The searches, invalid dates and failures are synthetic."""

from datetime import date

import pytest

from faremart.cli import main
from faremart.plans.quality import retention
from faremart.plans.warehouse.star import Star
from faremart.schemas import CLEANSED_TABLES
from faremart.sources.tables import read_table
from tests.builders import build_search_document, layover, leg, point, write_tables
from tests.comparing import assert_same_rows, rows_of

CUTOFF = date(2025, 8, 1)


@pytest.fixture
def stores(tmp_path):
    flights = [
        leg("old", price=1),
        leg("old", price=1),
        leg("old", price=2, route="CDG-DLA"),
    ]
    flights += [leg(None, price=3), leg(None, price=4, date="01-08-2025")]
    flights += [
        leg("late point", price=5),
        leg("bad day", price=6),
        leg("OLD", price=7, date=""),
    ]
    source_dir = write_tables(
        tmp_path / "zone",
        flights=flights,
        layovers=[layover("old"), layover("bad day", date="31-06-2025")],
        price_history=[point("late point", date="01-08-2025")],
    )
    return source_dir, str(tmp_path / "archive"), str(tmp_path / "successor")


def read_sorted_prices(spark, data_dir):
    return sorted(
        price
        for (price,) in rows_of(read_table(spark, data_dir, "flights"), "price_euros")
    )


def test_archives_whole_searches_without_losing_or_duplicating_rows(spark, stores):
    source_dir, archive_dir, output_dir = stores
    for _ in range(2):
        retention.archive_old_searches(
            spark, source_dir, archive_dir, CUTOFF, output_dir
        )
    assert read_sorted_prices(spark, archive_dir) == [1, 1, 2, 3]
    for name, schema in CLEANSED_TABLES.items():
        before, *after = (
            rows_of(read_table(spark, path, name), *schema.names) for path in stores
        )
        assert_same_rows(after[0] + after[1], before)

    with pytest.raises(ValueError, match="taken this zone already"):
        retention.archive_old_searches(
            spark, source_dir, archive_dir, CUTOFF, f"{output_dir}-2"
        )
    retention.archive_old_searches(
        spark, output_dir, archive_dir, date(2025, 9, 1), f"{output_dir}-2"
    )
    assert read_sorted_prices(spark, archive_dir) == [1, 1, 2, 3, 4, 5]
    assert read_sorted_prices(spark, f"{output_dir}-2") == [6, 7]


def test_rejects_directories_that_would_duplicate_rows(spark, stores, empty_dir):
    source_dir, archive_dir, output_dir = stores
    with pytest.raises(ValueError, match="a folder each"):
        retention.archive_old_searches(
            spark, source_dir, f"file:{source_dir}/", CUTOFF, output_dir
        )
    with pytest.raises(FileExistsError):
        retention.archive_old_searches(
            spark, source_dir, archive_dir, CUTOFF, empty_dir
        )


def test_output_zone_supports_new_runs_and_warehouse_build(spark, tmp_path):
    for name in "abc":
        (tmp_path / f"{name}.json").write_text(build_search_document(name))
    for command in (
        "cleanse --input @a.json --cleansed @zone --time 2025-07-31T23:59",
        "cleanse --input @b.json --cleansed @zone --time 2025-08-01T00:00",
        "archive --cleansed @zone --archive @archive --output @successor --cutoff 2025-08-01",
        "cleanse --input @c.json --cleansed @successor",
        "build --cleansed @successor --warehouse @star",
    ):
        assert main(command.replace("@", f"{tmp_path}/").split(), spark) == 0
    searches = Star.open(spark, str(tmp_path / "star")).table("dim_search")
    assert sorted(rows_of(searches, "search_id")) == [("b",), ("c",)]
    archived_df = read_table(spark, str(tmp_path / "archive"), "flights")
    assert (
        rows_of(archived_df, "search_id", "date", "time")
        == [("a", "31-07-2025", "23-59")] * 2
    )
