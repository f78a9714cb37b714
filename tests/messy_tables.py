"""Generate a copy of a data folder with synthetic data quality issues for testing.

The copy has nulls in nullable columns, duplicate rows, extreme values, and a skewed itinerary key
that accounts for about a third of each cleansed table.
"""

import random
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from faremart.schemas import CLEANSED_PARTITION_COLUMNS, CLEANSED_TABLES, TABLES
from tests.builders import (
    build_raw_answers,
    parse_ts,
    build_search_document,
    build_itinerary,
    write_tables,
)

NON_NULLABLE_COLUMNS = {
    *CLEANSED_PARTITION_COLUMNS,
    "flight_type",
    "leg_number",
    "layover_number",
    "search_timestamp",
}

# 02:30 on 2025-03-09 and 2026-03-08 doesn't exist in the test session's time zone (DST gap).
EXTREME_VALUES = {
    "timestamp": [-(2**62), 2**62, -1, 0, 253_402_300_800, 1_741_487_400],
    "price": [0, -5, 10**17],
    "price_euros": [
        Decimal("0.00"),
        Decimal("-1.50"),
        Decimal("99999999.99"),
        Decimal("12.35"),
    ],
    "total_itinerary_duration": [0, -10, 10**9],
    "departure_datetime": [
        parse_ts("2026-03-08 02:30"),
        parse_ts("2031-01-01 00:00:30"),
        parse_ts("1969-12-31 23:59"),
    ],
    "search_timestamp": [
        parse_ts("2025-03-09 02:30"),
        parse_ts("2025-07-01 08:00:00.5"),
    ],
    "created_at": ["2025-03-09 02:30:00 UTC", "2025-02-30 10:00:00 UTC", ""],
    "date_time": ["2025-03-09 02:30:00", "soon"],
    "date": ["31-02-2025", "someday"],
    "time": ["25-00"],
    "arrival_city": ["a/b=c%", "007", ""],
    "airline": ["", " air abc ", "AIR ABC"],
    "departure_airport_name": [""],
    "departure_token": [""],
    "search_id": [""],
    "extensions": [[], [None, " ", "Wi-Fi", " WI-FI "]],
}

EDGE_CASE_BODIES = [
    None,
    " \n",
    "{}",
    '{"error": "no quota"}',
    '[{"a": 1, "b": 2}]',
    '{"a": 1, "b": 2}',
    '{"a": 1, "b": 2} trailing',
    build_search_document()[:200],
    build_search_document(search=None, city=""),
    build_search_document(city="a/b=c%"),
    build_search_document(
        city="007",
        best_flights=None,
        other_flights=[build_itinerary(price="250"), None, 5],
    ),
    build_search_document(
        price_insights={
            "price_history": [[1], [], None, [2**62, 5, 6], [1_741_487_400, "x"]]
        }
    ),
    build_search_document(),
    build_search_document(),
]


def write_messy_copy(source_dir: str, output_dir: Path) -> str:
    rng = random.Random(7)
    tables = {
        name: pq.read_table(Path(source_dir, f"{name}.parquet")).to_pylist()
        for name in TABLES
    }
    for name in CLEANSED_TABLES:
        corrupted_rows = [_corrupt_row(row, rng) for row in tables[name]]
        tables[name] = corrupted_rows + rng.sample(
            corrupted_rows, len(corrupted_rows) // 20
        )
    tables["raw_answers"] += build_raw_answers(
        *EDGE_CASE_BODIES, first_id=10**6, fetched_at=parse_ts("2025-03-09 02:30")
    )
    for row, search_id in zip(
        tables["stored_searches"], [None, None, "hot", "hot"], strict=False
    ):
        row["search_id"] = search_id
    return write_tables(output_dir, **tables)


def _corrupt_row(row: dict, rng: random.Random) -> dict:
    if rng.random() < 1 / 3:
        row = {**row, "search_id": "hot", "departure_token": "hot"}
    corrupted_row = {}
    for column, value in row.items():
        random_value = rng.random()
        if random_value < 0.04 and column not in NON_NULLABLE_COLUMNS:
            value = None
        elif random_value > 0.96 and column in EXTREME_VALUES:
            value = rng.choice(EXTREME_VALUES[column])
        corrupted_row[column] = value
    return corrupted_row
