"""Builders for small test tables and documents. All searches, airlines and prices are synthetic."""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faremart.schemas import TABLES

RUN_TIME = datetime(2025, 10, 15, 6)
RUN_PARTITION_VALUES = {"arrival_city": "NSI", "date": "01-07-2025", "time": "08-00"}

parse_ts = datetime.fromisoformat


def make_df(spark: SparkSession, ddl: str, rows: Sequence[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(_to_arrow_table(schema, records), schema)


def table(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(TABLES[name], rows), TABLES[name])


def write_table(path: Path, name: str, rows: Sequence[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(TABLES[name], rows), path)


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all declared tables to `folder`, empty unless rows are given, and return its path."""
    for name in TABLES:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def _to_arrow_table(schema: StructType, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def leg(
    search="s1", token="t1", number=0, price=100, route="CDG-NSI", **changes
) -> dict:
    """Build a row for the cleansed flights table."""
    origin, destination = route.split("-")
    return {
        "search_id": search,
        "departure_token": token,
        "leg_number": number,
        "departure_airport_id": origin,
        "departure_airport_name": f"{origin} Airport",
        "arrival_airport_id": destination,
        "arrival_airport_name": f"{destination} Airport",
        "departure_datetime": parse_ts("2025-10-10 08:00"),
        "arrival_datetime": parse_ts("2025-10-10 10:00"),
        "flight_number": "AB 1",
        "flight_duration": 120,
        "airline": "Air Abc",
        "airplane_type": "Jet 1",
        "travel_class": "Economy",
        "total_itinerary_duration": 120,
        "itinerary_price": None if price is None else int(price),
        "price_euros": None if price is None else Decimal(str(price)),
        "carbon_emissions": 1000,
        "flight_type": "best",
        "search_timestamp": parse_ts("2025-07-01 08:00"),
        **RUN_PARTITION_VALUES,
        "arrival_city": destination,
        **changes,
    }


def layover(search="s1", token="t1", number=0, **changes) -> dict:
    """Build a row for the cleansed layovers table."""
    return {
        "search_id": search,
        "departure_token": token,
        "layover_number": number,
        "layover_duration": 60,
        "layover_airport_id": "HUB",
        "flight_type": "best",
        **RUN_PARTITION_VALUES,
        **changes,
    }


def request(search="s1", **changes) -> dict:
    """Build a row for the cleansed search_parameters table."""
    trip = {"departure_id": "CDG", "arrival_id": "NSI", "outbound_date": "2025-10-10"}
    return {"search_id": search, **trip, **RUN_PARTITION_VALUES, **changes}


def point(search="s1", timestamp=1_750_000_000, price=100, **changes) -> dict:
    """Build a row for the cleansed price_history table."""
    return {
        "search_id": search,
        "timestamp": timestamp,
        "price": price,
        **RUN_PARTITION_VALUES,
        **changes,
    }


def build_itinerary(token="t1", stops=("CDG", "NSI"), **changes) -> dict:
    """Build a search document itinerary routed through the given airports."""

    def build_airport(code: str, hour: int) -> dict:
        return {
            "id": code,
            "name": f"{code} Airport",
            "time": f"2025-10-20 {hour:02d}:05",
        }

    flights = [
        {
            "departure_airport": build_airport(stops[n], 3 * n),
            "arrival_airport": build_airport(stops[n + 1], 3 * n + 2),
            "duration": 120,
            "airline": "Air Abc",
        }
        for n in range(len(stops) - 1)
    ]
    return {
        "departure_token": token,
        "price": 100,
        "total_duration": 180 * len(flights) - 60,
        "flights": flights,
        "layovers": [{"id": code, "duration": 60} for code in stops[1:-1]],
        **changes,
    }


def build_search_document(search="s1", city="NSI", **sections) -> str:
    """Build a pretty-printed search document with a one-stop itinerary and two history points."""
    document = {
        "search_metadata": {"id": search, "status": "Success"},
        "search_parameters": {"departure_id": "CDG", "arrival_id": city},
        "price_insights": {"price_history": [[1_750_000_000, 90], [1_750_086_400, 95]]},
        "best_flights": [build_itinerary(stops=("CDG", "HUB", "NSI"))],
        **sections,
    }
    return json.dumps(document, indent=2, ensure_ascii=False)


def build_raw_answers(*bodies: str | None, first_id=1, **changes) -> list[dict]:
    """Build one raw_answers row per response body."""
    base_row = {
        "departure": "CDG",
        "arrival": "NSI",
        "fetched_at": parse_ts("2025-10-01 08:30"),
        **changes,
    }
    return [
        {**base_row, "fetch_id": n, "body": body}
        for n, body in enumerate(bodies, first_id)
    ]
