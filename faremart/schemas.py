"""Explicit schemas for the search document and every table that the jobs read.

Schemas are never inferred: a field missing from a file reads as null, regardless of other files.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampNTZType()
FARE = DecimalType(10, 2)
AMOUNT = DecimalType(18, 2)


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# The field names below match the search API's responses.
_METADATA_FIELDS = {
    "status": STRING,
    "json_endpoint": STRING,
    "created_at": STRING,
    "processed_at": STRING,
    "google_flights_url": STRING,
    "raw_html_file": STRING,
    "prettify_html_file": STRING,
    "total_time_taken": DOUBLE,
}
_PARAMETER_FIELDS = {
    "engine": STRING,
    "hl": STRING,
    "gl": STRING,
    "departure_id": STRING,
    "arrival_id": STRING,
    "outbound_date": STRING,
    "return_date": STRING,
    "currency": STRING,
}
_AIRPORT_EVENT = _struct(name=STRING, id=STRING, time=STRING)
_LEG = _struct(
    departure_airport=_AIRPORT_EVENT,
    arrival_airport=_AIRPORT_EVENT,
    duration=BIGINT,
    airplane=STRING,
    airline=STRING,
    airline_logo=STRING,
    travel_class=STRING,
    flight_number=STRING,
    legroom=STRING,
    extensions=ArrayType(STRING),
    often_delayed_by_over_30_min=BOOLEAN,
)
_ITINERARY = _struct(
    total_duration=BIGINT,
    price=BIGINT,
    type=STRING,
    airline_logo=STRING,
    departure_token=STRING,
    carbon_emissions=_struct(
        this_flight=BIGINT, typical_for_this_route=BIGINT, difference_percent=BIGINT
    ),
    flights=ArrayType(_LEG),
    layovers=ArrayType(
        _struct(duration=BIGINT, name=STRING, id=STRING, overnight=BOOLEAN)
    ),
)
DOCUMENT = _struct(
    search_metadata=_struct(id=STRING, **_METADATA_FIELDS),
    search_parameters=_struct(**_PARAMETER_FIELDS),
    price_insights=_struct(price_history=ArrayType(ArrayType(BIGINT))),
    best_flights=ArrayType(_ITINERARY),
    other_flights=ArrayType(_ITINERARY),
)

RAW_PARTITION_COLUMNS = ("departure", "arrival", "date", "time")
CLEANSED_PARTITION_COLUMNS = ("arrival_city", "date", "time")
ITINERARY_KEY = ("search_id", "departure_token")
# Default arrival_city for searches with no destination.
UNKNOWN_CITY = "unknown"


def _cleansed_schema(**fields: DataType) -> StructType:
    return _struct(
        search_id=STRING, **fields, **dict.fromkeys(CLEANSED_PARTITION_COLUMNS, STRING)
    )


# The five cleansed zone tables. Column names match those used in existing zones.
CLEANSED_TABLES = {
    "search_metadata": _cleansed_schema(**_METADATA_FIELDS),
    "search_parameters": _cleansed_schema(
        **_PARAMETER_FIELDS, timestamp=BIGINT, price=BIGINT, date_time=STRING
    ),
    "price_history": _cleansed_schema(timestamp=BIGINT, price=BIGINT, date_time=STRING),
    "flights": _cleansed_schema(
        departure_token=STRING,
        leg_number=INT,
        departure_airport_name=STRING,
        departure_airport_id=STRING,
        arrival_airport_name=STRING,
        arrival_airport_id=STRING,
        flight_duration=BIGINT,
        airplane_type=STRING,
        airline=STRING,
        airline_logo=STRING,
        travel_class=STRING,
        flight_number=STRING,
        legroom=STRING,
        extensions=ArrayType(STRING),
        often_delayed=BOOLEAN,
        total_itinerary_duration=BIGINT,
        itinerary_price=BIGINT,
        carbon_emissions=BIGINT,
        typical_carbon_emissions=BIGINT,
        carbon_difference_percent=BIGINT,
        flight_type=STRING,
        trip_type=STRING,
        departure_datetime=TIMESTAMP,
        arrival_datetime=TIMESTAMP,
        price_euros=FARE,
        search_timestamp=TIMESTAMP,
        year=INT,
        month=INT,
    ),
    "layovers": _cleansed_schema(
        departure_token=STRING,
        layover_number=INT,
        layover_duration=BIGINT,
        layover_airport_name=STRING,
        layover_airport_id=STRING,
        is_overnight=BOOLEAN,
        flight_type=STRING,
    ),
}

_VALIDITY_FIELDS = {
    "effective_ts": TIMESTAMP,
    "end_ts": TIMESTAMP,
    "is_current": BOOLEAN,
}

# The dimensions that loads merge into. The first column of each is its surrogate key.
MERGED_DIMENSIONS = {
    "dim_airport": _struct(
        airport_key=BIGINT, airport_id=STRING, airport_name=STRING, **_VALIDITY_FIELDS
    ),
    "dim_airline": _struct(airline_key=BIGINT, airline_name=STRING, **_VALIDITY_FIELDS),
    "dim_aircraft": _struct(aircraft_key=BIGINT, aircraft_type=STRING),
    "dim_cabin": _struct(cabin_key=BIGINT, cabin_name=STRING),
    "dim_search": _struct(search_key=BIGINT, search_id=STRING, created_ts=TIMESTAMP),
}

# Maps each dimension to the data directory table that holds its state from previous loads.
STORED_DIMENSIONS = {
    "dim_airport": "stored_airports",
    "dim_airline": "stored_airlines",
    "dim_aircraft": "stored_aircraft",
    "dim_cabin": "stored_cabins",
    "dim_search": "stored_searches",
}

TABLES = {
    "raw_answers": _struct(
        fetch_id=BIGINT,
        departure=STRING,
        arrival=STRING,
        fetched_at=TIMESTAMP,
        body=STRING,
    ),
    **CLEANSED_TABLES,
    **{table: MERGED_DIMENSIONS[name] for name, table in STORED_DIMENSIONS.items()},
}
