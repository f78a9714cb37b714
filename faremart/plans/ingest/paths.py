"""Extract typed columns by JSON path, including response fields outside the declared schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegralType,
    NumericType,
)

from faremart.functions import times
from faremart.plans.ingest.documents import with_parsed_content

# Column name -> (JSON path, type) for the service's error, price insights and top offer.
RESPONSE_SUMMARY_FIELDS = {
    "error": ("$.error", "string"),
    "price_level": ("$.price_insights.price_level", "string"),
    "typical_low": ("$.price_insights.typical_price_range[0]", "bigint"),
    "typical_high": ("$.price_insights.typical_price_range[1]", "bigint"),
    "deep_search": ("$.search_parameters.deep_search", "boolean"),
    "outbound_date": ("$.search_parameters.outbound_date", "date"),
    "top_price": ("$.best_flights[0].price", "decimal(10,2)"),
    "top_departure": (
        "$.best_flights[0].flights[0].departure_airport.time",
        "timestamp_ntz",
    ),
    "top_extensions": ("$.best_flights[0].flights[0].extensions", "array<string>"),
}

# Spark's built-in casts would accept a bare year as a date or timestamp.
_STRICT_PARSERS = {"date": times.parse_iso_date, "timestamp_ntz": times.parse_iso_time}
_LONG_DIGITS, _MAX_DIGITS = 20, 38


def extract_paths(
    responses: DataFrame, columns: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add one column per (path, type), null where the value is missing or can't be cast.

    Numbers and numeric strings are cast only if the conversion is lossless. Booleans and
    numbers are never cast to each other.
    """
    exprs = {
        name: _extract_value(path, ddl_type)
        for name, (path, ddl_type) in columns.items()
    }
    return with_parsed_content(responses).withColumns(exprs).drop("content")


def _extract_value(path: str, ddl_type: str) -> Column:
    text = F.try_variant_get("content", path, "string")
    data_type = DataType.fromDDL(ddl_type)
    if ddl_type in _STRICT_PARSERS:
        return _STRICT_PARSERS[ddl_type](text)
    if isinstance(data_type, BooleanType):
        return F.when(text.isin("true", "false"), text == "true")
    if isinstance(data_type, IntegralType | DecimalType):
        integer_digits = getattr(data_type, "precision", _LONG_DIGITS) - getattr(
            data_type, "scale", 0
        )
        exact = text.try_cast(DecimalType(_MAX_DIGITS, _MAX_DIGITS - integer_digits))
        return F.when(exact.try_cast(ddl_type) == exact, exact.try_cast(ddl_type))
    if isinstance(data_type, NumericType):
        return text.try_cast(ddl_type)
    return F.try_variant_get("content", path, ddl_type)
