"""Validate raw responses and parse the search documents with the declared schema.

The search service reports a failure as an object with a single key, so a valid document is a
complete JSON object with at least two keys. All functions also support streaming DataFrames.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faremart.functions.json_values import (
    extract_typed_value,
    parse_json_strict,
    parse_variant,
)
from faremart.schemas import DOCUMENT, UNKNOWN_CITY

ACCEPTED = "accepted"
MIN_KEYS = 2

ALL_SECTIONS = tuple(DOCUMENT.names)
# The two small search-level sections, which are parsed for every response.
SEARCH_SECTIONS = ("search_metadata", "search_parameters")
OFFER_SECTIONS = ("best_flights", "other_flights")


def parse_responses(
    responses: DataFrame, sections: Collection[str] = ALL_SECTIONS
) -> DataFrame:
    """Parse each response, adding `verdict`, both search sections and the requested `sections`.

    `verdict` is `accepted`, `empty`, `malformed` or `too_few_keys`. Most bodies have both search
    sections and no type mismatches, so they need only one strict parse. The rest fall back to
    permissive parsing, which takes four times as long.
    """
    schema = StructType(
        [f for f in DOCUMENT if f.name in (*SEARCH_SECTIONS, *sections)]
    )
    strict = F.col("_strict")
    strict_ok = F.isnotnull(strict["search_metadata"]) & F.isnotnull(
        strict["search_parameters"]
    )
    parsed = _with_column_evaluated_once(
        responses, "_strict", parse_json_strict("body", schema)
    )
    parsed = with_parsed_content(parsed, F.when(~strict_ok, F.col("body")))

    columns = {
        "verdict": F.when(strict_ok, ACCEPTED).otherwise(_content_parse_status())
    }
    for section in schema:
        fallback = extract_typed_value("content", f"$.{section.name}", section.dataType)
        columns[section.name] = F.when(strict_ok, strict[section.name]).otherwise(
            fallback
        )
    return parsed.withColumns(columns).drop("_strict", "content")


def with_parsed_content(responses: DataFrame, text: Column | str = "body") -> DataFrame:
    """Parse `text` into a VARIANT `content` column, null unless it is one complete JSON value."""
    # Duplicate keys are valid JSON (the last value is kept), but Spark rejects them by default.
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return _with_column_evaluated_once(responses, "content", parse_variant(text))


def _with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column via a generator so Spark doesn't re-evaluate it in every filter that uses it."""
    return df.withColumn(name, F.explode(F.array(expr)))


def _content_parse_status() -> Column:
    key_count = F.array_size(
        F.map_keys(F.try_variant_get("content", "$", "map<string,variant>"))
    )
    return (
        F.when(key_count >= MIN_KEYS, ACCEPTED)
        .when(key_count >= 0, "too_few_keys")
        .when(F.col("body").rlike(r"(?U)\S"), "malformed")
        .otherwise("empty")
    )


def is_accepted() -> Column:
    """Return whether a parsed response is a valid search document."""
    return F.col("verdict") == ACCEPTED


def read_documents(
    responses: DataFrame, sections: Collection[str] = ALL_SECTIONS
) -> DataFrame:
    """Return the accepted responses, with their parsed sections in place of `body`."""
    return (
        parse_responses(responses, sections)
        .where(is_accepted())
        .drop("body", "verdict")
    )


def arrival_city() -> Column:
    """Return the searched destination, used as a partition value in the cleansed zone."""
    arrival_id = F.nullif(F.col("search_parameters.arrival_id"), F.lit(""))
    return F.coalesce(arrival_id, F.lit(UNKNOWN_CITY))


def length(array: Column | str) -> Column:
    """Return the length of an array, or 0 if it is null."""
    return F.coalesce(F.array_size(array), F.lit(0))


def itinerary_count() -> Column:
    """Count a document's itineraries across `best_flights` and `other_flights`."""
    return length("best_flights") + length("other_flights")
