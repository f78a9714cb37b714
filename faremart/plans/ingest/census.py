"""Profile the JSON paths and types in search documents to detect schema drift."""

import json
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain
from typing import Any, NoReturn

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faremart.plans.ingest.documents import MIN_KEYS

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_PROFILE_SCHEMA = (
    "path string, json_type string, occurrences bigint, documents bigint, "
    "first_fetched_at timestamp_ntz"
)
_PROFILE_COLUMNS = ["path", "json_type", "occurrences", "documents", "first_fetched_at"]


def profile_json_schema(responses: DataFrame) -> DataFrame:
    """Return the occurrence count, document count and first fetch time per path and JSON type.

    Spark has no built-in for traversing arbitrarily nested JSON, so this uses a Python helper.
    Each task pre-aggregates its own documents, and only the partial counts are shuffled.
    """
    partial_counts = responses.select("fetched_at", "body").mapInArrow(
        _profile_batches, _PROFILE_SCHEMA
    )
    return partial_counts.groupBy("path", "json_type").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum("documents").alias("documents"),
        F.min("first_fetched_at").alias("first_fetched_at"),
    )


def _profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        profile = {}
        for fetched_at, body in zip(
            batch["fetched_at"].to_pylist(), batch["body"], strict=True
        ):
            for key, count in _count_values(_parse_document(body.as_py())).items():
                occurrences, documents, first_seen = profile.get(
                    key, (0, 0, fetched_at)
                )
                profile[key] = (
                    occurrences + count,
                    documents + 1,
                    min(first_seen, fetched_at),
                )
        if profile:
            # A JSON escape can decode to a lone surrogate, which can't be encoded as UTF-8.
            rows = [
                (path.encode(errors="replace").decode(), json_type, *stats)
                for (path, json_type), stats in profile.items()
            ]
            yield pa.record_batch(
                list(map(list, zip(*rows, strict=True))), names=_PROFILE_COLUMNS
            )


def _parse_document(body: str | None) -> dict[str, Any]:
    """Parse a response body, returning an empty dict if it is not a valid search document."""
    try:
        content = json.loads(
            body or "", parse_int=float, parse_constant=_reject_json_constant
        )
    except (ValueError, RecursionError):
        return {}
    return content if isinstance(content, dict) and len(content) >= MIN_KEYS else {}


def _reject_json_constant(constant: str) -> NoReturn:
    raise ValueError(f"{constant} is not JSON")


def _count_values(document: dict[str, Any]) -> dict[tuple[str, str], int]:
    """Count values by path and JSON type, processing all values at a path as one batch."""
    counts = defaultdict(int)
    stack = _group_values_by_path("$", [document])
    while stack:
        path, values = stack.pop()
        value_types = set(map(type, values))
        for value_type in value_types:
            matches = (
                values
                if len(value_types) == 1
                else [v for v in values if type(v) is value_type]
            )
            counts[path, _JSON_TYPES[value_type]] += len(matches)
            if value_type is dict:
                stack += _group_values_by_path(path, matches)
            elif value_type is list:
                stack.append((f"{path}[]", list(chain.from_iterable(matches))))
    return counts


def _group_values_by_path(
    path: str, objects: list[dict[str, Any]]
) -> list[tuple[str, list[Any]]]:
    values_by_key = defaultdict(list)
    for key, value in chain.from_iterable(map(dict.items, objects)):
        values_by_key[key].append(value)
    return [(f"{path}.{key}", values) for key, values in values_by_key.items()]
