"""Tests for validating and flattening API responses. The malformed bodies are synthetic."""

from decimal import Decimal

from faremart.functions.json_values import extract_typed_value, parse_json_strict
from faremart.plans.ingest.census import profile_json_schema
from faremart.plans.ingest.documents import (
    parse_responses,
    read_documents,
    with_parsed_content,
)
from faremart.plans.ingest.paths import extract_paths
from faremart.schemas import DOCUMENT
from faremart.sources.tables import read_table
from tests.builders import build_raw_answers, parse_ts, build_search_document, table
from tests.comparing import assert_same_rows, rows_of

EXPECTED_STATUS_BY_BODY = {
    None: "empty",
    "": "empty",
    " \t\r\n": "empty",
    "<html>": "malformed",
    "null": "malformed",
    '"text"': "malformed",
    '[{"a": 1, "b": 2}]': "malformed",
    '{"a": 1, "b": 2': "malformed",
    '{"a": 1, "b": 2}}': "malformed",
    '{"a": 1, "b": 2}]': "malformed",
    '{"a": 1, "b": 2}, {"a": 1, "b": 2}': "malformed",
    '{"a": 1, "b": 2}\n{"a": 1, "b": 2}': "malformed",
    '{"a": 1, "b": 2}, "end of text"': "malformed",
    '{"a": 1, "b": 2}, "end of text"]': "malformed",
    build_search_document() + ', {"end of text": true}]}': "malformed",
    "{'a': 1, 'b': 2}": "malformed",
    '{"a": NaN, "b": 2}': "malformed",
    build_search_document() + " trailing": "malformed",
    build_search_document() + "]}": "malformed",
    build_search_document() + "," + build_search_document(): "malformed",
    build_search_document()[:-1] + ",}": "malformed",
    build_search_document()[:-1]: "malformed",
    build_search_document(undeclared=float("nan")): "malformed",
    build_search_document(undeclared="tab").replace("tab", "\t"): "malformed",
    build_search_document(undeclared="quotes").replace(
        '"quotes"', "'quotes'"
    ): "malformed",
    f"[{build_search_document()}]": "malformed",
    '{"search_metadata": {"id": "s1"}}': "too_few_keys",
    "{}": "too_few_keys",
    '{"a": {"b": 1, "c": 2}}': "too_few_keys",
    '{"a": 1, "a": 2}': "too_few_keys",
    '\n{"a": 1, "b": null}\n': "accepted",
    '{"a": 1, "b": {"c": 1, "c": 2}}': "accepted",
}


def parse_documents(spark, *bodies):
    return read_documents(table(spark, "raw_answers", build_raw_answers(*bodies)))


def test_accepts_only_a_single_json_object_with_at_least_two_keys(spark):
    responses_df = table(
        spark, "raw_answers", build_raw_answers(*EXPECTED_STATUS_BY_BODY)
    )
    assert (
        dict(rows_of(parse_responses(responses_df), "body", "verdict"))
        == EXPECTED_STATUS_BY_BODY
    )
    assert rows_of(
        profile_json_schema(responses_df).where("path = '$.a'"), "documents"
    ) == [(2,)]


def test_documents_match_declared_schema(spark):
    sections_df = parse_documents(spark, build_search_document()).select(
        *DOCUMENT.names
    )
    assert sections_df.schema.simpleString() == DOCUMENT.simpleString()


def test_strict_and_lenient_parsing_agree_when_both_succeed(spark, small_dir):
    parsed_df = with_parsed_content(read_table(spark, small_dir, "raw_answers")).select(
        parse_json_strict("body", DOCUMENT),
        extract_typed_value("content", "$", DOCUMENT),
    )
    parsed_rows = rows_of(parsed_df)
    valid_rows = [(strict, lenient) for strict, lenient in parsed_rows if strict]
    assert 0.8 * len(parsed_rows) < len(valid_rows) < len(parsed_rows)
    assert all(strict == lenient for strict, lenient in valid_rows)


def test_schema_profile_counts_values_and_documents_at_any_depth(spark):
    later_rows = build_raw_answers(
        '{"a": [[1, 2.5], null], "\\u00e9": true}', fetched_at=parse_ts("2025-10-02")
    )
    earlier_rows = build_raw_answers(
        '{"a": [], "A": "x"}', fetched_at=parse_ts("2025-10-01")
    )
    assert_same_rows(
        rows_of(
            profile_json_schema(
                table(spark, "raw_answers", later_rows + later_rows + earlier_rows)
            )
        ),
        [
            ("$.a", "array", 3, 3, parse_ts("2025-10-01")),
            ("$.A", "string", 1, 1, parse_ts("2025-10-01")),
            ("$.a[]", "array", 2, 2, parse_ts("2025-10-02")),
            ("$.a[]", "null", 2, 2, parse_ts("2025-10-02")),
            ("$.a[][]", "number", 4, 2, parse_ts("2025-10-02")),
            ("$.é", "boolean", 2, 2, parse_ts("2025-10-02")),
        ],
    )


def test_extract_paths_is_case_sensitive_and_returns_null_per_failed_path(spark):
    responses_df = table(
        spark,
        "raw_answers",
        build_raw_answers('{"Note": "n", "at": "2025", "n": [7, 1e30]}'),
    )
    columns = {
        "exact": ("$.Note", "string"),
        "other_case": ("$.note", "string"),
        "bare_year": ("$.at", "date"),
        "fits": ("$.n[0]", "bigint"),
        "overflows": ("$.n[1]", "bigint"),
    }
    assert rows_of(extract_paths(responses_df, columns), *columns) == [
        ("n", None, None, 7, None)
    ]


def test_extract_paths_applies_only_lossless_casts(spark):
    cases = {
        "99": (99, 99, None),
        "99.0": (99, 99, None),
        "99.9": (None, Decimal("99.9"), None),
        "99.999": (None, None, None),
        '"12"': (12, 12, None),
        '"12 EUR"': (None, None, None),
        "1": (1, 1, None),
        "123456789012": (123456789012, None, None),
        "true": (None, None, True),
        '"false"': (None, None, False),
    }
    responses_df = table(
        spark,
        "raw_answers",
        build_raw_answers(*(f'{{"v": {value}}}' for value in cases)),
    )
    column_types = {"whole": "bigint", "price": "decimal(10,2)", "flag": "boolean"}
    actual_df = extract_paths(
        responses_df,
        {name: ("$.v", data_type) for name, data_type in column_types.items()},
    )
    assert rows_of(actual_df, *column_types) == list(cases.values())
