from hashlib import sha256
from random import Random

import pytest

from faremart.llm import queries, word_codec
from faremart.llm.byte_tokens import load_tokenizer
from tests.builders import settings
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import (
    create_documents_df,
    create_edge_case_documents_df,
    build_edge_case_rows,
    generate_prose,
    read_table_rows,
)


@pytest.fixture(scope="module")
def path():
    return queries.tokenizer_file(queries.WORD_TOKENIZER)


def reference_round_trips(rows, path):
    tokenizer = load_tokenizer(path)
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        yield doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False)


def test_edge_case_round_trips_match_reference_tokenizer(spark, path):
    rows = build_edge_case_rows(generate_prose(Random(1), 30_000))
    encoded_df = word_codec.encode(
        create_edge_case_documents_df(spark, rows), path
    ).selectExpr("*", "ids AS row")
    assert_same_rows(
        rows_of(word_codec.decode(encoded_df, path)), reference_round_trips(rows, path)
    )


def test_duplicate_and_null_text_batches_preserve_all_rows(spark, path):
    rows = [(1, "same text")] * 8 + [(2, None)] * 4
    doc_ids, texts = zip(*rows, strict=True)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        encoded_df = word_codec.encode(create_documents_df(spark, texts, doc_ids), path)
        encoded_df = encoded_df.selectExpr("*", "ids AS own")
        assert_same_rows(
            rows_of(word_codec.decode(encoded_df, path)),
            reference_round_trips(rows, path),
        )


def test_words_containing_the_delimiter_match_reference_token_ids(spark, path):
    texts = [f"a \x01 b\x01 \x01c \x01\x01 \u0301d {generate_prose(Random(2), 2000)}"]
    encoded_df = word_codec.encode(create_documents_df(spark, texts), path)
    assert_same_rows(
        rows_of(encoded_df),
        [row[:2] for row in reference_round_trips(enumerate(texts), path)],
    )


def test_null_and_unknown_ids_are_skipped(spark, path):
    ids_df = spark.sql(
        "SELECT explode(array(array(320, NULL, 999999, 321), array(), NULL)) AS ids"
    )
    assert rows_of(word_codec.decode(ids_df, path)) == [("a</w> b</w>",), ("",), ("",)]


def test_empty_input_returns_no_rows(spark, path):
    assert (
        word_codec.decode(
            word_codec.encode(create_documents_df(spark, []), path), path
        ).collect()
        == []
    )


def test_rejects_whitespace_preserving_tokenizer(spark):
    byte_tokenizer_path = queries.tokenizer_file(queries.BYTE_TOKENIZER)
    for transform in (word_codec.encode, word_codec.decode):
        with pytest.raises(ValueError, match=queries.BYTE_TOKENIZER):
            transform(create_documents_df(spark, []), byte_tokenizer_path)


def test_corpus_digests_match_reference_tokenizer(spark, tiny_dir, path):
    def hash_text(text):
        return sha256(text.encode()).hexdigest()

    round_trips = reference_round_trips(
        read_table_rows(tiny_dir, "documents", "doc_id", "text"), path
    )
    expected = [
        (doc_id, len(ids), hash_text(" ".join(map(str, ids))), hash_text(text))
        for doc_id, ids, text in round_trips
    ]
    assert_same_rows(rows_of(queries.token_round_trip(spark, tiny_dir)), expected)
