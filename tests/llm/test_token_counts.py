from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from faremart.llm import queries
from faremart.llm.token_counts import MergeTable, count_tokens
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
    return queries.tokenizer_file(queries.PIECE_TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def table(path):
    return MergeTable.load(path)


def expected_counts(rows, tokenizer, limit=4096):
    counts = [
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in rows
    ]
    return [(*row, row[2] > limit) for row in counts]


REPEATED_FRAGMENTS = st.tuples(
    st.sampled_from([*" ▁\n-=.aeé漢😀", "in", "the", "ab"]), st.integers(1, 300)
)
TEXTS = st.text() | st.lists(REPEATED_FRAGMENTS, max_size=6).map(
    lambda runs: "".join(s * n for s, n in runs)
)


@settings(deadline=None, database=None, max_examples=150)
@given(st.lists(TEXTS, min_size=1))
def test_counts_match_sentencepiece_on_arbitrary_text(table, library, texts):
    assert table.count(pa.array(texts)).tolist() == [
        len(ids) for ids in library.encode(texts)
    ]


def test_counts_match_sentencepiece_on_long_unbroken_text(table, library):
    texts = [" " * 100_000, "".join(Random(0).choices("etaoin", k=100_000))]
    assert table.count(pa.array(texts)).tolist() == [
        len(ids) for ids in library.encode(texts)
    ]


def test_counts_tokens_in_edge_case_documents(spark, path, library):
    rows = build_edge_case_rows(generate_prose(Random(1), 30_000))
    counts_df = count_tokens(create_edge_case_documents_df(spark, rows), path, limit=1)
    actual = rows_of(counts_df, "doc_id", "n_bytes", "n_tokens", "over_limit", "score")
    assert_same_rows(
        actual, [(*row, "the caller's") for row in expected_counts(rows, library, 1)]
    )


def test_empty_input_returns_no_counts(spark, path):
    assert count_tokens(create_documents_df(spark, []), path).collect() == []


def test_corpus_counts_match_sentencepiece(spark, small_dir, library):
    rows = read_table_rows(small_dir, "documents", "doc_id", "text")
    assert_same_rows(
        rows_of(queries.token_counts(spark, small_dir)), expected_counts(rows, library)
    )
