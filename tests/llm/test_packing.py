import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faremart.llm import packing, queries
from faremart.llm.byte_tokens import (
    encode_texts,
    load_tokenizer,
    get_token_byte_lengths,
)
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
    return queries.tokenizer_file(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def tokenizer(path):
    return load_tokenizer(path)


@pytest.fixture(scope="module")
def widths(tokenizer):
    return get_token_byte_lengths(tokenizer)


def reference_chunks(rows, tokenizer, capacity):
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(end - capacity, 0)
            yield doc_id, chunk_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def validate_and_get_sequence_lengths(placements, capacity):
    """Assert there are no gaps, overlaps or overflows, and return each sequence's length."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    assert max(sequence_lengths.values(), default=0) <= capacity
    return list(sequence_lengths.values())


def pack_sequentially(lengths, capacity):
    large_lengths = sorted(n for n in lengths if 3 * n > capacity)
    sequence_lengths = []
    while large_lengths:
        sequence_lengths.append(large_lengths.pop())
        if candidates := [
            n for n in large_lengths if sequence_lengths[-1] + n <= capacity
        ]:
            large_lengths.remove(candidates[-1])
            sequence_lengths[-1] += candidates[-1]
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        if candidates := [
            used for used in sequence_lengths if used + length <= capacity
        ]:
            sequence_lengths[sequence_lengths.index(max(candidates))] += length
        else:
            sequence_lengths.append(length)
    return sequence_lengths


@settings(deadline=None, database=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 25)))
def test_histogram_plan_matches_sequential_packing(histogram):
    placements, ranks = [], defaultdict(list)
    for p in packing.plan_placements(histogram, 30):
        ranks[p.length] += range(p.first_rank, p.end_rank)
        for n in range(p.end_rank - p.first_rank):
            sequence_index, slot = divmod(n, p.per_sequence)
            placements.append(
                (
                    p.first_sequence + sequence_index,
                    p.first_offset + slot * p.length,
                    p.length,
                )
            )
    assert ranks == {length: list(range(count)) for length, count in histogram.items()}
    expected = pack_sequentially(list(Counter(histogram).elements()), 30)
    assert sorted(validate_and_get_sequence_lengths(placements, 30)) == sorted(expected)


def test_plan_stays_small_for_trillions_of_chunks():
    rng = Random(0)
    histogram = {length: rng.randint(1, 10**12 // length) for length in range(1, 2049)}
    assert len(packing.plan_placements(histogram, 2048)) < 20_000


FRAGMENTS = [*" \n\ta'sé1.\u00a0\u2003\x85漢😀", " ", "<|endoftext|>"]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(tokenizer, widths, texts):
    token_ids, lengths = encode_texts(pa.array(texts), tokenizer, widths)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids.tolist() for ids in np.split(token_ids, np.cumsum(lengths)[:-1])
    ] == expected


def test_non_byte_level_tokenizer_falls_back_to_full_text_encoding(widths):
    word_tokenizer = load_tokenizer(queries.tokenizer_file(queries.WORD_TOKENIZER))
    assert widths is not None and get_token_byte_lengths(word_tokenizer) is None
    token_ids, _ = encode_texts(pa.array(["Two  Words", None]), word_tokenizer, None)
    assert token_ids.tolist() == word_tokenizer.encode("Two  Words").ids


def test_edge_case_documents_are_chunked_packed_and_assembled_losslessly(
    spark, path, tokenizer
):
    rows = build_edge_case_rows(generate_prose(Random(1), 30_000))
    packed_df = packing.pack_pieces(
        packing.tokenize_and_split(
            create_edge_case_documents_df(spark, rows), path, 64
        ),
        64,
    )
    actual = rows_of(packed_df)
    assert_same_rows([row[:5] for row in actual], reference_chunks(rows, tokenizer, 64))
    validate_and_get_sequence_lengths(
        [
            (sequence_id, offset, length)
            for *_, length, _, sequence_id, offset in actual
        ],
        64,
    )
    sequences = dict(
        rows_of(packing.assemble_sequences(packed_df), "sequence_id", "ids")
    )
    for *_, token_bytes, sequence_id, offset in actual:
        assert sequences[sequence_id][4 * offset :].startswith(token_bytes)


def test_preserves_input_columns_that_collide_with_internal_names(spark):
    chunks_df = spark.range(5).selectExpr(
        "3 AS length", "id AS rank", "'x' AS lane", "9 AS offset"
    )
    packed_df = packing.pack_pieces(chunks_df, 6)
    assert packed_df.columns == ["length", "rank", "lane", "sequence_id", "offset"]
    placements = [(0, 0), (1, 0), (0, 3), (1, 3), (2, 0)]
    assert sorted(rows_of(packed_df)) == [
        (3, n, "x", *placement) for n, placement in enumerate(placements)
    ]


def test_empty_input_returns_no_chunks(spark, path):
    assert (
        packing.pack_pieces(
            packing.tokenize_and_split(create_documents_df(spark, []), path)
        ).count()
        == 0
    )


def test_rejects_invalid_chunk_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack_pieces(
            spark.sql("SELECT explode(array(1, 0, 7, NULL)) AS length"), 6
        )


def test_corpus_packing_is_near_optimal(spark, small_dir, tokenizer):
    actual = rows_of(queries.packed_pieces(spark, small_dir))
    expected_chunks = reference_chunks(
        read_table_rows(small_dir, "documents", "doc_id", "text"), tokenizer, 2048
    )
    assert_same_rows(
        [row[:5] for row in actual],
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected_chunks],
    )
    sequence_lengths = validate_and_get_sequence_lengths(
        [
            (sequence_id, offset, length)
            for *_, length, _, sequence_id, offset in actual
        ],
        2048,
    )
    assert len(sequence_lengths) <= 1.01 * sum(sequence_lengths) / 2048
