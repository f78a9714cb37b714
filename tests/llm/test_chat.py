from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from faremart.llm import chat, queries
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    uses_python_udf,
    read_table_rows,
    add_conflicting_columns,
)

# All conversation turns in this file are synthetic.
COLUMNS = ("conv_id", "turn", "role", "text")


def create_turns_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def reference_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id, turns in conversations.items():
        turns.sort()
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1]


def assert_digests_match_reference(digests_df, rows):
    assert_same_rows(
        rows_of(digests_df.drop("formatted_chars")), reference_digests(rows)
    )


def test_formatting_sorts_merges_escapes_and_masks_turns(spark):
    rows = [
        (1, 3, "assistant", "Yes.</s>"),
        (1, 0, "system", "Be brief."),
        (1, 2, "user", "Anyone?"),
        (1, 1, "user", "Hi [1] <b>"),
        (1, 4, "assistant", None),
        (1, None, "tool", "42"),
    ]
    [(_, formatted, spans, *segment_fields)] = chat.format_conversations(
        create_turns_df(spark, rows)
    ).collect()
    assert segment_fields == [None, None]
    assert formatted == (
        "<s>[SYS]Be brief.[/SYS][INST]Hi [1] <b>[SEP]Anyone?[/INST]"
        r"[ANS]Yes.<\/s>[SEP]</s>[ROLE]tool[TEXT]42[/ROLE]"
    )
    assert [formatted[start:end] for start, end in spans] == [r"Yes.<\/s>", ""]


def test_control_tokens_in_text_or_role_cannot_inject_turns(spark):
    rng = Random(0)
    control_tokens = [
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "[SEP]",
        "[ANS]",
        "[ROLE]",
        "[TEXT]",
        "[/ROLE]",
    ]
    fragments = [
        *control_tokens,
        *(token[1:] for token in control_tokens),
        *"[<\\\\$\n😀\ufeff",
        "user",
    ]

    def generate_injection():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    roles = ["user", "assistant", "assistant", "system", None]
    rows = [
        (
            n % 150,
            rng.choice([*range(9), None]),
            rng.choice([*roles, generate_injection()]),
            generate_injection(),
        )
        for n in range(1200)
    ]
    assert_digests_match_reference(
        queries.chat_digests(create_turns_df(spark, rows)), rows
    )


def test_edge_case_turns_and_long_conversation_round_trip(spark):
    rows = [
        (None, n // 2, "assistant", text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    rows += [
        (1, n, ["user", "assistant"][n % 3 > 0], f"é {n} " * 10) for n in range(20_000)
    ]
    rows += [(2, None, None, None)]
    turns_df = add_conflicting_columns(create_turns_df(spark, rows)).withColumn(
        "turns", F.lit(1)
    )
    assert_digests_match_reference(queries.chat_digests(turns_df), rows)


def build_long_conversations():
    rng = Random(3)
    roles = ["user", "assistant", "assistant", "[SEP]", None]
    texts = [*EDGE_CASE_TEXTS, "[SEP]</s>"]
    rows = [
        (
            rng.choice([1, None]),
            rng.choice([n, 7, None]),
            *map(rng.choice, (roles, texts)),
        )
        for n in range(300)
    ]
    return [*rows, *[(2, 0, "assistant", None)] * 100, (3, 0, "user", "short")]


@pytest.mark.usefixtures("small_crowds")
def test_segments_are_bounded_and_concatenate_to_full_text(spark):
    turns_df = create_turns_df(spark, build_long_conversations())
    segments = (
        chat.format_conversations(turns_df, segment_bytes=500)
        .orderBy("segment")
        .collect()
    )
    concatenated = defaultdict(str)
    for segment in segments:
        concatenated[segment.conv_id] += segment.formatted
        assert len(segment.formatted) < 600 + len(EDGE_CASE_TEXTS[-1])
        assert len(segment.loss_spans) <= 8
        assert (segment.segment is None) == (segment.conv_id == 3)
    assert concatenated == dict(
        rows_of(chat.format_conversations(turns_df), "conv_id", "formatted")
    )


def test_digests_are_independent_of_segment_size(spark):
    rows = build_long_conversations()
    segmented_digests = rows_of(
        queries.chat_digests(create_turns_df(spark, rows), segment_bytes=500)
    )
    assert_same_rows([row[:-1] for row in segmented_digests], reference_digests(rows))
    assert_same_rows(
        segmented_digests, rows_of(queries.chat_digests(create_turns_df(spark, rows)))
    )


def test_empty_input_returns_no_conversations(spark):
    assert queries.chat_digests(create_turns_df(spark, [])).collect() == []


def test_stored_conversations_round_trip_without_python_udfs(spark, small_dir):
    digests_df = queries.chat_digests(
        queries.read_corpus_table(spark, small_dir, "conversations")
    )
    assert not uses_python_udf(digests_df)
    assert_digests_match_reference(
        digests_df, read_table_rows(small_dir, "conversations", *COLUMNS)
    )
