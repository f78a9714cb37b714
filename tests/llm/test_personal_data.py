import re
from hashlib import sha256
from random import Random

import pytest

from faremart.llm import queries
from faremart.llm.personal_data import (
    fit_span_model,
    redact_personal_data,
    scan_personal_data,
)
from faremart.llm.personal_examples import generate_synthetic_examples
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import (
    create_documents_df,
    create_edge_case_documents_df,
    build_edge_case_rows,
    read_table_rows,
)

# All addresses and numbers in this file are synthetic.
HIGH_CONFIDENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def model():
    return fit_span_model()


def is_valid_match(pii_type, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    if pii_type == "card":
        luhn_doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
        checksum = sum(digits[::2]) + sum(luhn_doubled[digit] for digit in digits[1::2])
        return 16 <= len(digits) <= 19 and checksum % 10 == 0
    if pii_type == "ip":
        return max(map(int, value.split("."))) <= 255
    return pii_type == "email" or 8 <= len(digits) <= 15


def reference_high_confidence_spans(text):
    return [
        (*match.span(), pii_type)
        for pii_type, pattern in HIGH_CONFIDENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid_match(pii_type, match.group())
    ]


def test_high_confidence_spans_match_regex_reference(model):
    rng = Random(0)
    fragments = [
        *"...@+- (\n😀a_1٣",
        "255",
        "0007",
        "256",
        "4111",
        "1111 1111 ",
        "a@b.c",
        "1.2.3",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(4000)]
    seen_types = set()
    for text, spans in zip(texts, model.find(texts), strict=True):
        high_confidence_spans = sorted(span[:3] for span in spans if span[3])
        assert high_confidence_spans == sorted(reference_high_confidence_spans(text))
        seen_types |= {pii_type for *_, pii_type in high_confidence_spans}
    assert seen_types == set(HIGH_CONFIDENCE_PATTERNS)


def test_high_recall_and_precision_on_unseen_examples(model):
    lines, labeled_spans = zip(*generate_synthetic_examples(1500, seed=99), strict=True)
    expected = {(n, *span) for n, spans in enumerate(labeled_spans) for span in spans}
    detected = {
        (n, *s[:3]): s[3] for n, spans in enumerate(model.find(lines)) for s in spans
    }
    classifier_spans = {
        span for span, is_high_confidence in detected.items() if not is_high_confidence
    }
    assert len(expected & detected.keys()) > 0.95 * len(expected)
    assert len(classifier_spans & expected) > 0.96 * len(classifier_spans)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Reach us on (212) 555-0142 today", ["(212) 555-0142"]),
        ("My phone is 2125550142.", ["2125550142"]),
        ("Your order 2125550142 has left", []),
        ("Invoice no. 212-555-0142 is due on 03.04.2025", []),
        ("ada [at] example [dot] org wrote", ["ada [at] example [dot] org"]),
        (
            "SSN 123-45-6789, from 2001:db8::8a2e:370:7334",
            ["123-45-6789", "2001:db8::8a2e:370:7334"],
        ),
        (
            "so +1 (212) 555-0142 4111111111111111 too",
            ["+1 (212) 555-0142", "4111111111111111"],
        ),
        ("commit 3d4bc2125550142ffa8a at 12:30:45", []),
    ],
)
def test_classifies_candidates_by_format_and_context(model, text, expected):
    assert [text[start:end] for start, end, *_ in model.find([text])[0]] == expected


def test_scans_long_character_runs_in_linear_time(model):
    texts = [
        "a" * 200_000 + " @",
        "7" * 200_000,
        "1.2.3." + "9" * 200_000,
        "a." * 100_000 + " @",
    ]
    assert model.find(texts) == [[], [], [], []]


def test_edge_case_documents_are_redacted_and_otherwise_unchanged(spark, model):
    expected_redactions = {
        "😀 ada@example.org, 192.0.2.1\n" * 5000: "😀 <EMAIL>, <IP>\n" * 5000
    }
    rows = build_edge_case_rows(*expected_redactions)
    docs_df = create_edge_case_documents_df(spark, rows)
    redacted_df = redact_personal_data(docs_df, model)
    assert redacted_df.columns == docs_df.columns
    assert_same_rows(
        rows_of(redacted_df, "doc_id", "text"),
        [(n, expected_redactions.get(t, t)) for n, t in rows],
    )


def test_empty_input_returns_no_findings(spark, model):
    assert scan_personal_data(create_documents_df(spark, []), model).collect() == []


def test_corpus_findings_match_regex_reference(spark, small_dir):
    texts = dict(read_table_rows(small_dir, "documents", "doc_id", "text"))
    findings = rows_of(queries.personal_data_findings(spark, small_dir))
    assert len(findings) == len(texts)
    num_docs_with_extra_spans = 0
    for doc_id, *counts, digest, spans in findings:
        expected_spans = reference_high_confidence_spans(texts[doc_id])
        serialized_spans = [
            f"{pii_type}:{start}:{end}" for start, end, pii_type in expected_spans
        ]
        assert counts == [
            sum(span[2] == pii_type for span in expected_spans)
            for pii_type in HIGH_CONFIDENCE_PATTERNS
        ]
        assert digest == sha256(",".join(serialized_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span in serialized_spans
        ] == serialized_spans
        num_docs_with_extra_spans += spans != ",".join(serialized_spans)
    assert num_docs_with_extra_spans <= len(texts) / 200
