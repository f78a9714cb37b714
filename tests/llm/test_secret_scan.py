import re
from hashlib import sha256
from itertools import product
from random import Random

from pyspark.sql import functions as F

from faremart.llm import queries
from faremart.llm.secret_scan import (
    STRONG_RULES,
    WEAK_RULES,
    redact_secrets,
    scan_secrets,
    find_scoped_matches,
)
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import (
    create_documents_df,
    create_edge_case_documents_df,
    build_edge_case_rows,
    uses_python_udf,
    read_table_rows,
)

# All credentials in this file are fake.
FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_SECRET_KEY = "madeUp/0" * 5
HIGH_CONFIDENCE_PATTERNS = {
    "assign": r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
    "access": "()(AKIA[A-Z0-9]+)",
    "hex": "()([0-9a-f]+)",
}
MIN_LENGTHS = {"assign": 12, "access": 18, "hex": 16}


def reference_high_confidence_spans(text):
    matches = [
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, pattern) in enumerate(HIGH_CONFIDENCE_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[2]) >= MIN_LENGTHS[kind]
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(matches)]


def collect_scan_results(docs_df, **options):
    rows = rows_of(scan_secrets(docs_df, **options), "text", "secrets")
    return [(text, [tuple(span) for span in spans]) for text, spans in rows]


def test_high_confidence_spans_match_regex_reference(spark):
    rng = Random(0)
    fragments = [
        *"=: \"'\n😀é",
        "ToKen",
        "ſecret",
        "api_key=",
        "token=",
        "AKIA",
        "0123abcd",
        "Z9" * 4,
    ]
    texts = [
        "".join(rng.choices(fragments, k=40)) + "0123abcd" * (n % 3) for n in range(600)
    ]
    for text, spans in collect_scan_results(create_documents_df(spark, texts)):
        assert [
            span for span in spans if span[2] in HIGH_CONFIDENCE_PATTERNS
        ] == reference_high_confidence_spans(text)


def test_each_rule_matches_in_isolation(spark):
    key_names = "Password passwd SECRET token apikey api_key pwd passphrase access_key secretkey user"
    key_names += " user_name userid uid login account client_id appid key_id host hostname server"
    variants = (
        [*key_names.split(), "endpoint", "colour"],
        ["", '"'],
        ["", " ", "   "],
        ":=",
        [4, 12],
    )
    texts = [
        f"é {''.join(prefix)} {'x' * length}" for *prefix, length in product(*variants)
    ]
    texts += [
        ("xY" * 16)[:position] + "7" + ("xY" * 16)[position + 1 :]
        for position in range(32)
    ]
    texts += [FAKE_ACCESS_KEY, "abcdef" * 3, "db://db.example", "://ada:short@"]
    matches_df = create_documents_df(spark, texts).select(
        "text", find_scoped_matches(F.col("text"))
    )
    for text, spans in rows_of(matches_df):
        assert {(span.start, span.end, span.rule) for span in spans or []} == {
            (*match.span(), rule_index)
            for rule_index, rule in enumerate((STRONG_RULES | WEAK_RULES).values())
            for match in re.finditer(rule.pattern, text, re.ASCII)
            if re.search(
                rule.test.replace("(?i)", ""), match[0], re.I * ("(?i)" in rule.test)
            )
        }


def test_weak_matches_are_redacted_only_near_a_complementary_match(spark):
    cases = {
        "user=ada and host=db.example": "user=ada and host=db.example",
        f"pwd=short and {FAKE_SECRET_KEY}": f"pwd=short and {FAKE_SECRET_KEY}",
        "😀 user=ada\npwd=short.": "😀 <ACCOUNT>\n<PASSWORD>",
        "user=ada\n \npwd=short": "user=ada\n \npwd=short",
        f"id {FAKE_ACCESS_KEY}, key {FAKE_SECRET_KEY}!": "id <ACCESS>, key <RANDOM_KEY>!",
        "see db://ada:short@db.example/x now": "see <ENDPOINT> now",
        "see https://docs.example/x now": "see https://docs.example/x now",
        "\ufeffa token=0123456789abcdef\ufeff b": "\ufeffa <ASSIGN>\ufeff b",
    }
    docs_df = create_documents_df(spark, list(cases)).withColumn("size", F.lit(-1))
    actual = rows_of(redact_secrets(docs_df, length_column="size"), "text", "size")
    assert_same_rows(
        actual, [(new, -1 if new == old else len(new)) for old, new in cases.items()]
    )


def test_interval_join_matches_pairwise_comparison(spark):
    rng, max_gap, expected = Random(1), 12, {}
    for _ in range(300):
        text, spans = "", []
        for _ in range(rng.randint(1, 8)):
            kind = rng.choice(["account", "password"])
            fragment = {"account": "user=", "password": "pwd="}[
                kind
            ] + "x" * rng.randint(4, 30)
            spans.append(
                (len(text), len(text) + len(fragment), kind, text.count("\n\n"))
            )
            text += fragment + " " * rng.randint(8, 16) + "\n\n" * (rng.random() < 0.2)
        expected[text] = [
            (start, end, kind)
            for start, end, kind, scope in spans
            if any(
                other_kind != kind
                and other_scope == scope
                and max(other_start - end, start - other_end) <= max_gap
                for other_start, other_end, other_kind, other_scope in spans
            )
        ]
    assert (
        dict(
            collect_scan_results(
                create_documents_df(spark, list(expected)), reach=max_gap
            )
        )
        == expected
    )


def test_edge_case_documents_are_redacted_independently(spark):
    dense_text = "é user=ada pwd=short " * 10_000
    rows = [
        *build_edge_case_rows(dense_text),
        (None, FAKE_ACCESS_KEY),
        (4, FAKE_ACCESS_KEY),
        (4, FAKE_ACCESS_KEY),
    ]
    docs_df = create_edge_case_documents_df(spark, rows)
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    redactions = {
        dense_text: "é <ACCOUNT> <PASSWORD> " * 10_000,
        FAKE_ACCESS_KEY: "<ACCESS>",
    }
    expected = [
        (doc_id, text and redactions.get(text, text.replace("ab" * 1500, "<HEX>")))
        for doc_id, text in rows
    ]
    assert_same_rows(rows_of(redacted_df, "doc_id", "text"), expected)


def test_empty_input_returns_no_findings(spark):
    assert collect_scan_results(create_documents_df(spark, [])) == []


def test_corpus_findings_match_regex_reference(spark, small_dir):
    expected = []
    for doc_id, text in read_table_rows(small_dir, "documents", "doc_id", "text"):
        spans = reference_high_confidence_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        counts = [
            sum(span[2] == kind for span in spans) for kind in HIGH_CONFIDENCE_PATTERNS
        ]
        expected.append(
            (doc_id, *counts, sha256(serialized.encode()).hexdigest(), serialized)
        )
    findings_df = queries.secret_findings(spark, small_dir)
    assert not uses_python_udf(findings_df)
    assert_same_rows(rows_of(findings_df), expected)
