from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from faremart.llm import queries
from faremart.llm.quality_rules import (
    STATISTICS,
    drop_rejected,
    evaluate_documents,
    text_statistics,
)
from faremart.llm.robust_covariance import fit_robust_estimates
from faremart.sql_text import load_sql
from tests.comparing import assert_matches_sql, assert_same_rows, rows_of
from tests.llm.corpus import (
    create_documents_df,
    create_edge_case_documents_df,
    build_edge_case_rows,
    generate_prose,
    uses_python_udf,
    add_conflicting_columns,
)


def reference_statistics(text):
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_python_reference(spark):
    rng = Random(0)
    fragments = ["a ", "a ", "b ", "a", "\n", "# ", "\r\n", "é\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(400)]
    stats_df = create_documents_df(spark, texts).select(
        "text", F.inline(F.array(text_statistics("text")))
    )
    assert not uses_python_udf(stats_df)
    expected = [(text, *reference_statistics(text)) for text in texts]
    assert_same_rows(rows_of(stats_df, "text", *STATISTICS), expected)


def test_estimate_is_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.9], [0.9, 1]])
    inliers = rng.multivariate_normal([5, -5], covariance, 8000)
    points = np.vstack([inliers, rng.normal([7, -7], 0.1, (2000, 2))])
    points_df = spark.createDataFrame(
        pa.table({"group": ["g"] * len(points), "point": list(points)})
    )
    [estimate] = fit_robust_estimates(points_df, [0.01, 0.01]).collect()
    fitted_covariance = np.linalg.inv(np.reshape(estimate.precision, (2, 2)))
    assert estimate["size"] == len(points)
    np.testing.assert_allclose(estimate.center, [5, -5], atol=0.08)
    np.testing.assert_allclose(
        fitted_covariance / fitted_covariance[0, 0], covariance, atol=0.05
    )
    np.testing.assert_allclose(
        estimate.log_determinant, np.linalg.slogdet(fitted_covariance)[1]
    )


def test_detects_outliers_per_source_with_corpus_fallback(spark):
    rng = Random(1)

    def generate_texts(count, transform=str):
        return [
            transform(generate_prose(rng, rng.randint(40, 300))) for _ in range(count)
        ]

    # Some texts are deliberately corrupted for the test.
    inliers = {
        "web": generate_texts(300),
        "telex": generate_texts(60, str.upper),
        None: generate_texts(3),
    }
    outliers = {
        "web": [
            *generate_texts(9, str.upper),
            *generate_texts(9, lambda t: t.replace(" ", " | ")),
            "Too short.",
            None,
        ],
        "telex": generate_texts(3),
        None: generate_texts(3, str.upper),
    }
    expected = [
        (source, text) for source, texts in inliers.items() for text in texts
    ] * 2
    rows = expected + [
        (source, text) for source, texts in outliers.items() for text in texts
    ]
    sources, all_texts = zip(*rows, strict=True)
    ids = [n % 7 or None for n in range(len(rows))]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, all_texts, ids, source=sources)
    )
    filtered_df = drop_rejected(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(rows_of(filtered_df, "source", "text"), expected)


@pytest.mark.parametrize(
    ("copied_to", "exact"),
    [
        pytest.param(["web", "news"] * 52, True, id="a third of all rows"),
        pytest.param(
            ["web", "news"] * 52, False, id="near copies as a third of all rows"
        ),
        pytest.param(["web"] * 1000, True, id="most of one source"),
        pytest.param(["mirror"] * 100, True, id="a source of their own"),
        pytest.param(
            [f"mirror{n}" for n in range(300)], True, id="one in each of many sources"
        ),
    ],
)
def test_low_quality_duplicates_do_not_mask_outliers(spark, copied_to, exact):
    rng = Random(2)
    clean_rows = [
        (source, generate_prose(rng, rng.randint(80, 300)))
        for source in ["web", "news"] * 100
    ]
    # The low-quality rows are synthetic, made by deliberately corrupting clean texts.
    low_quality_rows = [
        (source, generate_prose(rng, 200).replace(" ", "## "))
        for source in ["web", "news"] * 4
    ]
    original = low_quality_rows[0][1]
    duplicate_rows = [
        (source, original if exact else f"{original} {n}")
        for n, source in enumerate(copied_to)
    ]
    sources, texts = zip(*clean_rows, *low_quality_rows, *duplicate_rows, strict=True)
    verdicts_df = evaluate_documents(create_documents_df(spark, texts, source=sources))
    expected = [(n, False, n < len(clean_rows)) for n in range(len(texts))]
    assert_same_rows(rows_of(verdicts_df, "doc_id", "base_failed", "kept"), expected)


def test_only_fixed_rules_apply_to_tiny_edge_case_corpus(spark):
    at_threshold = "a b c d e " * 2 + " ".join(f"w{n}" for n in range(40))
    rows = build_edge_case_rows(
        generate_prose(Random(1), 30_000),
        "spam " * 100_000,
        at_threshold,
        at_threshold[:-4],
    )
    expected = []
    for doc_id, text in rows:
        stats = reference_statistics(text)
        failed = stats[0] < 10 or 100 * stats[4] > 20 * stats[0]
        expected.append((doc_id, *stats, failed, not failed, None))
    assert_same_rows(
        rows_of(evaluate_documents(create_edge_case_documents_df(spark, rows))),
        expected,
    )


def test_empty_input_returns_no_verdicts(spark):
    assert evaluate_documents(create_documents_df(spark, [])).collect() == []


def test_corpus_statistics_match_reference_sql(spark, tiny_dir):
    verdicts_df = queries.quality_verdicts(spark, tiny_dir).drop("kept", "distance")
    assert assert_matches_sql(verdicts_df, tiny_dir, load_sql("document_statistics"))
