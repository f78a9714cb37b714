from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from faremart.llm import queries
from faremart.llm.boosting import fit_additive_model, fit_boosted_trees
from faremart.llm.quality_classifier import (
    FEATURES,
    drop_low_quality,
    fit_quality_model,
    score_documents,
    text_features,
)
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_edge_case_documents_df,
    build_edge_case_rows,
    generate_prose,
    read_table_rows,
)


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def generate_low_quality_text(rng):
    """Generate synthetic low-quality text: all uppercase, with excessive punctuation."""
    return generate_prose(rng, rng.randint(20, 200)).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    texts = [
        (
            generate_prose(rng, rng.randint(20, 200))
            if n % 3
            else generate_low_quality_text(rng)
        )
        for n in range(300)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(300)] + [
        (None, 1),
        (1, None),
        (1, 1),
        (2, 0),
    ]
    return fit_quality_model(
        create_documents_df(spark, texts), create_labels_df(spark, labels), max_rows=250
    )


def test_features_are_independent_of_batching():
    batch_features = text_features(pa.array(EDGE_CASE_TEXTS))
    per_text_features = [
        text_features(pa.array([text], pa.string()))[0] for text in EDGE_CASE_TEXTS
    ]
    assert np.isfinite(batch_features).all()
    np.testing.assert_array_equal(batch_features, per_text_features)


def test_features_match_hand_computed_values():
    features = dict(
        zip(
            FEATURES,
            text_features(pa.array(["Go go.\nab ab\n\nab ab"]))[0],
            strict=True,
        )
    )
    assert features["words"] == 6
    assert features["stuttered_words"] == 3 / 6
    assert features["repeated_trigrams"] == 1 / 4
    assert features["repeated_lines"] == features["finished_lines"] == 1 / 3


def test_learning_an_interaction_requires_pairwise_terms_or_deep_trees():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(float)
    train_data = (features[:3000], labels[:3000])
    test_features = features[3000:]
    pairwise_model = fit_additive_model(*train_data, pairs=1)
    main_effects_model = fit_additive_model(*train_data, pairs=0)
    assert (1, 3) in pairwise_model.tables
    assert (
        np.mean((pairwise_model.probabilities(test_features) > 0.5) == labels[3000:])
        > 0.95
    )
    assert (
        np.mean(
            (main_effects_model.probabilities(test_features) > 0.5) == labels[3000:]
        )
        < 0.6
    )
    assert (
        np.mean(
            (fit_boosted_trees(*train_data).margins(test_features) > 0) == labels[3000:]
        )
        > 0.95
    )


def test_scores_all_edge_case_documents(spark, model):
    rows = build_edge_case_rows(generate_prose(Random(1), 30_000))
    scored_rows = rows_of(
        score_documents(create_edge_case_documents_df(spark, rows), model),
        "text",
        "score",
        "predicted",
    )
    scores = {text: score for text, score, _ in scored_rows}
    assert len(scored_rows) == len(rows)
    assert scores[None] == scores[""]
    for text, score, predicted in scored_rows:
        assert 0 <= score == scores[text] <= 1 and predicted == (score >= 0.7)


def test_drops_low_quality_documents_and_preserves_the_rest(spark, model):
    rng = Random(2)
    docs_df = create_edge_case_documents_df(
        spark,
        [
            (n, generate_prose(rng, 90) if n % 2 else generate_low_quality_text(rng))
            for n in range(20)
        ],
    )
    assert_same_rows(
        rows_of(drop_low_quality(docs_df, model)),
        rows_of(docs_df.where("doc_id % 2 = 1")),
    )


def test_model_fit_without_labels_keeps_all_documents(spark):
    untrained_model = fit_quality_model(
        create_documents_df(spark, []), create_labels_df(spark, [])
    )
    assert drop_low_quality(
        create_documents_df(spark, EDGE_CASE_TEXTS), untrained_model
    ).count() == len(EDGE_CASE_TEXTS)
    assert (
        score_documents(create_documents_df(spark, []), untrained_model).collect() == []
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, large_dir, tmp_path
):
    scores = rows_of(queries.quality_scores(spark, large_dir))
    labels = dict(read_table_rows(large_dir, "labels", "doc_id", "quality"))
    held_out = {n: predicted for n, is_held_out, _, predicted in scores if is_held_out}
    for quality in (0, 1):
        is_correct = [
            held_out[n] == quality
            for n in labels
            if n in held_out and labels[n] == quality
        ]
        assert np.mean(is_correct) > 0.97

    flipped_labels = [
        1 - quality if n in held_out else quality for n, quality in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels), "quality": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{large_dir}/documents.parquet")
    assert_same_rows(rows_of(queries.quality_scores(spark, str(tmp_path))), scores)
