from collections import Counter, defaultdict
from itertools import chain, combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from faremart.llm import queries
from faremart.llm.count_tree import CountTree
from faremart.llm.jaccard_join import (
    count_links,
    drop_near_duplicates,
    similarity_components,
)
from faremart.llm.shingle_sets import (
    CommonSignatures,
    SignatureBatch,
    SimilarityConfig,
    build_shingle_sets,
)
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import (
    create_documents_df,
    create_edge_case_documents_df,
    build_edge_case_rows,
    generate_prose,
    read_table_rows,
)

SIMILARITY_CONFIGS = [
    SimilarityConfig(4, 85),
    SimilarityConfig(5, 80),
    SimilarityConfig(1, 40),
    SimilarityConfig(2, 100),
]


def reference_shingles(text, similarity):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - similarity.words + 1, bool(words)))
    return {b" ".join(words[start : start + similarity.words]) for start in starts}


def reference_similar_pairs(rows, similarity):
    shingle_sets = [
        (n, shingles)
        for n, text in rows
        if n is not None and (shingles := reference_shingles(text, similarity))
    ]
    for (a, left), (b, right) in combinations(shingle_sets, 2):
        if 100 * min(len(left), len(right)) >= similarity.percent * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            if 100 * overlap >= similarity.percent * (len(left) + len(right) - overlap):
                yield a, b


def reference_components(rows, similarity):
    labels = {doc_id: doc_id for doc_id, _ in rows}
    for a, b in reference_similar_pairs(rows, similarity):
        low, high = sorted([labels[a], labels[b]])
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return [
        (doc_id, len(reference_shingles(text, similarity)), labels[doc_id])
        for doc_id, text in rows
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        inserted = [f"w{rng.random()}"][: rng.randint(0, 1)]
        words[position : position + rng.randint(0, 1)] = inserted
    return " ".join(words)


def generate_near_duplicates(seed):
    """Generate texts and edited copies with similarities above and below the thresholds."""
    rng, texts = Random(seed), []
    for num_words in (1, 3, 8, 20, 35, 68, 130, 260):
        texts.append(generate_prose(rng, num_words))
        for _ in range(12):
            base_text = rng.choice(texts[-3:])
            texts.append(
                apply_random_edits(rng, base_text, rng.randint(0, 1 + num_words // 20))
            )
            texts.append(
                f"{base_text} {generate_prose(rng, rng.randint(1, 1 + num_words // 4))}"
            )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("similarity", SIMILARITY_CONFIGS, ids=str)
@pytest.mark.parametrize("seed", range(3))
def test_similar_pairs_always_share_a_signature(similarity, seed):
    texts = generate_near_duplicates(seed)
    batch = SignatureBatch(
        pa.record_batch({"doc_id": range(len(texts)), "text": texts}), similarity
    )
    repeated = batch.repeated_signatures(3).sort_by("signature")
    signatures, counts, anchors = (column.to_numpy() for column in repeated.columns)
    common_signatures = CommonSignatures(
        signatures.view(np.uint64), np.log2(counts).astype(np.uint64), anchors
    )
    profiles = batch.profiles(common_signatures).to_pylist()
    blocking_keys = defaultdict(set)
    for profile in profiles:
        blocking_keys[profile["fingerprint"]] |= {
            *profile["signatures"],
            *profile["anchors"],
        }
    similar_pairs = list(reference_similar_pairs(list(enumerate(texts)), similarity))
    assert similar_pairs
    for a, b in similar_pairs:
        assert (
            blocking_keys[profiles[a]["fingerprint"]]
            & blocking_keys[profiles[b]["fingerprint"]]
        )


@pytest.mark.parametrize("similarity", SIMILARITY_CONFIGS, ids=str)
def test_count_tree_components_match_brute_force(similarity):
    texts = [text for text in generate_near_duplicates(4) if text.strip()]
    full_mask = np.ones(len(texts), bool)
    shingle_sets = build_shingle_sets(pa.array(texts), similarity)
    labels = CountTree(
        *shingle_sets, np.arange(len(texts)), similarity.percent
    ).connect(full_mask, full_mask)
    assert labels.tolist() == [
        row[2] for row in reference_components([*enumerate(texts)], similarity)
    ]


def test_bounds_prune_dissimilar_sets_before_verification(monkeypatch):
    monkeypatch.delattr(CountTree, "_verify")
    rng, full_mask = Random(0), np.ones(200, bool)
    shingle_sets = build_shingle_sets(
        pa.array([generate_prose(rng, 150) for _ in full_mask]), SimilarityConfig()
    )
    labels = CountTree(*shingle_sets, np.arange(200), 80).connect(full_mask, full_mask)
    assert labels.tolist() == list(range(200))


def test_tile_with_empty_indexed_slice_produces_no_links():
    shingle_sets = build_shingle_sets(pa.array(["a b", "a b"]), SimilarityConfig())
    probe_mask = np.ones(2, bool)
    assert CountTree(*shingle_sets, np.arange(2), 80).connect(
        ~probe_mask, probe_mask
    ).tolist() == [0, 1]


def test_link_counts_match_brute_force(spark):
    rng = Random(7)
    original = generate_prose(rng, 100)
    near_duplicates = [
        apply_random_edits(rng, original, rng.randint(0, 3)) for _ in range(40)
    ]
    rows = build_edge_case_rows(*generate_near_duplicates(8), *near_duplicates)
    rows += [
        (None, original),
        (900, original),
        (900, original.upper()),
        (900, f"{original} more"),
    ]
    indexed_rows = [
        (n, text) for n, (doc_id, text) in enumerate(rows) if doc_id is not None
    ]
    link_counts = Counter(
        chain.from_iterable(reference_similar_pairs(indexed_rows, SimilarityConfig()))
    )
    expected = [
        (*row, link_counts[n])
        for n, row in enumerate(reference_components(rows, SimilarityConfig()))
    ]
    assert_same_rows(
        rows_of(count_links(create_edge_case_documents_df(spark, rows), slice_sets=2)),
        expected,
    )


@pytest.mark.usefixtures("as_if_large")
def test_slicing_skewed_cells_preserves_components(spark):
    rng = Random(5)
    similarity = SimilarityConfig(4, 85)
    original = generate_prose(rng, 100)
    shared_prefix = generate_prose(rng, 60)
    texts = generate_near_duplicates(6) + [
        apply_random_edits(rng, original, rng.randint(1, 5)) for _ in range(250)
    ]
    texts += [
        f"{shared_prefix} {generate_prose(rng, rng.randint(1, 30))}" for _ in range(80)
    ]
    components_df = similarity_components(
        create_documents_df(spark, texts), similarity, slice_sets=8
    )
    assert_same_rows(
        rows_of(components_df), reference_components(list(enumerate(texts)), similarity)
    )


def test_edge_case_components_match_brute_force(spark):
    long_text = generate_prose(Random(1), 30_000)
    words = [f"w{n}" for n in range(24)]
    at_threshold = [" ".join(words), " ".join(words[:20]), " ".join(words[5:])]
    rows = build_edge_case_rows(
        long_text,
        apply_random_edits(Random(2), long_text, 200),
        "ONE",
        "ÉCOLE",
        "école",
        *at_threshold,
    )
    components_df = similarity_components(create_edge_case_documents_df(spark, rows))
    assert_same_rows(
        rows_of(components_df), reference_components(rows, SimilarityConfig())
    )


def test_deduplication_keeps_one_unmodified_document_per_component(spark):
    text = generate_prose(Random(1), 200)
    rows = [
        (3, text),
        (1, f"{text} more"),
        (1, f"{text} more"),
        (None, text),
        (7, None),
        (8, None),
    ]
    docs_df = create_edge_case_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(*row, "the caller's") for row in rows[2:]]
    assert_same_rows(rows_of(deduplicated_df, "doc_id", "text", "place"), expected)


def test_empty_input_returns_no_components(spark):
    assert similarity_components(create_documents_df(spark, [])).count() == 0
    assert count_links(create_documents_df(spark, [])).count() == 0


def test_corpus_components_match_brute_force(spark, small_dir):
    rows = read_table_rows(small_dir, "documents", "doc_id", "text")
    actual = rows_of(queries.near_duplicate_components(spark, small_dir))
    assert_same_rows(actual, reference_components(rows, SimilarityConfig(4, 85)))
