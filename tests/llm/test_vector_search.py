import math

import numpy as np
import pytest

from faremart.llm import queries
from faremart.llm.cover_tree import DualTreeSearch, build_tree
from faremart.llm.vector_search import quantize, top_inner_products
from faremart.sql_text import load_sql
from tests.comparing import assert_matches_sql, assert_same_rows, rows_of
from tests.llm.corpus import add_conflicting_columns

VECTOR_GENERATORS = {
    "spread": lambda rng: rng.integers(-30, 30, (3000, 16)),
    "flat": lambda rng: rng.integers(-1000, 1000, (6000, 2)),
    "tied": lambda rng: rng.integers(0, 2, (5000, 1)),
    "huge": lambda rng: rng.integers(2**29, 2**29 + 3, (600, 4)),
    "few": lambda rng: rng.integers(-3, 3, (4, 3)),
}


def create_embeddings_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


@pytest.mark.parametrize("shape", VECTOR_GENERATORS)
def test_dual_tree_search_matches_brute_force(shape):
    rng = np.random.default_rng(0)
    vectors = VECTOR_GENERATORS[shape](rng)
    ids = rng.permutation(len(vectors))
    search = DualTreeSearch(ids[::5], vectors[::5], ids, vectors, 7)
    expected = []
    for query_id, scores in zip(ids[::5], vectors[::5] @ vectors.T, strict=True):
        top_indices = [i for i in np.lexsort((ids, -scores))[:8] if ids[i] != query_id][
            :7
        ]
        expected += [(query_id, ids[i], scores[i]) for i in top_indices]
    assert list(zip(*search.run(), strict=True)) == expected
    if shape == "flat":
        assert search.products < len(vectors) ** 2 / 5 / 2


def test_nodes_cover_their_points_and_partition_them_among_children():
    points = VECTOR_GENERATORS["flat"](np.random.default_rng(1))
    nodes = [build_tree(points)]
    for node in nodes:
        distances = np.linalg.norm(points[node.members] - node.center, axis=1)
        assert distances.max() <= node.radius + 1e-9
        if node.children:
            assert (node.children[0].center == node.center).all()
            assert sorted(i for child in node.children for i in child.members) == [
                *node.members
            ]
            nodes += node.children


def test_handles_edge_case_vectors_across_multiple_blocks(spark):
    rng = np.random.default_rng(2)
    valid_rows = [(vec_id, rng.normal(size=3).tolist()) for vec_id in range(-20, 60)]
    valid_rows += [(vec_id, [0.5, 0.5, -0.01]) for vec_id in range(60, 110)]
    valid_rows += [(200, [9.0]), (200, [9.0]), (210, [])]
    invalid_rows = [
        (220, None),
        (230, [1.0, None]),
        (240, [math.nan]),
        (250, [-math.inf]),
        (None, [1.0]),
    ]
    vectors_df = quantize(
        add_conflicting_columns(create_embeddings_df(spark, valid_rows + invalid_rows))
    )
    actual_df = top_inner_products(
        vectors_df.where("vec_id % 10 = 0"), vectors_df, k=5, block_numbers=30
    )

    quantized = [
        (vec_id, [math.floor(64 * x) for x in vec]) for vec_id, vec in valid_rows
    ]
    expected = []
    for query_id, query in {
        vec_id: vec for vec_id, vec in quantized if vec_id % 10 == 0
    }.items():
        candidates = [
            (-sum(map(int.__mul__, query, vec)), vec_id)
            for vec_id, vec in quantized
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:5], 1)
        ]
    assert_same_rows(rows_of(actual_df), expected)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["no vector", "one vector"])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors_df = quantize(create_embeddings_df(spark, rows))
    assert top_inner_products(vectors_df, vectors_df).collect() == []


def test_nearest_vectors_match_reference_sql(spark, large_dir):
    actual_df = queries.nearest_vectors(spark, large_dir)
    assert assert_matches_sql(actual_df, large_dir, load_sql("nearest_vectors"))
