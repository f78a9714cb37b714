"""Iterative, join-based graph algorithms over edge DataFrames with `source` and `target` columns.

Each algorithm runs until convergence and materializes its state to shared storage between
iterations. This truncates the lineage and lets an iteration survive executor loss.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from faremart.operators.skew import join_many_to_one
from faremart.sources.scratch import materialize

_STEPS_PER_PASS = 10


def iterate_until_converged(
    state: DataFrame, step: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    """Apply `step(state, iteration)` until no row is flagged as `improved`."""
    for iteration in count(1):
        observation = Observation()
        next_state = step(state, iteration).observe(
            observation, F.count_if("improved").alias("rows")
        )
        state = materialize(next_state, replacing=state if iteration > 1 else None)
        if not observation.get["rows"]:
            break
    return state.drop("improved")


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute weighted PageRank, returning `node`, `out_weight` and `score`. Scores sum to 1.

    Edges must have a positive `weight`. Teleportation and dangling nodes contribute the same
    amount to every node, which only scales the solution. That term is therefore held constant
    between materializations, so each step needs only one join.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, weight * 0) AS (source, weight)"
    )
    nodes = endpoints.groupBy("source").agg(F.sum("weight").alias("out_weight"))
    normalized_edges = join_many_to_one(edges, nodes, ["source"]).select(
        "source",
        "target",
        (damping * F.col("weight") / F.col("out_weight")).alias("share"),
    )
    # Zero-weight self-loops carry every node and its previous score through each step.
    self_loops = nodes.selectExpr(
        "source", "source AS target", "0D AS share", "out_weight"
    )
    transitions = materialize(
        normalized_edges.unionByName(self_loops, allowMissingColumns=True)
    )
    is_self_loop = F.isnotnull("out_weight")

    ranks = transitions.where(is_self_loop).selectExpr(
        "source", "out_weight", "1D AS score", "0D AS before"
    )
    while True:
        num_nodes, total_score, non_dangling_score, delta = ranks.agg(
            F.count("*"),
            F.sum("score"),
            F.sum(F.when(F.col("out_weight") > 0, F.col("score"))),
            F.sum(F.abs(F.col("score") - F.col("before"))),
        ).first()
        if num_nodes == 0 or delta <= tolerance * total_score:
            score = F.col("score") / (total_score or 1.0)
            return ranks.select(
                F.col("source").alias("node"), "out_weight", score.alias("score")
            )

        base_score = (total_score - damping * non_dangling_score) / num_nodes
        agg_exprs = [
            F.max("out_weight").alias("out_weight"),
            (base_score + F.sum(F.col("score") * F.col("share"))).alias("score"),
            F.max(F.when(is_self_loop, F.col("score"))).alias("before"),
        ]
        previous_ranks = ranks
        for _ in range(_STEPS_PER_PASS):
            contributions = join_many_to_one(
                transitions, ranks.select("source", "score"), ["source"]
            )
            ranks = contributions.groupBy(F.col("target").alias("source")).agg(
                *agg_exprs
            )
        ranks = materialize(ranks, replacing=previous_ranks)


def all_pairs_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum `cost`, and fewest `hops` at that cost, per reachable pair of distinct nodes.

    Edges must have a positive `cost`, in a type wide enough to hold path totals. Each iteration
    extends only the paths that improved in the previous one.
    """
    cost_type = edges.schema["cost"].dataType
    edges = edges.where("source != target").groupBy("source", "target")
    edges = materialize(edges.agg(F.min("cost").alias("cost")))
    next_hops = edges.selectExpr(
        "source AS target", "target AS onward", "cost AS onward_cost"
    )

    def extend_paths(paths: DataFrame, _iteration: int) -> DataFrame:
        extended = (
            paths.where("improved")
            .join(next_hops, "target")
            .where("source != onward")
            .select(
                "source",
                F.col("onward").alias("target"),
                (F.col("cost") + F.col("onward_cost")).cast(cost_type).alias("cost"),
                (F.col("hops") + 1).alias("hops"),
                "improved",
            )
        )
        shortest = F.min(F.struct("cost", "hops", "improved")).alias("best")
        candidates = paths.withColumn("improved", F.lit(False)).unionByName(extended)
        return (
            candidates.groupBy("source", "target")
            .agg(shortest)
            .select("source", "target", "best.*")
        )

    return iterate_until_converged(
        edges.selectExpr("*", "1 AS hops", "true AS improved"), extend_paths
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, the smallest node connected to it.

    The smallest node itself gets no row. Alternating large-star and small-star steps (Kiveris et
    al., 2014) converge in a logarithmic number of iterations, even on a long chain.
    """
    canonical_edges = edges.where("source != target").selectExpr(
        "greatest(source, target) AS high", "least(source, target) AS low"
    )
    canonical_edges = materialize(canonical_edges.distinct())
    while not _is_star_forest(canonical_edges):
        canonical_edges = materialize(
            _small_star(_large_star(canonical_edges)), replacing=canonical_edges
        )
    return canonical_edges.selectExpr("high AS node", "low AS component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = _symmetrize_edges(edges).groupBy("node")
    nodes = nodes.agg(F.min("neighbour").alias("least"), F.count("*").alias("degree"))
    return nodes.where("least < node AND degree > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_nodes = _symmetrize_edges(edges).groupBy(F.col("node").alias("low"))
    min_nodes = min_nodes.agg(F.min(F.least("node", "neighbour")).alias("least"))
    return (
        join_many_to_one(edges, min_nodes, ["low"])
        .selectExpr("high", "least AS low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_nodes = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = join_many_to_one(edges, min_nodes, ["high"])
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()
