"""Exact top-k search by inner product, for a set of queries against all vectors.

Both sides are hash-partitioned by id into blocks of bounded size, so identical vectors are evenly
distributed. Each pair of blocks runs one dual-tree search (`cover_tree`), and only its top k
results per query are shuffled downstream. Nothing is broadcast or collected.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faremart.llm.cover_tree import DualTreeSearch
from faremart.operators.skew import get_parallelism

# Total vector components per block, e.g. 16,384 vectors of 64 dimensions.
ELEMENTS_PER_BLOCK = 1 << 20


def quantize(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Return `vec_id` and `vector`, mapping each `embedding` component to `floor(scale * x)`.

    Rows are dropped if their id or embedding is null, or a component is null or not finite.
    """
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < float("inf"))
    return embeddings.where(F.isnotnull("vec_id") & is_finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform(components, lambda x: F.floor(scale * x)).alias("vector"),
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    block_numbers: int = ELEMENTS_PER_BLOCK,
) -> DataFrame:
    """Return `query_id`, `rank` (1-based), `vec_id` and `score` for each query's top k matches.

    Both inputs must be in the format returned by `quantize`. Ties go to the smaller `vec_id`, a
    query with fewer than k candidates returns them all, and shorter vectors are zero-padded. Rows
    with the query's own id are excluded. Duplicate candidates are ranked separately, duplicate
    queries are deduplicated, and different queries with the same id share one ranking.
    """
    spark = vectors.sparkSession
    queries = (
        queries.select("vec_id", "vector").distinct().withColumn("copies", F.lit(0))
    )
    # At most k copies of a row can appear in the top k.
    copies = F.least(F.count("*"), F.lit(k)).cast("int").alias("copies")
    candidates = vectors.groupBy("vec_id", "vector").agg(copies)

    num_query_blocks = _block_count(queries, block_numbers)
    num_cores = spark.sparkContext.defaultParallelism
    num_candidate_blocks = max(
        _block_count(vectors, block_numbers), ceil(num_cores / num_query_blocks)
    )
    tiled_queries = queries.select(
        "*",
        _assign_block(num_query_blocks).alias("row"),
        _replicate_to_blocks(num_candidate_blocks).alias("column"),
    )
    tiled_candidates = candidates.select(
        "*",
        _replicate_to_blocks(num_query_blocks).alias("row"),
        _assign_block(num_candidate_blocks).alias("column"),
    )
    tile_results = (
        tiled_queries.unionByName(tiled_candidates)
        .repartition(get_parallelism(spark), "row", "column")
        .groupBy("row", "column")
        .applyInArrow(
            lambda tile: _search_tile(tile, k), "query_id long, vec_id long, score long"
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return tile_results.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _block_count(vectors: DataFrame, block_numbers: int) -> int:
    num_rows, dimensions = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return max(1, ceil(num_rows * (dimensions or 1) / block_numbers))


def _assign_block(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")


def _replicate_to_blocks(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    """Search one pair of blocks. Rows with `copies == 0` are queries; the rest are candidates."""
    ids = tile["vec_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    lengths = pc.list_value_length(tile["vector"]).to_numpy()
    points = np.zeros((len(tile), lengths.max()), np.int64)
    points[np.arange(lengths.max()) < lengths[:, None]] = pc.list_flatten(
        tile["vector"]
    ).to_numpy()

    query_indices = np.flatnonzero(copies == 0)
    candidate_indices = np.repeat(np.arange(len(tile)), copies)
    result_columns = [ids[:0]] * 3
    if len(query_indices) and len(candidate_indices):
        result_columns = DualTreeSearch(
            ids[query_indices],
            points[query_indices],
            ids[candidate_indices],
            points[candidate_indices],
            k,
        ).run()
    return pa.table(list(result_columns), names=["query_id", "vec_id", "score"])
