"""Exact Jaccard self-join of documents on word shingles, and the connected components of its links.

Sets are compared in count-vector R-trees (`count_tree`). A corpus doesn't fit in one tree, so one
is built per cell: a block of sets whose group signatures (see the `shingle_sets` module) map to the
same minimum document id. Every linked pair shares a cell, and a set with no candidates is in none.

Exact duplicates are collapsed first and rare signatures are preferred, so neither duplicates nor
boilerplate skew the cell sizes. A cell oversized by near-duplicates is split into slices. Each
slice is self-joined, then only the sets still outside the cell's largest component are compared
against all slices. This preserves connectivity without enumerating the pairs in a component.

Every link lies within a component. To count links, each pair of slices (a tile) of a component's
distinct sets is compared once, and tasks emit only aggregated counts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from faremart.llm import ragged
from faremart.llm.count_tree import CountTree
from faremart.llm.expressions import WORD_PATTERN, unique_column_name
from faremart.llm.shingle_sets import (
    CommonSignatures,
    SignatureBatch,
    SimilarityConfig,
    compute_fingerprints,
    build_shingle_sets,
)
from faremart.operators.graph import connected_components
from faremart.operators.skew import join_many_to_one, get_parallelism
from faremart.sources.scratch import materialize, materialize_with_cleanup

# These limit task memory and broadcast sizes. They don't affect results.
MAX_SETS_PER_SLICE = 512
_MAX_SHINGLES_PER_SLICE = 500_000
_MAX_COMMON_SIGNATURES = 500_000
_COMMON_BATCH_THRESHOLD = 3
_HASH_FILTER_SIZE = 1 << 22

_LINKABLE_PREDICATE = "doc_id IS NOT NULL AND n_shingles > 0"


def similarity_components(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    slice_sets: int = MAX_SETS_PER_SLICE,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id` (the minimum connected id).

    Text is split on ASCII whitespace, and A to Z are lowercased. A text shorter than the shingle
    size forms a single shingle. Null or blank text has no shingles and no links. The similarity
    threshold is inclusive. Ids must be integers: rows with the same id share a component, and a row
    with a null id has no links and a null component.
    """
    return materialize_with_cleanup(
        docs.sparkSession,
        lambda: _compute_components(_select_texts(docs), config, slice_sets).drop(
            "fingerprint"
        ),
    )


def count_links(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    slice_sets: int = MAX_SETS_PER_SLICE,
) -> DataFrame:
    """Return `similarity_components` output plus `n_links`, the exact count of other similar rows.

    Duplicate texts and repeated rows each count. Rows with no words or a null id are never linked.
    Exact duplicates add no comparisons, but runtime is quadratic in the number of distinct texts
    per component, which `similarity_components` mostly avoids.
    """
    texts = _select_texts(docs)

    def compute_link_counts() -> DataFrame:
        components = materialize(_compute_components(texts, config, slice_sets))
        sets = components.where(_LINKABLE_PREDICATE).groupBy(
            "fingerprint", "n_shingles", "component_id"
        )
        sets = materialize(
            sets.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        )
        link_counts = sets.selectExpr("fingerprint", "copies - 1 AS links")
        link_counts = link_counts.union(
            _count_tile_links(_pair_all_slices(sets, slice_sets), texts, config)
        )
        totals = link_counts.groupBy("fingerprint").agg(F.sum("links").alias("links"))
        return join_many_to_one(components, totals, ["fingerprint"], "left").selectExpr(
            "doc_id",
            "n_shingles",
            "component_id",
            f"if({_LINKABLE_PREDICATE}, links, 0) AS n_links",
        )

    return materialize_with_cleanup(docs.sparkSession, compute_link_counts)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each component, with its columns unchanged.

    If several rows share that id, the one whose text sorts first is kept. All rows with a null id
    are kept.
    """
    canonical_ids = (
        similarity_components(docs, config)
        .where("doc_id = component_id")
        .select("doc_id")
    )
    rank_col = unique_column_name(docs, "place")
    id_window = Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("text"))
    ranked = docs.where("doc_id IS NOT NULL").withColumn(
        rank_col, F.row_number().over(id_window)
    )
    deduplicated = (
        ranked.where(F.col(rank_col) == 1)
        .drop(rank_col)
        .join(canonical_ids, "doc_id", "semi")
    )
    return docs.where("doc_id IS NULL").unionByName(deduplicated)


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")


def _compute_components(
    texts: DataFrame, config: SimilarityConfig, slice_sets: int
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `fingerprint` and `component_id` for each row."""
    profiles = materialize(_build_signature_profiles(texts, config))
    linkable = profiles.where(_LINKABLE_PREDICATE)
    canonical_ids = materialize(
        linkable.groupBy("fingerprint").agg(F.min("doc_id").alias("label"))
    )
    duplicates = join_many_to_one(linkable, canonical_ids, ["fingerprint"]).where(
        "doc_id != label"
    )
    edges = _links(
        texts, _build_candidate_cells(linkable, canonical_ids, slice_sets), config
    )
    edges = edges.unionByName(
        duplicates.selectExpr("doc_id AS source", "label AS target")
    )
    labelled = _with_component_labels(
        profiles.select("doc_id", "n_shingles", "fingerprint"), edges
    )
    return labelled.withColumnRenamed("label", "component_id")


def _iter_signature_batches(
    batches: Iterator[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[SignatureBatch]:
    for batch in batches:
        for row_slice in ragged.slice_texts(batch["text"]):
            yield SignatureBatch(batch[row_slice], config)


def _build_signature_profiles(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Find the common signatures across the corpus, then select each text's rarest signatures."""
    signature_counts = texts.mapInArrow(
        lambda batches: (
            b.repeated_signatures(_COMMON_BATCH_THRESHOLD)
            for b in _iter_signature_batches(batches, config)
        ),
        "signature long, count long, anchor long",
    )
    agg_exprs = [F.sum("count").alias("count"), F.min("anchor").alias("anchor")]
    signature_counts = materialize(
        signature_counts.groupBy("signature").agg(*agg_exprs)
    )
    total_count = signature_counts.agg(F.sum("count")).first()[0] or 0
    most_common = signature_counts.where(
        F.col("count") >= total_count / _MAX_COMMON_SIGNATURES
    )
    table = most_common.toArrow().sort_by("signature")
    log_counts = np.log2(table["count"].to_numpy()).clip(max=31).astype(np.uint64)
    common_broadcast = texts.sparkSession.sparkContext.broadcast(
        (
            table["signature"].to_numpy().astype(np.uint64),
            log_counts,
            table["anchor"].to_numpy(),
        )
    )
    return texts.mapInArrow(
        lambda batches: (
            b.profiles(CommonSignatures(*common_broadcast.value))
            for b in _iter_signature_batches(batches, config)
        ),
        "doc_id long, n_shingles long, fingerprint binary, "
        "signatures array<long>, anchors array<long>",
    )


def _build_candidate_cells(
    profiles: DataFrame, canonical_ids: DataFrame, slice_sets: int
) -> DataFrame:
    """Return the members of each `cell` with multiple sets, and the number of `slices` it needs."""
    signatures = profiles.select(
        "doc_id", "n_shingles", F.explode("signatures").alias("signature")
    )
    signature_window = Window.partitionBy("signature")
    rare_members = signatures.withColumns(
        {
            "cell": F.min("doc_id").over(signature_window),
            "sharers": F.count("*").over(signature_window),
        }
    ).where("sharers > 1")
    # Common signatures have precomputed cells, which keeps hot keys out of the window above.
    common_members = profiles.withColumn("cell", F.explode(F.array_distinct("anchors")))
    member_cols = ["cell", "doc_id", "n_shingles"]
    members = (
        rare_members.select(member_cols)
        .union(common_members.select(member_cols))
        .distinct()
    )
    members = materialize(
        members.join(canonical_ids.selectExpr("label AS doc_id"), "doc_id", "semi")
    )
    return materialize(
        _with_cell_sizes(members, slice_sets).select("cell", "doc_id", "sets", "slices")
    )


def _with_cell_sizes(members: DataFrame, slice_sets: int) -> DataFrame:
    """Add each cell's `sets` and `slices` counts to its members, dropping singleton cells."""
    load_factor = F.greatest(
        F.count("*") / slice_sets, F.sum("n_shingles") / _MAX_SHINGLES_PER_SLICE
    )
    num_slices = F.least(F.ceil(load_factor), F.count("*")).alias("slices")
    cell_sizes = (
        members.groupBy("cell")
        .agg(F.count("*").alias("sets"), num_slices)
        .where("sets > 1")
    )
    return join_many_to_one(members, cell_sizes, ["cell"])


def _links(texts: DataFrame, members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return edges between distinct sets that preserve the full similarity graph's components."""
    edges = materialize(_find_tile_edges(_pair_within_slices(members), texts, config))
    oversized_cells = members.where("slices > 1")
    if oversized_cells.isEmpty():
        return edges
    assignments = materialize(
        _pair_across_slices(_with_component_labels(oversized_cells, edges))
    )
    return edges.union(_find_tile_edges(assignments, texts, config))


def _with_component_labels(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `label`, the minimum document id in each row's connected component."""
    components = connected_components(edges).selectExpr(
        "node AS doc_id", "component AS label"
    )
    labelled = join_many_to_one(df, components, ["doc_id"], "left")
    return labelled.withColumn("label", F.coalesce("label", "doc_id"))


def _assign_to_tiles(
    df: DataFrame, slice_id: Column, other_slice_id: Column, *extra_cols: Column | str
) -> DataFrame:
    """Assign each set to the tile for its slice pair. The lower slice is the probe side."""
    return df.select(
        "cell",
        F.least(slice_id, other_slice_id).alias("low"),
        F.greatest(slice_id, other_slice_id).alias("high"),
        "doc_id",
        *extra_cols,
        (slice_id >= other_slice_id).alias("is_indexed"),
        (slice_id <= other_slice_id).alias("is_probe"),
    )


def _pair_within_slices(members: DataFrame) -> DataFrame:
    """Pair each slice with itself.

    Oversized cells are sliced twice with different salts so that components connect across slices.
    """
    salts = F.sequence(F.lit(0), (F.col("slices") > 1).cast("int"))
    slice_id = F.expr("deal * slices + pmod(xxhash64(cell, doc_id, deal), slices)")
    salted = members.withColumn("deal", F.explode(salts))
    return _assign_to_tiles(salted, slice_id, slice_id, F.col("doc_id").alias("label"))


def _pair_across_slices(members: DataFrame) -> DataFrame:
    """Pair each slice of sets outside a cell's largest component with every slice in that cell."""
    members = materialize(members)
    sizes_by_cell = members.groupBy("cell", "label").count().groupBy("cell")
    largest_components = sizes_by_cell.agg(
        F.max(F.struct("count", "label")).alias("largest")
    )
    df = join_many_to_one(members, largest_components, ["cell"]).where(
        "largest.count < sets"
    )
    df = df.selectExpr(
        "*",
        "label != largest.label AS is_stray",
        "ceil(slices * (sets - largest.count) / sets) AS stray_slices",
        "ceil(slices * largest.count / sets) AS main_slices",
        "xxhash64(cell, doc_id) AS lot",
    )
    slice_id = F.expr(
        "if(is_stray, pmod(lot, stray_slices), stray_slices + pmod(lot, main_slices))"
    )
    other_slice_ids = F.expr(
        "sequence(0, stray_slices + if(is_stray, main_slices, 0) - 1)"
    )
    return _assign_to_tiles(
        df.withColumn("other", F.explode(other_slice_ids)),
        slice_id,
        F.col("other"),
        "label",
    )


def _pair_all_slices(sets: DataFrame, slice_sets: int) -> DataFrame:
    """Pair each slice of a component's distinct sets with itself and with every other slice."""
    members = materialize(
        _with_cell_sizes(sets.withColumnRenamed("component_id", "cell"), slice_sets)
    )
    paired = members.withColumn("other", F.explode(F.expr("sequence(0, slices - 1)")))
    slice_id = F.expr("pmod(xxhash64(fingerprint), slices)")
    return _assign_to_tiles(paired, slice_id, F.col("other"), "fingerprint", "copies")


def _count_tile_links(
    assignments: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Search each tile's R-tree and return the number of `links` per `fingerprint` in that tile."""

    def count_matches(tile: pa.Table) -> pa.Table:
        # The join on doc_id fans out when an id has several texts. Keep one text that matches each
        # assigned fingerprint.
        actual = compute_fingerprints(
            *build_shingle_sets(tile["text"].combine_chunks(), config)
        )
        expected = tile["fingerprint"].to_pylist()
        tile = tile.take(
            [*{fp: i for i, fp in enumerate(actual) if fp == expected[i]}.values()]
        )
        sets = build_shingle_sets(tile["text"].combine_chunks(), config)
        tree = CountTree(*sets, np.arange(len(tile)), config.percent)
        side_masks = tile["is_indexed"].to_numpy(), tile["is_probe"].to_numpy()
        link_counts = tree.count(*side_masks, tile["copies"].to_numpy())
        return pa.table(
            {"fingerprint": tile["fingerprint"], "links": link_counts}
        ).filter(link_counts > 0)

    return _group_by_tile(assignments, texts).applyInArrow(
        count_matches, "fingerprint binary, links long"
    )


def _find_tile_edges(
    assignments: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Search each tile's R-tree and emit an edge from each label to its minimum connected label."""

    def find_edges(tile: pa.Table) -> pa.Table:
        labels = tile["label"].to_numpy()
        sets = build_shingle_sets(tile["text"].combine_chunks(), config)
        tree = CountTree(*sets, labels, config.percent)
        new_labels = tree.connect(
            tile["is_indexed"].to_numpy(), tile["is_probe"].to_numpy()
        )
        changed = new_labels != labels
        return pa.table({"source": labels[changed], "target": new_labels[changed]})

    return _group_by_tile(assignments, texts).applyInArrow(
        find_edges, "source long, target long"
    )


def _group_by_tile(assignments: DataFrame, texts: DataFrame) -> GroupedData:
    """Join tile assignments to their texts and group by tile."""
    # Most texts aren't in any tile. A fixed-size hash filter keeps them out of the join's shuffle.
    hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(_HASH_FILTER_SIZE)).alias("hole")
    hash_filter = F.broadcast(assignments.select(hash_bucket).distinct())
    prefiltered = texts.select("*", hash_bucket).join(hash_filter, "hole", "semi")
    texts_by_id = prefiltered.where(F.col("text").rlike(WORD_PATTERN)).groupBy("doc_id")
    joined = assignments.join(
        texts_by_id.agg(F.collect_set("text").alias("text")), "doc_id"
    )

    tile_keys = ["cell", "low", "high"]
    tiles = joined.withColumn("text", F.explode("text"))
    return tiles.repartition(
        get_parallelism(assignments.sparkSession), *tile_keys
    ).groupBy(*tile_keys)
