"""Bin-pack tokenized documents into training sequences, splitting only those that are too long.

At most two pieces longer than a third of the capacity fit in a sequence, so these are paired by
greedy matching. The remaining pieces are placed by best-fit decreasing.

Both steps depend only on piece lengths, of which there are at most `capacity` distinct values. The
plan is therefore computed from a corpus-wide length histogram and packs as tightly as a single-node
run. Each piece is then joined to the plan by its rank among pieces of the same length.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faremart.llm import ragged
from faremart.llm.byte_tokens import (
    encode_texts,
    load_tokenizer,
    get_token_byte_lengths,
)
from faremart.sources.scratch import materialize

SEQUENCE_CAPACITY = 2048


class Placement(NamedTuple):
    """An assignment of equal-length pieces to consecutive sequences, `per_sequence` in each."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    gap: int
    first: int
    size: int


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_CAPACITY,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize documents, append `eos_id` to each, and split those that exceed the capacity.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids` (little-endian uint32). Only a document's first piece can be shorter than the capacity.
    Null or empty text yields one piece containing `eos_id`. Null and duplicate document ids are
    passed through unchanged.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer, get_token_byte_lengths(tokenizer))
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in ragged.slice_texts(batch["text"], 2 * ragged.SLICE_BYTES):
                token_ids, lengths = encode_texts(
                    batch["text"][row_slice], *tokenizer_broadcast.value
                )
                token_ids = np.insert(token_ids, np.cumsum(lengths), eos_id)
                yield _build_pieces_batch(
                    batch["doc_id"][row_slice], token_ids, lengths + 1, capacity
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(tokenize_batches, schema)


def _build_pieces_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    piece_indices = ragged.concat_ranges(0, piece_counts)
    ends = (
        np.repeat(doc_lengths - (piece_counts - 1) * capacity, piece_counts)
        + piece_indices * capacity
    )
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(
                np.repeat(np.arange(len(piece_counts)), piece_counts)
            ),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": ragged.as_binary(token_ids, ragged.lengths_to_offsets(lengths)),
        }
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Add each piece's `sequence_id` and `offset` in that sequence, both contiguous from 0.

    Every row gets its own position, including duplicates. Pieces of equal length are placed in
    input order. Raises `ValueError` if a `length` is null, below 1 or above the capacity.
    """
    unplaced = pieces.drop("sequence_id", "offset")
    # Materialize the row ids so that ranking stays deterministic across task retries.
    row_id = F.monotonically_increasing_id().alias("number")
    partition_id = F.spark_partition_id().alias("lane")
    materialized = materialize(
        unplaced.select(F.struct("*").alias("piece"), "length", partition_id, row_id)
    )

    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    columns = np.array(plan_placements(histogram, capacity), np.int64).reshape(-1, 6).T
    plan = pieces.sparkSession.createDataFrame(
        pa.table(list(columns), Placement._fields)
    )

    # Rank within input partitions to avoid skew on common lengths, such as the capacity itself.
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    partition_offsets = (
        materialized.groupBy("length", "lane")
        .count()
        .withColumn("earlier", rank_offset)
    )
    local_rank = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy("number")) - 1
    )
    ranked = materialized.join(partition_offsets, ["length", "lane"]).withColumn(
        "rank", F.col("earlier") + local_rank
    )
    return (
        ranked.join(F.broadcast(plan), "length")
        .where("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its `ids`, plus `doc_ids` and `offsets` for attention masks."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def plan_placements(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Build a packing plan from a histogram of piece lengths.

    Each length splits off at most three runs of sequences, and each placement either at least
    halves a run's remaining capacity or exhausts a length. The plan therefore has
    O(capacity log capacity) rows regardless of corpus size.
    """
    planner = _PlacementPlanner(histogram, capacity)
    planner.match(sorted(length for length in histogram if 3 * length > capacity))
    for length in sorted((n for n in histogram if 3 * n <= capacity), reverse=True):
        planner.best_fit(length)
    return planner.placements


class _PlacementPlanner:
    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._capacity = capacity
        self._left = dict(histogram)
        self._runs: list[_SequenceRun] = []
        self._opened = 0

    def match(self, lengths: list[int]) -> None:
        """Greedily pair the longest piece with the longest that fits, giving a maximum matching."""
        while lengths:
            longest = lengths[-1]
            end = len(lengths) - (self._left[longest] < 2)
            num_fitting = bisect_right(lengths, self._capacity - longest, hi=end)
            group = [longest, lengths[num_fitting - 1]] if num_fitting else [longest]
            run = self._open(min(self._left[n] // group.count(n) for n in group))
            for length in group:
                run = self._place(length, run, 1)
                if not self._left[length]:
                    lengths.remove(length)
            insort(self._runs, run)

    def best_fit(self, length: int) -> None:
        """Place all pieces of this length in the smallest gaps that fit.

        Gaps are filled in bulk, since the best fit for one piece stays the best while it has room.
        """
        while remaining := self._left[length]:
            best_index = bisect_left(self._runs, (length,))
            if best_index < len(self._runs):
                run = self._runs.pop(best_index)
            else:
                run = self._open(-(-remaining // (self._capacity // length)))
            per_sequence = min(run.gap // length, remaining)
            num_used = min(run.size, remaining // per_sequence)
            insort(
                self._runs,
                self._place(length, run._replace(size=num_used), per_sequence),
            )
            if num_used < run.size:
                insort(
                    self._runs,
                    _SequenceRun(run.gap, run.first + num_used, run.size - num_used),
                )

    def _open(self, size: int) -> _SequenceRun:
        self._opened += size
        return _SequenceRun(self._capacity, self._opened - size, size)

    def _place(self, length: int, run: _SequenceRun, per_sequence: int) -> _SequenceRun:
        rank = self._histogram[length] - self._left[length]
        count = run.size * per_sequence
        self._left[length] -= count
        self.placements.append(
            Placement(
                length,
                rank,
                rank + count,
                run.first,
                per_sequence,
                self._capacity - run.gap,
            )
        )
        return run._replace(gap=run.gap - per_sequence * length)
