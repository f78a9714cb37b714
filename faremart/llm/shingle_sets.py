"""Word shingle sets and their signatures. Similar sets are guaranteed to share a signature.

A set's shingles are hashed into groups, and each group's content yields one signature. Two similar
sets differ in at most `d` shingles, and therefore in at most `d` signatures. Under any fixed
ordering, their first `d + 1` signatures must overlap (prefix filtering). Pairs are grouped by the
size class of the larger set, so a set near the top of its class also gets signatures for the next.
"""

from dataclasses import dataclass
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from faremart.llm import ragged
from faremart.llm.count_tree import assign_hash_groups

# Signatures sort by value: 5 bits of frequency level, 3 of group emptiness, and 56 of hash.
_COMMONNESS_SHIFT = np.uint64(59)
_EMPTINESS_SHIFT = np.uint64(56)
# Use more than the required `d + 1` groups, so a set can skip common or nearly empty ones.
_GROUP_COUNT_FACTOR = 1.4


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (`words`) and minimum Jaccard similarity (`percent`) for two texts to match."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the percentage lies from 1 to 100"
            )

    def max_difference(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between a set and a similar one."""
        return sizes * (100 - self.percent) // self.percent


class CommonSignatures(NamedTuple):
    """Signatures in ascending order, each with its log2 set frequency and minimum document id."""

    signatures: np.ndarray
    levels: np.ndarray
    anchors: np.ndarray


def build_shingle_sets(
    texts: pa.Array, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, and the set sizes."""
    word_hashes, _, word_counts = ragged.hash_words(ragged.as_lines(texts))
    return ragged.distinct(
        *ragged.hash_windows(word_hashes, word_counts, similarity.words)
    )


def compute_fingerprints(shingles: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """Return a 128-bit digest of each set produced by `build_shingle_sets`."""
    shingle_sets = np.split(shingles, ragged.lengths_to_offsets(sizes)[1:-1])
    return [
        blake2b(shingle_set, digest_size=16).digest() for shingle_set in shingle_sets
    ]


class SignatureBatch:
    """Signatures for a batch of documents. Among duplicate sets, only the lowest id gets any."""

    def __init__(self, docs: pa.RecordBatch, similarity: SimilarityConfig) -> None:
        docs = docs.sort_by("doc_id")
        self._ids = docs["doc_id"]
        self._similarity = similarity
        shingles, self._sizes = build_shingle_sets(docs["text"], similarity)
        offsets = ragged.lengths_to_offsets(self._sizes)
        self._fingerprints = compute_fingerprints(shingles, self._sizes)
        unique_indices = np.sort(
            np.unique(np.array(self._fingerprints), return_index=True)[1]
        )
        has_id = self._ids.is_valid().to_numpy(zero_copy_only=False)
        unique_indices = unique_indices[
            has_id[unique_indices] & (self._sizes[unique_indices] > 0)
        ]

        sizes = self._sizes[unique_indices]
        min_classes = _size_class(sizes)
        class_counts = (
            _size_class(sizes + similarity.max_difference(sizes)) - min_classes + 1
        )
        size_classes = ragged.concat_ranges(min_classes, class_counts)
        self._owners = np.repeat(unique_indices, class_counts)
        self._groups = (
            _GROUP_COUNT_FACTOR * similarity.max_difference(2**size_classes)
        ).astype(np.int64) + 1
        self._signatures = _compute_signatures(
            *ragged.take(shingles, offsets, self._owners), size_classes, self._groups
        )

    def repeated_signatures(self, min_count: int) -> pa.RecordBatch:
        """Return each `signature` in `min_count` or more sets, its `count` and min id (`anchor`)."""
        order = np.argsort(self._signatures)
        sorted_signatures = self._signatures[order]
        starts = np.flatnonzero(
            np.diff(sorted_signatures, prepend=~sorted_signatures[:1])
        )
        counts = np.diff(starts, append=len(sorted_signatures))
        anchor_indices = np.minimum.reduceat(
            np.repeat(self._owners, self._groups)[order], starts
        )
        is_repeated = counts >= min_count
        return pa.record_batch(
            {
                "signature": sorted_signatures[starts[is_repeated]].view(np.int64),
                "count": counts[is_repeated],
                "anchor": self._ids.take(anchor_indices[is_repeated]),
            }
        )

    def profiles(self, common: CommonSignatures) -> pa.RecordBatch:
        """Return each document's size, fingerprint and prefix signatures (anchors if common)."""
        levels = ragged.lookup_sorted(
            common.signatures, common.levels, self._signatures, 0
        )
        sorted_signatures = ragged.segment_sort(
            self._signatures | levels << _COMMONNESS_SHIFT, self._groups
        )
        prefix_lengths = self._similarity.max_difference(self._sizes[self._owners]) + 1
        prefix_signatures = sorted_signatures[
            ragged.concat_ranges(
                ragged.lengths_to_offsets(self._groups)[:-1], prefix_lengths
            )
        ]
        levels, prefix_signatures = np.divmod(
            prefix_signatures, np.uint64(1) << _COMMONNESS_SHIFT
        )
        doc_indices = np.repeat(self._owners, prefix_lengths)
        is_rare = levels == 0

        def group_by_document(values: np.ndarray, mask: np.ndarray) -> pa.Array:
            return ragged.as_lists(
                values, np.bincount(doc_indices[mask], minlength=len(self._ids))
            )

        anchors = ragged.lookup_sorted(
            common.signatures, common.anchors, prefix_signatures[~is_rare], 0
        )
        return pa.record_batch(
            {
                "doc_id": self._ids,
                "n_shingles": self._sizes,
                "fingerprint": self._fingerprints,
                "signatures": group_by_document(
                    prefix_signatures[is_rare].view(np.int64), is_rare
                ),
                "anchors": group_by_document(anchors, ~is_rare),
            }
        )


def _size_class(sizes: np.ndarray) -> np.ndarray:
    """Return the smallest `c` such that `size <= 2**c`."""
    return np.frexp(sizes - 1)[1].astype(np.int64)


def _compute_signatures(
    shingles: np.ndarray,
    sizes: np.ndarray,
    size_classes: np.ndarray,
    group_counts: np.ndarray,
) -> np.ndarray:
    """Compute one signature per set and group from the size class, group index and content."""
    group_offsets = ragged.lengths_to_offsets(group_counts)
    group_indices = np.repeat(group_offsets[:-1], sizes) + assign_hash_groups(
        shingles, np.repeat(group_counts, sizes)
    )
    group_sizes = np.bincount(group_indices, minlength=group_offsets[-1])
    group_salts = ragged.mix64(ragged.concat_ranges(size_classes << 40, group_counts))
    hashes = ragged.mix64(
        ragged.segment_sums(shingles, group_sizes) + group_salts
    ) >> np.uint64(8)
    return (7 - np.minimum(group_sizes, 7)).astype(
        np.uint64
    ) << _EMPTINESS_SHIFT | hashes
