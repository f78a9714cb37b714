"""Ragged arrays: variable-length sequences stored as a flat NumPy array plus their lengths."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at once, to bound memory use. A longer text gets its own slice.
SLICE_BYTES = 4 << 20

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each sequence."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each sequence. Empty sequences sum to 0, and sums of hashes wrap modulo 2**64."""
    non_empty = lengths > 0
    sums = np.add.reduceat(values, lengths_to_offsets(lengths)[:-1][non_empty])
    totals = np.zeros(len(lengths), sums.dtype)
    totals[non_empty] = sums
    return totals


def take(
    values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the values and lengths of the sequences at `indices`, in that order."""
    lengths = offsets[indices + 1] - offsets[indices]
    return values[concat_ranges(offsets[indices], lengths)], lengths


def segment_sort(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a copy of `values` with each sequence sorted in ascending order."""
    sorted_values = values.copy()
    for start, end in pairwise(lengths_to_offsets(lengths).tolist()):
        sorted_values[start:end].sort()
    return sorted_values


def distinct(values: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each sequence, returning the new values and lengths."""
    sorted_values = segment_sort(values, lengths)
    is_new = sorted_values != np.roll(sorted_values, 1)
    is_new[lengths_to_offsets(lengths)[:-1][lengths > 0]] = True
    return sorted_values[is_new], segment_sums(is_new, lengths)


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray, default: int
) -> np.ndarray:
    """Look up the value for each query key, or `default` if missing. `keys` must be ascending."""
    if not len(keys):
        return np.full(len(queries), default, values.dtype)
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, values[indices], default)


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield row slices with total weight at most `max_weight`; a larger row gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices with at most `max_bytes` of text; a longer text gets its own slice."""
    return slice_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def map_text_slices(
    func: Callable[[pa.Array], np.ndarray], texts: pa.Array
) -> np.ndarray:
    """Apply `func` to the texts one slice at a time and concatenate the results."""
    return np.concatenate([func(texts[rows]) for rows in slice_texts(texts)])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating null as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap each sequence as an Arrow binary value, without copying the data."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def as_lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Convert each sequence to an Arrow list."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def dictionary_encode_parts(
    data: np.ndarray, offsets: np.ndarray, is_part_start: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts before each byte flagged in `is_part_start` and dictionary-encode the parts.

    Returns the distinct parts, the dictionary index of each part, and each text's part count.
    """
    is_boundary = np.append(is_part_start, True)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    encoded = as_binary(data, bounds).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.diff(np.searchsorted(bounds, offsets)),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    counts = (lengths + 7) // 8
    offsets = 8 * concat_ranges(0, counts)
    widths = np.minimum(np.repeat(lengths, counts) - offsets, 8)
    chunks = uint64_view[np.repeat(starts, counts) + offsets] & _LOW_BYTE_MASKS[widths]
    return segment_sums(
        mix64(mix64(chunks) + (offsets + widths).astype(np.uint64) * _GOLDEN_GAMMA),
        counts,
    )


def as_lines(texts: pa.Array) -> pa.Array:
    """Append a newline to each text so that words never span text boundaries."""
    return pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", "\n")


def hash_words(lines: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word hashes, word byte lengths and per-text word counts for `as_lines` output.

    Words are split on ASCII whitespace, and ASCII letters are lowercased before hashing.
    """
    data, offsets = text_bytes(pc.ascii_lower(lines))
    in_word = (data != 32) & ((data < 9) | (data > 13))
    bounds = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = bounds[::2]
    lengths = bounds[1::2] - bounds[::2]
    return (
        hash_spans(data, starts, lengths),
        lengths,
        np.diff(np.searchsorted(starts, offsets)),
    )


def hash_windows(
    word_hashes: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return a hash of each sliding window of `width` words, and each text's window count.

    A text with fewer than `width` words yields one hash of them all, or none if it has no words.
    """
    padded_offsets = lengths_to_offsets(counts + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], counts)] = word_hashes
    combined = padded[:-width].copy()
    for step in range(1, width):
        combined *= _GOLDEN_GAMMA
        combined += padded[step : step - width]
    window_counts = np.maximum(counts - width + 1, counts > 0)
    return (
        mix64(combined[concat_ranges(padded_offsets[:-1], window_counts)]),
        window_counts,
    )
