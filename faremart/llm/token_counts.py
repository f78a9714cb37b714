"""Count SentencePiece BPE tokens without materializing them.

The distinct pre-tokens of a batch are stored as one ragged array of symbols. Each vectorized pass
merges the lowest-ranked pair in every pre-token and drops the pre-tokens with nothing left to
merge. The number of symbols remaining in a pre-token is its token count.
"""

import heapq
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from faremart.llm import ragged
from faremart.llm.expressions import null_to_empty

_SPACE_MARK = "▁"
# Symbol 0 is the sequence terminator and the lookup default for unknown characters and pairs.
_EMPTY_SYMBOL = 0
_NO_RANK = (1 << 31) - 1
# Vectorized merging is quadratic in sequence length, so longer sequences use a heap instead.
_MAX_VECTORIZED_LENGTH = 256
_PROBE_TEXTS = [
    "  Two  words,\tand\n more ",
    "ﬁ Ａ é e\u0301 \u00a0 \U000e0041 1234",
    "<s></s><unk>",
]


@dataclass(frozen=True)
class MergeTable:
    """A BPE vocabulary as sorted arrays. A pair of symbols is keyed as `left << 32 | right`."""

    code_points: np.ndarray
    code_point_symbols: np.ndarray
    pairs: np.ndarray
    pair_symbols: np.ndarray
    neighbours: np.ndarray
    ranks: np.ndarray

    @classmethod
    def load(cls, model_path: str) -> "MergeTable":
        """Load a BPE model with byte fallback and no normalization; reject any other model."""
        model = SentencePieceProcessor(model_file=model_path)
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        scores = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): model.get_score(
                piece_id
            )
            for piece_id in range(model.get_piece_size())
            if not any(check(piece_id) for check in reserved_checks)
        }
        table = cls._from_scores(scores)
        probes = [*_PROBE_TEXTS, "".join(list(scores)[::7])]
        counts_match = table.count(pa.array(probes)).tolist() == [
            *map(len, model.encode(probes))
        ]
        if not counts_match or any(" " in piece.lstrip(" ") for piece in scores):
            raise ValueError(
                f"{model_path} is no unnormalised word-wise BPE with byte fallback"
            )
        return table

    @classmethod
    def _from_scores(cls, scores: dict[str, float]) -> "MergeTable":
        symbols = {piece: symbol for symbol, piece in enumerate(scores, 1)}
        char_symbols = {
            ord(piece): symbol for piece, symbol in symbols.items() if len(piece) == 1
        }
        pairs = {
            symbols[piece[:split]] << 32 | symbols[piece[split:]]: symbol
            for piece, symbol in symbols.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }
        bigrams = {
            ord(a) << 32 | ord(b) for piece in symbols for a, b in pairwise(piece)
        }
        _, ranks = np.unique([-score for score in scores.values()], return_inverse=True)
        return cls(
            *np.array(sorted(char_symbols.items())).T.copy(),
            *np.array(sorted(pairs.items())).T.copy(),
            np.array(sorted(bigrams)),
            np.concatenate([[_NO_RANK], ranks]),
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        prefixed_texts = [
            f" {text}".replace(_SPACE_MARK, " ") if text else ""
            for text in texts.to_pylist()
        ]
        data, offsets = ragged.text_bytes(pa.array(prefixed_texts, pa.large_string()))
        is_pre_token_start = (data == 32) & (np.roll(data, 1) != 32)
        pre_tokens, indices, counts = ragged.dictionary_encode_parts(
            data, offsets, is_pre_token_start
        )
        return ragged.segment_sums(self._count_pre_tokens(pre_tokens)[indices], counts)

    def _count_pre_tokens(self, pre_tokens: pa.Array) -> np.ndarray:
        data, offsets = ragged.text_bytes(pre_tokens)
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        offsets = np.searchsorted(char_starts, offsets)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        symbols = ragged.lookup_sorted(
            self.code_points, self.code_point_symbols, code_points, _EMPTY_SYMBOL
        )

        # Split sequences at character bigrams that occur in no piece, since no merge can span them.
        bigrams = np.roll(code_points, 1) << 32 | code_points
        is_boundary = np.append(
            ragged.lookup_sorted(self.neighbours, self.neighbours, bigrams, -1) < 0,
            True,
        )
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        merged_lengths = self._survivors(symbols, bounds)

        extra_fallback_bytes = (np.diff(char_starts, append=len(data)) - 1) * (
            symbols == _EMPTY_SYMBOL
        )
        piece_counts = ragged.segment_sums(
            merged_lengths, np.diff(np.searchsorted(bounds, offsets))
        )
        return piece_counts + ragged.segment_sums(
            extra_fallback_bytes, np.diff(offsets)
        )

    def _survivors(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        counts = np.diff(bounds)
        long_indices = np.flatnonzero(counts > _MAX_VECTORIZED_LENGTH)
        short_indices = np.flatnonzero(
            (counts > 1) & (counts <= _MAX_VECTORIZED_LENGTH)
        )
        counts[short_indices] = self._merge_in_passes(
            *ragged.take(symbols, bounds, short_indices)
        )
        if len(long_indices):
            ranked_symbols = zip(
                self.ranks[self.pair_symbols].tolist(), self.pair_symbols.tolist()
            )
            merges = dict(zip(self.pairs.tolist(), ranked_symbols, strict=True))
            for i in long_indices:
                counts[i] = _merge_by_heap(
                    symbols[bounds[i] : bounds[i + 1]].tolist(), merges
                )
        return counts

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return ragged.lookup_sorted(
            self.pairs, self.pair_symbols, left << 32 | right, _EMPTY_SYMBOL
        )

    def _merge_in_passes(self, symbols: np.ndarray, counts: np.ndarray) -> np.ndarray:
        symbols = np.insert(symbols, np.cumsum(counts), _EMPTY_SYMBOL)
        pair_symbols = self._merged(symbols, np.roll(symbols, -1))
        active = np.arange(len(counts))
        while len(active):
            lengths = counts[active] + 1
            rank_and_position = self.ranks[pair_symbols] << 32 | np.arange(len(symbols))
            best = np.minimum.reduceat(
                rank_and_position, ragged.lengths_to_offsets(lengths)[:-1]
            )
            can_merge = best >> 32 < _NO_RANK
            positions = best[can_merge] & 0xFFFFFFFF
            active = active[can_merge]
            counts[active] -= 1

            symbols[positions] = pair_symbols[positions]
            pair_symbols[positions - 1] = self._merged(
                symbols[positions - 1], symbols[positions]
            )
            pair_symbols[positions] = self._merged(
                symbols[positions], symbols[positions + 2]
            )
            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[positions + 1] = False
            symbols = symbols[keep_mask]
            pair_symbols = pair_symbols[keep_mask]
        return counts


def _merge_by_heap(symbols: list[int], merges: dict[int, tuple[int, int]]) -> int:
    """Count tokens in a long sequence with a heap and linked list, preserving the merge order."""
    count = len(symbols)
    symbols.append(_EMPTY_SYMBOL)
    prev_index = list(range(-1, count))
    next_index = list(range(1, count + 2))
    heap: list[tuple[int, int, int]] = []

    def get_pair_key(position: int) -> int:
        return symbols[position] << 32 | symbols[next_index[position]]

    def push_candidate(position: int) -> None:
        if position >= 0 and (pair := get_pair_key(position)) in merges:
            heapq.heappush(heap, (merges[pair][0], position, pair))

    for position in range(count):
        push_candidate(position)
    while heap:
        _, position, pair = heapq.heappop(heap)
        if pair == get_pair_key(position):
            symbols[position], symbols[next_index[position]] = (
                merges[pair][1],
                _EMPTY_SYMBOL,
            )
            next_index[position] = next_index[next_index[position]]
            prev_index[next_index[position]] = position
            count -= 1
            push_candidate(prev_index[position])
            push_candidate(position)
    return count


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Add `n_bytes`, `n_tokens` and `over_limit` for each full text, without a shuffle.

    BOS and EOS tokens aren't counted, and their literal strings are treated as ordinary text. A
    null or empty text has zero bytes and tokens. When ranks tie, the leftmost pair merges first.
    """
    table = MergeTable.load(model_path)

    @F.arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        return pa.array(ragged.map_text_slices(table.count, texts), pa.int64())

    n_bytes = F.octet_length(null_to_empty("text")).cast("long")
    with_counts = docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": token_count("text")}
    )
    return with_counts.withColumn("over_limit", F.col("n_tokens") > limit)
