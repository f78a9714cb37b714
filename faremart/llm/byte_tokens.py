"""Byte-level BPE tokenization that encodes each distinct word in a batch only once."""

import json
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from faremart.llm import ragged

_WORDS_PER_CALL = 256

# UTF-8 lead bytes that never start a whitespace character. 0xC2 and 0xE1 to 0xE3 can start one.
_IS_NON_SPACE_LEAD_BYTE = (np.arange(256) > 32) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a JSON file, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def get_token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return byte lengths by token id, or None if the tokenizer is not a plain byte-level BPE."""
    config = json.loads(tokenizer.to_str())
    model, pre_tokenizer, added_tokens = (
        config[k] for k in ("model", "pre_tokenizer", "added_tokens")
    )
    expected_pre_tokenizer = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    if (
        config["normalizer"]
        or not expected_pre_tokenizer.items() <= (pre_tokenizer or {}).items()
        or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        or any(" " in t["content"] or t["lstrip"] or t["rstrip"] for t in added_tokens)
    ):
        return None
    byte_lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.array(
        [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)],
        np.int32,
    )


def encode_texts(
    texts: pa.Array, tokenizer: Tokenizer, token_byte_lengths: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated token ids and per-text token counts, without adding special tokens.

    A plain byte-level BPE always splits at the space before a word, so words can be encoded
    independently. For any other tokenizer (`token_byte_lengths` is None), texts are encoded whole.
    """
    data, offsets = ragged.text_bytes(texts)
    if token_byte_lengths is None:
        return _encode_each(ragged.as_binary(data, offsets), tokenizer)
    words, word_indices, word_counts = ragged.dictionary_encode_parts(
        data, offsets, _word_start_mask(data, offsets)
    )
    ids, lengths = ragged.take(
        *_encode_words(words, tokenizer, token_byte_lengths), word_indices
    )
    return ids, ragged.segment_sums(lengths, word_counts)


def _word_start_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_word_start = (data == 32) & _IS_NON_SPACE_LEAD_BYTE[np.roll(data, -1)]
    is_word_start[offsets[offsets > 0] - 1] = False
    return is_word_start


def _encode_words(
    words: pa.Array, tokenizer: Tokenizer, token_byte_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode words in batches; return token ids and per-word offsets derived from byte lengths."""
    data, offsets = ragged.text_bytes(words)
    is_batch_boundary = np.append(~_word_start_mask(data, offsets)[offsets[:-1]], True)
    is_batch_boundary[::_WORDS_PER_CALL] = True
    ids, _ = _encode_each(ragged.as_binary(data, offsets[is_batch_boundary]), tokenizer)
    return ids, np.searchsorted(
        ragged.lengths_to_offsets(token_byte_lengths[ids]), offsets
    )


def _encode_each(
    texts: pa.Array, tokenizer: Tokenizer
) -> tuple[np.ndarray, np.ndarray]:
    # Use a batch size of one so the tokenizer uses only the core allocated to this task.
    encoded = [
        tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids
        for text in texts.to_pylist()
    ]
    lengths = np.fromiter(map(len, encoded), np.int64)
    return np.fromiter(chain.from_iterable(encoded), "<u4"), lengths
