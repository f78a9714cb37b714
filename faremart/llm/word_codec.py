"""BPE encoding via a lookup table of the corpus's distinct words, and decoding via a join.

Spark splits the texts into words, and each block of documents is dictionary-encoded into its
distinct words and their indices. The words are shuffled to the shards of the lookup table, where
each distinct word in the corpus is encoded once. The token ids are then joined back to the
requesting blocks and expanded using the dictionary indices.

Each word is therefore shuffled once per block rather than once per occurrence. This keeps the
shuffles smaller than the corpus and prevents frequent words from becoming hot keys. Requests are
streamed, so a task holds only its shard's distinct words, however many blocks request them.
"""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType
from tokenizers import Tokenizer

from faremart.llm import ragged
from faremart.llm.byte_tokens import load_tokenizer
from faremart.llm.expressions import bind_once, words
from faremart.operators.skew import get_parallelism

_SHARDS_PER_TASK = 4
_WORDS_PER_BATCH = 50_000
# Sending a row to Python costs several times as much as a join, so each row joins several ids.
_IDS_PER_ROW = 8
# Those rows are exploded from chunks of ids, which bounds the cost when Spark has to copy a row.
_IDS_PER_RUN = 4096
# Words are batched per tokenizer call, separated by a delimiter that rarely occurs in text.
_WORDS_PER_CALL, _DIVIDER = 256, "\x01"
_PROBE_TEXT = "Two  words,\tthen\n\r\x0b\x0cmore"


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id` and the token `ids` of each full text, without adding special tokens.

    The tokenizer must split on whitespace and discard it. A null, empty or blank text has no token
    ids. Null and duplicate document ids are passed through unchanged.
    """
    spark = docs.sparkSession
    tokenizer = load_tokenizer(tokenizer_path)
    if _ids(_PROBE_TEXT, tokenizer) != [
        token_id for word in _PROBE_TEXT.split() for token_id in _ids(word, tokenizer)
    ]:
        raise ValueError(f"The tokens of {tokenizer_path} depend on white space")
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)
    next_unused_id = max(tokenizer.get_vocab().values()) + 1
    word_end_id = np.min_scalar_type(next_unused_id).type(next_unused_id)
    num_tasks = get_parallelism(spark)
    num_shards = _SHARDS_PER_TASK * num_tasks
    id_type = docs.schema["doc_id"].dataType.simpleString()

    # Sort within partitions so a retried task produces the same blocks.
    blocks = (
        docs.sortWithinPartitions("doc_id", "text")
        .select("doc_id", words("text").alias("words"))
        .mapInArrow(
            _index_blocks,
            f"block binary, doc_ids array<{id_type}>, word_counts array<int>, "
            "words binary, positions binary",
        )
        .repartition(num_tasks, "block")
    )
    requests = blocks.mapInArrow(
        lambda batches: _build_shard_requests(batches, num_shards),
        "asker binary, shard long, asked string",
    )

    def encode_shard(
        shard_requests: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _encode_shard_requests(
            shard_requests, broadcast_tokenizer.value, word_end_id
        )

    replies = (
        requests.repartition(num_tasks, "shard")
        .groupBy("shard")
        .applyInArrow(encode_shard, "asker binary, shard long, word_ids binary")
    )
    sorted_replies = F.sort_array(F.collect_list(F.struct("shard", "word_ids")))
    replies_by_block = replies.groupBy("asker").agg(
        bind_once(sorted_replies, _deduplicate_by_shard).alias("answers")
    )
    return blocks.join(
        replies_by_block, F.col("block") == F.col("asker"), "left"
    ).mapInArrow(
        lambda batches: _encode_blocks(batches, num_shards, word_end_id),
        f"doc_id {id_type}, ids array<int>",
    )


def _deduplicate_by_shard(replies: Column) -> Column:
    """Keep one reply per shard, since identical blocks share a key and get duplicate replies."""

    def is_first(reply: Column, index: Column) -> Column:
        return ~F.equal_null(reply["shard"], F.get(replies, index - 1)["shard"])

    return F.filter(replies, is_first)["word_ids"]


def _ids(text: str, tokenizer: Tokenizer) -> list[int]:
    # A single-text batch limits the tokenizer to the task's own core.
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _release_memory() -> None:
    """Release unused Arrow memory so reused workers don't retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in map(_index_block, batches):
        _release_memory()
        yield block


def _index_block(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Dictionary-encode a batch of documents into one row, keyed by a content hash."""
    encoded_words = docs["words"].flatten().dictionary_encode()
    word_counts = pc.list_value_length(docs["words"]).to_numpy()
    compressed_words = zstandard.compress(
        " ".join(encoded_words.dictionary.to_pylist()).encode()
    )
    # Indices compress much better when bytes of the same significance are stored together.
    byte_planes = encoded_words.indices.to_numpy().view(np.uint8).reshape(-1, 4).T
    compressed_indices = zstandard.compress(byte_planes.tobytes(), 1)
    content = [
        repr(docs["doc_id"].to_pylist()).encode(),
        word_counts.tobytes(),
        compressed_words,
        compressed_indices,
    ]
    return pa.record_batch(
        {
            "block": [hashlib.blake2b(b"".join(content), digest_size=16).digest()],
            "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
            "word_counts": pa.array([word_counts], pa.list_(pa.int32())),
            "words": [compressed_words],
            "positions": [compressed_indices],
        }
    )


def _shard_words(
    compressed_words: pa.Scalar, num_shards: int
) -> tuple[pa.Array, np.ndarray]:
    """Return a block's distinct words and the shard id of each."""
    text = zstandard.decompress(compressed_words.as_py()).decode()
    distinct_words = pc.split_pattern(
        pa.array([text] if text else [], pa.string()), " "
    ).flatten()
    shard_ids = np.zeros(len(distinct_words), np.int64)
    for start in range(0, len(distinct_words), _WORDS_PER_BATCH):
        data, offsets = ragged.text_bytes(
            distinct_words[start : start + _WORDS_PER_BATCH]
        )
        hashes = ragged.hash_spans(data, offsets[:-1], np.diff(offsets))
        shard_ids[start : start + _WORDS_PER_BATCH] = hashes % np.uint64(num_shards)
    return distinct_words, shard_ids


def _build_shard_requests(
    batches: Iterator[pa.RecordBatch], num_shards: int
) -> Iterator[pa.RecordBatch]:
    """Build one request per block and shard, listing the words to look up in that shard."""
    for batch in batches:
        for block_id, compressed_words in zip(
            batch["block"], batch["words"], strict=True
        ):
            distinct_words, shard_ids = _shard_words(compressed_words, num_shards)
            target_shards, counts = np.unique(shard_ids, return_counts=True)
            words_by_shard = ragged.as_lists(
                distinct_words.take(np.argsort(shard_ids, kind="stable")), counts
            )
            columns = [
                pa.repeat(block_id, len(counts)),
                target_shards,
                pc.binary_join(words_by_shard, " "),
            ]
            yield pa.record_batch(columns, names=["asker", "shard", "asked"])
    _release_memory()


def _encode_shard_requests(
    requests: Iterator[pa.RecordBatch], tokenizer: Tokenizer, word_end_id: np.integer
) -> Iterator[pa.RecordBatch]:
    """Encode each distinct word in a shard once and serve all requests from the cached results."""
    cache: dict[str, bytes] = {}

    def encode_with_cache(requested_words: list[str]) -> bytes:
        uncached_words = [word for word in requested_words if word not in cache]
        for start in range(0, len(uncached_words), _WORDS_PER_CALL):
            word_batch = uncached_words[start : start + _WORDS_PER_CALL]
            cache.update(
                zip(
                    word_batch,
                    _encode_word_entries(word_batch, tokenizer, word_end_id),
                    strict=True,
                )
            )
        return b"".join(map(cache.get, requested_words))

    for batch in requests:
        word_ids = [
            encode_with_cache(request.as_py().split(" ")) for request in batch["asked"]
        ]
        yield batch.select(["asker", "shard"]).append_column(
            "word_ids", pa.array(word_ids)
        )


def _encode_word_entries(
    word_batch: Sequence[str], tokenizer: Tokenizer, word_end_id: np.integer
) -> list[bytes]:
    """Return each word's token ids as bytes, terminated by `word_end_id`."""
    delimiter_ids = _ids(_DIVIDER, tokenizer)
    ids = np.array(
        _ids(f" {_DIVIDER} ".join([*word_batch, ""]), tokenizer), word_end_id.dtype
    )
    ends = np.flatnonzero(np.isin(ids, delimiter_ids))
    if len(delimiter_ids) != 1 or len(ends) != len(word_batch):
        return [
            np.array([*_ids(word, tokenizer), word_end_id], word_end_id.dtype).tobytes()
            for word in word_batch
        ]
    ids[ends] = word_end_id
    data = ids.tobytes()
    bounds = (ends + 1) * ids.itemsize
    return [data[start:end] for start, end in pairwise([0, *bounds.tolist()])]


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], num_shards: int, word_end_id: np.integer
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_struct_array():
            request_order = np.argsort(
                _shard_words(block["words"], num_shards)[1], kind="stable"
            )
            _release_memory()
            yield from _join_by_position(block, np.argsort(request_order), word_end_id)
    _release_memory()


def _join_by_position(
    block: pa.StructScalar, reply_indices: np.ndarray, word_end_id: np.integer
) -> Iterator[pa.RecordBatch]:
    """Expand each word occurrence in a block into its token ids, a few documents at a time."""
    reply_token_ids = np.frombuffer(
        b"".join(block["answers"].as_py() or []), word_end_id.dtype
    )
    reply_offsets = np.append(0, np.flatnonzero(reply_token_ids == word_end_id) + 1)
    byte_planes = np.frombuffer(
        zstandard.decompress(block["positions"].as_buffer()), np.uint8
    )
    word_counts = block["word_counts"].values.to_numpy()
    doc_offsets = ragged.lengths_to_offsets(word_counts)
    for doc_slice in ragged.slice_by_weight(word_counts, _WORDS_PER_BATCH):
        sliced_planes = byte_planes.reshape(4, -1)[
            :, doc_offsets[doc_slice.start] : doc_offsets[doc_slice.stop]
        ]
        word_indices = np.frombuffer(sliced_planes.T.tobytes(), np.int32)
        ids, lengths = ragged.take(
            reply_token_ids, reply_offsets, reply_indices[word_indices]
        )
        token_counts = ragged.segment_sums(lengths - 1, word_counts[doc_slice])
        ids_by_doc = ragged.as_lists(
            ids[ids != word_end_id].astype(np.int32), token_counts
        )
        yield pa.record_batch(
            {"doc_id": block["doc_ids"].values[doc_slice], "ids": ids_by_doc}
        )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace `ids` with `decoded`, the space-separated token pieces, including special tokens.

    This matches how a tokenizer without a decoder decodes; tokenizers with one are rejected. Null
    and out-of-vocabulary ids are skipped, and a null or empty array decodes to an empty string.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    if tokenizer.decoder is not None:
        raise ValueError(f"{tokenizer_path} doesn't decode by joining its pieces")
    piece_to_id = tokenizer.get_vocab()
    vocabulary = encoded.sparkSession.createDataFrame(
        pa.table(
            {
                "id": pa.array(piece_to_id.values(), pa.int32()),
                "piece": list(piece_to_id),
            }
        )
    )
    passthrough = encoded.drop("ids", "decoded")
    row = F.struct(
        *(
            (f"`{name}`" for name in passthrough.columns)
            if passthrough.columns
            else [F.lit(0)]
        )
    )
    chunk_starts = F.sequence(F.lit(1), F.size("ids"), F.lit(_IDS_PER_RUN))
    id_slices = F.transform(
        chunk_starts, lambda start: F.slice("ids", start, _IDS_PER_RUN)
    )
    chunks = F.when(F.size("ids") > _IDS_PER_RUN, id_slices).otherwise(F.array("ids"))
    row_starts = F.sequence(
        F.lit(0), F.greatest(F.size("run") - 1, F.lit(0)), F.lit(_IDS_PER_ROW)
    )
    tokens = encoded.select(
        row.alias("row"), F.posexplode(chunks).alias("run_number", "run")
    )
    tokens = tokens.withColumn("start", F.explode(row_starts))

    # A broadcast join preserves token order, so texts can be reassembled without a shuffle.
    piece_columns = [f"piece_{offset}" for offset in range(_IDS_PER_ROW)]
    for offset, name in enumerate(piece_columns):
        tokens = tokens.withColumn("id", F.get("run", F.col("start") + offset))
        tokens = tokens.join(F.broadcast(vocabulary.toDF("id", name)), "id", "left")
    # Only the first row of each text carries the passthrough columns.
    pieces = tokens.select(
        F.when(F.expr("run_number = 0 AND start = 0"), F.col("row")).alias("row"),
        F.when(
            F.isnotnull(F.coalesce(*piece_columns)), F.concat_ws(" ", *piece_columns)
        ).alias("piece"),
    )
    schema = StructType([pieces.schema["row"]]).add("decoded", StringType())
    reassembled = pieces.mapInArrow(_reassemble_texts, schema)
    return reassembled.select(
        *(F.col("row")[name].alias(name) for name in passthrough.columns), "decoded"
    )


def _reassemble_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    _release_memory()
    pending_batches: list[pa.RecordBatch] = []
    for batch in batches:
        text_starts = pc.indices_nonzero(batch["row"].is_valid())
        if len(text_starts):
            last_start = text_starts[-1].as_py()
            yield _join_pieces([*pending_batches, batch[:last_start]])
            pending_batches, batch = [], batch[last_start:]
        pending_batches.append(batch)
    if pending_batches:
        yield _join_pieces(pending_batches)


def _join_pieces(complete_texts: list[pa.RecordBatch]) -> pa.RecordBatch:
    is_text_start = pa.concat_arrays(
        [batch["row"].is_valid() for batch in complete_texts]
    )
    pieces = pa.concat_arrays([batch["piece"] for batch in complete_texts]).cast(
        pa.string()
    )
    lengths = np.diff(
        pc.indices_nonzero(is_text_start).cast(pa.int64()), append=len(pieces)
    )
    non_null_counts = ragged.segment_sums(
        pieces.is_valid().to_numpy(zero_copy_only=False), lengths
    )
    rows = pa.concat_arrays([batch["row"].drop_null() for batch in complete_texts])
    decoded = pc.binary_join(ragged.as_lists(pieces.drop_null(), non_null_counts), " ")
    return pa.record_batch({"row": rows, "decoded": decoded})
