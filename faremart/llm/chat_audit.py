"""Checksums of the content parsed from formatted conversations, for validation against the source.

SHA-256 digests of separate parts can't be merged. The segments of a long conversation are therefore
parsed in parallel, then streamed in order through an incremental digest without being buffered.
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faremart.llm import chat


def digest_conversations(formatted_df: DataFrame) -> DataFrame:
    """Return one digest row per conversation in `chat.format_conversations` output.

    The result is independent of segmentation. `turns_sha256` covers each turn's role and text, each
    followed by a newline. `loss_sha256` covers all text under the loss mask. Lengths are in code
    points.
    """
    unsegmented_df = _parse_segments(formatted_df.where("segment IS NULL")).select(
        "conv_id",
        "n_turns",
        F.sha2("lines", 256).alias("turns_sha256"),
        "loss_chars",
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    segments_df = formatted_df.where("segment IS NOT NULL")
    if segments_df.isEmpty():
        return unsegmented_df
    partitioned_df = _parse_segments(segments_df).repartition("conv_id")
    sorted_df = partitioned_df.sortWithinPartitions("conv_id", "segment")
    return unsegmented_df.unionByName(
        sorted_df.mapInArrow(_digest_batches, unsegmented_df.schema.toNullable())
    )


def _parse_segments(df: DataFrame) -> DataFrame:
    formatted = F.col("formatted")
    content = F.struct(
        chat.parse_turns(chat.add_segment_prefix(formatted, F.col("open_role"))).alias(
            "turns"
        ),
        chat.extract_loss_text(formatted, F.col("loss_spans")).alias("loss"),
    )
    lines = F.transform(
        "turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    return df.select(
        "conv_id", "segment", formatted, F.inline(F.array(content))
    ).select(
        "conv_id",
        "segment",
        F.array_join(lines, "").alias("lines"),
        "loss",
        F.size("turns").cast("long").alias("n_turns"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_struct_array())
    for conv_id, segments in groupby(rows, lambda row: row["conv_id"]):
        turns_hash, loss_hash = sha256(), sha256()
        totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
        for segment in segments:
            turns_hash.update(segment["lines"].as_py().encode())
            loss_hash.update(segment["loss"].as_py().encode())
            totals = {
                name: total + segment[name].as_py() for name, total in totals.items()
            }
        yield pa.record_batch(
            {
                "conv_id": pa.repeat(conv_id, 1),
                "n_turns": [totals["n_turns"]],
                "turns_sha256": [turns_hash.hexdigest()],
                "loss_chars": [totals["loss_chars"]],
                "loss_sha256": [loss_hash.hexdigest()],
                "formatted_chars": [totals["formatted_chars"]],
            }
        )
