"""Queries that run each operator on a full table and reduce large outputs to digests.

The data directory contains `documents`, `labels` and `embeddings`. Tokenizer files are loaded from
`tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faremart.llm import chat, packing, word_codec
from faremart.llm.boosting import AdditiveModel
from faremart.llm.chat_audit import digest_conversations
from faremart.llm.jaccard_join import similarity_components
from faremart.llm.personal_candidates import HIGH_CONFIDENCE_KINDS, PII_KINDS
from faremart.llm.personal_data import fit_span_model, scan_personal_data
from faremart.llm.quality_classifier import fit_quality_model, score_documents
from faremart.llm.quality_rules import evaluate_documents
from faremart.llm.secret_scan import STRONG_RULES, scan_secrets
from faremart.llm.shingle_sets import SimilarityConfig
from faremart.llm.token_counts import count_tokens
from faremart.llm.vector_search import quantize, top_inner_products
from faremart.sources.tables import repartition_for_parallelism, table_location

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path on the submitting machine; executors don't need the file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir` with all of its columns."""
    return spark.read.parquet(table_location(spark, data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioned to use the available cores."""
    return repartition_for_parallelism(read_corpus_table(spark, data_dir, "documents"))


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 25% holdout set used to evaluate the classifier."""
    return F.equal_null(F.crc32(F.col("doc_id").cast("string")) % 4, F.lit(2))


def learn_quality(docs: DataFrame, data_dir: str) -> AdditiveModel:
    """Fit the quality classifier on the labels in `data_dir`, excluding the holdout set."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_quality_model(docs, labels.where(~is_held_out()))


def fit_quality_from_labels(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and split documents into pieces for packing, each with the CRC-32 of its `ids`."""
    pieces = packing.tokenize_and_split(
        docs, tokenizer_file(BYTE_TOKENIZER, tokenizer_dir)
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position."""
    pieces = fit_quality_from_labels(read_documents(spark, data_dir), tokenizer_dir)
    return packing.pack_pieces(pieces.drop("ids"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality and whether it was held out from training."""
    docs = read_documents(spark, data_dir)
    scored = score_documents(docs, learn_quality(docs, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's token ids and of the text decoded from them."""
    path = tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    encoded = word_codec.encode(read_documents(spark, data_dir), path).withColumns(
        {
            "n_tokens": F.size("ids").cast("long"),
            "ids_sha256": F.sha2(
                F.array_join(F.col("ids").cast("array<string>"), " "), 256
            ),
        }
    )
    decoded = word_codec.decode(encoded, path)
    return decoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents at 85% Jaccard similarity of four-word shingles."""
    return similarity_components(
        read_documents(spark, data_dir), SimilarityConfig(words=4, percent=85)
    )


def chat_digests(
    turns: DataFrame, segment_bytes: int = chat.SEGMENT_BYTES
) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed back from the output."""
    return digest_conversations(
        chat.format_conversations(turns, segment_bytes=segment_bytes)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules."""
    return evaluate_documents(read_documents(spark, data_dir))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, flagging those over a 4,096-token context window."""
    path = tokenizer_file(PIECE_TOKENIZER, tokenizer_dir)
    counts = count_tokens(read_documents(spark, data_dir), path)
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other vectors by integer inner product for each id divisible by 20."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors.where("vec_id % 20 = 0"), vectors)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of strong-rule matches, plus all spans."""
    spans = F.col("secrets")
    kinds = list(STRONG_RULES)
    strong_spans = F.filter(spans, lambda span: span["kind"].isin(kinds))
    scanned = scan_secrets(read_documents(spark, data_dir))
    return scanned.select("doc_id", *_span_report_columns(strong_spans, spans, kinds))


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of high-confidence spans, plus all spans."""

    def with_kind_sort_key(span: Column) -> Column:
        fields = (
            span[name].alias(name) for name in ("start", "end", "kind", "certain")
        )
        return F.struct(F.array_position(F.lit(list(PII_KINDS)), span["kind"]), *fields)

    scanned = scan_personal_data(read_documents(spark, data_dir), fit_span_model())
    spans = F.sort_array(F.transform("personal_data", with_kind_sort_key))
    high_confidence = F.filter(spans, lambda span: span["certain"])
    return scanned.select(
        "doc_id", *_span_report_columns(high_confidence, spans, HIGH_CONFIDENCE_KINDS)
    )


def _span_report_columns(
    base_spans: Column, all_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    def count_kind(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda s: s["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return [*map(count_kind, kinds), digest, format_spans(all_spans).alias("spans")]
