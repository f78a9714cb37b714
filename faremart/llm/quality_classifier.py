"""Document quality scoring with an additive model trained on labelled documents.

A score is a sum of table lookups over statistics of the whole text, so it is cheap and
interpretable: `model.tables[(i,)]` holds the log-odds contribution of each bin of `FEATURES[i]`.
"""

import string
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremart.llm import ragged
from faremart.llm.boosting import AdditiveModel, fit_additive_model

THRESHOLD = 0.7
MAX_TRAINING_ROWS = 30_000

# Each byte class yields one feature: the fraction of a text's bytes in that class.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "symbols": b"#*$%&<>{}[]=_~^\\",
    "bars": b"|",
    "beyond_ascii": bytes(range(128, 256)),
}
FEATURES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "words",
    "word_length",
    "word_length_variance",
    "short_words",
    "long_words",
    "stuttered_words",
    "vocabulary_growth",
    "repeated_trigrams",
    "words_per_line",
    "repeated_lines",
    "finished_lines",
)


def text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in `FEATURES` order."""
    lines = ragged.as_lines(texts)
    data, offsets = ragged.text_bytes(lines)
    features = _extract_byte_features(data, offsets) | _extract_word_features(lines)
    line_ends = np.flatnonzero(data == ord("\n"))
    line_lengths = np.diff(line_ends, prepend=-1) - 1
    line_ends = line_ends[line_lengths > 0]
    line_lengths = line_lengths[line_lengths > 0]
    line_counts = np.diff(np.searchsorted(line_ends, offsets))
    line_hashes = ragged.hash_spans(data, line_ends - line_lengths, line_lengths)
    totals = {
        "words_per_line": features["words"],
        "repeated_lines": line_counts - ragged.distinct(line_hashes, line_counts)[1],
        "finished_lines": ragged.segment_sums(
            np.isin(data[line_ends - 1], list(b'.?"')), line_counts
        ),
    }
    features |= {
        name: total / np.maximum(line_counts, 1) for name, total in totals.items()
    }
    return np.column_stack([features[name] for name in FEATURES])


def _extract_byte_features(
    data: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    sizes = np.diff(offsets)
    freqs = counts / sizes[:, None]
    ratios = {
        name: counts[:, list(chars)].sum(axis=1) / sizes
        for name, chars in _BYTE_CLASSES.items()
    }
    return ratios | {
        "byte_entropy": -(freqs * np.log2(np.where(counts, freqs, 1))).sum(axis=1)
    }


def _extract_word_features(lines: pa.Array) -> dict[str, np.ndarray]:
    hashes, lengths, counts = ragged.hash_words(lines)
    trigrams, trigram_counts = ragged.hash_windows(hashes, counts, 3)
    repeated_trigrams = trigram_counts - ragged.distinct(trigrams, trigram_counts)[1]

    def mean(values: np.ndarray) -> np.ndarray:
        return ragged.segment_sums(values, counts) / np.maximum(counts, 1)

    return {
        "words": counts,
        "word_length": mean(lengths),
        "word_length_variance": mean(lengths**2) - mean(lengths) ** 2,
        "short_words": mean(lengths <= 3),
        "long_words": mean(lengths >= 15),
        "stuttered_words": mean(
            (hashes == np.roll(hashes, 1)) & (ragged.concat_ranges(0, counts) > 0)
        ),
        "vocabulary_growth": np.log(ragged.distinct(hashes, counts)[1] + 2)
        / np.log(counts + 2),
        "repeated_trigrams": repeated_trigrams / np.maximum(trigram_counts, 1),
    }


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> AdditiveModel:
    """Train a model to predict `labels.quality` (0 or 1) on at most `max_rows` labelled documents.

    Sampling uses a hash of `doc_id`, so it is independent of row order. Labels with a null id or
    quality are ignored, duplicates count once, and conflicting labels both count. With no labelled
    documents there is no evidence of low quality, so every score is about 1.
    """

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        rows = ragged.map_text_slices(text_features, texts)
        return ragged.as_lists(rows.ravel(), np.full(len(rows), len(FEATURES)))

    sort_keys = [F.xxhash64("doc_id"), "quality"]
    sampled_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .distinct()
        .orderBy(*sort_keys)
        .limit(max_rows)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    featurized = labelled.select(
        "doc_id", "quality", extract_features("text").alias("features")
    )
    sample = featurized.orderBy(*sort_keys, "features").limit(max_rows).toArrow()

    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    model = fit_additive_model(
        features, (sample["quality"].to_numpy() == 1).astype(float)
    )
    return model if len(sample) else replace(model, intercept=np.inf)


def quality_score(text: Column | str, model: AdditiveModel) -> Column:
    """Return the probability that a text is high quality. Null is scored as an empty string."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            model.probabilities(ragged.map_text_slices(text_features, texts))
        )

    return score(text)


def score_documents(
    docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score` and `predicted` (1 if `score >= threshold`, else 0), without a shuffle."""
    scored = docs.withColumn("score", quality_score("text", model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least `threshold`, with their columns unchanged."""
    return docs.where(quality_score("text", model) >= threshold)
