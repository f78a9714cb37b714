"""PII detection and redaction, using boosted trees to classify candidate spans.

Standard email addresses, IP addresses, card numbers and international phone numbers are always
reported. High-recall patterns generate many more candidate spans, which may overlap. Boosted trees
score each candidate on its format and context, and the scores are filtered by a per-kind threshold
calibrated on held-out examples.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremart.llm import ragged
from faremart.llm.boosting import BoostedTrees, fit_boosted_trees, sigmoid
from faremart.llm.expressions import mask_spans
from faremart.llm.personal_candidates import (
    PREFILTER_PATTERN,
    PII_KINDS,
    Span,
    find_candidate_spans,
    find_high_confidence_spans,
    extract_span_features,
    iter_candidate_lines,
)
from faremart.llm.personal_examples import Example, generate_synthetic_examples

_FINDINGS_TYPE = (
    "array<struct<start:int, end:int, kind:string, certain:boolean, score:double>>"
)
_ARROW_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "end": pa.int32(),
            "kind": pa.string(),
            "certain": pa.bool_(),
            "score": pa.float64(),
        }
    )
)
_BYTES_PER_BATCH = 1 << 20
_CANDIDATES_PER_BATCH = 20_000


@dataclass(frozen=True)
class SpanModel:
    """A boosted-tree classifier for candidate spans, with a redaction threshold per PII kind."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    def scores(self, candidates: Sequence[tuple[str, Span]]) -> list[float]:
        """Return the probability that each (line, span) candidate is PII of its kind."""
        scores = []
        for start in range(0, len(candidates), _CANDIDATES_PER_BATCH):
            features = [
                extract_span_features(*pair)
                for pair in candidates[start : start + _CANDIDATES_PER_BATCH]
            ]
            scores += sigmoid(self.trees.margins(np.array(features, float))).tolist()
        return scores

    def find(self, texts: Sequence[str | None]) -> list[list[tuple]]:
        """Return each text's selected spans as (start, end, kind, certain, score) tuples."""
        lines = [
            (row, offset, line, find_candidate_spans(line))
            for row, text in enumerate(texts)
            for offset, line in iter_candidate_lines(text or "")
        ]
        scores = iter(
            self.scores([(line, span) for *_, line, spans in lines for span in spans])
        )
        findings: list[list[tuple]] = [[] for _ in texts]
        for row, offset, line, spans in lines:
            findings[row] += [
                (offset + span.start, offset + span.end, span.kind, certain, score)
                for span, certain, score in self._select(
                    line, {s: next(scores) for s in spans}
                )
            ]
        return findings

    def _select(
        self, line: str, scores: dict[Span, float]
    ) -> list[tuple[Span, bool, float]]:
        """Select high-confidence spans, then accepted spans that add coverage, longest first."""
        selected = [(span, True, 1.0) for span in find_high_confidence_spans(line)]
        covered = np.zeros(len(line), bool)
        for span, *_ in selected:
            covered[span.start : span.end] = True
        accepted = [
            span
            for span, score in scores.items()
            if score >= self.thresholds[span.kind]
        ]
        for span in sorted(accepted, key=lambda s: (s.start - s.end, -scores[s], s)):
            if not covered[span.start : span.end].all():
                covered[span.start : span.end] = True
                selected.append((span, False, scores[span]))
        return sorted(
            selected, key=lambda item: (item[0].start, PII_KINDS.index(item[0].kind))
        )


def fit_span_model(
    examples: Sequence[Example] | None = None, min_precision: float = 0.99
) -> SpanModel:
    """Train a span classifier on lines with labelled spans, using synthetic examples by default.

    The trees are trained on 75% of the lines. The rest are used to calibrate each kind's threshold
    to the lowest value, starting from 0.5, at which its redactions reach `min_precision`.
    """
    examples = generate_synthetic_examples() if examples is None else examples
    features, labels, _ = _label_candidates(
        [e for i, e in enumerate(examples) if i % 4]
    )
    trees = fit_boosted_trees(features, labels)
    features, labels, kinds = _label_candidates(examples[::4])
    scores = sigmoid(trees.margins(features))
    thresholds = {
        k: _select_threshold(scores[kinds == k], labels[kinds == k], min_precision)
        for k in PII_KINDS
    }
    return SpanModel(trees, thresholds)


def _label_candidates(
    examples: Sequence[Example],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = [
        (extract_span_features(line, span), span in true_spans, span.kind)
        for line, true_spans in examples
        for span in find_candidate_spans(line)
    ]
    if not rows:
        raise ValueError("Too few examples hold anything that looks like personal data")
    features, labels, kinds = zip(*rows, strict=True)
    return np.array(features, float), np.array(labels, float), np.array(kinds)


def _select_threshold(
    scores: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    candidate_thresholds = np.nextafter(
        np.sort(scores[(labels == 0) & (scores >= 0.5)]), np.inf
    )
    return next(
        float(threshold)
        for threshold in [0.5, *candidate_thresholds]
        if labels[scores >= threshold].sum()
        >= min_precision * (scores >= threshold).sum()
    )


def detect_pii_spans(text: Column, model: SpanModel) -> Column:
    """Return PII spans ordered by start offset, each with `kind`, `certain` and `score` fields."""

    @F.arrow_udf(_FINDINGS_TYPE)
    def find_spans(texts: pa.Array) -> pa.Array:
        batches = (
            texts[rows].to_pylist()
            for rows in ragged.slice_texts(texts, _BYTES_PER_BATCH)
        )
        return pa.concat_arrays(
            [pa.array(model.find(batch), _ARROW_FINDINGS_TYPE) for batch in batches]
        )

    # Prefilter in the JVM so that texts with no possible match are not sent to Python.
    return find_spans(F.when(text.rlike(PREFILTER_PATTERN), text))


def scan_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add a `personal_data` column with the PII spans of each full text, without a shuffle.

    A null or empty text has no spans. Spans of different kinds can overlap.
    """
    return docs.withColumn("personal_data", detect_pii_spans(F.col("text"), model))


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in `text` with `<KIND>`, preserving rows, columns and null texts."""
    return docs.withColumn(
        "text", mask_spans(F.col("text"), detect_pii_spans(F.col("text"), model))
    )
