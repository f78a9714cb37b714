"""Document quality filtering by outlier detection, using only native Spark expressions.

Two fixed rules reject texts that are too short or too repetitive. Every other text is converted to
a feature vector and rejected if its Mahalanobis distance from the robust estimate for its language
and source is too large. Texts are deduplicated before fitting, so exact duplicates add no weight.
The estimate uses the closest half of the distinct texts, so it tolerates contamination, including
near-duplicates, until that approaches 50%.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremart.llm.expressions import (
    WORD_PATTERN,
    bind_once,
    null_to_empty,
    unique_column_name,
    words,
)
from faremart.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_estimates,
    squared_mahalanobis_distance,
)
from faremart.operators.skew import join_many_to_one
from faremart.sources.scratch import materialize, materialize_with_cleanup

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
REPEAT_WINDOW = 5

# Feature expressions, each with a minimum spread that applies even if a group has zero variance.
# Square roots stabilize the variance of proportions; the last ratio barely depends on text length.
_FEATURE_MIN_SPREADS = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_dup_lines / n_lines)": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.12,
    "ln(n_distinct_words + 1) / ln(n_words + 1)": 0.03,
}
_GLOBAL_GROUP = "all"


@dataclass(frozen=True)
class QualityRules:
    """Settings for the fixed rules and outlier detection.

    A document's peer group is the distinct texts with the same values in the `peers` columns.
    Groups smaller than `min_peers` fall back to the whole corpus, and if that is also too small,
    only the fixed rules apply. `support` is the fraction of a group used for its estimate; 0.5
    tolerates the most outliers. `false_alarms` is the false positive rate for normally distributed
    documents.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    peers: tuple[str, ...] = ("lang", "source")
    min_peers: int = 50
    support: float = 0.5
    false_alarms: float = 1e-6


def text_statistics(text: Column | str) -> Column:
    """Return a struct of whole-text counts: `STATISTICS` plus the other counts the rules use."""
    text = null_to_empty(text)

    def build_stats(all_words: Column, hashes: Column, line_hashes: Column) -> Column:
        counts = {
            "n_words": F.size(all_words),
            "word_chars": F.length(F.array_join(all_words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(line_hashes) - F.size(F.array_distinct(line_hashes)),
            "n_repeat_words": _count_repeated_words(hashes),
            "n_lines": F.size(line_hashes),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_distinct_words": F.size(F.array_distinct(hashes)),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    def hash_strings(strings: Column) -> Column:
        return F.transform(strings, lambda string: F.xxhash64(string))

    line_hashes = hash_strings(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    )
    return bind_once(
        words(text),
        lambda tokens: bind_once(
            hash_strings(tokens),
            lambda hashes: bind_once(
                line_hashes, lambda lines: build_stats(tokens, hashes, lines)
            ),
        ),
    )


def _count_repeated_words(hashes: Column) -> Column:
    """Count the words covered by repeated n-grams. N-grams are compared by 64-bit hash."""

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["window"].isin(
                F.get(sorted_ngrams, i - 1)["window"],
                F.get(sorted_ngrams, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams, lambda x, i: F.struct(x.alias("window"), i.alias("start"))
        )
        starts = bind_once(F.sort_array(indexed), find_repeated_starts)
        has_repeats = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(has_repeats, bind_once(starts, count_covered_words)).otherwise(0)

    start_hashes = F.slice(
        hashes, 1, F.greatest(F.size(hashes) - REPEAT_WINDOW + 1, F.lit(0))
    )
    ngrams = F.transform(
        start_hashes,
        lambda first, i: F.xxhash64(
            first, *(hashes[i + k] for k in range(1, REPEAT_WINDOW))
        ),
    )
    return bind_once(ngrams, count_from_ngrams)


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row per document: `doc_id`, `STATISTICS`, `base_failed`, `kept` and `distance`.

    A null or empty text has no words and so fails the fixed rules. `distance` is null if a text
    fails them or the corpus is too small for an estimate. A null language or source is grouped like
    any other value. Duplicate rows get the same result and count once towards an estimate.
    """
    return _apply_rules(docs, rules).select(
        "doc_id", *STATISTICS, "base_failed", "kept", "distance"
    )


def drop_rejected(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows `evaluate_documents` keeps, unchanged. Ids may be null or duplicated."""
    join_key = unique_column_name(docs, "identity")
    rejected = (
        _apply_rules(docs, rules)
        .where("NOT kept")
        .select(F.col("identity").alias(join_key))
    )
    rejected = materialize(rejected.distinct())
    return join_many_to_one(
        docs.withColumn(join_key, _identity(rules)), rejected, [join_key], "anti"
    ).drop(join_key)


def _peer_group_key(rules: QualityRules) -> Column:
    return F.to_json(F.struct(*rules.peers))


def _identity(rules: QualityRules) -> Column:
    return F.struct(
        "doc_id", F.xxhash64("text", _peer_group_key(rules)).alias("content")
    )


def _apply_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    stats = docs.select(
        "doc_id",
        _identity(rules).alias("identity"),
        _peer_group_key(rules).alias("group"),
        F.xxhash64("text").alias("text_hash"),
        F.inline(F.array(text_statistics("text"))),
    )
    base_failed = F.expr(
        f"n_words < {max(rules.min_words, 1)}"
        f" OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    )
    point = F.when(~base_failed, F.array(*map(F.expr, _FEATURE_MIN_SPREADS)))
    features = materialize(stats).withColumns(
        {"base_failed": base_failed, "point": point}
    )
    estimates = materialize_with_cleanup(
        docs.sparkSession, lambda: _fit_group_estimates(features, rules)
    )

    max_distance = (
        chi_square_quantile(1 - rules.false_alarms, len(_FEATURE_MIN_SPREADS)) ** 0.5
    )
    is_scorable = F.isnotnull("point") & F.isnotnull("center")
    distance = F.when(
        is_scorable, F.sqrt(squared_mahalanobis_distance(len(_FEATURE_MIN_SPREADS)))
    )
    scored = join_many_to_one(features, estimates, ["group"], "left").withColumn(
        "distance", distance
    )
    is_outlier = F.coalesce(F.col("distance") > max_distance, F.lit(False))
    return scored.withColumn("kept", ~F.col("base_failed") & ~is_outlier)


def _fit_group_estimates(features: DataFrame, rules: QualityRules) -> DataFrame:
    """Fit each group's `center` and `precision`, using the corpus estimate for small groups.

    A text counts once in each group that contains it, and once in the whole corpus. Texts are
    deduplicated on a 64-bit hash together with their feature vector.
    """
    both_groups = F.explode(F.array("group", F.lit(_GLOBAL_GROUP))).alias("group")
    texts = features.where("NOT base_failed").select(both_groups, "text_hash", "point")
    points = materialize(texts.distinct().drop("text_hash"))
    estimates = fit_robust_estimates(
        points, list(_FEATURE_MIN_SPREADS.values()), rules.support
    )
    has_enough_peers = F.col("size") >= rules.min_peers
    fallback = estimates.where(
        has_enough_peers & (F.col("group") == _GLOBAL_GROUP)
    ).first()
    estimate_columns = (
        F.when(has_enough_peers, F.col(name))
        .otherwise(F.lit(fallback and fallback[name]))
        .alias(name)
        for name in ("center", "precision")
    )
    return estimates.select("group", *estimate_columns)
