"""Detect credentials in text by linking their components, using only Spark expressions.

A credential consists of an identifier, a secret and an endpoint. Strong matches are conclusive on
their own and are always reported. The others are weak: a user name, a short password or a URL alone
is usually harmless. An interval join reports a weak secret only near an identifier or an endpoint
in the same paragraph, and a weak identifier or endpoint only near a secret.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremart.llm.expressions import (
    bind_once,
    mask_spans,
    find_match_spans,
    null_to_empty,
    prefix_scan,
    span,
    unique_column_name,
)
from faremart.operators.skew import join_many_to_one
from faremart.sources.scratch import materialize

MAX_LINK_DISTANCE = 200


class DetectionRule(NamedTuple):
    """A rule for detecting one kind of credential component.

    Matches of `pattern` are kept only if they also match `test`. Every match contains one of the
    substrings in `clues`, so the pattern is skipped for texts that contain none of them.
    """

    is_secret: bool
    pattern: str
    test: str = ""
    clues: tuple[str, ...] = ()


_ASSIGNMENT_OPERATOR = r"""["']?\x20*+[:=]\x20*+["']?"""
_VALUE_CHAR = "[A-Za-z0-9+/_.=-]"
_BASE64_CHAR = "[A-Za-z0-9+/]"
_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_PASSWORD_NAMES = f"{_SECRET_NAMES}|pwd|passphrase|(?:access|secret)_?key"
_HOST_NAMES = "host(?:name)?|server|endpoint"
_ACCOUNT_NAMES = "user(?:_?name|_?id)?|uid|login|account|(?:client|app|key)_?id"
_LONG_ASSIGNMENT = rf"(?i)(?:{_SECRET_NAMES}){_ASSIGNMENT_OPERATOR}{_VALUE_CHAR}{{12}}"
_ASSIGNMENT_CHARS = (":", "=")

STRONG_RULES = {
    "assign": DetectionRule(
        True,
        f"(?i)(?:{_SECRET_NAMES}){_ASSIGNMENT_OPERATOR}{_VALUE_CHAR}+",
        f"^{_LONG_ASSIGNMENT}",
        _ASSIGNMENT_CHARS,
    ),
    "access": DetectionRule(False, "AKIA[A-Z0-9]{14,}", clues=("AKIA",)),
    "hex": DetectionRule(True, "[0-9a-f]{16,}"),
}
WEAK_RULES = {
    "password": DetectionRule(
        True,
        f"(?i)(?:{_PASSWORD_NAMES}){_ASSIGNMENT_OPERATOR}{_VALUE_CHAR}{{4,}}",
        f"^(?!{_LONG_ASSIGNMENT})",
        _ASSIGNMENT_CHARS,
    ),
    "url_login": DetectionRule(
        True, r"(?<=://)[^\s/:@]++:[^\s/@]++(?=@)", clues=("://",)
    ),
    "random_key": DetectionRule(
        True, _BASE64_CHAR + "{32,}={0,2}", "^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])"
    ),
    "account": DetectionRule(
        False,
        rf"(?i)(?<![a-z])(?:{_ACCOUNT_NAMES}){_ASSIGNMENT_OPERATOR}[\w@.+-]{{2,}}",
        clues=_ASSIGNMENT_CHARS,
    ),
    "endpoint": DetectionRule(
        False,
        rf"""(?i)(?<![a-z])(?:(?:{_HOST_NAMES}){_ASSIGNMENT_OPERATOR}|[a-z][a-z0-9+]{{1,15}}://)"""
        r"""[^\s"'<>,;]+""",
        clues=_ASSIGNMENT_CHARS,
    ),
}
_RULES = STRONG_RULES | WEAK_RULES
# Every match except a hex run contains one of these patterns around a character that is rare in
# prose. Lookbehinds must be bounded, so two spaces before `:` or `=` are treated as a key name.
_PREFILTER_LOOKBEHINDS = (
    rf"""(?<=(?i:{_PASSWORD_NAMES}|{_ACCOUNT_NAMES}|{_HOST_NAMES})["']?\x20?[:=])""",
    r"(?<=\x20\x20[:=])",
    "(?<=:)//",
    "(?<=AK)IA",
    f"(?<=[0-9])(?:{_BASE64_CHAR}{{15}}|(?<={_BASE64_CHAR}{{16}}))",
)
_PREFILTER_PATTERN = f"[:=K0-9](?:{'|'.join(_PREFILTER_LOOKBEHINDS)})"
_PARAGRAPH_BREAK = r"\n[\x20\t\r]*+\n"
_PARAGRAPH_BREAK_RULE_ID = -1


def scan_secrets(
    docs: DataFrame, reach: int = MAX_LINK_DISTANCE, column: str = "secrets"
) -> DataFrame:
    """Add a column of all reported spans, each with its `kind`, ordered by start and then by kind.

    Matches are linked if they are at most `reach` code points apart. A null or empty text has no
    spans. Each row gets the spans of its own text, even when ids are null or duplicated.
    """
    doc_key = F.struct("doc_id", F.xxhash64("text").alias("content"))
    matches = docs.select(
        doc_key.alias("document"), F.inline(find_scoped_matches(null_to_empty("text")))
    )
    matches = materialize(matches)
    is_strong = F.col("rule") < len(STRONG_RULES)
    findings = matches.where(is_strong).unionByName(
        _filter_linked_candidates(matches.where(~is_strong), matches, reach)
    )

    def to_labeled_span(match: Column) -> Column:
        return span(
            match["start"], match["end"], kind=F.lit(list(_RULES))[match["rule"]]
        )

    join_key = unique_column_name(docs, "document")
    sorted_matches = F.sort_array(F.collect_set(F.struct("start", "rule", "end")))
    spans_by_doc = findings.groupBy(F.col("document").alias(join_key))
    spans_by_doc = materialize(
        spans_by_doc.agg(F.transform(sorted_matches, to_labeled_span).alias(column))
    )
    scanned = join_many_to_one(
        docs.withColumn(join_key, doc_key).drop(column),
        spans_by_doc,
        [join_key],
        "left",
    )
    return scanned.withColumn(column, F.coalesce(column, F.array())).drop(join_key)


def redact_secrets(
    docs: DataFrame, reach: int = MAX_LINK_DISTANCE, length_column: str | None = None
) -> DataFrame:
    """Replace each reported span with `<KIND>`, keeping all rows and columns. Null text stays null.

    If `length_column` exists, it is updated to the new length of each redacted text.
    """
    spans_column = unique_column_name(docs, "secrets")
    redacted = scan_secrets(docs, reach, spans_column)
    redacted = redacted.withColumn(
        "text", mask_spans(F.col("text"), F.col(spans_column))
    )
    if length_column in docs.columns:
        length = F.when(F.size(spans_column) > 0, F.length("text")).otherwise(
            F.col(length_column)
        )
        redacted = redacted.withColumn(length_column, length)
    return redacted.drop(spans_column)


def _tag_with_rule_id(matches: Column, rule_id: int) -> Column:
    return F.transform(
        matches, lambda match: span(match["start"], match["end"], rule=F.lit(rule_id))
    )


def _find_rule_matches(text: Column, rule: DetectionRule, rule_id: int) -> Column:
    valid_matches = F.filter(
        find_match_spans(text, rule.pattern),
        lambda match: match["text"].rlike(rule.test),
    )
    may_match = F.array_max(
        F.array(*(text.contains(substring) for substring in rule.clues or [""]))
    )
    return F.when(may_match, _tag_with_rule_id(valid_matches, rule_id)).otherwise(
        F.array()
    )


def find_scoped_matches(text: Column) -> Column:
    """Return all matches in a text, each with its span, `rule` id and paragraph index (`scope`)."""

    def number_paragraphs(markers: Column) -> Column:
        scopes = prefix_scan(
            F.transform(
                markers,
                lambda marker: (marker["rule"] == _PARAGRAPH_BREAK_RULE_ID).cast("int"),
            )
        )
        scoped = F.zip_with(
            markers, scopes, lambda marker, scope: marker.withField("scope", scope)
        )
        return F.filter(
            scoped, lambda marker: marker["rule"] != _PARAGRAPH_BREAK_RULE_ID
        )

    def assign_scopes(matches: Column) -> Column:
        markers = F.sort_array(
            F.concat(
                matches,
                _tag_with_rule_id(
                    find_match_spans(text, _PARAGRAPH_BREAK), _PARAGRAPH_BREAK_RULE_ID
                ),
            )
        )
        return F.when(F.size(matches) > 0, bind_once(markers, number_paragraphs))

    rule_matches = (
        _find_rule_matches(text, rule, rule_id)
        for rule_id, rule in enumerate(_RULES.values())
    )
    # Two cheap prefilter passes avoid evaluating the full rule set on most texts.
    passes_prefilter = text.rlike(_PREFILTER_PATTERN) | text.rlike(
        STRONG_RULES["hex"].pattern
    )
    return F.when(passes_prefilter, bind_once(F.concat(*rule_matches), assign_scopes))


def _filter_linked_candidates(
    candidates: DataFrame, matches: DataFrame, reach: int
) -> DataFrame:
    """Keep candidates with a complementary match within `reach` in the same scope.

    The interval join uses bins narrower than a candidate's window, so a bin's minimum start and
    maximum end determine exactly whether any of its matches overlaps that window. This avoids
    a pairwise join on texts with many matches. The result may contain duplicates.
    """

    def explode_bins(start: Column, end: Column) -> Column:
        first_bin, last_bin = (
            F.floor(position / max(reach, 1)) for position in (start, end)
        )
        return F.explode(F.sequence(first_bin, last_bin))

    is_secret = F.lit([rule.is_secret for rule in _RULES.values()])[F.col("rule")]
    start, end = F.col("start"), F.col("end")
    bin_bounds = (
        matches.withColumn("stretch", explode_bins(start, end))
        .groupBy("document", "scope", "stretch", is_secret.alias("of_secrets"))
        .agg(F.min(start).alias("first_start"), F.max(end).alias("last_end"))
    )
    return (
        candidates.withColumn("stretch", explode_bins(start - reach, end + reach))
        .withColumn("of_secrets", ~is_secret)
        .join(bin_bounds, ["document", "scope", "stretch", "of_secrets"])
        .where(
            (F.col("first_start") <= end + reach) & (F.col("last_end") >= start - reach)
        )
        .select(candidates.columns)
    )
