"""Column expressions for arrays and text spans, all of which run inside the JVM.

A span is a struct of zero-based code point offsets: `start` (inclusive) and `end` (exclusive).
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_UTF32_BOM = b"\x00\x00\xfe\xff"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute an array's inclusive prefix scan with an associative `combine` (sum by default).

    The stride doubles with each pass. Appending one result at a time would take quadratic time.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(items: Column) -> Column:
        last_level = F.log2(F.greatest(F.size(items), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_level), items, scan_step)

    return bind_once(values, scan)


def span(start: Column, end: Column, **extra_fields: Column) -> Column:
    """Build a span struct with optional extra fields."""
    fields = {"start": start, "end": end, **extra_fields}
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as spans with a `text` field.

    The pattern must not produce empty matches.
    """

    def to_spans(matches: Column) -> Column:
        gaps = F.when(
            F.size(matches) > 0, F.slice(F.split(text, pattern), 1, F.size(matches))
        )
        deltas = F.zip_with(
            gaps.otherwise(matches), matches, lambda a, b: F.length(a) + F.length(b)
        )
        return F.zip_with(
            matches,
            prefix_scan(deltas),
            lambda m, end: span(end - F.length(m), end, text=m),
        )

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), to_spans)


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Extract the substring for each span.

    Slices fixed-width UTF-32, since slicing UTF-8 would rescan the text for every span.
    """

    def slice_span(utf32: Column, bounds: Column) -> Column:
        span_bytes = F.substring(
            utf32, 4 * bounds["start"] + 1, 4 * (bounds["end"] - bounds["start"])
        )
        return F.decode(F.concat(F.lit(_UTF32_BOM), span_bytes), "UTF-32")

    return bind_once(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(spans, lambda s: slice_span(utf32, s)),
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a `<KIND>` placeholder.

    Spans must have a `kind` field and be sorted by start. Overlapping spans are merged and use the
    first span's placeholder.
    """

    def build_masked_text(bound_spans: Column, max_ends: Column) -> Column:
        gaps = F.transform(bound_spans, lambda s, i: span(max_ends[i], s["start"]))
        placeholders = F.transform(
            bound_spans,
            lambda s, i: F.when(
                s["start"] >= max_ends[i],
                F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">")),
            ),
        )
        unmasked = extract_span_texts(
            text, F.array_append(gaps, span(F.element_at(max_ends, -1), F.length(text)))
        )
        return F.array_join(
            F.zip_with(unmasked, placeholders, lambda a, b: F.concat_ws("", a, b)), ""
        )

    def apply_masks(bound_spans: Column) -> Column:
        max_ends = prefix_scan(F.array_prepend(bound_spans["end"], 0), F.greatest)
        masked_text = bind_once(
            max_ends, lambda ends: build_masked_text(bound_spans, ends)
        )
        return F.when(F.size(bound_spans) > 0, masked_text).otherwise(text)

    return bind_once(spans, apply_masks)
