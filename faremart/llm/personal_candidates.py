"""Detect high-confidence and candidate PII spans, and extract features for classifying them.

No pattern matches across a newline, and every match requires `PREFILTER_PATTERN`, so lines without
it can be skipped.
"""

from collections.abc import Iterator
from ipaddress import IPv6Address
from typing import NamedTuple

import regex

HIGH_CONFIDENCE_KINDS = ("email", "ip", "card", "phone")
PII_KINDS = (*HIGH_CONFIDENCE_KINDS, "ssn", "iban")
PREFILTER_PATTERN = r"[0-9@]|[\[(]at[\])]"


class Span(NamedTuple):
    """A range of code points from `start` (inclusive) to `end` (exclusive)."""

    start: int
    end: int
    kind: str


# Matches start only at the beginning of a character run or the end of the previous match. This
# gives the same results as trying every position, but takes linear time on long runs.
_HIGH_CONFIDENCE_REGEXES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
_CANDIDATE_REGEXES = [
    (
        "email",
        rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+(?: ?@ ?| ?[\[(]at[\])] ?)[\w-]++(?:{_DOT}[\w-]++)++",
    ),
    ("ip", r"(?<![0-9])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])"),
    ("ip", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?!\w)"),
    ("card", r"(?<![0-9])[0-9]{13,19}(?![0-9])"),
    (
        "card",
        r"(?<![0-9])[0-9]{4}([ .-])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})(?![0-9])",
    ),
    (
        "phone",
        r"(?<![0-9])(?:\+?1[ .-]?)?(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])",
    ),
    ("phone", r"(?<![0-9])(?:\+|0)[0-9]{1,4}(?:[ ./-][0-9]{1,8}){1,5}(?![0-9])"),
    ("ssn", r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])"),
    ("iban", r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)"),
]
_HIGH_CONFIDENCE_PATTERNS = {
    kind: regex.compile(pattern) for kind, pattern in _HIGH_CONFIDENCE_REGEXES.items()
}
_CANDIDATE_PATTERNS = [
    (kind, regex.compile(pattern)) for kind, pattern in _CANDIDATE_REGEXES
]
_CLUE = regex.compile(PREFILTER_PATTERN)
_DIGITS = regex.compile("[0-9]+")
_LETTERS = regex.compile(r"\p{L}+")
_DATE_PATTERN = regex.compile(r"[0-3]?[0-9][./-][0-3]?[0-9][./-](?:19|20)[0-9]{2}")

# Context keywords that precede each PII kind or a non-PII number, in four languages.
PII_KEYWORDS = {
    "email": ("email", "mail", "contact", "write", "courriel", "correo"),
    "ip": ("ip", "host", "address", "client", "adresse", "dirección"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social", "security"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
}
NON_PII_KEYWORDS = (
    *(
        "order",
        "invoice",
        "ticket",
        "booking",
        "flight",
        "tracking",
        "serial",
        "isbn",
        "version",
    ),
    *(
        "section",
        "build",
        "timestamp",
        "total",
        "id",
        "ref",
        "rechnung",
        "commande",
        "pedido",
    ),
)
_CONTEXT_CHARS = 40


def iter_candidate_lines(text: str) -> Iterator[tuple[int, str]]:
    """Yield the start offset and text of each line that may contain PII."""
    start = 0
    for line in text.split("\n"):
        if _CLUE.search(line):
            yield start, line
        start += len(line) + 1


def find_high_confidence_spans(line: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation."""
    return [
        Span(*match.span(), kind)
        for kind, pattern in _HIGH_CONFIDENCE_PATTERNS.items()
        for match in pattern.finditer(line)
        if _is_high_confidence(kind, match.group())
    ]


def _is_high_confidence(kind: str, value: str) -> bool:
    num_digits = sum(map(len, _DIGITS.findall(value)))
    return (kind != "card" or 16 <= num_digits <= 19) and _is_well_formed(kind, value)


def find_candidate_spans(line: str) -> list[Span]:
    """Return all spans matching a PII pattern. They may overlap, and many are false positives."""
    candidates = {
        Span(*match.span(), kind)
        for kind, pattern in _CANDIDATE_PATTERNS
        for match in pattern.finditer(line, overlapped=True)
    }
    return sorted(candidates)


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the check digit is valid."""
    return (
        sum(
            sum(divmod(int(d) * (1 + i % 2), 10))
            for i, d in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 if the check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _is_well_formed(kind: str, value: str) -> bool:
    groups = _DIGITS.findall(value)
    digits = "".join(groups)
    match kind:
        case "ip" if ":" in value:
            try:
                return not IPv6Address(value).is_loopback
            except ValueError:
                return False
        case "ip":
            return all(int(group.lstrip("0")[:4] or 0) <= 255 for group in groups)
        case "card":
            return luhn_remainder(digits) == 0
        case "phone":
            return 8 <= len(digits) <= 15
        case "ssn":
            return (
                "000" < digits[:3] < "900"
                and digits[3:5] != "00"
                and digits[5:] != "0000"
            )
        case "iban":
            return iban_remainder(value.replace(" ", "")) == 1
    return True


def extract_span_features(line: str, span: Span) -> list[float]:
    """Build a feature vector from a span's format and surrounding context."""
    value = line[span.start : span.end]
    left_context = line[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    groups = _DIGITS.findall(value) or [""]
    digits = "".join(groups)
    preceding_words = _LETTERS.findall(left_context.lower())[:-4:-1]

    def score_proximity(keywords: tuple[str, ...]) -> int:
        return max(
            (3 - i for i, word in enumerate(preceding_words) if word in keywords),
            default=0,
        )

    return [
        *(span.kind == kind for kind in PII_KINDS),
        _is_well_formed(span.kind, value),
        len(digits),
        len(groups),
        len(groups[0]),
        len(groups[-1]),
        int(digits[:1] or -1),
        *(value.count(separator) for separator in " .-:(+"),
        value[-1].isalpha(),
        _DATE_PATTERN.match(value) is not None,
        _boundary_adjacency_score(left_context[:-3:-1]),
        _boundary_adjacency_score(line[span.end : span.end + 2]),
        score_proximity(PII_KEYWORDS[span.kind]),
        score_proximity(NON_PII_KEYWORDS),
    ]


def _boundary_adjacency_score(adjacent_chars: str) -> int:
    """Score from 0 to 3 how likely a span is to be part of a longer token.

    `adjacent_chars` holds up to two characters from one side of the span, nearest first.
    """
    nearest, second = adjacent_chars.ljust(2)
    if nearest.isalnum():
        return 3
    if nearest in ".-/_" and second.isalnum():
        return 2
    return int(second.isdigit())
