"""Synthetic lines with annotated PII and hard negatives, for training without labelled data."""

import string
from random import Random

from faremart.llm.personal_candidates import (
    PII_KEYWORDS,
    PII_KINDS,
    NON_PII_KEYWORDS,
    Span,
    iban_remainder,
    luhn_remainder,
)

Example = tuple[str, list[Span]]

# Placeholders: # is a digit, N a digit 2-9, O an octet (0-255), H a hex digit and W a word.
_PII_TEMPLATES = {
    "email": (
        "W.W@W.com",
        "W##@W.W.org",
        "W [at] W [dot] com",
        "W.W(at)W.de",
        "Wé@W.fr",
    ),
    "ip": (
        "O.O.O.O",
        "2001:HHH:HHHH::HHH:HHHH",
        "2aHH:HHHH:HH:HHHH:HHH:HHHH:H:HHHH",
        "fe80::HH",
    ),
    "card": (
        *("4###############", "5###############", "4############", "37#############"),
        *(
            "4### #### #### ####",
            "5###-####-####-####",
            "4###.####.####.####",
            "34## ###### #####",
        ),
    ),
    "phone": (
        *(
            "(N##) N##-####",
            "N##-N##-####",
            "N##.N##.####",
            "+1 (N##) N##-####",
            "1-N##-N##-####",
        ),
        *(
            "0N ## ## ## ##",
            "0N# #######",
            "0N# #### ####",
            "+33 N ## ## ## ##",
            "+49 N# #######",
        ),
    ),
    "ssn": ("1##-N#-###N", "5##-N#-###N", "0N#-N#-###N", "7##-N#-###N"),
    "iban": (
        "DE00 #### #### #### #### ##",
        "FR00#######################",
        "GB00 ABCD #### #### ##",
    ),
}
# Formats that count as PII only when preceded by a context keyword.
_KEYWORD_PII_TEMPLATES = {
    "phone": ("N##N######", "N## N## ####"),
    "ssn": ("1##N####N", "5## N# ###N"),
}
_HARD_NEGATIVE_TEMPLATES = (
    *(
        "0#.0#.20##",
        "0#/1#/19##",
        "20##-0#-1#",
        "20##-0#-0# 1#:##:##",
        "0#:##:##",
        "0.#####",
        "0# ##",
    ),
    *(
        "1#########",
        "N#########",
        "#########",
        "1############",
        "978##########",
        "978-0-###-#####-#",
    ),
    *(
        "N ### ### ###",
        "N.0##.###,##",
        "1.#.#.#.##.#",
        "9##.O.O.7##",
        "v#.#.#.##",
        "W@#.#.#",
    ),
    *(
        "HHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHH",
        "HHa#########bHH",
        "HHcN#########dH",
        "He4############fH",
    ),
    *(
        "0.#########",
        "W-N##-N##-####-W",
        "W_4###############",
        "HH:HH:HH:HH:HH:HH",
        "9###############",
    ),
)
# Formats that look like PII but are negatives when preceded by a keyword such as "order".
_KEYWORD_NEGATIVE_TEMPLATES = (
    "N##-N##-####",
    "#.#.#.##",
    "1##-N#-###N",
    "0N# #######",
    "4############",
)


def generate_synthetic_examples(count: int = 3000, seed: int = 0) -> list[Example]:
    """Generate lines of random words with one to three PII or non-PII values, possibly adjacent."""
    rng = Random(seed)
    return [_generate_example(rng) for _ in range(count)]


def _generate_example(rng: Random) -> Example:
    line, spans = "", []
    for _ in range(rng.randint(1, 3)):
        line += "".join(
            f"{_generate_word(rng)} " for _ in range(rng.choice([0, 1, 3, 5]))
        )
        kind, keyword, value = _generate_value(rng)
        if keyword:
            line += rng.choice([keyword, keyword.title()]) + rng.choice(
                [" ", ": ", " is ", " no. "]
            )
        if kind:
            spans.append(Span(len(line), len(line) + len(value), kind))
        line += value + rng.choice([" ", " ", ", ", ". "])
    return line.rstrip(), spans


def _generate_value(rng: Random) -> tuple[str | None, str | None, str]:
    """Return a random (PII kind or None, preceding keyword or None, value) tuple."""
    if rng.random() < 0.5:
        keyword = rng.choice(NON_PII_KEYWORDS) if rng.random() < 0.4 else None
        templates = (
            _KEYWORD_NEGATIVE_TEMPLATES
            if keyword and rng.random() < 0.5
            else _HARD_NEGATIVE_TEMPLATES
        )
        return None, keyword, _fill_template(rng.choice(templates), rng)
    kind = rng.choice([*PII_KINDS, "phone", "card"])
    keyword = rng.choice(PII_KEYWORDS[kind]) if rng.random() < 0.5 else None
    templates = _PII_TEMPLATES[kind] + (
        2 * _KEYWORD_PII_TEMPLATES.get(kind, ()) if keyword else ()
    )
    return (
        kind,
        keyword,
        _with_check_digits(kind, _fill_template(rng.choice(templates), rng)),
    )


def _generate_word(rng: Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))


def _fill_template(template: str, rng: Random) -> str:
    choices = {
        "#": string.digits,
        "N": "23456789",
        "O": range(256),
        "H": "0123456789abcdef",
    }
    return "".join(
        _generate_word(rng) if char == "W" else str(rng.choice(choices.get(char, char)))
        for char in template
    )


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "card":
        digits = "".join(filter(str.isdigit, value))
        return f"{value[:-1]}{-luhn_remainder(digits[:-1] + '0') % 10}"
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
    return value
