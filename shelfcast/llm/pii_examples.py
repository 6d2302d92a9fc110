"""Synthetic sentences for training the PII detector when no labelled data is available.

Each contains one random value, either PII or a hard negative, with or without a context keyword.
"""

import random
import re
import string
from collections.abc import Iterator

from shelfcast.llm.pii_candidates import (
    Span,
    extract_digits,
    iban_remainder,
    luhn_remainder,
)

# In a template, <x> expands to one random character from alphabet x, and <x4> to four.
ALPHABETS = {
    "d": string.digits,
    "n": "2345678",
    "h": "0123456789abcdef",
    "l": string.ascii_lowercase,
    "u": string.ascii_uppercase + "234567",
    "m": string.ascii_letters + string.digits,
}
# PII kind (None for negatives), value templates, and context prefixes ("" for none).
PATTERNS = (
    (
        "email",
        "<l6> at <l7> dot com|<l4>.<l5> [at] <l6> [dot] org|<l5>(at)<l8>.net",
        "|mail |contact ",
    ),
    (None, "<l5> at <l7>.com|<l4> at <l6>.<l3>|<l7> at <d>.<d2>", "|we |hosted "),
    (
        "ip",
        "2001:db8:<h4>:<h4>:<h3>:<h4>:<h2>:<h4>|2001:db8::<h4>:<h4>",
        "|ip |login from ",
    ),
    (None, "<d2>:<d2>:<d2>|<d>:<d2>:<d2>|<h2>::<h3>|<d>:<d>:<d>", "|at |time "),
    (
        "card",
        "4<d3>.<d4>.<d4>.<d4>|5<d3> <d4> <d4> <d4>|4<d15>",
        "|card |paid by visa ",
    ),
    ("card", "4<d15>|5<d15>", "|<d4> |<d2>. "),
    (
        None,
        "<d4> <d4> <d4> <d4>|<d16>|<d13>|978-<d>-<d3>-<d5>-<d>",
        "|order |isbn |serial ",
    ),
    (
        "phone",
        "(<n><d2>) <d3>-<d4>|<n><d2>-<d3>-<d4>|0<n> <d2> <d2> <d2> <d2>",
        "|call |tel: ",
    ),
    (
        "phone",
        "<n><d9>|0<d3> <d7>|<n><d2>.<d3>.<d4>|0<d2>/<d8>",
        "phone |call me on |fax: |mobile ",
    ),
    (
        None,
        "<n><d9>|<d7>|<n><d2> <d3> <d3>|<d2>.<d3>.<d3>|<d5>.<d4>|+<d> <d2>",
        "|total |ticket ",
    ),
    (
        None,
        "20<d2>-0<n>-1<d>|1<d>.0<n>.19<d2>|1<d>/0<n>/20<d2>|19<d2>-20<d2>",
        "|date |on |call of ",
    ),
    (None, "<n><d2>-<d3>-<d4>|<n><d2>-<d2>-<d4>", "order |part no. |invoice |serial "),
    (None, "<d>.<d2>.<n><d3>.<d2>|<n><d3>.<d>.<d>.<d2>", "|version |build "),
    ("ssn", "<n><d2>-<n><d>-<d4>", "|ssn |social security number "),
    ("ssn", "<n><d2> <n><d> <d4>", "ssn |social security number "),
    (None, "<d3> <d2> <d4>", "|rows "),
    (
        "iban",
        "DE00<d18>|DE00 <d4> <d4> <d4> <d4> <d2>|FR00<d23>|ES00<d20>",
        "|iban |account ",
    ),
    (None, "XK<d14>|AB<d2><u12>|RF<d2> <d4> <d4> <d4>", "|part |serial "),
    ("secret", "AKIA<u16>|ghp_<m36>|sk-<m32>|AIza<m35>", "|key |use "),
    (
        "secret",
        "<h18>|<h32>|<h40>|<m12>|<m24>|<l6><d3>",
        'password=|token = "|api_key: |secret=',
    ),
    ("secret", "<m32>|<h40>", "bearer |my key is "),
    (
        None,
        "<h32>|<h40>|<h64>|<h8>-<h4>-<h4>-<h4>-<h12>",
        "|commit |sha256: |checksum ",
    ),
    (None, "<l5>_<l7>_<l4>_<l6>|<l6>-<l4>-<l7>-20<d2>|<l21><d>", "|see |def "),
    (None, "required|********|${<l8>}|<l4>.<l5>()|<l8>", "password: |token = |secret="),
)
FILLER_WORDS = "the of and to in is for with that from was on as by it der und die le et de la el y".split()


def generate_synthetic_examples(
    count: int = 6000, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield sentences with their PII spans. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    for _ in range(count):
        kind, templates, prefixes = rng.choice(PATTERNS)
        value = _with_check_digits(
            kind, _fill_template(rng.choice(templates.split("|")), rng)
        )
        prefix = _fill_template(rng.choice(prefixes.split("|")), rng)
        before = (
            "".join(f"{word} " for word in rng.sample(FILLER_WORDS, rng.randrange(8)))
            + prefix
        )
        after = '"' * prefix.endswith('"') + rng.choice([" ", ". ", ", ", "\n"])
        text = (
            before
            + value
            + after
            + " ".join(rng.sample(FILLER_WORDS, rng.randrange(6)))
        )
        yield text, [Span(kind, len(before), len(before) + len(value))] if kind else []


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        return "".join(rng.choices(ALPHABETS[match[1]], k=int(match[2] or 1)))

    return re.sub(r"<([a-z])([0-9]*)>", expand_placeholder, template)


def _with_check_digits(kind: str | None, value: str) -> str:
    if kind == "card":
        return f"{value[:-1]}{-luhn_remainder(extract_digits(value[:-1] + '0')) % 10}"
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    return value
