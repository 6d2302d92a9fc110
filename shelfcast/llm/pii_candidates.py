"""PII candidate generation with strict and loose patterns, and span feature extraction."""

import ipaddress
import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")
CONTEXT_CHARACTERS = 32
# Context keywords that indicate each kind of PII, and keywords that indicate false positives.
CUES = {
    "email": r"mail|contact|write|reach",
    "ip": r"\bip|address|host|client|login",
    "card": r"card|visa|amex|pay|karte|carte|tarjeta",
    "phone": r"phone|\bt[eé]l|call|mobile|fax|cell",
    "ssn": r"ssn|social|taxpayer",
    "iban": r"iban|account|bank|transfer|konto",
    "secret": r"pass|pwd|token|secret|key|bearer|auth",
}
NON_PII_CUES = r"order|invoice|isbn|version|serial|\bpart|commit|sha|md5|checksum|ticket|total|date"
CUE_PATTERNS = {kind: regex.compile(words) for kind, words in CUES.items()}
NON_PII_PATTERN = regex.compile(NON_PII_CUES)
# Prefixes of well-known access key formats.
KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)


@dataclass(frozen=True, order=True)
class Span:
    """A range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class CandidateGenerator:
    """Proposes the matches of `pattern`, or of its `value` group, in texts that match `trigger`.

    Triggers are tested on whole batches. A match that passes `certain` skips model scoring.
    """

    kind: str
    trigger: str
    pattern: "regex.Pattern"
    certain: Callable[[str], bool] | None = None


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if "0" <= character <= "9"]


def luhn_remainder(digits: list[int]) -> int:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10


def iban_remainder(value: str) -> int:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def _is_email(value: str) -> bool:
    return "@" in value


def _is_card(value: str) -> bool:
    digits = extract_digits(value)
    return 12 <= len(digits) <= 19 and luhn_remainder(digits) == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(extract_digits(value)) <= 15


def _is_ip(value: str) -> bool:
    if ":" not in value:
        octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
        return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def _is_ssn(value: str) -> bool:
    area = value[:3]
    group = value[4:6]
    serial = value[7:]
    return (
        area not in ("000", "666")
        and area < "900"
        and group != "00"
        and serial != "0000"
    )


FORMAT_VALIDATORS = {
    "email": lambda value: value.lower().endswith(
        ("com", "org", "net", "edu", "de", "fr", "es")
    ),
    "ip": _is_ip,
    "card": _is_card,
    "phone": _is_phone,
    "ssn": _is_ssn,
    "iban": lambda value: iban_remainder(value) == 1,
    "secret": lambda value: value.startswith(KEY_PREFIXES),
}

_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]"
_AT = r"(?: ?[\[(]at[\])] ?| at )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
_SECRET_NAME = r"(?i)(?:password|passwd|pwd|secret|token|api[_-]?key)[\x22']? ?[=:]"
# The first two patterns' lookbehinds don't affect matches. They keep matching linear on long runs.
GENERATORS = tuple(
    CandidateGenerator(kind, trigger, regex.compile(pattern), *validator)
    for kind, trigger, pattern, *validator in (
        (
            "email",
            "@",
            rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}+)+",
            _is_email,
        ),
        ("ip", r"\.[0-9]+\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
        ("card", "(?:[0-9][ -]?){12}", "[0-9](?:[ -]?[0-9]){11,}", _is_card),
        ("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
        (
            "email",
            r"(?i)[\[(]at[\])]| dot ",
            rf"(?i)(?<!{_LOCAL}){_LOCAL}++{_AT}{_LABEL}++(?:{_DOT}{_LABEL}+)+",
        ),
        (
            "ip",
            ":[0-9A-Fa-f]*:",
            r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        ),
        ("card", "(?:[0-9][ .-]?){12}", r"\b[0-9]{4}(?:[ .-]?[0-9]{4}){3}\b"),
        (
            "phone",
            "(?:[0-9][ ()./-]*){7}",
            r"(?<![\w+(])(?:\+[0-9]{1,3} ?)?\(?[0-9]{2,5}\)?(?:[ ./-]?[0-9]{2,4}){2,4}(?!\w)",
        ),
        ("ssn", "[0-9]{3}[ -][0-9]{2}[ -]", r"\b[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}\b"),
        (
            "iban",
            "[A-Z]{2}[0-9]{2}",
            r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        ),
        (
            "secret",
            _SECRET_NAME,
            rf"{_SECRET_NAME} ?[\x22']?(?P<value>[^\s\x22',;]{{5,}}[^\s\x22',;.])",
        ),
        (
            "secret",
            "[0-9_][A-Za-z0-9_-]{9}|[A-Za-z0-9_-]{9}[0-9_]|A[KS]IA",
            r"(?<![\w-])(?=[A-Za-z-]*+[0-9_]|A[KS]IA)[A-Za-z0-9_-]{20,}+(?!\w)",
        ),
    )
)
# Prefilter: any text that matches a generator's trigger also matches this pattern.
ANY_TRIGGER = r"[0-9@=:_]|A[KS]IA|(?i:[\[(]at[\])]| dot )"


def propose(texts: pa.Array) -> list[tuple[int, str, dict[Span, bool]]]:
    """Return `(index, text, {span: is_certain})` for each text with candidates."""
    indices = _find_matching_indices(texts, ANY_TRIGGER)
    texts = texts.take(indices)
    contents = texts.to_pylist()
    candidates = [{} for _ in indices]
    for generator in GENERATORS:
        group = generator.pattern.groupindex.get("value", 0)
        for row in _find_matching_indices(texts, generator.trigger):
            for match in generator.pattern.finditer(contents[row]):
                is_certain = generator.certain is not None and generator.certain(
                    match[group]
                )
                candidates[row].setdefault(
                    Span(generator.kind, *match.span(group)), is_certain
                )
    return [entry for entry in zip(indices.tolist(), contents, candidates) if entry[2]]


def extract_span_features(text: str, span: Span) -> list[float]:
    """Return a feature vector describing a candidate's kind, format and context."""
    value = text[span.start : span.end]
    before = text[max(span.start - CONTEXT_CHARACTERS, 0) : span.start].lower()
    after = text[span.end : span.end + CONTEXT_CHARACTERS].lower()
    char_counts = Counter(value)
    char_classes = list(map(_character_class, value))
    group_lengths = [len(group) for group in regex.findall("[0-9]+", value)] or [0]
    return [
        *(span.kind == kind for kind in KINDS),
        len(value),
        FORMAT_VALIDATORS[span.kind](value),
        *(char_classes.count(class_id) / len(value) for class_id in range(1, 6)),
        sum(a != b for a, b in pairwise(char_classes)) / len(value),
        -sum(n / len(value) * math.log2(n / len(value)) for n in char_counts.values()),
        char_counts.keys() <= set("0123456789abcdef"),
        *(char_counts[separator] for separator in ".-_:"),
        char_counts["("] + char_counts["["],
        "dot" in value,
        value[0] == "0",
        *(len(group_lengths), sum(group_lengths), group_lengths[0], group_lengths[-1]),
        bool(CUE_PATTERNS[span.kind].search(before)),
        bool(NON_PII_PATTERN.search(before)),
        *(any(map(str.isdigit, context)) for context in (before[-2:], after[:2])),
        before.rstrip(" \"'").endswith(("=", ":")),
    ]


def _find_matching_indices(texts: pa.Array, pattern: str) -> np.ndarray:
    return np.flatnonzero(pc.match_substring_regex(texts, pattern).fill_null(False))


def _character_class(character: str) -> int:
    if character.isalpha():
        return 1 if character.islower() else 2
    return 3 if character.isdigit() else 4 if character.isspace() else 5
