"""PII detection and redaction using pattern matching, validation and context-based scoring.

Each document is scanned within its partition in linear time, so no shuffle is needed.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedgauge.llm.batches import make_text_udf

CONTEXT_CHARS = 40
_CUE_BONUS, _DOUBT_PENALTY = 0.3, 0.2
# Context words suggesting that a number or address is not personal data.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build dummy example invoice isbn order sample serial sku version".split()
)

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_CONTEXT_WORD = re.compile(r"[^\W\d_]+")
_RESULT_SCHEMA = "spans array<struct<kind: string, start: long, end: long, score: double>>, redacted string"

CandidateFinder = Callable[[str], Iterator[tuple[int, int]]]


class Recognizer(NamedTuple):
    """A recognizer for one PII type. ``score`` is a validated span's base score, before context adjustments."""

    kind: str
    propose: CandidateFinder
    confirm: Callable[[str], bool]
    score: float
    cues: str


def _digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    """Return whether a payment card number has a valid Luhn checksum."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod97(account: str) -> bool:
    """Return whether an IBAN has a valid length and mod-97 checksum."""
    compact = account.replace(" ", "")
    return (
        15 <= len(compact) <= 34
        and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_card(value: str) -> bool:
    digits = _digits(value)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_phone(value: str) -> bool:
    return 10 <= len(_digits(value)) <= 15


def _is_ssn(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _matches(pattern: str) -> CandidateFinder:
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Match the domain first, then scan backwards for the local part, to avoid quadratic time on long words."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start()


def _find_iban_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield IBAN candidates, trimming groups while the checksum fails, as a trailing uppercase word can match too."""
    position = 0
    while match := _IBAN.search(text, position):
        account = match[0]
        while " " in account and not passes_mod97(account):
            account = account.rpartition(" ")[0]
        position = match.start() + len(account)
        yield match.start(), position


_PHONE_CONTEXT_WORDS = (
    "call cell fax mobile phone tel telefon telephone téléphone teléfono"
)
# At the default threshold, base scores of 0.7 or more are always reported, and 0.3 only with a context word nearby.
RECOGNIZERS = (
    Recognizer(
        "email",
        _find_email_spans,
        bool,
        0.8,
        "contact correo courriel email mail write",
    ),
    Recognizer(
        "ip",
        _matches(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
        _is_ip,
        0.7,
        "address client host ip login server",
    ),
    Recognizer(
        "card",
        _matches(r"[0-9](?:[ -]?[0-9])+"),
        _is_card,
        0.7,
        "card carte credit debit karte tarjeta visa",
    ),
    Recognizer(
        "phone",
        _matches(r"\+[0-9][ ().0-9-]+[0-9]"),
        _is_phone,
        0.7,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        _find_iban_spans,
        passes_mod97,
        0.8,
        "account bank compte cuenta iban konto transfer",
    ),
    Recognizer(
        "ssn",
        _matches(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        _is_ssn,
        0.3,
        "security social ssn",
    ),
    Recognizer(
        "local_phone",
        _matches(
            r"(?<![\w+-])(?<![0-9][ .])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])"
        ),
        _is_phone,
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
)


def _score(recognizer: Recognizer, text: str, start: int, end: int) -> float:
    context = f"{text[max(start - CONTEXT_CHARS, 0) : start]} {text[end : end + CONTEXT_CHARS]}"
    words = set(_CONTEXT_WORD.findall(context.lower()))
    has_cue = not words.isdisjoint(recognizer.cues.split())
    has_negative = not words.isdisjoint(_NEGATIVE_CONTEXT_WORDS)
    return round(
        min(
            recognizer.score + _CUE_BONUS * has_cue - _DOUBT_PENALTY * has_negative, 1.0
        ),
        2,
    )


def _spans(text: str, min_score: float) -> list[tuple[str, int, int, float]]:
    valid_spans = (
        (recognizer.kind, start, end, _score(recognizer, text, start, end))
        for recognizer in RECOGNIZERS
        for start, end in recognizer.propose(text)
        if recognizer.confirm(text[start:end])
    )
    return sorted(
        (span for span in valid_spans if span[3] >= min_score), key=lambda span: span[1]
    )


def _redact(text: str, spans: list[tuple[str, int, int, float]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _scan(min_score: float, texts: pa.Array) -> dict[str, list]:
    candidate_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    texts = texts.to_pylist()
    spans = [
        _spans(text, min_score) if is_candidate else []
        for text, is_candidate in zip(texts, candidate_mask)
    ]
    return {"spans": spans, "redacted": list(map(_redact, texts, spans))}


def find_pii(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Return each document's PII ``spans`` scoring at least ``min_score``, and its ``redacted`` text.

    Offsets are in code points, with exclusive ends. Matches of the same kind are leftmost and non-overlapping;
    a match that fails validation is dropped entirely. Spans are sorted by start, then by ``RECOGNIZERS`` order,
    and overlapping spans share the first span's placeholder. Null text is treated as empty.
    """
    scan_udf = make_text_udf(partial(_scan, min_score), _RESULT_SCHEMA)
    return docs.select("doc_id", scan_udf("text").alias("found")).select(
        "doc_id", "found.*"
    )
