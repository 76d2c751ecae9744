"""PII detection and redaction.

A regular expression matches candidate spans, a validator such as a checksum confirms them, and
context keywords adjust the confidence score. Every pattern runs in time linear in the text length.
"""

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from fareloom.llm.workers import add_computed_columns

CONTEXT_CHARACTERS = 48
CONTEXT_WEIGHT = 0.35

# Context keywords for each PII type, in English, German, French and Spanish.
_EMAIL_WORDS = frozenset("email mail contact kontakt courriel correo".split())
_IP_WORDS = frozenset(
    "ip ipv4 ipv6 host client login address adresse dirección".split()
)
_CARD_WORDS = frozenset(
    "card credit debit visa mastercard amex kreditkarte carte tarjeta".split()
)
_PHONE_WORDS = frozenset(
    "phone tel call mobile cell fax telefon téléphone teléfono".split()
)
_BANK_WORDS = frozenset("iban bank account transfer konto compte cuenta".split())
_SSN_WORDS = frozenset("ssn social security taxpayer".split())
# Context keywords that suggest a non-personal identifier and lower the score.
_NON_PII_WORDS = frozenset(
    "version build isbn sku serial order invoice tracking".split()
)

_WORD = regex.compile(r"\w+")
_SCHEMA = (
    "pii_spans array<struct<kind: string, start: long, end: long, score: double, base: boolean>>,"
    " redacted_text string"
)


class Span(NamedTuple):
    """A PII match covering the code point range ``[start, end)``."""

    kind: str
    start: int
    end: int
    score: float
    base: bool


@dataclass(frozen=True)
class Recognizer:
    """A detection rule for one PII type. ``base`` recognizers bypass the score threshold."""

    kind: str
    pattern: regex.Pattern
    is_valid: Callable[[str], bool]
    score: float
    context: frozenset[str]
    base: bool = False

    def find(self, text: str) -> Iterator[Span]:
        """Yield leftmost non-overlapping matches. Invalid matches are skipped, not rescanned."""
        for match in self.pattern.finditer(text):
            if self.is_valid(match[0]):
                start, end = match.span()
                yield Span(
                    self.kind, start, end, self._score(text, start, end), self.base
                )

    def _score(self, text: str, start: int, end: int) -> float:
        left_context = text[max(start - CONTEXT_CHARACTERS, 0) : start]
        context_words = set(
            _WORD.findall(
                f"{left_context} {text[end : end + CONTEXT_CHARACTERS]}".lower()
            )
        )
        adjustment = bool(context_words & self.context) - bool(
            context_words & _NON_PII_WORDS
        )
        return round(min(max(self.score + CONTEXT_WEIGHT * adjustment, 0.0), 1.0), 2)


def _digits(span: str) -> list[int]:
    return [int(character) for character in span if character.isdigit()]


def passes_luhn(digits: Sequence[int]) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Return whether an IBAN passes the mod-97 checksum."""
    return (
        int("".join(str(int(symbol, 36)) for symbol in iban[4:] + iban[:4])) % 97 == 1
    )


def _is_card(span: str) -> bool:
    return 16 <= len(digits := _digits(span)) <= 19 and passes_luhn(digits)


def _is_short_card(span: str) -> bool:
    return (
        span[0] in "34"
        and 13 <= len(digits := _digits(span)) <= 15
        and passes_luhn(digits)
    )


def _is_iban(span: str) -> bool:
    return 15 <= len(iban := span.replace(" ", "")) <= 34 and passes_mod_97(iban)


def _is_ipv4(span: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in span.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(span: str) -> bool:
    try:
        ipaddress.IPv6Address(span)
    except ValueError:
        return False
    # A match with fewer than three groups is more likely a slice or scope operator in source code.
    return bool(_digits(span)) and sum(map(bool, span.split(":"))) >= 3


def _is_phone(span: str) -> bool:
    return 8 <= len(_digits(span)) <= 15


def _is_ssn(span: str) -> bool:
    area, group, serial = map(int, span.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


# The leading assertions in the first two patterns do not affect what matches. They prevent
# quadratic rescanning of long character runs.
_EMAIL = regex.compile(
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
_IPV4 = regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGIT_RUN = regex.compile(r"[0-9](?:[ -]?[0-9]++)++")
_PHONE = regex.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CARD_IN_RUN = regex.compile(r"\b[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}\b")
_LOCAL_PHONE = regex.compile(
    r"(?<![\w+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b"
)
_IPV6 = regex.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])")
_IBAN = regex.compile(
    r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b"
)
_SSN = regex.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])")

RECOGNIZERS = (
    Recognizer("email", _EMAIL, bool, 0.9, _EMAIL_WORDS, base=True),
    Recognizer("ip", _IPV4, _is_ipv4, 0.6, _IP_WORDS, base=True),
    Recognizer("card", _DIGIT_RUN, _is_card, 0.8, _CARD_WORDS, base=True),
    Recognizer("phone", _PHONE, _is_phone, 0.7, _PHONE_WORDS, base=True),
    Recognizer("iban", _IBAN, _is_iban, 0.9, _BANK_WORDS),
    Recognizer("ip", _IPV6, _is_ipv6, 0.6, _IP_WORDS),
    Recognizer("card", _CARD_IN_RUN, _is_card, 0.6, _CARD_WORDS),
    Recognizer("card", _DIGIT_RUN, _is_short_card, 0.4, _CARD_WORDS),
    Recognizer("phone", _LOCAL_PHONE, _is_phone, 0.4, _PHONE_WORDS),
    Recognizer("ssn", _SSN, _is_ssn, 0.4, _SSN_WORDS),
)
KINDS = tuple(dict.fromkeys(recognizer.kind for recognizer in RECOGNIZERS))

# Every valid span contains one of these characters, so texts without any can be skipped.
_PREFILTER_PATTERN = "[0-9@]"


def find_personal_data(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add ``pii_spans``, sorted by kind and start, and ``redacted_text`` with those spans masked.

    Email addresses, IPv4 addresses, 16- to 19-digit cards and international phone numbers are base
    spans: they are always reported and may overlap. Other spans are reported if they score at least
    ``min_score`` and are not fully covered by earlier matches. Null text yields no spans and an
    empty ``redacted_text``. Rows are scanned independently, regardless of ids or duplicates.
    Long texts are not truncated. Other columns are preserved, and empty input gives empty output.
    """

    def scan_batch(texts: pa.Array) -> tuple[list, list]:
        candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
        texts = texts.to_pylist()
        spans = [
            find_spans(text, min_score) if is_candidate else []
            for text, is_candidate in zip(texts, candidate_mask)
        ]
        return spans, list(map(redact, texts, spans))

    return add_computed_columns(docs, scan_batch, _SCHEMA)


def find_spans(text: str, min_score: float = 0.5) -> list[Span]:
    """Return the PII spans in a text, sorted by kind and start offset."""
    spans, covered = [], bytearray(len(text))
    for recognizer in RECOGNIZERS:
        for span in recognizer.find(text):
            if span.base or (
                span.score >= min_score and not all(covered[span.start : span.end])
            ):
                spans.append(span)
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
    return sorted(spans, key=lambda span: (KINDS.index(span.kind), span.start))


def redact(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with a tag such as ``[EMAIL]``. Overlapping spans share the first tag."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
