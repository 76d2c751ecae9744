"""Test PII detection and redaction. All identifiers are synthetic or published examples."""

import random
import re

import pytest

from fareloom.llm.pii import find_personal_data, find_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, check_and_collect, documents, sort_rows

CARD_NUMBER = "4111 1111 1111 1111"


def is_luhn_valid(digits):
    weighted_digits = (
        "0246813579"[int(digit)] if i % 2 else digit
        for i, digit in enumerate(digits[::-1])
    )
    return sum(map(int, weighted_digits)) % 10 == 0


def reference_base_spans(text):
    """Return the expected base spans using simple, unoptimized regexes."""
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda span, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda span, _: max(map(int, span.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, digits: 16 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 8 <= len(digits) <= 15),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def test_base_spans_match_reference_regexes():
    rng, seen_kinds = random.Random(4), set()
    parts = [
        *"a_@@..+- (é🚕",
        "b.c",
        "1",
        "25",
        "256",
        "007",
        "1.2",
        "+44 20",
        "7946",
        CARD_NUMBER,
    ]
    for _ in range(5_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 16)))
        base_spans = [span[:3] for span in find_spans(text) if span.base]
        assert base_spans == reference_base_spans(text), text
        seen_kinds.update(kind for kind, _, _ in base_spans)
    assert len(seen_kinds) == 4


@pytest.mark.parametrize(
    ("text", "kinds"),
    [
        ("GB82 WEST 1234 5698 7654 32", ["iban"]),
        ("DE89370400440532013000", ["iban"]),
        ("GB83 WEST 1234 5698 7654 32", []),
        ("amex 378282246310005", ["card"]),
        ("amex 378282246310006", []),
        ("378282246310005", []),
        (f"{CARD_NUMBER} {CARD_NUMBER}", ["card", "card"]),
        ("SSN: 123-45-6789", ["ssn"]),
        ("part 123-45-6789", []),
        ("call (202) 555-0143", ["phone"]),
        ("call about order (202) 555-0143", []),
        ("call +1 (202) 555-0143", ["phone"]),
        ("2001:db8::8a2e:370:7334", ["ip"]),
        ("at 12:30:45, a[1::2]", []),
    ],
)
def test_validates_additional_spans_by_checksum_and_context(text, kinds):
    assert [span.kind for span in find_spans(text)] == kinds


def test_context_adjusts_score_without_dropping_base_span():
    scores = [
        find_spans(f"{word} 192.0.2.1")[0].score
        for word in ("version", "the", "client")
    ]
    assert scores == [0.25, 0.6, 0.95]


def test_redacts_pii_across_entire_document(session):
    padding = "a" * 300_000 + " " + "7" * 300_000
    rows = [
        (None, f"{padding} 🚕 kim@example.org, {CARD_NUMBER}."),
        *[(1, "a@192.0.2.1")] * 2,
    ]
    rows += [(2, text) for text in EDGE_CASE_TEXTS]
    expected = [(None, f"{padding} 🚕 [EMAIL], [CARD]."), *[(1, "[EMAIL]")] * 2]
    expected += [(2, text or "") for text in EDGE_CASE_TEXTS]
    redacted_df = find_personal_data(documents(session, rows))
    assert check_and_collect(redacted_df, "doc_id", "redacted_text") == sort_rows(
        expected
    )


def test_empty_input(session):
    assert find_personal_data(documents(session, [])).collect() == []
