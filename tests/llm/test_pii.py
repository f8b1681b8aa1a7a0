"""Tests for anchor-based PII detection against full-text regex scans.

All addresses, numbers and secrets are synthetic.
"""

import random
import re
from hashlib import sha256

import pytest

from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, collect_sorted
from tillhouse.llm import queries
from tillhouse.llm.pii import BASIC_KINDS, PiiScanner, detect_pii, mask_pii


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    luhn_terms = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return (
        16 <= len(extract_digits(text)) <= 19
        and sum(n - 9 * (n > 9) for n in luhn_terms) % 10 == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_basic_kinds_match_full_text_regex_scan():
    rng = random.Random(5)
    scanner = PiiScanner()
    seen_kinds = set()
    fragments = [
        "@",
        ".",
        "a",
        "b.c",
        "İ",
        "🎁",
        " ",
        "-",
        "+",
        "(",
        "1.",
        "0255.",
        "256",
        "7",
        "::",
    ]
    fragments += ["4111 1111 1111 1111", "555-0100", "tel:"]
    for _ in range(5_000):
        text = "".join(rng.choices(fragments, k=25))
        actual = [span for span in scanner.spans(text) if span[0] in BASIC_KINDS]
        assert actual == reference_spans(text), text
        seen_kinds.update(kind for kind, *_ in actual)
    assert seen_kinds == set(BASIC_KINDS)


@pytest.mark.parametrize(
    ("text", "masked"),
    [
        ("Write to jo [at] example [dot] org.", "Write to <MAILBOX>."),
        ("at 2001:db8::8a2e:370, not std::vector", "at <IPV6>, not std::vector"),
        ("Phone: (020) 555-0100 today", "Phone: <TELEPHONE> today"),
        ("at 12 Made Up Street, on the road", "at <ADDRESS>, on the road"),
        ("Account no. 0012-3456 of 1999", "Account no. <ACCOUNT> of 1999"),
        ("IBAN: GB82 WEST 1234 5698 7654 32.", "IBAN: <IBAN>."),
        ("SSN 123-45-6789", "SSN <SSN>"),
        ('token = "0000aaaa1111"', 'token = "<SECRET>"'),
        ("ftp://jo:made-up@localhost/", "ftp://<SECRET>@localhost/"),
        ("4111111111111111 4111111111111111", "<ACCOUNT> <ACCOUNT>"),
        ("jo@192.0.2.1 and +1 555 010 0100", "<EMAIL> and <PHONE>"),
        ("+1 (555) 010-0100 192.0.2.1", "<TELEPHONE> <IP>"),
        ("IBAN: GB83 WEST 1234 5698 7654 32", None),
        ("hotel 5550100; the secret: patience; 1.2.3.400", None),
    ],
)
def test_masking_uses_context_keywords_and_validation(text, masked):
    assert PiiScanner().masked(text) == (masked or text)


@pytest.mark.parametrize(
    "unit", ["@", "a@", "1", "1.", "+", "::", "://", " road", "token="]
)
def test_scans_repeated_anchors_in_linear_time(unit):
    assert {kind for kind, *_ in PiiScanner().spans(unit * 60_000)} <= {"ip"}


def test_edge_case_texts_are_unchanged(spark):
    docs = make_documents_df(spark, EDGE_CASE_TEXTS, "spans")
    assert [row.text for row in collect_sorted(mask_pii(docs))] == EDGE_CASE_TEXTS
    assert [row.spans for row in detect_pii(docs).collect()] == [[]] * len(
        EDGE_CASE_TEXTS
    )
    assert detect_pii(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_digests_match_reference(spark, corpus_dir, corpus):
    actual = {row.doc_id: row for row in queries.pii_spans(spark, corpus_dir).collect()}
    for doc_id, text in zip(corpus.doc_id, corpus.text, strict=True):
        spans = reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in BASIC_KINDS]
        assert actual[doc_id][1:6] == (
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
        )
        assert actual[doc_id].spans.startswith(serialized_spans)
