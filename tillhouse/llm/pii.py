"""PII detection and masking by anchor expansion.

A single Aho-Corasick pass finds the anchors in a text: at-signs, URL schemes, digits and keywords.
Parsers run only at those anchors, to determine the span boundaries and validate the match.
"""

from functools import cached_property
from string import digits

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillhouse.llm import pii_parsers as parsers
from tillhouse.llm.columns import make_elementwise_udf, sanitize_text
from tillhouse.llm.pii_parsers import Parser, Span, make_keyword_parser

# Basic kinds are identified by format alone; extended kinds need a keyword or further checks.
BASIC_KINDS = ("email", "ip", "card", "phone")
EXTENDED_KINDS = (
    "mailbox",
    "ipv6",
    "telephone",
    "address",
    "account",
    "iban",
    "ssn",
    "secret",
)
KINDS = BASIC_KINDS + EXTENDED_KINDS
SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"

STREET_SUFFIXES = (" street", " avenue", " road", " boulevard", " lane", " drive")
SECRET_KEYWORDS = (
    "password",
    "passwd",
    "secret",
    "token",
    "api_key",
    "apikey",
    "access_key",
)

# Each parser paired with the lowercase anchors that trigger it.
PARSER_ANCHORS: tuple[tuple[Parser, tuple[str, ...]], ...] = (
    (parsers.email, ("@",)),
    (parsers.spelled_email, ("[at]", "(at)")),
    (parsers.ipv4, tuple("." + digit for digit in digits)),
    (parsers.ipv6, ("::",)),
    (parsers.card, tuple(digits)),
    (parsers.phone, ("+",)),
    (parsers.url_login, ("://",)),
    (parsers.street_address, STREET_SUFFIXES),
    (
        make_keyword_parser("telephone", parsers.LOCAL_PHONE),
        ("tel", "telephone", "phone", "mobile", "fax"),
    ),
    (make_keyword_parser("account", parsers.ACCOUNT), ("account", "acct")),
    (make_keyword_parser("iban", parsers.IBAN, parsers.passes_mod_97), ("iban",)),
    (make_keyword_parser("ssn", parsers.SSN), ("ssn", "social security")),
    (make_keyword_parser("secret", parsers.SECRET), SECRET_KEYWORDS),
)


def detect_pii(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add `spans`, with the `kind`, `start` and `end` of every PII match in each row's full text.

    Offsets are in code points and ends are exclusive. Spans are sorted in `KINDS` order, then by
    start, and spans of different kinds can overlap. Null and empty texts have no spans.
    """
    return documents.withColumn(
        "spans",
        make_elementwise_udf(PiiScanner().spans, SPANS_SCHEMA)(sanitize_text(text_col)),
    )


def mask_pii(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace all PII in `text_col` with tags such as `<EMAIL>`. No rows are dropped.

    Overlapping spans are merged under the first span's tag. Null texts stay null.
    """
    masked = make_elementwise_udf(PiiScanner().masked, "string")(
        sanitize_text(text_col)
    )
    return documents.withColumn(text_col, when(col(text_col).isNotNull(), masked))


class PiiScanner:
    """Scans text for PII using an anchor automaton that is built lazily in each task."""

    def spans(self, text: str) -> list[Span]:
        """Return all valid PII spans in the text."""
        # Unlike `str.lower`, this preserves character offsets.
        lowercased = text.encode("ascii", "replace").lower().decode()
        min_starts = [0] * len(PARSER_ANCHORS)
        all_spans = []
        for last_pos, (index, length) in self._automaton.iter(lowercased):
            if (start := last_pos + 1 - length) >= min_starts[index]:
                min_starts[index], spans = PARSER_ANCHORS[index][0](
                    text, start, last_pos + 1, min_starts[index]
                )
                all_spans += spans
        return sorted(set(all_spans), key=lambda span: (KINDS.index(span[0]), span[1:]))

    def masked(self, text: str) -> str:
        """Return the text with each PII span replaced by its tag."""
        parts, cursor = [], 0
        for kind, start, end in sorted(self.spans(text), key=lambda span: span[1]):
            if start >= cursor:
                parts += [text[cursor:start], f"<{kind.upper()}>"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for index, (_, anchors) in enumerate(PARSER_ANCHORS):
            for anchor in anchors:
                automaton.add_word(anchor, (index, len(anchor)))
        automaton.make_automaton()
        return automaton
