"""Parsers that expand an anchor match into a validated PII span.

Each parser takes the text, the anchor's start and end, and `min_start`, the end of its previous
match. It returns the offset it consumed up to and the valid spans found, as (kind, start, end).
"""

import ipaddress
import re
from collections.abc import Callable, Container
from string import ascii_letters, digits

Span = tuple[str, int, int]
ParseResult = tuple[int, list[Span]]
Parser = Callable[[str, int, int, int], ParseResult]

EMAIL_LOCAL_PART_CHARS = frozenset(ascii_letters + digits + "._%+-")
IPV6_CHARS = frozenset(digits + "abcdefABCDEF:")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
OBFUSCATED_DOMAIN = re.compile(
    r"(?ai) ?[a-z0-9-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[a-z0-9-]++)++"
)
IPV4 = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
IPV6 = re.compile(r"[0-9A-Fa-f:]{2,38}[0-9A-Fa-f]\b")
OCTET = re.compile(r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})")
DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])++")
CARD_NUMBER = re.compile(
    r"(?a)(?<!\d)(?:\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}|\d{13,19})(?!\d)"
)
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
PHONE_DIGITS = range(8, 16)
PHONE_PREFIX = re.compile(r"\+(?:[ ().-]*+[0-9]){8,15}(?=\.? )")
URL_CREDENTIALS = re.compile(r"([^\s/?#@:]*+:[^\s/?#@]++)@")
STREET_ADDRESS = re.compile(r"\b[0-9]{1,5}[A-Za-z]?,?(?: [A-Z][\w.'-]*){1,4}\Z")
STREET_LOOKBACK_CHARS = 80

# The separator between a keyword and its value, as in `account no.: `, then the value patterns.
KEYWORD_SEPARATOR = r"(?ai)(?: ?(?:number|no\b\.?|nr\b\.?|#))?(?: is)?[\"' :=]{1,5}"
ACCOUNT = re.compile(KEYWORD_SEPARATOR + r"([0-9](?:[ -]?[0-9]){5,}+)\b")
IBAN = re.compile(
    KEYWORD_SEPARATOR + r"((?-i:[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}))\b"
)
LOCAL_PHONE = re.compile(KEYWORD_SEPARATOR + r"(\(?[0-9](?:[ ().-]{0,2}[0-9]){6,14})\b")
SSN = re.compile(
    KEYWORD_SEPARATOR
    + r"((?!000|666|9)[0-9]{3}[ -]?(?!00)[0-9]{2}[ -]?(?!0000)[0-9]{4})\b"
)
SECRET = re.compile(r"[\"']? ?[:=] ?[\"']?((?=[^\s\"']{0,64}[0-9])[^\s\"',;]{6,})")


def email(text: str, start: int, end: int, min_start: int) -> ParseResult:
    """Parse an email address from the local part and dotted domain around an at-sign."""
    span_start = _find_run_start(text, start, min_start, EMAIL_LOCAL_PART_CHARS)
    domain = DOMAIN.match(text, end)
    if span_start == start or not domain:
        return min_start, []
    return domain.end(), [("email", span_start, domain.end())]


def spelled_email(text: str, start: int, end: int, min_start: int) -> ParseResult:
    """Parse an email address obfuscated with `[at]` or `(at)` to evade scrapers."""
    start -= text.endswith(" ", min_start, start)
    span_start = _find_run_start(text, start, min_start, EMAIL_LOCAL_PART_CHARS)
    domain = OBFUSCATED_DOMAIN.match(text, end)
    if span_start == start or not domain:
        return min_start, []
    return domain.end(), [("mailbox", span_start, domain.end())]


def ipv4(text: str, start: int, end: int, min_start: int) -> ParseResult:
    """Parse an IPv4 address (four octets, each at most 255), anchored on a dot before a digit."""
    if not (match := IPV4.match(text, _find_run_start(text, start, min_start, digits))):
        return min_start, []
    return _validate_match("ip", match, all(map(OCTET.fullmatch, match[0].split("."))))


def ipv6(text: str, start: int, end: int, min_start: int) -> ParseResult:
    """Parse a compressed IPv6 address at `::`, using its digit count to rule out source code."""
    span_start = _find_run_start(text, start, min_start, IPV6_CHARS)
    match = IPV6.match(text, span_start)
    if not match or text[span_start - 1 : span_start].isalnum():
        return end, []
    try:
        ipaddress.IPv6Address(match[0])
    except ValueError:
        return match.end(), []
    return _validate_match("ipv6", match, len(_extract_digits(match[0])) > 2)


def card(text: str, start: int, end: int, min_start: int) -> ParseResult:
    """Parse a card number at a digit: a full run of 16 to 19 digits that passes the Luhn check.

    Any other run is searched for shorter card numbers and for those adjacent to other numbers.
    """
    if not (run := DIGIT_RUN.match(text, start)):
        return end, []
    if 16 <= len(_extract_digits(run[0])) <= 19 and passes_luhn(run[0]):
        return run.end(), [("card", *run.span())]
    candidates = CARD_NUMBER.finditer(text, *run.span())
    cards = (
        match
        for match in candidates
        if match[0][0] in "23456" and passes_luhn(match[0])
    )
    return run.end(), [("account", *match.span()) for match in cards]


def phone(text: str, start: int, end: int, min_start: int) -> ParseResult:
    """Parse an international phone number of 8 to 15 digits, anchored on a plus sign.

    A match that extends into other numbers is truncated at the last space that leaves it valid.
    """
    if not (match := PHONE.match(text, start)):
        return end, []
    if len(_extract_digits(match[0])) in PHONE_DIGITS:
        return match.end(), [("phone", *match.span())]
    prefix = PHONE_PREFIX.match(match[0])
    return match.end(), [("telephone", start, start + prefix.end())] if prefix else []


def url_login(text: str, start: int, end: int, min_start: int) -> ParseResult:
    """Parse the `user:password` credentials between a URL's scheme and host."""
    match = URL_CREDENTIALS.match(text, end)
    return (match.end(), [("secret", *match.span(1))]) if match else (end, [])


def street_address(text: str, start: int, end: int, min_start: int) -> ParseResult:
    """Parse the house number and capitalised street name before a suffix such as ` street`."""
    if text[end : end + 1].isalnum():
        return min_start, []
    match = STREET_ADDRESS.search(
        text, max(min_start, start - STREET_LOOKBACK_CHARS), start
    )
    return (end, [("address", match.start(), end)]) if match else (min_start, [])


def make_keyword_parser(
    kind: str, pattern: re.Pattern, is_valid: Callable[[str], bool] = bool
) -> Parser:
    """Build a parser for the value that follows a keyword."""

    def parse(text: str, start: int, end: int, min_start: int) -> ParseResult:
        match = not text[start - 1 : start].isalpha() and pattern.match(text, end)
        if not match or not is_valid(match[1]):
            return min_start, []
        return match.end(), [(kind, *match.span(1))]

    return parse


def passes_luhn(number: str) -> bool:
    """Return whether `number` ends in a valid Luhn check digit."""
    values = [int(digit) for digit in reversed(_extract_digits(number))]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Return whether an IBAN has valid check digits."""
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _find_run_start(
    text: str, position: int, min_start: int, chars: Container[str]
) -> int:
    while position > min_start and text[position - 1] in chars:
        position -= 1
    return position


def _validate_match(kind: str, match: re.Match, is_valid: bool) -> ParseResult:
    """Emit the span if valid. Invalid matches are consumed too, so no part of them is rescanned."""
    return match.end(), [(kind, *match.span())] if is_valid else []


def _extract_digits(text: str) -> list[str]:
    return [char for char in text if char in digits]
