"""Parsers that expand an anchor match into a PII span and validate it.

Each parser takes ASCII-lowercased text, the anchor's bounds, and ``floor``, the lowest offset at
which a span may start. It returns the consumed span, or None if nothing matches at the anchor.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable
from typing import NamedTuple


class CandidateSpan(NamedTuple):
    """A span matching a PII format. It is consumed, and not reparsed, even if validation fails."""

    start: int
    end: int
    is_valid: bool


class PiiKind(NamedTuple):
    """A PII type, with the literal anchors used to detect it and its parser."""

    name: str
    anchors: tuple[str, ...]
    parse: Callable[[str, int, int, int], CandidateSpan | None]


DIGITS = frozenset(string.digits)
EMAIL_LOCAL_PART_CHARS = frozenset(f"{string.ascii_lowercase}{string.digits}._%+-")
BRACKETS = {")": "(", "]": "[", "}": "{"}

DOMAIN = re.compile(r"[a-z0-9-]++(?:\.[a-z0-9-]++)++")
THREE_OCTETS = re.compile(r"(?:\.[0-9]++){3}")
GROUPED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIALLED_NUMBER = re.compile(r"\+?[0-9(][().0-9-]*[0-9]")
URL_BODY = re.compile(r"""[^\s<>"'`]++""")
URL_HOST = re.compile(
    r"(?:[^/@]*+@)?(?:\w[\w.-]*+|\[[0-9a-f:.]++\])(?::[0-9]{1,5})?(?:[/?#]|$)"
)
HANDLE = re.compile(r"[a-z_][a-z0-9_]{1,29}+(?![\w@(]|\.\w)")

# Patterns for the separator between a keyword and its value, and for the values themselves.
KEYWORD_SEPARATOR = r"""(?:[ _](?:number|no|id))?[ \t.:=#"']{1,6}(?:is )?"""
IBAN = re.compile(rf"{KEYWORD_SEPARATOR}([a-z]{{2}}[0-9]{{2}}(?: ?[a-z0-9]){{11,30}})")
ACCOUNT_NUMBER = re.compile(
    rf"{KEYWORD_SEPARATOR}([a-z]{{0,3}}[0-9](?:[ -]?[0-9])++)(?!\w)"
)
SOCIAL_SECURITY = re.compile(
    rf"{KEYWORD_SEPARATOR}([0-9]{{3}}[ -]?[0-9]{{2}}[ -]?[0-9]{{4}})(?![\w-])"
)
ASSIGNED_SECRET = re.compile(r"""["']?[ \t]{0,3}[:=][ \t]{0,3}["']?([^\s"',;]++)""")


def _scan_left(text: str, end: int, floor: int, allowed_chars: frozenset[str]) -> int:
    start = end
    while start > floor and text[start - 1] in allowed_chars:
        start -= 1
    return start


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]+", "", value)


def _parse_email(text: str, at: int, after: int, floor: int) -> CandidateSpan | None:
    start = _scan_left(text, at, floor, EMAIL_LOCAL_PART_CHARS)
    domain = DOMAIN.match(text, after)
    return CandidateSpan(start, domain.end(), True) if start < at and domain else None


def _parse_ip_address(
    text: str, dot: int, _after: int, floor: int
) -> CandidateSpan | None:
    start = _scan_left(text, dot, floor, DIGITS)
    rest = THREE_OCTETS.match(text, dot)
    if start == dot or not rest:
        return None
    octets = [octet.lstrip("0") for octet in text[start : rest.end()].split(".")]
    return CandidateSpan(
        start, rest.end(), all(len(o) <= 3 and int(o or 0) <= 255 for o in octets)
    )


def _parse_card(
    text: str, start: int, _after: int, _floor: int
) -> CandidateSpan | None:
    match = GROUPED_DIGITS.match(text, start)
    return match and CandidateSpan(
        start, match.end(), _is_card_number(_extract_digits(match[0]))
    )


def _is_card_number(digits: str) -> bool:
    """Return whether the number has 12 to 19 digits and passes the Luhn check."""
    if not 12 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _parse_phone(
    text: str, start: int, _after: int, _floor: int
) -> CandidateSpan | None:
    match = PHONE_NUMBER.match(text, start)
    return match and CandidateSpan(
        start, match.end(), 9 <= len(_extract_digits(match[0])) <= 15
    )


def _parse_phone_link(
    text: str, start: int, after: int, _floor: int
) -> CandidateSpan | None:
    match = (
        None if text[start - 1 : start].isalnum() else DIALLED_NUMBER.match(text, after)
    )
    return match and CandidateSpan(
        after, match.end(), 7 <= len(_extract_digits(match[0])) <= 15
    )


def _parse_url(text: str, start: int, after: int, _floor: int) -> CandidateSpan | None:
    """Parse a URL up to the next delimiter, trimming trailing punctuation and unpaired brackets."""
    if not (body := URL_BODY.match(text, after)):
        return None
    count = body[0].count
    unpaired = {
        closing: count(closing) - count(opening)
        for closing, opening in BRACKETS.items()
    }
    end = body.end()
    while end > after and (
        (char := text[end - 1]) in ".,;:!?" or unpaired.get(char, 0) > 0
    ):
        unpaired[char], end = unpaired.get(char, 0) - 1, end - 1
    return CandidateSpan(start, end, bool(URL_HOST.match(text, after, end)))


def _parse_handle(text: str, at: int, after: int, _floor: int) -> CandidateSpan | None:
    match = HANDLE.match(text, after) if text[at - 1 : at] in " \t\r\n(" else None
    return match and CandidateSpan(at, match.end(), True)


def _parse_iban(
    text: str, _start: int, after: int, _floor: int
) -> CandidateSpan | None:
    """Parse the longest sequence of complete groups that passes the IBAN mod-97 check.

    Shorter prefixes are tried because the pattern can also capture words following the IBAN.
    """
    if not (match := IBAN.match(text, after)):
        return None
    for end in range(match.end(), match.start(1), -1):
        iban = text[match.start(1) : end].replace(" ", "")
        if len(iban) >= 15 and not text[end : end + 1].isalnum():
            digits = "".join(str(int(char, 36)) for char in iban[4:] + iban[:4])
            if int(digits) % 97 == 1:
                return CandidateSpan(match.start(1), end, True)
    return None


def _make_keyword_parser(
    pattern: re.Pattern, is_valid: Callable[[str], bool]
) -> Callable:
    """Build a parser for the value after a keyword. The keyword must be at the start of a word."""

    def parse(text: str, start: int, after: int, _floor: int) -> CandidateSpan | None:
        match = (
            None if text[start - 1 : start].isalnum() else pattern.match(text, after)
        )
        return match and CandidateSpan(*match.span(1), is_valid(match[1]))

    return parse


def _is_account_number(value: str) -> bool:
    return 6 <= len(_extract_digits(value)) <= 20


def _is_valid_ssn(value: str) -> bool:
    return not re.match(r"000|666|9|...00|.....0000", _extract_digits(value))


def _is_likely_secret(value: str) -> bool:
    return len(value) >= 8 and not value.isalpha() and len(set(value)) > 3


def _digit_anchors(prefix: str) -> tuple[str, ...]:
    return tuple(prefix + digit for digit in string.digits)


PII_KINDS = (
    PiiKind("email", ("@",), _parse_email),
    PiiKind("ip", _digit_anchors("."), _parse_ip_address),
    PiiKind("card", _digit_anchors(""), _parse_card),
    PiiKind("phone", _digit_anchors("+"), _parse_phone),
    PiiKind("tel", ("tel:", "sms:"), _parse_phone_link),
    PiiKind("url", ("http://", "https://", "ftp://", "sftp://", "ssh://"), _parse_url),
    PiiKind("handle", ("@",), _parse_handle),
    PiiKind("iban", ("iban", "account"), _parse_iban),
    PiiKind(
        "account",
        ("account", "acct", "passport"),
        _make_keyword_parser(ACCOUNT_NUMBER, _is_account_number),
    ),
    PiiKind(
        "ssn",
        ("ssn", "social security"),
        _make_keyword_parser(SOCIAL_SECURITY, _is_valid_ssn),
    ),
    PiiKind(
        "secret",
        (
            "token",
            "secret",
            "password",
            "passwd",
            "apikey",
            "api_key",
            "api-key",
            "access_key",
        ),
        _make_keyword_parser(ASSIGNED_SECRET, _is_likely_secret),
    ),
)
