"""Regex patterns and validators for fixed-format PII. Each runs in time linear in the text length."""

import re
import string
from collections.abc import Iterator

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_OCTET_PATTERN = re.compile(r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])")
_IBAN_PATTERN = re.compile(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]+")


def find_pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start, end) for each kind's leftmost matches. Invalid matches are not retried as shorter spans."""
    previous_end = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = domain.start()
        while start > previous_end and text[start - 1] in _LOCAL_PART_CHARS:
            start -= 1
        if start < domain.start():
            yield "email", start, (previous_end := domain.end())
    for match in _IP_PATTERN.finditer(text):
        if all(_OCTET_PATTERN.fullmatch(octet) for octet in match[0].split(".")):
            yield "ip", *match.span()
    for match in _CARD_PATTERN.finditer(text):
        if 14 <= len(digits := extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield "card", *match.span()
    for match in _PHONE_PATTERN.finditer(text):
        if 10 <= len(extract_digits(match[0])) <= 15:
            yield "phone", *match.span()


def extract_digits(text: str) -> str:
    return _NON_DIGIT_PATTERN.sub("", text)


def passes_luhn(digits: str) -> bool:
    """Return whether `digits` passes the Luhn (mod 10) checksum used for card numbers."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def is_iban(text: str) -> bool:
    """Return whether `text`, ignoring spaces, is an IBAN with valid check digits (ISO 13616)."""
    compact = text.replace(" ", "")
    return (
        bool(_IBAN_PATTERN.fullmatch(compact))
        and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1
    )
