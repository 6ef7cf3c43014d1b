"""Find email addresses, IP addresses, card numbers and phone numbers in a text, in time linear in its length."""

from __future__ import annotations

import re
from collections.abc import Iterator

PII_KINDS = ("email", "ip", "card", "phone")

# (kind, start, end), with offsets in code points.
Span = tuple[str, int, int]

# The lookbehinds don't change the matches. They avoid retrying a long non-matching run at every character.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NEXT_EMAIL = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def find_identifiers(text: str) -> list[Span]:
    """Return the leftmost matches that pass validation, ordered by kind and start. Different kinds may overlap."""
    matches_by_kind = {
        "email": _find_emails(text),
        "ip": (
            match
            for match in _IP.finditer(text)
            if all(map(_is_octet, match[0].split(".")))
        ),
        "card": (
            match
            for match in _CARD.finditer(text)
            if _is_card_number(_extract_digits(match[0]))
        ),
        "phone": (
            match
            for match in _PHONE.finditer(text)
            if 8 <= len(_extract_digits(match[0])) <= 15
        ),
    }
    return [
        (kind, *match.span()) for kind in PII_KINDS for match in matches_by_kind[kind]
    ]


def normalise_identifier(kind: str, raw_value: str) -> str:
    """Return a canonical key, so that differently formatted versions of an identifier compare equal."""
    return f"{kind}:{_extract_digits(raw_value) if kind in ('card', 'phone') else raw_value.lower()}"


def _find_emails(text: str) -> Iterator[re.Match]:
    """Yield email matches, including back-to-back addresses that the lookbehind alone would reject."""
    position = 0
    while text.find("@", position) >= 0:
        match = _EMAIL.match(text, position) or _NEXT_EMAIL.search(text, position)
        if not match:
            return
        yield match
        position = match.end()


def _extract_digits(raw_value: str) -> str:
    return re.sub("[^0-9]", "", raw_value)


def _is_octet(part: str) -> bool:
    significant_digits = part.lstrip("0")
    return len(significant_digits) <= 3 and int(significant_digits or 0) <= 255


def _is_card_number(digits: str) -> bool:
    """Return whether the number has 16 to 19 digits and passes the Luhn check."""
    if not 16 <= len(digits) <= 19:
        return False
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )
