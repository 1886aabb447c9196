"""Base PII patterns: email addresses, IP addresses, card numbers and international phone numbers.

Matches of the same kind are leftmost and non-overlapping. A match that fails validation is dropped, and
its text is not rescanned. The patterns are written to run in linear time on any input.
"""

import re
import string
from collections.abc import Iterator

from shelfcast.llm.checksums import passes_luhn
from shelfcast.llm.spans import Span, sort_spans

BASE_KINDS = ("email", "ip", "card", "phone")
EMAIL_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in text.split(".")
    )


def _is_card(text: str) -> bool:
    return 12 <= len(digits := _digits(text)) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 9 <= len(_digits(text)) <= 15


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by extending each domain match left over its local part, without overlapping earlier ones."""
    min_start = 0
    for domain in EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(EMAIL_LOCAL_PART_CHARACTERS)
        )
        min_start = domain.start()
        if start < domain.start():
            yield Span("email", start, domain.end(), True)
            min_start = domain.end()


def find_base_spans(text: str) -> list[Span]:
    """Return the sorted, validated matches of the four base patterns."""
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", IP_PATTERN, _is_ip),
        ("card", CARD_PATTERN, _is_card),
        ("phone", PHONE_PATTERN, _is_phone),
    ):
        spans += [
            Span(kind, *match.span(), True)
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sort_spans(spans, BASE_KINDS)
