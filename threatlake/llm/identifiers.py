"""Detect and mask PII in a single text: identifiers with a validated format, plus other candidate tokens.

Every search runs in time linear in the text length, even on very long runs of letters or digits.
"""

import re
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")
MIN_CANDIDATE_LENGTH = 6

_ALPHANUMERIC = string.ascii_letters + string.digits
_EMAIL_LOCAL_CHARS = _ALPHANUMERIC + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_PREFILTER_PATTERN = re.compile(r"[0-9@]")

_TOKEN_CONNECTORS = "._/+-"
_CANDIDATE_TAIL_PATTERN = re.compile(
    r"[0-9@](?:[A-Za-z0-9@._/+-]|(?<=[0-9]) (?=[0-9]))*+"
)


class Span(NamedTuple):
    """A half-open range `[start, end)` of code point offsets."""

    kind: str | None
    start: int
    end: int


def checked_spans(text: str) -> list[Span]:
    """Find email addresses, IPv4 addresses, card numbers and international phone numbers.

    Spans are ordered by kind, as listed above, and then by start offset. Matches of each kind are leftmost and
    non-overlapping. A match that fails validation is dropped without retrying its substrings.
    """
    if not _PREFILTER_PATTERN.search(text):
        return []
    rules = (
        ("ip", _IP_PATTERN, _is_valid_ip),
        ("card", _CARD_PATTERN, _is_valid_card),
        ("phone", _PHONE_PATTERN, _is_valid_phone),
    )
    numeric_spans = (
        Span(kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in pattern.finditer(text)
        if is_valid(m[0])
    )
    return [*_find_email_spans(text), *numeric_spans]


def _find_email_spans(text: str) -> Iterator[Span]:
    cursor = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_EMAIL_LOCAL_CHARS))
        if start < domain.start():
            yield Span("email", start, domain.end())
        cursor = domain.end() if start < domain.start() else start + 1


def _is_valid_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_valid_card(match: str) -> bool:
    digits = match.replace(" ", "").replace("-", "")
    luhn_terms = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return (
        13 <= len(digits) <= 19
        and sum(term // 10 + term % 10 for term in luhn_terms) % 10 == 0
    )


def _is_valid_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15


def mentions(text: str) -> list[Span]:
    """Return the validated spans, followed by PII candidates (`kind=None`): tokens containing a digit or an `@`."""
    if not _PREFILTER_PATTERN.search(text):
        return []
    spans = checked_spans(text)
    covered = coverage_mask(text, spans)
    cursor = 0
    for tail in _CANDIDATE_TAIL_PATTERN.finditer(text):
        prefix = text[cursor : tail.start()]
        start = tail.start() - len(
            prefix[len(prefix.rstrip(_ALPHANUMERIC + _TOKEN_CONNECTORS)) :].lstrip(
                _TOKEN_CONNECTORS
            )
        )
        end = tail.start() + len(tail[0].rstrip(_TOKEN_CONNECTORS))
        cursor = tail.end()
        if end - start >= MIN_CANDIDATE_LENGTH and covered.find(1, start, end) < 0:
            spans.append(Span(None, start, end))
    return spans


def coverage_mask(text: str, spans: Iterable[Span]) -> bytearray:
    """Return a mask with 1 for each character covered by a span and 0 elsewhere."""
    mask = bytearray(len(text))
    for _, start, end in spans:
        mask[start:end] = b"\1" * (end - start)
    return mask


def masked(text: str | None, further: Iterable[Span] = ()) -> str | None:
    """Replace each validated span and each span in `further` with a tag such as `[EMAIL]`.

    Overlapping spans are merged under the first tag. A number can fail validation only because it runs into an
    adjacent one, so masking repeats until no validated span remains.
    """
    spans = [*checked_spans(text or ""), *further]
    while spans := sorted(spans, key=lambda span: (span.start, -span.end)):
        parts, cursor = [], 0
        for kind, start, end in spans:
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        text = "".join(parts) + text[cursor:]
        spans = checked_spans(text)
    return text
