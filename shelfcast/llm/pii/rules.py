"""Strict regex rules for the PII kinds whose format can be validated."""

import re
import string
from collections.abc import Iterator

# PII kinds in output sort order. Only the first four have rules.
PII_KINDS = ("email", "ip", "card", "phone", "address", "iban", "name", "secret", "ssn")

Span = tuple[str, int, int]

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMERIC_RE = re.compile(r"[+0-9][+ ().0-9-]{6,}+")
_IP_RE = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_RE = re.compile(r"[^0-9]")


def find_rule_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, excluding those that fail validation.

    Offsets are in code points with an exclusive end. Runs in time linear in the text length.
    """
    spans = list(_find_emails(text))
    for numeric_run in _NUMERIC_RE.finditer(text):
        for match in _IP_RE.finditer(text, *numeric_run.span()):
            octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
            if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets):
                spans.append(("ip", *match.span()))
        for match in _CARD_RE.finditer(text, *numeric_run.span()):
            if 13 <= len(
                digits := _NON_DIGIT_RE.sub("", match[0])
            ) <= 19 and passes_luhn(digits):
                spans.append(("card", *match.span()))
        for match in _PHONE_RE.finditer(text, *numeric_run.span()):
            if 9 <= len(_NON_DIGIT_RE.sub("", match[0])) <= 15:
                spans.append(("phone", *match.span()))
    return spans


def passes_luhn(digits: str) -> bool:
    """Return whether `digits` ends in a valid Luhn check digit."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans, matching the domain first and extending left to avoid backtracking on long words."""
    search_start = 0
    for domain_match in _EMAIL_DOMAIN_RE.finditer(text):
        at_index, end = domain_match.span()
        start = search_start + len(
            text[search_start:at_index].rstrip(_LOCAL_PART_CHARS)
        )
        if start < at_index:
            yield "email", start, end
        search_start = end if start < at_index else at_index + 1
