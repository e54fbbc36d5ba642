"""Regex detection of fixed-format PII. Every scan is linear in the length of the text."""

import re
from collections.abc import Iterable

Span = tuple[str, int, int]

BASE_KINDS = ("email", "ip", "card", "phone")
PII_KINDS = (*BASE_KINDS, "secret")

DIGIT_OR_AT_PATTERN = re.compile("[0-9@]")

# A match that fails at the start of a character run fails throughout it, so the second
# alternative consumes the run to avoid rescanning it.
_BASE_PATTERNS = {
    "email": re.compile(
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]+"
    ),
    "ip": re.compile(r"(?=[0-9])(?:([0-9]++(?:\.[0-9]++){3})|[0-9]+)"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])++)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}
# Matches AWS access key ids and values assigned to credential keywords such as "password".
_SECRET_PATTERN = re.compile(
    r"\b(A[KS]IA[0-9A-Z]{16})\b|\b(?i:password|passwd|secret|token|api[_-]?key) ?[=:] ?[\"']?([\w/+-]{8,})",
    re.ASCII,
)


def base_spans(text: str) -> list[Span]:
    """Return sorted (kind, start, end) spans for valid emails, IP addresses, card numbers and phone numbers.

    Each kind is scanned independently for leftmost, non-overlapping matches. Invalid matches are dropped, not truncated.
    """
    spans = []
    for start, end in _find_candidate_lines(text):
        for kind, pattern in _BASE_PATTERNS.items():
            matches = pattern.finditer(text, start, end)
            spans += [
                (kind, *match.span())
                for match in matches
                if match[1] and _is_valid(kind, match[1])
            ]
    return sort_spans(spans)


def find_secret_spans(text: str) -> list[Span]:
    """Return the spans of credentials identified by a known prefix or a preceding keyword."""
    matches = (
        match
        for line_bounds in _find_candidate_lines(text)
        for match in _SECRET_PATTERN.finditer(text, *line_bounds)
    )
    return [("secret", *match.span(match.lastindex)) for match in matches]


def fails_validation(value: str) -> bool:
    """Return whether a value is all digits but not a valid card number, or a dotted quad but not a valid IP address."""
    return bool(re.fullmatch(r"[0-9]+|[0-9]+(\.[0-9]+){3}", value)) and not base_spans(
        value
    )


def sort_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort spans by start offset, then in `PII_KINDS` order."""
    return sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0]), span[2]))


def _find_candidate_lines(text: str) -> Iterable[tuple[int, int]]:
    """Yield (start, end) for each line containing a digit or "@". No pattern matches across a line break."""
    end = 0
    while match := DIGIT_OR_AT_PATTERN.search(text, end):
        end = text.find("\n", match.start()) % (len(text) + 1)
        yield text.rfind("\n", 0, match.start()) + 1, end


def _is_valid(kind: str, value: str) -> bool:
    digits = [int(char) for char in value if char.isdigit()]
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in value.split(".")
        )
    if kind == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15
