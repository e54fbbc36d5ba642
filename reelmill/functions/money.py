"""Parse dollar amounts from free text, such as `$10–12 million` or `$1,234,567`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmill.functions.patterns import (
    first_match,
    extract_groups,
    matches,
    replace_all,
)

# Patterns for the two amount formats, the lower bound of a range and a citation marker.
SCALE_WORD_PATTERN = r"\$\s*[0-9]+\.?[0-9]*\s*[mb]illi?on"
GROUPED_DIGITS_PATTERN = r"\$\s*[0-9]{1,3}(?:[,.][0-9]{3})+(?!\s[mb]illion)"
RANGE_START_PATTERN = r"\$.*[-—–](?![a-z])"
CITATION_PATTERN = r"\[[0-9]+\]\s*"

# Scale suffix patterns and their multipliers.
SCALES = {
    "k|thousand": 1e3,
    "m|mn|mil|milli?ons?": 1e6,
    "b|bn|billi?ons?": 1e9,
    "trillions?": 1e12,
}

# Matches any dollar amount or range. Capture groups: the lower bound's scale, the amount (or upper bound), its suffix.
_NUMBER_PATTERN = r"[0-9]+(?:[,.][0-9]+)*"
_LOWER_BOUND_PATTERN = (
    rf"{_NUMBER_PATTERN}\s*({'|'.join(SCALES)})?\s*(?:[-—–]|to)\s*(?:US)?\$?\s*"
)
EXTENDED_PATTERN = (
    rf"(?i)\$\s*(?:{_LOWER_BOUND_PATTERN})?({_NUMBER_PATTERN})\s*([a-z]*)"
)


def collapse_money_range(text: Column | str) -> Column:
    """Reduce a range to its upper bound. Any later dash matches, so `$5 million (1990–91)` loses its amount."""
    return replace_all(text, RANGE_START_PATTERN, r"\$")


def strip_citations(text: Column | str) -> Column:
    """Remove citation markers such as `[3]` and any whitespace after them."""
    return replace_all(text, CITATION_PATTERN)


def money_token(text: Column | str) -> Column:
    """Extract the first amount written with a scale word or thousands separators."""
    return first_match(
        text, SCALE_WORD_PATTERN, GROUPED_DIGITS_PATTERN, ignore_case=True
    )


def token_dollars(token: Column | str) -> Column:
    """Parse a `money_token` result as dollars. A dot is always a decimal point, so `$1.234.567` returns null."""
    return replace_all(token, "[^0-9.]").try_cast("double") * _parse_multiplier(token)


def full_dollars(text: Column | str) -> Column:
    """Parse the first amount leniently, also accepting `$500`, `$2 bn`, `$1,5 million` and `$1.234.567`.

    Return null for ambiguous input: other digit groupings, or a range with a scale suffix on its
    lower bound only.
    """
    lower_scale, number, suffix = extract_groups(
        strip_citations(text), EXTENDED_PATTERN, 3
    )
    normalized_number = F.coalesce(
        F.when(
            matches(number, r"^(?:[0-9]+|[0-9]{1,3}(?:,[0-9]{3})+)(?:\.[0-9]+)?$"),
            replace_all(number, ","),
        ),
        F.when(
            matches(number, r"^[0-9]{1,3}(?:\.[0-9]{3})+$"), replace_all(number, r"\.")
        ),
        F.when(matches(number, r"^[0-9]+,[0-9]{1,2}$"), replace_all(number, ",", ".")),
    )
    multipliers = (
        F.when(matches(suffix, f"^(?:{pattern})$"), factor)
        for pattern, factor in SCALES.items()
    )
    return normalized_number.try_cast("double") * F.coalesce(
        *multipliers, F.when(lower_scale == "", 1.0)
    )


def _parse_multiplier(text: Column | str) -> Column:
    return F.coalesce(
        F.when(matches(text, "m"), 1e6), F.when(matches(text, "b"), 1e9), F.lit(1.0)
    )
