"""Parse running times from free text, such as `102 minutes` or `1h 42m`."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmill.functions.casts import to_number_or_default
from reelmill.functions.patterns import extract_groups, matches, replace_all

# Hours with optional minutes, or minutes alone.
DURATION_PATTERN = r"([0-9]+)\s*ho?u?r?s?\s*([0-9]*)|([0-9]+)\s*m"

# Duration patterns in order of precedence. Each has two capture groups: hours and minutes.
EXTENDED_PATTERNS = (
    r"^\s*([0-9]+):([0-9]{2}):[0-9]{2}",
    r"^\s*([0-9]):([0-5][0-9])\s*(?:h|\z)",
    r"(?i)([0-9]+(?:\.[0-9]+)?)\s*h[a-z]*[,.]?\s*(?:and\s+)?([0-9]*)",
    r"(?i)()([0-9]+(?:\.[0-9]+)?)\s*m",
    r"^\s*()([0-9]{1,3}(?:\.[0-9]+)?)\s*\z",
)


class DurationParts(NamedTuple):
    """Components of a duration: either hours plus minutes, or minutes only."""

    whole_hours: Column
    extra_minutes: Column
    bare_minutes: Column


def extract_duration_groups(text: Column | str) -> DurationParts:
    """Extract the components of the first duration as strings."""
    return DurationParts(*extract_groups(text, DURATION_PATTERN, 3))


def parse_duration_parts(text: Column | str) -> DurationParts:
    """Parse the first duration into numeric components. Missing components are 0; null input returns nulls."""
    return DurationParts(
        *(to_number_or_default(group, 0.0) for group in extract_duration_groups(text))
    )


def duration_minutes(text: Column | str) -> Column:
    """Return the first duration in minutes, or 0 if the text contains none."""
    parts = parse_duration_parts(text)
    # Only one regex alternative can match, so the other contributes 0 to the sum.
    return parts.whole_hours * 60 + parts.extra_minutes + parts.bare_minutes


def full_minutes(text: Column | str) -> Column:
    """Parse minutes leniently, also accepting `1.5 hours`, `1:42`, `1,440 min` and `102`; null if nothing matches."""
    text, candidates = replace_all(text, r"\b([0-9]),([0-9]{3})\b", "$1$2"), []
    for pattern in EXTENDED_PATTERNS:
        hours, minutes = (
            to_number_or_default(group, 0.0)
            for group in extract_groups(text, pattern, 2)
        )
        candidates.append(F.when(matches(text, pattern), hours * 60 + minutes))
    return F.coalesce(*candidates)
