"""Regular expression helpers for scraped text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# With these flags, \s matches all Unicode whitespace, such as the no-break space, and only \n ends a line.
# \d would also match non-ASCII digits, which cannot be cast, so patterns use [0-9] instead.
_FLAGS = "(?Ud)"


def matches(text: Column | str, pattern: str) -> Column:
    """Return whether `text` contains a case-insensitive match for `pattern`."""
    return F.rlike(text, F.lit(f"{_FLAGS}(?i){pattern}"))


def first_match(
    text: Column | str, *patterns: str, ignore_case: bool = False
) -> Column:
    """Return the leftmost match of any pattern, or null. Earlier patterns take precedence at the same position."""
    return F.regexp_substr(
        text, F.lit(_FLAGS + ("(?i)" if ignore_case else "") + "|".join(patterns))
    )


def extract_groups(text: Column | str, pattern: str, num_groups: int) -> list[Column]:
    """Extract the first `num_groups` capture groups of the leftmost match. Unmatched groups are empty strings."""
    return [
        F.regexp_extract(text, _FLAGS + pattern, group)
        for group in range(1, num_groups + 1)
    ]


def replace_all(text: Column | str, pattern: str, replacement: str = "") -> Column:
    """Replace every match. In `replacement`, `$1` refers to a capture group and `\\$` is a literal dollar sign."""
    return F.regexp_replace(text, _FLAGS + pattern, replacement)
