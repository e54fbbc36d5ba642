"""Parse dates from free text, such as `July 11, 1990 (premiere)`."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmill.functions.casts import to_iso_date
from reelmill.functions.patterns import first_match, matches, replace_all

MONTHS = "January February March April May June July August September October November December".split()
MONTH = f"(?:{'|'.join(MONTHS)})"

# Date patterns used to build the film table, in order of precedence. Days 1 to 9 match neither of
# the first two, so those dates fall back to the year alone.
DEFAULT_PATTERNS = (
    MONTH + r"\s[123][0-9],\s[0-9]{4}",
    r"[0-9]{4}.[01][0-9].[123][0-9]",
    MONTH + r"\s[0-9]{4}",
    r"[0-9]{4}",
)

# Patterns that also match single-digit days and day-first dates.
EXTENDED_PATTERNS = (
    MONTH + r"\s[0-9]{1,2},\s[0-9]{4}",
    r"[0-9]{1,2}\s" + MONTH + r"\s[0-9]{4}",
    r"[0-9]{4}[-/.][0-9]{2}[-/.][0-9]{2}",
    MONTH + r"\s[0-9]{4}",
    r"[0-9]{4}",
)

_NUMERIC_DATE_PATTERN = r"^([0-9]{4}).([0-9]{2}).([0-9]{2})$"


def date_token(text: Column | str, forms: Sequence[str] = DEFAULT_PATTERNS) -> Column:
    """Extract the leftmost date matching a pattern in `forms`. Month names must be capitalized."""
    return first_match(text, *forms)


def token_date(token: Column | str) -> Column:
    """Parse a `date_token` result as a date. A missing month or day defaults to 1; invalid dates return null."""
    month = F.find_in_set(
        first_match(token, "[A-Za-z]+"), F.lit(",".join(MONTHS))
    ).cast("string")
    day = first_match(token, "(?<![0-9])[0-9]{1,2}(?![0-9])")
    month, day = (F.lpad(F.coalesce(part, F.lit("1")), 2, "0") for part in (month, day))
    textual_date = F.concat_ws("-", F.substring(token, -4, 4), month, day)
    numeric_date = F.when(
        matches(token, _NUMERIC_DATE_PATTERN),
        replace_all(token, _NUMERIC_DATE_PATTERN, "$1-$2-$3"),
    )
    return to_iso_date(F.coalesce(numeric_date, textual_date))
