"""Normalize film titles, and extract and validate title ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmill.functions.patterns import first_match, replace_all

TITLE_ID_PATTERN = "tt[0-9]{7}"
PLACEHOLDER_TITLE_ID = "tt0000000"


def title_id(link: Column | str, pattern: str = TITLE_ID_PATTERN) -> Column:
    """Extract the first title id from a link. The default pattern truncates longer ids to seven digits."""
    return first_match(link, pattern)


def valid_title_id_or_null(text: Column | str) -> Column:
    """Return `text` if it is a well-formed title id and not the placeholder, otherwise null."""
    return first_match(text, rf"\A(?!{PLACEHOLDER_TITLE_ID}\z)tt[0-9]{{7,}}\z")


def normalize_title(title: Column | str) -> Column:
    """Lowercase the title and strip a trailing `(film)` or `(1999 film)`."""
    return replace_all(F.lower(title), r"\((?:[0-9]{4} )?film\)\z")


def normalised_title(title: Column | str) -> Column:
    """Apply `normalize_title` and keep only letters (including accented ones) and digits; null if none remain."""
    return F.nullif(replace_all(normalize_title(title), r"[^\p{L}\p{Nd}]+"), F.lit(""))
