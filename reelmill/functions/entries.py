"""Parse the catalog's list-valued fields, such as `[{'id': 201, 'name': 'Drama'}]`.

These are not valid JSON: quoting is inconsistent and backslashes are literal characters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmill.functions.patterns import first_match

_ENTRY_PATTERN = r"\{[^{}]*\}"


def extract_entries(text: Column | str) -> Column:
    """Extract the entries as an array of strings, preserving order."""
    return F.regexp_extract_all(text, F.lit(_ENTRY_PATTERN), 0)


def entry_name(entry: Column | str) -> Column:
    """Extract the quoted value after the entry's first `'name': `."""
    return _strip_quotes(
        F.regexp_extract(entry, r"""(?s)\A(?>.*?'name': )('[^']*'|"[^"]*")""", 1)
    )


def extract_entry_code(entry: Column | str) -> Column:
    """Extract the entry's numeric id, falling back to its country code and then its language code."""
    iso_codes = (
        _strip_quotes(F.regexp_extract(entry, f"'{key}': ('[^']*')", 1))
        for key in ("iso_3166_1", "iso_639_1")
    )
    return F.coalesce(first_match(entry, "(?<='id': )[0-9]+"), *iso_codes)


def extract_first_entry_name(text: Column | str) -> Column:
    """Extract the name of the first entry, such as a film's main genre."""
    return entry_name(first_match(text, _ENTRY_PATTERN))


def _strip_quotes(text: Column) -> Column:
    """Strip the enclosing quotes, which are captured to distinguish an empty string from no match."""
    return F.when(text != "", F.substr(text, F.lit(2), F.length(text) - 2))
