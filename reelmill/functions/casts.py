"""Strict string casts. Spark's built-in casts also accept values such as `NaN`, `1d` or a bare year."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def to_integer(text: Column | str) -> Column:
    """Parse digits with an optional sign as a 64-bit integer."""
    return _cast_if_matches(text, _INTEGER_PATTERN, "bigint")


def to_decimal(text: Column | str) -> Column:
    """Parse a finite double with an optional sign, decimal point and exponent."""
    number = _cast_if_matches(text, _DECIMAL_PATTERN, "double")
    return F.when(F.abs(number) < float("inf"), number)


def to_iso_date(text: Column | str) -> Column:
    """Parse a valid `yyyy-MM-dd` date in year 1 or later."""
    return _cast_if_matches(text, _ISO_DATE_PATTERN, "date")


def to_number_or_default(text: Column | str, default: float) -> Column:
    """Parse a double, falling back to `default` for non-numeric text. Nulls are preserved."""
    return F.coalesce(
        _cast_if_matches(text, _DECIMAL_PATTERN, "double"),
        F.when(F.isnotnull(text), default),
    )


def _cast_if_matches(text: Column | str, pattern: str, data_type: str) -> Column:
    """Cast text that fully matches `pattern`, ignoring leading and trailing spaces."""
    # Non-matching text must be null before the cast: a failed try_cast incurs the cost of an exception.
    return F.get(
        F.regexp_extract_all(text, F.lit(rf"\A *({pattern}) *\z"), 1), 0
    ).try_cast(data_type)
