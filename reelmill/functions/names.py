"""Escape and sanitize column names and string literals for Spark SQL."""

import hashlib
import re


def quoted(name: str) -> str:
    """Quote a column name that may contain dots or backticks, such as `rating_0.5`."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """Return `text` as a Spark SQL string literal. Dollar signs are escaped to prevent `${...}` substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def column_name_for(key: str) -> str:
    """Build a sanitized column name from any record key.

    Spark column names are case-insensitive, so a hash of the exact key prevents collisions such as
    `Release Date` and `Release date`. The name depends only on the key and is stable across runs.
    """
    slug = re.sub(r"[^a-z0-9]+", "_", key.lower()).strip("_")[:40] or "field"
    return f"{slug}_{hashlib.sha256(key.encode()).hexdigest()[:10]}"
