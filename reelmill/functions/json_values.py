"""Parse semi-structured JSON records as `map<string,variant>` and provide typed accessors for their values.

This type preserves what a struct or an inferred schema would lose: key case, missing versus null,
and string versus list. A JSON null is a variant value, so SQL null always means missing.
"""

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmill.functions import chain_transforms

RECORD_TYPE = "map<string,variant>"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Random, so input cannot forge the sentinel and close the envelope early.
_SENTINEL_KEY = secrets.token_hex(8)


def parse_object(text: Column | str) -> Column:
    """Parse `text` as a record. Return null unless it is exactly one valid JSON object."""
    return _parse_strict(text, RECORD_TYPE, _deduplicate_keys)


def parse_object_array(text: Column | str) -> Column:
    """Parse exactly one valid JSON array into records, or return null. Non-object elements become nulls."""
    return F.coalesce(
        _parse_strict(
            text, "array<variant>", lambda elements: F.transform(elements, value_record)
        ),
        # Variants do not support duplicate object keys, so fall back to parsing each element separately.
        _parse_strict(
            text, "array<string>", lambda elements: F.transform(elements, parse_object)
        ),
    )


def get_json_type(value: Column | str) -> Column:
    """Return `string`, `list`, `number`, `boolean`, `object` or `null`, or SQL null for a missing value."""
    type_name = F.substring_index(F.schema_of_variant(value), "<", 1)
    return (
        F.when(type_name == "STRING", "string")
        .when(type_name == "ARRAY", "list")
        .when(type_name == "VOID", "null")
        .when(type_name == "OBJECT", "object")
        .when(type_name == "BOOLEAN", "boolean")
        .when(F.isnotnull(value), "number")
    )


def value_text(value: Column | str) -> Column:
    """Cast a scalar to a string, or join a list with single spaces. Return null for objects and nulls."""
    scalar = F.when(F.isnull(value_record(value)), _try_cast_variant(value, "string"))
    return F.coalesce(
        F.array_join(_try_cast_variant(value, "array<string>"), " "), scalar
    )


def get_json_string(value: Column | str) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return F.when(
        F.schema_of_variant(value) == "STRING", _try_cast_variant(value, "string")
    )


def value_list(value: Column | str) -> Column:
    """Cast to a string array, wrapping non-list values in a single-element array. Nulls are preserved."""
    scalar = _try_cast_variant(value, "string")
    return F.coalesce(
        _try_cast_variant(value, "array<string>"),
        F.when(F.isnotnull(scalar), F.array(scalar)),
    )


def value_record(value: Column | str) -> Column:
    """Return the value as a record if it is a JSON object, otherwise null."""
    return _try_cast_variant(value, RECORD_TYPE)


def _try_cast_variant(value: Column | str, data_type: str) -> Column:
    return F.try_variant_get(value, "$", data_type)


def _parse_strict(
    text: Column | str, data_type: str, postprocess: Callable[[Column], Column]
) -> Column:
    """Parse JSON strictly, rejecting trailing content. Spark ignores anything after the first JSON value, so
    the text is wrapped in an envelope whose sentinel key is only reached if there is no trailing content.
    """
    envelope = F.concat(F.lit('{"text":'), text, F.lit(f',"{_SENTINEL_KEY}":null}}'))
    parsed = F.from_json(envelope, f"map<string,{data_type}>", _STRICT_JSON_OPTIONS)

    def unwrap(parsed_envelope: Column) -> Column:
        is_valid = F.map_keys(parsed_envelope) == F.expr(
            f"array('text', '{_SENTINEL_KEY}')"
        )
        return F.when(is_valid, postprocess(F.get(F.map_values(parsed_envelope), 0)))

    return chain_transforms(parsed, unwrap)


def _deduplicate_keys(record: Column) -> Column:
    """Deduplicate map keys, keeping the last value for each."""
    keys = F.map_keys(record)
    distinct_keys = F.array_distinct(keys)

    def get_last_value(key: Column) -> Column:
        return F.element_at(
            F.map_values(record),
            F.negative(F.array_position(F.reverse(keys), key)).cast("int"),
        )

    deduplicated = F.map_from_arrays(
        distinct_keys, F.transform(distinct_keys, get_last_value)
    )
    return F.coalesce(
        F.when(F.size(distinct_keys) < F.size(keys), deduplicated), record
    )
