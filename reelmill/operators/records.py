"""Operators on semi-structured records: tables with a `record` column of type `map<string,variant>`."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions import applied
from reelmill.functions.json_values import parse_object, get_json_type, value_text
from reelmill.functions.names import column_name_for, quoted, sql_string

MAX_COLUMNS = 10_000


def parse_records(df: DataFrame, json_column: str = "record_json") -> DataFrame:
    """Parse `json_column` into `record`, which is null unless the text is a single valid JSON object."""
    # The generator blocks predicate pushdown, which would otherwise re-parse the JSON for each filter.
    return df.withColumn(
        "record", F.explode(F.array(applied(parse_object, json_column)))
    )


def get_first_present(*keys: str) -> Column:
    """Return the value of the first of `keys` present in the record, even if it is a JSON null."""
    return F.expr(_first_present_sql(keys))


def has_any_key(*keys: str) -> Column:
    """Return whether the record contains any of `keys`, regardless of value."""
    return F.isnotnull(get_first_present(*keys))


def filter_by_keys(
    df: DataFrame,
    any_of: Sequence[str] = (),
    all_of: Sequence[str] = (),
    none_of: Sequence[str] = (),
) -> DataFrame:
    """Keep non-null records with at least one key in `any_of`, every key in `all_of` and no key in `none_of`."""
    conditions = [
        "record IS NOT NULL",
        *(f"{_first_present_sql([key])} IS NOT NULL" for key in all_of),
    ]
    if any_of:
        conditions.append(f"{_first_present_sql(any_of)} IS NOT NULL")
    if none_of:
        conditions.append(f"{_first_present_sql(none_of)} IS NULL")
    return df.filter(" AND ".join(conditions))


def select_keys(keys: Sequence[str]) -> Column:
    """Return the record with only `keys`."""
    return F.expr(f"map_filter(record, (key, value) -> {_key_in_sql(keys)})")


def drop_keys(keys: Sequence[str]) -> Column:
    """Return the record without `keys`."""
    return F.expr(f"map_filter(record, (key, value) -> NOT {_key_in_sql(keys)})")


def with_fields(
    df: DataFrame, values: Mapping[str, Column], without: Sequence[str] = ()
) -> DataFrame:
    """Set record keys to variant values and drop the keys in `without`. A SQL null value removes its key."""
    unchanged = drop_keys([*values, *without])
    updates = F.map_from_arrays(F.array(*map(F.lit, values)), F.array(*values.values()))
    return df.withColumn(
        "record",
        F.map_concat(
            unchanged, F.map_filter(updates, lambda _, value: F.isnotnull(value))
        ),
    )


def nest_keys(df: DataFrame, keys: Sequence[str], parent_key: str) -> DataFrame:
    """Move `keys` into a nested object under `parent_key`. Records with none of the keys are unchanged."""
    nested = F.when(has_any_key(*keys), F.to_variant_object(select_keys(keys)))
    return with_fields(
        df,
        {parent_key: F.coalesce(nested, get_first_present(parent_key))},
        without=keys,
    )


def merge_synonym_keys(
    df: DataFrame, synonyms: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Set each target key from its first present synonym, falling back to its own value, and drop the synonyms."""
    merged = {
        target: get_first_present(*aliases, target)
        for target, aliases in synonyms.items()
    }
    return with_fields(
        df, merged, without=[key for aliases in synonyms.values() for key in aliases]
    )


def explode_record_fields(df: DataFrame, *id_columns: str) -> DataFrame:
    """Return one row per record and key, with `id_columns` followed by `field`, `kind` and `value_text`."""
    # Use explode_outer: for a plain explode, Spark adds a size filter that evaluates the whole map again.
    cells = df.select(
        *id_columns, F.explode_outer("record").alias("field", "value")
    ).filter("field IS NOT NULL")
    return cells.withColumns(
        {"kind": get_json_type("value"), "value_text": value_text("value")}
    ).drop("value")


def compute_field_density(
    df: DataFrame,
    row_count: int,
    also: DataFrame | None = None,
    sparse_percent: int = 90,
) -> DataFrame:
    """For each `field` in `df` or `also`, count the records of `df` in which it is missing or null.

    A field is `kept` when that count is below `sparse_percent` percent of `row_count`, the size of `df`.
    """
    cells = df.selectExpr("explode_outer(record) AS (field, value)").selectExpr(
        "field", "NOT is_variant_null(value)"
    )
    if also is not None:
        cells = cells.union(also.selectExpr("explode(map_keys(record))", "false"))
    counts = (
        cells.toDF("field", "filled")
        .filter("field IS NOT NULL")
        .groupBy("field")
        .agg(
            F.expr(f"{row_count}L AS row_count"),
            F.expr(f"{row_count} - count_if(filled) AS null_count"),
        )
    )
    return counts.selectExpr(
        "*", f"100 * null_count < {sparse_percent} * row_count AS kept"
    )


def collect_dense_fields(density: DataFrame) -> list[str]:
    """Collect the non-sparse fields. At the default threshold, there are at most 10x the mean fields per record."""
    return _collect_fields(density.filter("kept"), MAX_COLUMNS)


def collect_record_keys(df: DataFrame, max_columns: int = MAX_COLUMNS) -> list[str]:
    """Collect the sorted distinct keys of all records."""
    return _collect_fields(
        df.selectExpr("explode(map_keys(record)) AS field").distinct(), max_columns
    )


def records_to_table(
    df: DataFrame, keys: Sequence[str] | None = None, as_text: bool = True
) -> DataFrame:
    """Flatten `record` into one column per key, named by `column_name_for`. Missing keys become null.

    If `keys` is omitted, it is inferred with an extra pass over the data. Values are rendered with
    `value_text`, or as JSON when `as_text=False`, which preserves arrays and objects.
    """
    keys = collect_record_keys(df) if keys is None else keys
    render = value_text if as_text else _variant_to_json
    rendered = df.withColumn(
        "record", F.transform_values(select_keys(keys), lambda _, value: render(value))
    )
    other_columns = [quoted(name) for name in df.columns if name != "record"]
    return rendered.selectExpr(
        *other_columns,
        *(
            f"record[{sql_string(key)}] AS {quoted(column_name_for(key))}"
            for key in keys
        ),
    )


def _collect_fields(fields: DataFrame, max_columns: int) -> list[str]:
    """Collect the sorted `field` values for use as columns. Raise if there are more than `max_columns`."""
    field_names = sorted(
        row.field for row in fields.select("field").take(max_columns + 1)
    )
    if len(field_names) > max_columns:
        raise ValueError(
            f"The records have more than {max_columns} keys; raise max_columns or keep one row per cell"
        )
    return field_names


def _variant_to_json(value: Column) -> Column:
    return F.when(~F.is_variant_null(value), F.to_json(value))


def _first_present_sql(keys: Sequence[str]) -> str:
    return f"coalesce({', '.join(f'record[{sql_string(key)}]' for key in keys)})"


def _key_in_sql(keys: Sequence[str]) -> str:
    return f"(key IN ({', '.join(map(sql_string, keys))}))" if keys else "false"
