"""Column profiling and row-level data quality checks. Each profile scans its table once for all columns."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
)

from reelmill.functions.names import quoted, sql_string
from reelmill.functions.patterns import matches


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return each column's row count, null count (including NaN), empty string count and null fraction."""

    def build_metrics(column: str, data_type: DataType) -> str:
        is_nan = (
            f"isnan({column})"
            if isinstance(data_type, DoubleType | FloatType)
            else "false"
        )
        empty_count = (
            f"count_if({column} = '')" if isinstance(data_type, StringType) else "0L"
        )
        return f"count(1) AS row_count, count_if({column} IS NULL OR {is_nan}) AS null_count, {empty_count} AS empty_count"

    return _aggregate_per_column(df, build_metrics).selectExpr(
        "*", "try_divide(null_count, row_count) AS null_share"
    )


def profile_constant_columns(df: DataFrame) -> DataFrame:
    """Return whether each column has exactly one distinct value (null counts as a value), and its null count.

    Comparing the minimum and maximum avoids shuffling the distinct values.
    """

    def build_metrics(column: str, _: DataType) -> str:
        has_single_value = (
            f"count({column}) = count(1) AND min({column}) <=> max({column})"
        )
        return (
            f"count(1) > 0 AND (count({column}) = 0 OR {has_single_value}) AS is_constant, "
            f"count(1) - count({column}) AS null_count"
        )

    return _aggregate_per_column(df, build_metrics)


def value_counts(df: DataFrame) -> DataFrame:
    """Return the `frequency` of each value in each column. Nulls are counted, and arrays compare by content.

    Each value is reported in `number_value`, `list_value` or `text_value`, depending on its column's type.
    """

    def build_value_struct(name: str, data_type: DataType) -> str:
        is_numeric = isinstance(data_type, NumericType)
        is_array = isinstance(data_type, ArrayType)
        field_specs = (
            ("text_value", "string", not is_numeric and not is_array),
            ("number_value", "double", is_numeric),
            ("list_value", "array<string>", is_array),
            # Distinguishes 64-bit integers that round to the same double.
            ("integer_value", "bigint", isinstance(data_type, IntegralType)),
        )
        cast_exprs = (
            f"CAST({quoted(name) if is_used else 'NULL'} AS {sql_type}) AS {alias}"
            for alias, sql_type, is_used in field_specs
        )
        return f"struct({sql_string(name)} AS column_name, {', '.join(cast_exprs)})"

    unpivoted = df.selectExpr(
        f"inline(array({', '.join(build_value_struct(field.name, field.dataType) for field in df.schema)}))"
    )
    return (
        unpivoted.groupBy(*unpivoted.columns)
        .agg(F.expr("count(1) AS frequency"))
        .drop("integer_value")
    )


def compute_pattern_coverage(
    df: DataFrame, patterns_by_column: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Count the non-null and matching values for each string column (`field`) and named pattern (`form`)."""
    structs = (
        F.struct(
            F.lit(column),
            F.lit(pattern_name),
            F.count(quoted(column)),
            F.count_if(matches(quoted(column), pattern)),
        )
        for column, patterns in patterns_by_column.items()
        for pattern_name, pattern in patterns.items()
    )
    return df.agg(F.array(*structs).alias("forms")).selectExpr(
        "inline(forms) AS (field, form, value_count, match_count)"
    )


def matches_none(text: Column | str, patterns: Sequence[str]) -> Column:
    """Return whether `text` matches none of the patterns, or null if `text` is null."""
    return ~matches(text, "|".join(patterns))


def find_unmatched_rows(
    df: DataFrame, column: str, patterns: Sequence[str]
) -> DataFrame:
    """Return the rows whose `column` is non-null and matches none of the patterns."""
    return df.filter(matches_none(quoted(column), patterns))


def find_domain_violations(
    df: DataFrame, column: str, allowed_values: Sequence[str]
) -> DataFrame:
    """Return the rows whose `column` is null or not exactly one of the allowed values."""
    return df.filter(~F.col(quoted(column)).isin(*allowed_values).eqNullSafe(True))


def find_blank_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows whose `column` is null or the empty string."""
    return df.filter(f"{quoted(column)} IS NULL OR {quoted(column)} = ''")


def _aggregate_per_column(
    df: DataFrame, build_metrics: Callable[[str, DataType], str]
) -> DataFrame:
    """Return one row per column, with `column_name` and the named SQL aggregates from `build_metrics`."""
    structs = (
        f"struct({sql_string(field.name)} AS column_name, {build_metrics(quoted(field.name), field.dataType)})"
        for field in df.schema
    )
    return df.selectExpr(f"array({', '.join(structs)}) AS columns").selectExpr(
        "inline(columns)"
    )


def content_digest(df: DataFrame) -> str:
    """Return a short checksum of the rows that is independent of row order and partitioning."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = ", ".join(
        f"{name}, {name} IS NULL" for name in map(quoted, df.columns)
    )
    row_count, hash_sum = df.selectExpr(
        "count(1)", f"coalesce(sum(CAST(xxhash64({hash_inputs}) AS decimal(28, 0))), 0)"
    ).first()
    return f"{row_count}-{int(hash_sum) % 2**64:016x}"
