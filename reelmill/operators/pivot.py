"""Counts by key and value, in long and wide format."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.functions.names import quoted


def count_by_key(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str = "count"
) -> DataFrame:
    """Count the non-null values of `value_col` per key, excluding rows with a null or NaN key."""
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.count(value_col).alias(output_col))
    )


def collect_pivot_values(df: DataFrame, pivot_col: str) -> list[float]:
    """Collect the distinct numbers in `pivot_col` in ascending order. Raises if they exceed Spark's pivot limit."""
    limit = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    values = sorted(
        row[0] for row in df.select(pivot_col).dropna().distinct().take(limit + 1)
    )
    if len(values) > limit:
        raise ValueError(
            f"{pivot_col} has more than {limit} distinct values; see spark.sql.pivotMaxValues"
        )
    return values


def pivot_counts(
    counts_df: DataFrame,
    key: str,
    pivot_col: str,
    count_col: str,
    columns: Mapping[str, float],
) -> DataFrame:
    """Pivot to one row per key, summing `count_col`. `columns` maps output column names to `pivot_col` values.

    Missing combinations are null. This uses one aggregation, whereas `pivot` would plan two.
    """
    if not columns:
        return counts_df.select(key).distinct()
    agg_exprs = (
        f"sum({count_col}) FILTER (WHERE {pivot_col} = {_double_literal(value)}) AS {quoted(name)}"
        for name, value in columns.items()
    )
    return counts_df.groupBy(key).agg(*map(F.expr, agg_exprs))


def unpivot_counts(
    wide_df: DataFrame,
    key: str,
    pivot_col: str,
    count_col: str,
    columns: Mapping[str, float],
) -> DataFrame:
    """Unpivot the output of `pivot_counts` to one row per non-null count."""
    structs = ", ".join(
        f"struct({_double_literal(value)} AS value, {quoted(name)} AS cell)"
        for name, value in columns.items()
    )
    unpivot_expr = f"inline(CAST(array({structs}) AS array<struct<{pivot_col}: double, {count_col}: bigint>>))"
    return wide_df.selectExpr(key, unpivot_expr).filter(f"{count_col} IS NOT NULL")


def build_pivot_column_names(prefix: str, values: Sequence[float]) -> dict[str, float]:
    """Return a mapping from pivot column name, such as `rating_0.5`, to its value."""
    return {f"{prefix}{value}": value for value in values}


def _double_literal(value: float) -> str:
    return f"double('{value!r}')"
