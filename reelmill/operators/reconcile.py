"""Reconciliation of two sources that describe the same entities."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.names import quoted
from reelmill.operators.skew import SkewProfile, join_many_to_one


def join_with_suffixes(
    one_df: DataFrame,
    many_df: DataFrame,
    key: str,
    suffixes: tuple[str, str],
    salt_by: str,
    match_nulls: bool = False,
) -> DataFrame:
    """Perform a one-to-many inner join, adding each side's suffix to overlapping non-key columns.

    `one_df` must be unique by key; each matching row of `many_df` yields one output row. Null keys
    do not match unless `match_nulls` is set.
    """
    common_cols = (set(one_df.columns) & set(many_df.columns)) - {key}
    one_df = one_df.withColumnsRenamed(
        {name: name + suffixes[0] for name in common_cols}
    )
    many_df = many_df.withColumnsRenamed(
        {name: name + suffixes[1] for name in common_cols}
    )
    return join_many_to_one(many_df, one_df, key, salt_by, match_nulls=match_nulls)


def left_enrich(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    lookup_key: str,
    salt_by: Column | str,
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Enrich `df` by left joining `lookup_df` where its `lookup_key` equals `key`."""
    return join_many_to_one(
        df, lookup_df.withColumnRenamed(lookup_key, key), key, salt_by, "left", skew
    )


def dates_conflict(
    late_col: str, after_date: str, early_col: str, before_date: str
) -> Column:
    """Return whether `late_col` is after `after_date` and `early_col` is before `before_date` (both ISO dates)."""
    return F.expr(
        f"{quoted(late_col)} > DATE '{after_date}' AND {quoted(early_col)} < DATE '{before_date}'"
    )


def drop_rows_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop the rows that meet `condition`. Unlike a negated filter, this keeps rows where it is null."""
    return df.filter(~condition.eqNullSafe(True))


def fill_zero_from(primary_col: str, fallback_col: str) -> Column:
    """Replace 0 (meaning unknown) in `primary_col` with `fallback_col`. Nulls are not filled."""
    return F.expr(
        f"IF({quoted(primary_col)} = 0, {quoted(fallback_col)}, {quoted(primary_col)})"
    )


def fill_nulls(df: DataFrame, value: float | str, columns: Sequence[str]) -> DataFrame:
    """Apply `DataFrame.fillna`, quoting the columns to support names such as `rating_0.5`."""
    return df.fillna(value, [quoted(name) for name in columns])
