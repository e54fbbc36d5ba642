"""Cast string columns, either per value or all-or-nothing per column."""

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions import applied

Cast = Callable[[str], Column]


def cast_cells(df: DataFrame, casts: Mapping[str, Cast]) -> DataFrame:
    """Cast each column, replacing invalid values with null. The output schema never depends on the data."""
    return df.withColumns({name: applied(cast, name) for name, cast in casts.items()})


def audit_casts(
    df: DataFrame, casts: Mapping[str, Cast], order: str, not_null: Collection[str] = ()
) -> DataFrame:
    """Report each column's null count, cast failure count and first failure by `order`, in a single pass.

    A column is marked `converted` if every value casts successfully and, when listed in `not_null`, none is null.
    """
    reports = []
    for name, cast in casts.items():
        cast_failed = F.isnotnull(name) & F.isnull(applied(cast, name))
        null_count = F.count_if(F.isnull(name))
        bad_count = F.count_if(cast_failed)
        bad_position = F.when(cast_failed, F.col(order))
        violation_count = bad_count + null_count if name in not_null else bad_count
        reports.append(
            F.struct(
                F.lit(name).alias("column_name"),
                null_count.alias("null_count"),
                bad_count.alias("bad_count"),
                F.min(bad_position).alias("first_bad_line"),
                F.min_by(name, bad_position).alias("first_bad_value"),
                (violation_count == 0).alias("converted"),
            )
        )
    return df.agg(F.array(*reports).alias("reports")).select(F.inline("reports"))


def cast_whole_columns(
    df: DataFrame, casts: Mapping[str, Cast], audit_df: DataFrame
) -> DataFrame:
    """Cast the columns marked `converted` in `audit_df` (one row per column) and leave the rest as strings."""
    castable_columns = [
        row.column_name for row in audit_df.filter("converted").take(len(casts))
    ]
    return cast_cells(df, {name: casts[name] for name in castable_columns})
