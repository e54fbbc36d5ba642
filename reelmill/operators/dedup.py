"""Deduplication and top-N selection per key.

Each operator reduces every input partition before the shuffle, so even a heavily skewed key
shuffles only a few rows from each task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmill.functions.names import quoted


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the first `n` rows per key, ranked from 1 in `rank_col`.

    Spark plans a filtered `row_number` as a group limit on both sides of the shuffle.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(f"{rank_col} <= {n}")


def deduplicate_keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the entire first row. Null keys form one group."""
    return top_n_per_key(df, keys, order, 1, "_position").drop("_position")


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the entire last row. Nulls in `order` sort before any value."""
    return deduplicate_keep_first(df, keys, [F.desc_nulls_last(name) for name in order])


def get_first_with_aggregates(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key with aggregates over all its rows, replacing columns of the same name."""
    return _deduplicate_with_aggregates(df, keys, order, "min", aggregates)


def get_last_with_aggregates(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key with aggregates over all its rows, replacing columns of the same name."""
    return _deduplicate_with_aggregates(df, keys, order, "max", aggregates)


def _deduplicate_with_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: str,
    aggregates: dict[str, Column],
) -> DataFrame:
    fields = [
        *order,
        *(name for name in df.columns if name not in {*keys, *order, *aggregates}),
    ]
    selected_row = F.expr(
        f"{agg_func}(struct({', '.join(map(quoted, fields))})) AS _winner"
    )
    grouped = df.groupBy(*keys).agg(
        selected_row, *(agg.alias(name) for name, agg in aggregates.items())
    )
    output_cols = dict.fromkeys([*df.columns, *aggregates])
    return grouped.selectExpr(
        *(
            f"_winner.{quoted(name)}" if name in fields else quoted(name)
            for name in output_cols
        )
    )
