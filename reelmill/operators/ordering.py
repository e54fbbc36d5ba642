"""Running aggregates and range splits that avoid moving a whole table or group into one task."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# SQL templates that combine a block's running aggregate with the aggregate of all preceding blocks.
_COMBINE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "max": "greatest({0}, {1})",
    "min": "least({0}, {1})",
}


def with_preceding_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, tuple[str, str]],
    blocks: Sequence[Column] = (),
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group; they are null for its first row.

    `aggregates` maps each new column to `sum`, `max` or `min` and a SQL expression. Without `blocks`
    this is one window per group. `blocks` split the ordering into ranges, coarsest first: windows
    then run within a block, and only its aggregates pass to the next level. Group and block values
    must not be null, and ordering by the blocks must be consistent with `order_by`.
    """
    block_cols = {f"_block_{depth}": block for depth, block in enumerate(blocks)}
    return _aggregate_preceding(
        df.withColumns(block_cols),
        list(group_by),
        list(block_cols),
        order_by,
        aggregates,
    ).drop(*block_cols)


def split_into_ranges(
    df: DataFrame, sort_key: Column, num_ranges: int
) -> list[DataFrame]:
    """Split the rows into `num_ranges` consecutive ranges of similar size by a non-null numeric `sort_key`."""
    if num_ranges == 1:
        return [df]
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    bounds = df.select(F.percentile_approx(sort_key, quantiles, 1_000)).first()[0] or [
        0
    ] * len(quantiles)
    inner_ranges = (
        df.filter((sort_key > low) & (sort_key <= high))
        for low, high in pairwise(bounds)
    )
    return [
        df.filter(sort_key <= bounds[0]),
        *inner_ranges,
        df.filter(sort_key > bounds[-1]),
    ]


def _aggregate_preceding(
    df: DataFrame,
    group_by: list[str],
    block_cols: list[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, tuple[str, str]],
) -> DataFrame:
    keys = group_by + block_cols
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    window = f"({partition_clause} ORDER BY {', '.join(order_by)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    window_exprs = {
        name: f"{agg_func}({value}) OVER {window}"
        for name, (agg_func, value) in aggregates.items()
    }
    if not block_cols:
        return df.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in window_exprs.items())
        )

    per_block = df.groupBy(*keys).agg(
        *(
            F.expr(f"{agg_func}({value}) AS _own_{name}")
            for name, (agg_func, value) in aggregates.items()
        )
    )
    prefix_aggregates = {
        f"_earlier_{name}": (agg_func, f"_own_{name}")
        for name, (agg_func, _) in aggregates.items()
    }
    prefix_df = _aggregate_preceding(
        per_block, group_by, block_cols[:-1], block_cols[-1:], prefix_aggregates
    ).select(*keys, *prefix_aggregates)
    combined_exprs = (
        f"{_COMBINE_TEMPLATES[agg_func].format(window_exprs[name], f'_earlier_{name}')} AS {name}"
        for name, (agg_func, _) in aggregates.items()
    )
    return (
        df.join(prefix_df, keys)
        .selectExpr("*", *combined_exprs)
        .drop(*prefix_aggregates)
    )
