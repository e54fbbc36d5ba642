"""Sessionization by merging nearby intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_intervals(
    df: DataFrame, key: str, start: str, end: str, max_gap: int, sums: Sequence[str]
) -> DataFrame:
    """Merge each key's intervals that are at most `max_gap` apart, summing the `sums` columns.

    Intervals that start in the same time bucket of width `max_gap` always merge, so they are
    pre-aggregated. However many rows a key has, its window holds at most one per bucket.
    """
    aggregates = [F.expr(f"min({start}) AS {start}"), F.expr(f"max({end}) AS {end}")]
    aggregates += [F.expr(f"sum({name}) AS {name}") for name in sums]
    buckets = df.groupBy(
        key, F.expr(f"{start} - pmod({start}, {max_gap}) AS _slot")
    ).agg(*aggregates)
    window_prefix = (
        f"PARTITION BY {key} ORDER BY {start} ROWS BETWEEN UNBOUNDED PRECEDING"
    )
    gaps = buckets.selectExpr(
        "*", f"{start} - max({end}) OVER ({window_prefix} AND 1 PRECEDING) AS _gap"
    )
    sessionized = gaps.selectExpr(
        "*",
        f"count_if(_gap > {max_gap}) OVER ({window_prefix} AND CURRENT ROW) AS _session",
    )
    return sessionized.groupBy(key, "_session").agg(*aggregates).drop("_session")
