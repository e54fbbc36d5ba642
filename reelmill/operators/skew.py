"""Skew-aware many-to-one joins that spread each hot key across multiple tasks.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a shuffle.
Here one side is usually an aggregate, so hot keys are detected and salted explicitly. If there are no
hot keys, a plain join is used.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.runtime import checkpoint_with_metrics, estimate_size_bytes

HOT_KEY_ROWS_SETTING = "spark.reelmill.hotKeyRows"
BROADCAST_ROWS_SETTING = "spark.reelmill.broadcastRows"

_BYTES_PER_KEY = 8


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is salted."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, "20000"))


def fits_broadcast(spark: SparkSession, row_count: int) -> bool:
    """Return whether a narrow table with the measured `row_count` is small enough to broadcast."""
    return row_count <= int(spark.conf.get(BROADCAST_ROWS_SETTING, "500000"))


@dataclass(frozen=True)
class SkewProfile:
    """The hot keys of a column (`_hot_key`) and the number of salt buckets each one needs (`_slices`)."""

    hot: DataFrame | None = None

    def __bool__(self) -> bool:
        return self.hot is not None

    def sized(self, df: DataFrame, key: str) -> DataFrame:
        """Add `_slices`, the salt bucket count for each row's key (1 unless hot). Null may be a hot key."""
        joined = df.join(self.hot, F.expr(f"{key} <=> _hot_key"), "left").drop(
            "_hot_key"
        )
        return joined.withColumn("_slices", F.expr("coalesce(_slices, 1)"))

    def dealt(self, df: DataFrame, key: str, spread_by: Column | str) -> DataFrame:
        """Add the salt column `_slice`. It is hash-based rather than random, so task retries are deterministic."""
        return (
            self.sized(df, key)
            .withColumn("_slice", F.pmod(F.hash(spread_by), "_slices"))
            .drop("_slices")
        )

    def copied(self, df: DataFrame, key: str, salt_column: str = "_slice") -> DataFrame:
        """Replicate each row once per salt bucket of its key, with the salt in `salt_column`."""
        return (
            self.sized(df, key)
            .withColumn(salt_column, F.expr("explode(sequence(0, _slices - 1))"))
            .drop("_slices")
        )


def detect_skew(df: DataFrame, key: str) -> SkewProfile:
    """Detect hot keys by counting rows per key, reading only that column. Tiny inputs are assumed to have none."""
    if (
        estimate_size_bytes(df.select(key))
        < get_hot_key_threshold(df.sparkSession) * _BYTES_PER_KEY
    ):
        return SkewProfile()
    return detect_skew_from_counts(df.groupBy(key).count(), key, "count")


def detect_skew_from_counts(
    counts: DataFrame, key: str, count_column: str
) -> SkewProfile:
    """Detect hot keys like `detect_skew`, using the precomputed row counts in `count_column`."""
    threshold = get_hot_key_threshold(counts.sparkSession)
    hot_keys = counts.filter(f"{count_column} > {threshold}").selectExpr(
        f"{key} AS _hot_key", f"int(ceil({count_column} / {threshold})) AS _slices"
    )
    hot_keys, metrics = checkpoint_with_metrics(hot_keys, keys=F.count("*"))
    if not metrics["keys"]:
        return SkewProfile()
    # Even when there are too many hot keys to broadcast, they are checkpointed, so AQE can split the join with them.
    return SkewProfile(
        F.broadcast(hot_keys)
        if fits_broadcast(counts.sparkSession, metrics["keys"])
        else hot_keys
    )


def join_many_to_one(
    many: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: Column | str,
    how: str = "inner",
    skew: SkewProfile | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Inner or left join on `key`, where `lookup` has few rows per key and `many` may have any number.

    Hot keys are salted by `spread_by`, and their rows in `lookup` are replicated to each salt bucket.
    Pass `skew` when it is already known, or cheaper to compute from a superset of `many`.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"Only inner and left joins can be salted, not {how!r}")
    skew = detect_skew(many, key) if skew is None else skew
    lookup = lookup.withColumnRenamed(key, "_one_key")
    condition = f"{key} {'<=>' if match_nulls else '='} _one_key"
    if skew:
        many = skew.dealt(many, key, spread_by)
        lookup = skew.copied(lookup, "_one_key", "_one_slice")
        condition += " AND _slice = _one_slice"
    return many.join(lookup, F.expr(condition), how).drop(
        "_one_key", "_slice", "_one_slice"
    )


def broadcast_or_salted_join(
    many: DataFrame,
    lookup: DataFrame,
    lookup_row_count: int,
    key: str,
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join with a narrow table of at most `lookup_row_count` rows: broadcast if small, else salted."""
    if fits_broadcast(many.sparkSession, lookup_row_count):
        return join_many_to_one(
            many, F.broadcast(lookup), key, spread_by, how, SkewProfile()
        )
    return join_many_to_one(many, lookup, key, spread_by, how)


@dataclass(frozen=True)
class KeyPartitionedFrame:
    """A DataFrame pre-partitioned by its join key, so that each join shuffles only the other side."""

    rows: DataFrame
    key: str
    skew: SkewProfile

    def join(self, lookup: DataFrame) -> DataFrame:
        """Inner join with a table that has one row per key."""
        if not self.skew:
            return self.rows.join(lookup.hint("merge"), self.key)
        return self.rows.join(
            self.skew.copied(lookup, self.key).hint("merge"), [self.key, "_slice"]
        )


@contextmanager
def clustered(
    many: DataFrame, key: str, spread_by: str, skew: SkewProfile | None = None
) -> Iterator[KeyPartitionedFrame]:
    """Cache `many` salted, partitioned and sorted by `key` for repeated joins, and unpersist it on exit."""
    skew = detect_skew(many, key) if skew is None else skew
    partition_keys = [key, "_slice"] if skew else [key]
    if skew:
        many = skew.dealt(many, key, spread_by)
    cached = (
        many.repartition(*partition_keys)
        .sortWithinPartitions(*partition_keys)
        .persist()
    )
    try:
        yield KeyPartitionedFrame(cached, key, skew)
    finally:
        cached.unpersist()
