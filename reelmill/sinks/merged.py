"""Keyed merge-on-read tables that apply batches of changes without a full rewrite."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.names import quoted
from reelmill.operators.key_filter import with_bloom_filter_match
from reelmill.runtime import estimate_size_bytes
from reelmill.sinks.warehouse import Table

CombineFunction = Callable[[DataFrame], DataFrame]

MAX_PARTS = 100
_NUM_KEY_RANGES = 64
_FILTER_FROM_BYTES = 2**20


class MergedTable:
    """A merge-on-read table that uses `combine` to reduce rows with the same `keys`.

    `combine` must be associative and commutative, like keeping the latest row or summing
    counts. A merge then only appends the batch, so its cost is independent of table size.
    Reads combine the rows of changed keys and pass the rest through. The table is compacted
    after `max_parts` batches.

    `sorted_by` optionally names a non-null integer key to sort the stored table by, which lets
    lookups scan only the ranges that contain the requested keys.
    """

    def __init__(
        self,
        table: Table,
        keys: Sequence[str],
        combine: CombineFunction,
        max_parts: int = MAX_PARTS,
        sorted_by: str | None = None,
    ):
        self.table = table
        self.keys = list(keys)
        self.combine = combine
        self.max_parts = max_parts
        self.sorted_by = sorted_by

    def start(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which must already be combined."""
        self.table.replace(self._in_order(df))

    def start_if_absent(self, build_df: Callable[[], DataFrame]) -> None:
        """Call `start` with the result of `build_df` if the table does not exist yet."""
        if not self.table.exists():
            self.start(build_df())

    def has_merged(self, batch_name: str) -> bool:
        """Return whether the named batch has been merged since `start`, even if it was later compacted."""
        return self.table.has_part(batch_name)

    def merge(self, batch_name: str, df: DataFrame) -> None:
        """Merge a named batch. Previously merged names are skipped, so retries are idempotent."""
        if not self.has_merged(batch_name):
            self.put(batch_name, self.combine(df))

    def put(self, batch_name: str, combined_df: DataFrame) -> None:
        """Append pre-combined rows, overwriting any uncompacted batch with the same name."""
        self.table.append(batch_name, combined_df)
        self.compact_if_due()

    def compact(self) -> None:
        """Rewrite the table with all changes merged, so that reads are a plain scan again."""
        self.table.compact(self._in_order(self.read()))

    def compact_if_due(self) -> None:
        if len(self.table.parts()) >= self.max_parts:
            self.compact()

    def read(self) -> DataFrame:
        """Return the merged rows, avoiding a shuffle for most unchanged rows."""
        base_df, changes_df = self.table.read_apart()
        if changes_df is None:
            return self.table.read()
        if base_df is None:
            return self.combine(changes_df)
        flagged_df = self._marked(base_df, changes_df)
        candidates_df, unchanged_df = (
            flagged_df.filter(condition).drop("_near")
            for condition in ("_near", "NOT _near")
        )
        # Bloom filter false positives are already combined, so combining them again is a no-op.
        return unchanged_df.unionByName(
            self.combine(candidates_df.unionByName(changes_df))
        )

    def lookup(
        self,
        keys_df: DataFrame,
        key_count: int | None = None,
        pending: DataFrame | None = None,
    ) -> DataFrame:
        """Return the current rows for the keys in `keys_df`, filtering out most others before the shuffle.

        Pass `key_count` to avoid recounting `keys_df`. Any `pending` rows for these keys are treated as merged.
        """
        df = self.table.read()
        if self.sorted_by:
            df = df.filter(_build_key_range_filter(keys_df, self.sorted_by))
        candidates_df = (
            self._marked(df, keys_df, key_count).filter("_near").drop("_near")
        )
        matched_df = self._by_key(candidates_df, keys_df, "left_semi")
        return self.combine(
            matched_df if pending is None else matched_df.unionByName(pending)
        )

    def _marked(
        self, df: DataFrame, keys_df: DataFrame, key_count: int | None = None
    ) -> DataFrame:
        """Add `_near`, which is false only for keys absent from `keys_df`. Small tables skip the Bloom filter."""
        if estimate_size_bytes(df) < _FILTER_FROM_BYTES:
            return df.withColumn("_near", F.lit(True))
        return with_bloom_filter_match(
            df,
            keys_df,
            keys_df.count() if key_count is None else key_count,
            self.keys,
            "_near",
        )

    def _in_order(self, df: DataFrame) -> DataFrame:
        return df.orderBy(self.sorted_by) if self.sorted_by else df

    def _by_key(self, df: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
        keys_df = other_df.selectExpr(*(f"{key} AS _other_{key}" for key in self.keys))
        return df.join(
            keys_df,
            F.expr(" AND ".join(f"{key} <=> _other_{key}" for key in self.keys)),
            how,
        )


def make_counter_table(table: Table, keys: Sequence[str]) -> MergedTable:
    """Create a counter table that sums every non-key column across batches."""

    def sum_counters(df: DataFrame) -> DataFrame:
        counter_columns = (quoted(name) for name in df.columns if name not in keys)
        return df.groupBy(*keys).agg(
            *(F.expr(f"sum({name}) AS {name}") for name in counter_columns)
        )

    return MergedTable(table, keys, sum_counters)


def _build_key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a filter of a few ranges covering the values of `key`, for Parquet predicate pushdown."""
    min_key, max_key = df.selectExpr(f"min({key})", f"max({key})").first()
    if min_key is None:
        return F.lit(False)
    bucket = F.expr(f"{key} DIV {(max_key - min_key) // _NUM_KEY_RANGES + 1}L")
    ranges = df.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    return F.expr(
        " OR ".join(
            f"{key} >= {low}L AND {key} <= {high}L"
            for _, low, high in ranges
            if low is not None
        )
    )
