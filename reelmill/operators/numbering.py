"""Contiguous zero-based row indexes for a whole table, without a single-partition sort."""

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.operators.ordering import with_preceding_aggregates
from reelmill.runtime import checkpoint_dataframe, staged

BLOCK_BITS = 16

# 250 TB in splits of 128 MB. Limits the split statistics collected and the file offsets broadcast.
MAX_SPLITS = 2_000_000


def with_row_index(df: DataFrame, key: str, index_col: str = "row_index") -> DataFrame:
    """Add a row index ordered by `key`, a unique non-null integer.

    Input data is often already sorted by key. One pass over the key column checks whether `df` is a
    scan of sorted Parquet files; if so, the index is derived from file positions without a shuffle.
    Any other input falls back to `with_blockwise_index`.
    """
    positioned = _with_file_positions(df)
    offsets = None if positioned is None else _compute_file_offsets(positioned, key)
    if not offsets:
        return with_blockwise_index(df, key, index_col)
    return _add_offsets(positioned, "_file", offsets, index_col).drop("_split")


def with_split_index(
    df: DataFrame,
    split_col: str,
    position_col: str,
    index_col: str = "row_index",
    stored: bool = False,
) -> DataFrame:
    """Index the rows of a text scan by `split_col`, then by `position_col`, an integer unique within each split.

    Each split is expected to be in one partition, so rows are staged and counted per split without
    being shuffled. If that does not hold, this falls back to `with_sorted_index`.
    Input that is already `stored` skips staging if the positions in each split are contiguous.
    """
    with_split_id = df.withColumn("_split", F.xxhash64(split_col))
    positioned = with_split_id.withColumn("_place", F.col(position_col))
    offsets = _compute_split_offsets(positioned, split_col) if stored else None
    if offsets is None:
        positioned = staged(
            with_split_id.sortWithinPartitions(position_col).withColumn(
                "_place", F.monotonically_increasing_id()
            )
        )
        offsets = _compute_split_offsets(positioned, split_col)
    if offsets is None:
        return with_sorted_index(
            positioned.drop("_split", "_place"), [split_col, position_col], index_col
        )
    return _add_offsets(positioned, "_split", offsets, index_col)


def with_blockwise_index(
    df: DataFrame, key: str, index_col: str = "row_index", block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Add a row index ordered by a unique integer `key`, with one shuffle and no materialization.

    A block of 2**block_bits key values holds at most that many rows, regardless of the key
    distribution. Coarser block levels are added until the top level is within the same bound.
    """
    min_key, max_key = df.selectExpr(f"min({key})", f"max({key})").first()
    span_bits = (max_key - min_key).bit_length() if min_key is not None else 0
    shifts = range(block_bits, max(span_bits, block_bits + 1), block_bits)
    blocks = [F.shiftright(key, shift) for shift in reversed(shifts)]
    indexed = with_preceding_aggregates(
        df, [], [key], {index_col: ("sum", "1L")}, blocks
    )
    return indexed.select(F.expr(f"coalesce({index_col}, 0) AS {index_col}"), df["*"])


def with_sorted_index(
    df: DataFrame, order_by: list[Column | str], index_col: str = "row_index"
) -> DataFrame:
    """Add a row index ordered by columns of any type, at the cost of materializing the sorted rows once.

    Range boundaries are sampled, so the sorted rows are checkpointed before they are counted.
    One count per partition is collected to the driver.
    """
    position_cols = {
        "_partition": F.spark_partition_id().cast("bigint"),
        "_place": F.monotonically_increasing_id(),
    }
    positioned = checkpoint_dataframe(df.orderBy(*order_by).withColumns(position_cols))
    partition_stats = (
        positioned.groupBy("_partition").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets, rows_before = {}, 0
    for partition_id, min_position, row_count in sorted(partition_stats):
        offsets[partition_id] = rows_before - min_position
        rows_before += row_count
    return _add_offsets(positioned, "_partition", offsets, index_col)


def _add_offsets(
    df: DataFrame, join_key: str, offsets: dict[int, int], index_col: str
) -> DataFrame:
    columns = {
        join_key: pa.array(offsets.keys(), pa.int64()),
        "_offset": pa.array(offsets.values(), pa.int64()),
    }
    joined = df.join(
        F.broadcast(df.sparkSession.createDataFrame(pa.table(columns))), join_key
    )
    return joined.selectExpr(f"_offset + _place AS {index_col}", "*").drop(
        join_key, "_offset", "_place"
    )


def _compute_split_offsets(df: DataFrame, split_col: str) -> dict[int, int] | None:
    """Return each split's offset from position to row index, or None if positions have gaps or there are too many splits."""
    split_stats = (
        df.groupBy(split_col, "_split")
        .agg(F.min("_place"), F.max("_place"), F.count("*"))
        .take(MAX_SPLITS + 1)
    )
    offsets, rows_before = {}, 0
    for _, split_id, min_position, max_position, row_count in sorted(split_stats):
        if max_position - min_position >= row_count or len(split_stats) > MAX_SPLITS:
            return None
        offsets[split_id] = rows_before - min_position
        rows_before += row_count
    return offsets


def _with_file_positions(df: DataFrame) -> DataFrame | None:
    """Add `_file`, `_split` and `_place` (row position in the file). Return None unless `df` is a Parquet scan."""
    try:
        metadata = df.metadataColumn("_metadata")
        return df.withColumns(
            {
                "_file": F.xxhash64(metadata.file_path),
                "_split": metadata.file_block_start,
                "_place": metadata.row_index,
            }
        )
    except AnalysisException:
        return None


def _compute_file_offsets(df: DataFrame, key: str) -> dict[int, int] | None:
    """Return each file's offset from position to row index, or None if not sorted by key or there are too many splits."""
    sorted_df = df.select("_file", "_split", "_place", key).sortWithinPartitions(key)
    split_stats = (
        sorted_df.selectExpr("*", "monotonically_increasing_id() - _place AS _moved_by")
        .groupBy("_file", "_split")
        .agg(
            F.min(key),
            F.max(key),
            F.count("*"),
            F.min("_place"),
            F.min("_moved_by") == F.max("_moved_by"),
        )
        .take(MAX_SPLITS + 1)
    )
    if len(split_stats) > MAX_SPLITS:
        return None
    offsets: dict[int, int] = {}
    rows_before, prev_max_key = 0, float("-inf")
    for file_id, _, min_key, max_key, row_count, min_position, is_sorted in sorted(
        split_stats, key=lambda split: split[2]
    ):
        offset = rows_before - min_position
        if (
            not is_sorted
            or min_key <= prev_max_key
            or offsets.setdefault(file_id, offset) != offset
        ):
            return None
        rows_before = rows_before + row_count
        prev_max_key = max_key
    return offsets
