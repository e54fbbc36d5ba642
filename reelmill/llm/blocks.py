"""Shuffle unsigned integer arrays as compressed blocks, one per target partition (cell) of a task.

Within a task, rows of a few 64-bit values are stored as a matrix with one array per column. Blocks
are dictionary-encoded, so a repeated word takes one or two bytes instead of eight.
"""

import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from reelmill.llm.corpus import map_batches

BLOCK_SCHEMA = "cell int, kind int, arrays array<binary>"

# A cell's blocks as (kind, arrays) tuples, sorted by kind.
Blocks = Iterator[tuple[int, list[np.ndarray]]]

_BLOCK_ARROW_SCHEMA = pa.schema(
    {"cell": pa.int32(), "kind": pa.int32(), "arrays": pa.list_(pa.binary())}
)
_HEADER_FORMAT = "<II"


def pack_block(arrays: Iterable[np.ndarray], cell: int, kind: int) -> pa.RecordBatch:
    """Pack the arrays into a single `BLOCK_SCHEMA` row."""
    return pa.record_batch(
        [[cell], [kind], [list(map(packed, arrays))]], schema=_BLOCK_ARROW_SCHEMA
    )


def pack_blocks_by_cell(
    rows: np.ndarray, cells: np.ndarray, kind: int, numbered: bool = False
) -> pa.RecordBatch:
    """Group the matrix rows by cell and pack each group into one `BLOCK_SCHEMA` row.

    If `numbered` is set, the last column is delta-encoded, as it mostly increases in small steps.
    """
    order = np.argsort(
        cells.astype(np.min_scalar_type(cells.max(initial=0))), kind="stable"
    )
    rows = rows.take(order, axis=1)
    sizes = np.bincount(cells)
    blocks = []
    for start, end in pairwise([0, *np.cumsum(sizes[sizes > 0])]):
        if numbered:
            rows[-1, start + 1 : end] = np.diff(rows[-1, start:end])
        codes, dictionary = pd.factorize(rows[:, start:end].ravel())
        # A reference is a 1-based dictionary index, or 0 for the first occurrence of the next entry.
        references = (codes + 1) * (
            np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
        )
        blocks.append(
            list(map(packed, (np.array([len(rows)]), dictionary, references)))
        )
    return pa.record_batch(
        [np.flatnonzero(sizes).tolist(), [kind] * len(blocks), blocks],
        schema=_BLOCK_ARROW_SCHEMA,
    )


def unpack_matrix(arrays: Sequence[np.ndarray], numbered: bool = False) -> np.ndarray:
    """Decode the matrix from a block produced by `pack_blocks_by_cell`."""
    (num_columns,), dictionary, references = arrays
    codes = references.astype(np.int64) - 1
    codes[np.flatnonzero(references == 0)] = np.arange(len(dictionary))
    rows = dictionary.astype(np.uint64).take(codes).reshape(num_columns, -1)
    if numbered:
        rows[-1] = np.cumsum(rows[-1])
    return rows


def to_blocks(df: DataFrame, kind: int) -> DataFrame:
    """Apply `pack_blocks_by_cell` to a DataFrame with a `cell` column followed by non-null bigint columns."""

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, *columns = (column.to_numpy() for column in batch.columns)
            yield pack_blocks_by_cell(np.stack(columns).view(np.uint64), cells, kind)

    return map_batches(df.sortWithinPartitions("cell"), pack_batches, BLOCK_SCHEMA)


def map_cells(
    blocks: DataFrame,
    num_cells: int,
    function: Callable[[int, Blocks], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Shuffle each cell to its own partition and apply `function`. Blocks are unpacked lazily."""

    def process(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for cell, cell_rows in groupby(rows, itemgetter(0)):
            yield from function(
                cell,
                ((kind, list(map(unpacked, arrays))) for _, kind, arrays in cell_rows),
            )

    return map_batches(
        blocks.repartitionById(num_cells, "cell").sortWithinPartitions("cell", "kind"),
        process,
        schema,
    )


def packed(values: np.ndarray) -> bytes:
    """Split values into byte planes and compress them. Hashes are incompressible and are stored raw with width 0."""
    max_value = int(values.max(initial=0))
    if max_value >= 2**63:
        return struct.pack(_HEADER_FORMAT, len(values), 0) + values.tobytes()
    values = values.astype(np.min_scalar_type(max_value))
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.copy()
    return struct.pack(_HEADER_FORMAT, len(values), values.itemsize) + pa.compress(
        planes.tobytes(), "zstd", True
    )


def unpacked(data: bytes) -> np.ndarray:
    """Decode the output of `packed` into an array of the narrowest unsigned type that fits the values."""
    (length, width), offset = struct.unpack_from(_HEADER_FORMAT, data), struct.calcsize(
        _HEADER_FORMAT
    )
    if not width:
        return np.frombuffer(data, np.uint64, offset=offset)
    planes = pa.decompress(data[offset:], length * width, "zstd", asbytes=True)
    return (
        np.stack(list(np.frombuffer(planes, np.uint8).reshape(width, length)), axis=1)
        .ravel()
        .view(f"u{width}")
    )
