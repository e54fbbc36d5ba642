import numpy as np

from reelmill.llm.blocks import pack_block, pack_blocks_by_cell, unpack_matrix, unpacked


def unpack_arrays(block):
    return list(map(unpacked, block["arrays"]))


def test_rows_round_trip_per_cell():
    rng = np.random.default_rng(1)
    rows = np.stack([np.zeros(900, np.uint64), rng.integers(0, 2**64, 900, np.uint64)])
    cells = rng.choice([0, 3, 700], 900)
    blocks = pack_blocks_by_cell(rows, cells, 0).to_pylist()
    assert [block["cell"] for block in blocks] == [0, 3, 700]
    assert all(
        np.array_equal(
            unpack_matrix(unpack_arrays(block)), rows[:, cells == block["cell"]]
        )
        for block in blocks
    )


def test_empty_and_mixed_width_arrays_round_trip():
    arrays = [[], [0, 255], [256], [2**32 - 1, 5], [2**64 - 1, 0]]
    (block,) = pack_block(
        (np.array(values, np.uint64) for values in arrays), 0, 0
    ).to_pylist()
    assert [values.tolist() for values in unpack_arrays(block)] == arrays


def test_ids_round_trip_in_any_order_and_compress_when_ascending():
    ascending_ids = np.arange(2**40, 2**40 + 5_000, dtype=np.uint64)
    for ids in (ascending_ids[::-1], ascending_ids):
        rows = np.stack([np.full(5_000, 2**64 - 1, np.uint64), ids])
        blocks = pack_blocks_by_cell(rows, np.arange(5_000) % 2, 0, numbered=True)
        for block in blocks.to_pylist():
            assert np.array_equal(
                unpack_matrix(unpack_arrays(block), numbered=True),
                rows[:, block["cell"] :: 2],
            )
    assert blocks.nbytes < 500
