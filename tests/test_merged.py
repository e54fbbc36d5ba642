"""Tests for large keyed tables whose batches are too large to broadcast."""

import pytest

from reelmill.sinks.merged import make_counter_table
from tests.support import assert_same_rows, create_df, measured_work

ROWS = 200_000


@pytest.fixture
def counters(spark, warehouse, as_if_large):
    table = make_counter_table(warehouse.table("counters"), ["id", "code"])
    base_df = spark.range(ROWS).selectExpr(
        "nullif(id, 0) AS id", "IF(id < 10, NULL, xxhash64(id)) AS code", "1L AS total"
    )
    table.start(base_df)
    table.merge(
        "first",
        create_df(
            spark,
            "id bigint, code bigint, total bigint",
            [(n, None, 5) for n in (None, 3, -1)],
        ),
    )
    return table


def test_read_does_not_shuffle_unchanged_rows(spark, counters):
    with measured_work(spark) as metrics:
        assert_same_rows(
            counters.read().groupBy("total").count(), [(1, ROWS - 2), (5, 1), (6, 2)]
        )
    assert metrics["shuffled_rows"] < ROWS / 20


def test_lookup_does_not_shuffle_unmatched_rows(spark, counters):
    keys_df = create_df(
        spark,
        "id bigint, code bigint",
        [(None, None), (4, None), (-1, None), (-2, None)],
    )
    with measured_work(spark) as metrics:
        assert_same_rows(
            counters.lookup(keys_df), [(None, None, 6), (4, None, 1), (-1, None, 5)]
        )
    assert metrics["shuffled_rows"] < ROWS / 20
