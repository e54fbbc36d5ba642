"""Tests for warehouse table behavior under retries and failures."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelmill.file_system import FileSystem
from reelmill.sinks.merged import MergedTable, make_counter_table
from reelmill.sinks.warehouse import Warehouse
from tests.support import assert_same_rows, create_df, physical_plan


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("numbers").replace(spark.range(3))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(
            spark.range(9).select(
                F.when(F.col("id") == 8, F.raise_error("made-up failure")).otherwise(1)
            )
        )
    assert_same_rows(table.read(), [(0,), (1,), (2,)])
    assert_same_rows(table.replace(spark.range(1)).read(), [(0,)])


def test_replace_supports_self_overwrite_with_new_schema(spark, warehouse):
    table = (
        warehouse.table("numbers")
        .replace(spark.range(2))
        .append("more", spark.range(5, 6))
    )
    table.replace(table.read().selectExpr("string(id) AS text"))
    assert_same_rows(
        Warehouse(spark, warehouse.root).table("numbers").read(),
        [("0",), ("1",), ("5",)],
    )
    assert_same_rows(
        spark.read.parquet(*table.superseded_folders(), recursiveFileLookup=True),
        [(0,), (1,), (5,)],
    )


def test_external_readers_see_only_latest_version(spark, warehouse):
    table = (
        warehouse.table("numbers")
        .replace(spark.range(5))
        .append("more", spark.range(2))
        .replace(spark.range(3))
    )
    assert spark.read.parquet(table.path).count() == len(pq.read_table(table.path)) == 3
    assert spark.read.parquet(table.path, recursiveFileLookup=True).count() == 3
    assert not table.parts()


def test_failure_between_renames_causes_no_data_loss(spark, warehouse, monkeypatch):
    table = warehouse.table("numbers").replace(spark.range(5))
    original_rename = FileSystem.rename

    def fail_on_final_rename(fs, src, dst):
        if dst == table.path:
            raise OSError("made-up failure")
        original_rename(fs, src, dst)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FileSystem, "rename", fail_on_final_rename)
        table.replace(spark.range(2))
    assert Warehouse(spark, warehouse.root).table("numbers").read().count() == 2


def test_expire_removes_only_versions_from_current_run(spark, warehouse):
    Warehouse(spark, warehouse.root).table("numbers").replace(spark.range(1))
    table = (
        warehouse.table("numbers")
        .replace(spark.range(2))
        .append("more", spark.range(2))
        .replace(spark.range(3))
    )
    assert len(table.expire()) == 1
    assert [
        spark.read.parquet(folder).count() for folder in table.superseded_folders()
    ] == [1]
    assert table.read().count() == 3


def test_append_is_idempotent_after_compaction(spark, warehouse):
    table = warehouse.table("numbers").append("batch-0", spark.range(5))
    assert (
        table.compact(table.read()).append("batch-0", spark.range(5)).read().count()
        == 5
    )


def test_sorted_table_lookup_pushes_down_key_range_filters(spark, warehouse):
    table = MergedTable(
        warehouse.table("numbers"), ["id"], lambda df: df.distinct(), sorted_by="id"
    )
    table.start(spark.range(10_000))
    matched_df = table.lookup(create_df(spark, "id bigint", [(5,), (7,), (20_000,)]))
    assert "GreaterThanOrEqual(id," in physical_plan(matched_df)
    assert_same_rows(matched_df, [(5,), (7,)])


def test_append_overwrites_part_with_same_name(spark, warehouse):
    table = warehouse.table("numbers")
    table.append("a", spark.range(2)).append("b", spark.range(7, 8)).append(
        "a", spark.range(1)
    )
    assert_same_rows(table.read(), [(0,), (7,)])


def test_missing_table_and_invalid_part_names_raise(spark, warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.table("absent").read()
    for part_name in ("all", "../up"):
        with pytest.raises(ValueError, match="part name"):
            warehouse.table("numbers").append(part_name, spark.range(1))


def test_merge_is_idempotent_after_compaction(spark, warehouse):
    table = warehouse.table("counters")
    counters = MergedTable(
        table, ["key"], make_counter_table(table, ["key"]).combine, max_parts=2
    )
    initial_df = create_df(
        spark, "key string, total bigint", [("untouched", 5), (None, 10)]
    )
    batch_df = create_df(
        spark, "key string, total bigint", [("new", 1), ("new", 1), (None, 1)]
    )
    counters.start(initial_df)
    for batch_name in ("a", "b", "c", "a", "c"):
        counters.merge(batch_name, batch_df)
    assert table.parts() == {"c"}
    assert_same_rows(counters.read(), [("untouched", 5), (None, 13), ("new", 6)])

    counters.start(initial_df)
    counters.merge("a", batch_df)
    assert_same_rows(counters.lookup(batch_df), [(None, 11), ("new", 2)])
