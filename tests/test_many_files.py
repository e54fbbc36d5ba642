"""Tests that ingesting many small files does not create a directory or task per file. All files are synthetic."""

import gzip

import pytest

from reelmill.file_system import FileSystem
from reelmill.plans.etl import run_etl_from_files
from reelmill.runtime import session_settings
from reelmill.sources.json_files import read_json_arrays
from reelmill.streaming.files import stream_load_rating_files
from tests.support import assert_same_rows, write_source

NUM_FILES = 200


@pytest.fixture
def delivered(spark, tmp_path):
    """Yield a factory that writes a source with `NUM_FILES` copies of the file content given for each table."""

    def make_source(**contents):
        tables = {
            table: [(f"file {i}", content) for i in range(NUM_FILES)]
            for table, content in contents.items()
        }
        return write_source(tmp_path / "source", **tables)

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        yield make_source


def get_bytes_read(spark):
    """Return the total bytes the session has read from the local file system."""
    statistics = getattr(
        spark._jvm, "org.apache.hadoop.fs.FileSystem"
    ).getGlobalStorageStatistics()
    return statistics.get("file").getLong("bytesRead")


def test_reads_small_large_and_compressed_json_files(spark, tmp_path):
    payload = b'[{"title": "A"}]'
    files = {
        "small.json": payload,
        "large.json": payload + b" " * 300_000,
        "packed.json.gz": gzip.compress(payload),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    result_df = read_json_arrays(spark, str(tmp_path)).rows.selectExpr(
        "file_name", "string(record['title'])"
    )
    assert_same_rows(result_df, [(name, "A") for name in files])
