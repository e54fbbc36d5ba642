"""Tests for the end-to-end ETL job and the ratings loads: stored output and failure recovery."""

import pyarrow.parquet as pq
import pytest
from reelmill.plans import etl
from reelmill.plans.ratings.histogram import rating_histogram
from reelmill.plans.ratings.validation import validate_ratings
from reelmill.sinks.warehouse import Table
from reelmill.sources.tables import SourceError, read_table
from tests.support import assert_same_rows, write_source


def test_missing_source_column_fails_before_any_write(spark, tmp_path):
    source = write_source(tmp_path / "source")
    pq.write_table(
        pq.read_table(f"{source}/ratings.parquet").drop_columns("rating"),
        f"{source}/ratings.parquet",
    )
    with pytest.raises(SourceError, match="ratings lacks the columns: rating double"):
        etl.run_etl(spark, source, str(tmp_path / "target"))
    assert not (tmp_path / "target").exists()


def test_wide_histogram_distinguishes_null_user_from_missing_row(
    spark, warehouse, tmp_path
):
    ratings = [
        (1, 1, 7, 10.0, 0),
        (2, None, 7, 3.25, 0),
        (3, 1, 8, 0.5, 0),
        (4, 1, 8, float("nan"), 0),
    ]
    rating_histogram(
        spark, write_source(tmp_path / "source", ratings=ratings), warehouse.root
    )
    wide_df = warehouse.table("rating_histogram").read()
    assert wide_df.columns == ["movie_id", "rating_0.5", "rating_3.25", "rating_10.0"]
    assert_same_rows(wide_df, [(7, None, 0, 1), (8, 1, None, None)])
