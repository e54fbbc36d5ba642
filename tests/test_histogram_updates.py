"""Tests for incremental histogram updates: data scanned and rating deduplication across batches."""

from datetime import datetime

import pytest

from reelmill.plans.ratings.validation import read_latest_ratings
from reelmill.plans.updates.ratings import CurrentHistogram, refresh_rating_histogram
from reelmill.sources.tables import read_table
from tests.support import assert_same_rows, write_source


@pytest.fixture
def odd_source(tmp_path):
    ratings = [
        (0, 1, 7, 1.0, 100),
        (1, 1, 7, 1.0, 100),
        (2, 2, 7, 5.0, 100),
        (3, 3, 8, 2.0, 100),
        (4, None, 7, 1.0, 1),
    ]
    batch_1 = [
        (1, 7, 5.0, 200),
        (2, 7, 0.5, 50),
        (4, 7, 4.5, 100),
        (5, 9, 3.0, 300),
        (None, 7, 1.0, 9),
        (6, 7, None, 9),
    ]
    batch_2 = [
        (1, 7, 2.0, 300),
        (2, 7, 1.5, 100),
        (4, 7, 0.5, 100),
        (5, 9, 4.0, 200),
        (6, None, 1.0, 9),
        (6, 7, 0.7, 9),
    ]
    feed = [
        (*row, datetime(2024, 1, day))
        for day, rows in ((1, batch_1), (2, batch_2))
        for row in rows * 2
    ]
    return write_source(tmp_path / "source", ratings=ratings, rating_feed=feed)


EDGE_CASE_COUNTS = [
    (7, 1, 0, 1, 1, 0, 0, 0, 0, 0, 0, 1),
    (8, 0, 0, 0, 1, 0, 0, 0, 0, 0, 0, 0),
    (9, 0, 0, 0, 0, 0, 1, 0, 0, 0, 0, 1),
]


def test_refresh_ignores_stale_duplicate_and_invalid_ratings(
    spark, odd_source, as_if_large
):
    assert_same_rows(refresh_rating_histogram(spark, odd_source), EDGE_CASE_COUNTS)


def test_compaction_between_backlog_batches_preserves_counts(
    spark, odd_source, warehouse
):
    histogram = CurrentHistogram(warehouse)
    feed_df = read_table(spark, odd_source, "rating_feed")
    histogram.ratings.max_parts = histogram.counts.max_parts = 1
    histogram.start(read_latest_ratings(spark, odd_source))
    histogram.merge_backlog(
        feed_df,
        [(f"day-{day}", feed_df.filter(f"day(arrived_at) = {day}")) for day in (2, 1)],
    )
    assert_same_rows(histogram.counts.read(), EDGE_CASE_COUNTS)
