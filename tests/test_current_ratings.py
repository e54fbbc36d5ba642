"""Test shuffle volume and partition sizes when selecting the latest rating per user and film."""

from collections import Counter

from reelmill.operators.skew import HOT_KEY_ROWS_SETTING
from reelmill.plans.ratings.validation import get_latest_ratings
from reelmill.runtime import session_settings, staged
from tests.support import assert_same_rows, measured_work


def create_ratings_df(spark, user_id_expr, movie_id_expr):
    columns = (
        "id AS line_no",
        f"{user_id_expr} AS user_id",
        f"{movie_id_expr} AS movie_id",
        "4D AS rating",
        "1L AS epoch_seconds",
    )
    return staged(spark.range(10_000).selectExpr(*columns))


def test_sorting_latest_ratings_by_user_avoids_second_shuffle(spark):
    ratings_df = create_ratings_df(spark, "id % 100", "id DIV 100")
    with measured_work(spark) as metrics:
        user_ids = [
            row.user_id
            for row in get_latest_ratings(ratings_df).orderBy("user_id").collect()
        ]
    assert user_ids == sorted(list(range(100)) * 100)
    assert metrics["shuffled_rows"] < 11_000


def test_hot_key_is_deduplicated_before_shuffle(spark):
    ratings_df = create_ratings_df(spark, "IF(id = 0, 2L, 1L)", "7L")
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: "100"}), measured_work(
        spark
    ) as metrics:
        assert_same_rows(
            get_latest_ratings(ratings_df), [(0, 2, 7, 4.0, 1), (9_999, 1, 7, 4.0, 1)]
        )
    assert metrics["shuffled_rows"] < 100


def test_range_partition_sizes_are_bounded(spark, monkeypatch):
    monkeypatch.setattr("reelmill.plans.ratings.validation._RATINGS_PER_RANGE", 1_000)
    rows = (
        get_latest_ratings(create_ratings_df(spark, "id % 100", "id DIV 100"))
        .selectExpr("spark_partition_id() AS part")
        .collect()
    )
    partition_sizes = Counter(row.part for row in rows)
    assert partition_sizes.total() == 10_000 and max(partition_sizes.values()) < 1_500
