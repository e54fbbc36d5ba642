"""Tests for recommendation vote aggregation when there are too many films to broadcast."""

from reelmill.models.recommendations import recommend
from reelmill.operators.skew import BROADCAST_ROWS_SETTING, HOT_KEY_ROWS_SETTING
from reelmill.runtime import session_settings, staged
from tests.support import assert_same_rows, measured_work


def test_votes_are_not_shuffled_and_skew_handling_preserves_recommendations(spark):
    generated_df = spark.range(40_000).selectExpr(
        "id % 2000 AS user_id", "pmod(xxhash64(id), 100) AS movie_id"
    )
    rated_df = staged(
        generated_df.union(spark.range(95).selectExpr("-1", "id")).distinct()
    )
    with session_settings(
        spark,
        {BROADCAST_ROWS_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        with measured_work(spark) as metrics:
            recommendations = recommend(rated_df).collect()
    assert len(recommendations) == 2000 * 10 + 5
    assert metrics["shuffled_rows"] < 8 * 40_000
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: "18"}):
        assert_same_rows(recommend(rated_df), recommendations)
