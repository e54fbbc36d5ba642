"""Segment users with k-means on the distribution of their ratings across star levels."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.plans.ratings.validation import STAR_LEVELS, read_latest_ratings
from reelmill.runtime import checkpoint_with_metrics, staged
from reelmill.sinks.warehouse import Warehouse

DEFAULT_SEGMENTS = 8
SHARE_COLUMNS = {f"share_{level}".replace(".", "_"): level for level in STAR_LEVELS}


def rater_segments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return each user's segment, and write segment sizes and centroids to the `rater_segments` table."""
    users = assign_user_segments(read_latest_ratings(spark, source))
    centroids = users.groupBy("segment_no").agg(
        F.expr("count(1) AS user_count"),
        *(F.expr(f"avg({share_col}) AS {share_col}") for share_col in SHARE_COLUMNS),
    )
    Warehouse(spark, target).table("rater_segments").replace(centroids)
    return users.select("user_id", "rating_count", "segment_no")


def assign_user_segments(
    ratings: DataFrame, num_segments: int = DEFAULT_SEGMENTS
) -> DataFrame:
    """Return one row per user with `rating_count`, the ten share columns and `segment_no`.

    Most users have few ratings, so many have identical rating profiles. The model is fitted on the
    distinct profiles weighted by user count, which gives the same centroids.
    """
    share_exprs = (
        F.expr(f"count_if(rating = {level}D) / count(1) AS {name}")
        for name, level in SHARE_COLUMNS.items()
    )
    users = staged(
        ratings.groupBy("user_id").agg(F.expr("count(1) AS rating_count"), *share_exprs)
    )
    profiles, metrics = checkpoint_with_metrics(
        users.groupBy(*SHARE_COLUMNS).count(), profiles=F.count("*")
    )
    if metrics["profiles"] < 2:
        return users.withColumn("segment_no", F.lit(0))

    features = array_to_vector(F.array(*SHARE_COLUMNS))
    # The block solver fails when there are fewer distinct initial centroids than segments.
    k_means = KMeans(k=num_segments, solver="row", maxIter=50, tol=5e-3, seed=1)
    k_means.setParams(weightCol="count", predictionCol="segment_no")
    model = k_means.fit(profiles.withColumn("features", features))
    return model.transform(users.withColumn("features", features)).drop("features")
