"""Exact reports that use only the ratings table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.times import utc_date
from reelmill.operators.overlap import rank_by_jaccard_similarity
from reelmill.plans.ratings.validation import valid
from reelmill.runtime import staged
from reelmill.sources.tables import read_table

SIMILAR_FILMS = 10
MIN_SHARED_RATERS = 5


def monthly_rating_trend(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate valid ratings by film and UTC month, with running totals. Window partitions have one row per month."""
    month = F.trunc(utc_date(F.col("epoch_seconds")), "month").alias("month_start")
    monthly_totals = (
        valid(read_table(spark, source, "ratings"))
        .groupBy("movie_id", month)
        .agg(F.expr("count(1) AS rating_count"), F.expr("sum(rating) AS stars"))
    )
    running_window = (
        "OVER (PARTITION BY movie_id ORDER BY month_start ROWS UNBOUNDED PRECEDING)"
    )
    return monthly_totals.selectExpr(
        "movie_id",
        "month_start",
        "rating_count",
        "stars / rating_count AS mean_rating",
        f"sum(rating_count) {running_window} AS running_count",
        f"sum(stars) {running_window} / sum(rating_count) {running_window} AS running_mean",
    )


def similar_films(spark: SparkSession, source: str) -> DataFrame:
    """Return the ten most similar films for each film, by Jaccard similarity of their sets of raters."""
    film_raters = valid(read_table(spark, source, "ratings")).selectExpr(
        "movie_id AS item", "user_id AS member"
    )
    return rank_by_jaccard_similarity(
        staged(film_raters.distinct()), SIMILAR_FILMS, MIN_SHARED_RATERS
    ).selectExpr(
        "item AS movie_id",
        "rank_no",
        "other AS other_movie_id",
        "shared AS shared_raters",
        "similarity",
    )
