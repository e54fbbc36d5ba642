"""Approximate rating aggregates using mergeable sketches, which stay small regardless of group size."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.times import utc_date
from reelmill.plans.ratings.validation import valid
from reelmill.sources.tables import read_table

# A sketch of 2**14 hashes is exact up to that many distinct values, with a 0.8% standard error above that.
SKETCH_BITS = 14

# Report films with at least 0.15% of all ratings. The sketch error is far below the 0.05% margin
# between this threshold and the shares that must be included (0.2%) or excluded (0.1%).
MIN_REPORTED_SHARE = 0.0015
MAX_TRACKED_FILMS = 20_000
MERGE_BUCKETS = 1_000


def approx_distinct_raters(spark: SparkSession, source: str) -> DataFrame:
    """Count valid ratings and estimate distinct raters per film and year, per film, per year and overall.

    The ratings are scanned once; coarser grains are computed by merging the film-year theta sketches.
    """
    year = F.year(utc_date(F.col("epoch_seconds"))).alias("rating_year")
    film_year_sketches = (
        valid(read_table(spark, source, "ratings"))
        .groupBy("movie_id", year)
        .agg(
            F.expr("count(1) AS ratings"),
            F.expr(f"theta_sketch_agg(user_id, {SKETCH_BITS}) AS raters"),
        )
    )
    estimates = film_year_sketches.cube("movie_id", "rating_year").agg(
        F.expr("array('film_year', 'film', 'year', 'all')[grouping_id()] AS grain"),
        F.expr("sum(ratings) AS rating_count"),
        F.expr(
            f"theta_sketch_estimate(theta_union_agg(raters, {SKETCH_BITS})) AS rater_estimate"
        ),
    )
    return estimates.select(
        "grain", "movie_id", "rating_year", "rating_count", "rater_estimate"
    )


def approx_most_rated_films(spark: SparkSession, source: str) -> DataFrame:
    """Find the most-rated films (heavy hitters) in a single pass that shuffles only sketches."""
    ratings = read_table(spark, source, "ratings").filter("movie_id IS NOT NULL")
    # Each input task builds a sketch. Merge them in two stages so that no single task receives them all.
    bucket_sketches = (
        ratings.withColumn("lane", F.spark_partition_id() % MERGE_BUCKETS)
        .groupBy("lane")
        .agg(
            F.expr(f"approx_top_k_accumulate(movie_id, {MAX_TRACKED_FILMS}) AS sketch"),
            F.expr("count(1) AS ratings"),
        )
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {MAX_TRACKED_FILMS}), {math.ceil(2 / MIN_REPORTED_SHARE)})"
    # Group by a constant so that empty input produces no rows instead of an empty sketch.
    summary = bucket_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"{top_k_sql} AS films"), F.expr("sum(ratings) AS total_rows")
    )
    films = summary.selectExpr(
        "inline(films) AS (movie_id, count_estimate)", "total_rows"
    )
    return films.filter(f"count_estimate >= {MIN_REPORTED_SHARE}D * total_rows")
