"""Film rating and financial reports. Films are deduplicated by `kaggle_id`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.entries import (
    extract_entries,
    entry_name,
    extract_first_entry_name,
)
from reelmill.operators.dedup import top_n_per_key
from reelmill.plans.movies.build import deduplicate_films, read_movies
from reelmill.plans.ratings.histogram import compute_star_statistics
from reelmill.plans.ratings.validation import read_latest_ratings

MIN_RATERS = 20
TOP_FILMS = 10


def film_rating_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return summary statistics of each film's latest ratings, along with the catalog's `vote_average`."""
    films = deduplicate_films(read_movies(spark, source)).select(
        "kaggle_id", "title", "vote_average"
    )
    return films.join(
        _read_current_rating_statistics(spark, source), "kaggle_id", "left"
    ).fillna(0, ["rater_count"])


def top_films_by_genre(spark: SparkSession, source: str) -> DataFrame:
    """Return the ten highest-rated films per genre, among those with at least 20 raters."""
    rating_stats = _read_current_rating_statistics(spark, source).filter(
        f"rater_count >= {MIN_RATERS}"
    )
    genre = F.explode(
        F.array_distinct(F.transform(extract_entries("genres"), entry_name))
    )
    films = (
        deduplicate_films(read_movies(spark, source))
        .join(rating_stats, "kaggle_id")
        .withColumn("genre", genre)
    )
    order_by = [F.desc("mean_rating"), F.desc("rater_count"), "kaggle_id"]
    ranked = top_n_per_key(films.filter("genre != ''"), ["genre"], order_by, TOP_FILMS)
    return ranked.select(
        "genre", "rank_no", "kaggle_id", "title", "rater_count", "mean_rating"
    )


def genre_year_finances(spark: SparkSession, source: str) -> DataFrame:
    """Sum budget and revenue by primary genre and release year, with subtotals, where both are positive."""
    films = deduplicate_films(read_movies(spark, source)).withColumns(
        {
            "genre": extract_first_entry_name("genres"),
            "release_year": F.year("release_date"),
            "known": F.expr("budget > 0 AND revenue > 0"),
        }
    )
    totals = films.cube("genre", "release_year").agg(
        F.expr("array('genre_year', 'genre', 'year', 'all')[grouping_id()] AS grain"),
        F.expr("count(1) AS film_count"),
        F.expr("count_if(known) AS known_count"),
        F.expr("sum(budget) FILTER (WHERE known) AS total_budget"),
        F.expr("sum(revenue) FILTER (WHERE known) AS total_revenue"),
    )
    other_columns = [name for name in totals.columns if name != "grain"]
    return totals.selectExpr(
        "grain", *other_columns, "total_revenue / total_budget AS revenue_ratio"
    )


def _read_current_rating_statistics(spark: SparkSession, source: str) -> DataFrame:
    return compute_star_statistics(
        read_latest_ratings(spark, source)
    ).withColumnRenamed("movie_id", "kaggle_id")
