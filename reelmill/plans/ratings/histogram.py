"""Rating counts per film and star level. Map-side aggregation mitigates skew from heavily rated films."""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.names import quoted
from reelmill.operators.pivot import (
    count_by_key,
    pivot_counts,
    collect_pivot_values,
    build_pivot_column_names,
    unpivot_counts,
)
from reelmill.plans.ratings.validation import ON_SCALE_CONDITION, STAR_LEVELS
from reelmill.runtime import checkpoint_dataframe
from reelmill.sinks.warehouse import Warehouse
from reelmill.sources.tables import read_table

STAR_COLUMNS = build_pivot_column_names("rating_", STAR_LEVELS)

# Maps each star column to a name that needs no quoting in SQL.
SANITIZED_COLUMN_NAMES = {name: name.replace(".", "_") for name in STAR_COLUMNS}


def filter_countable_ratings(ratings: DataFrame) -> DataFrame:
    """Keep the ratings eligible for the histogram: those with a user ID, a movie ID and a valid star level."""
    return ratings.filter(
        f"user_id IS NOT NULL AND movie_id IS NOT NULL AND {ON_SCALE_CONDITION}"
    )


def compute_star_histogram(ratings: DataFrame) -> DataFrame:
    """Return one row per `movie_id` with a count for each of the ten star levels. Supports streaming input."""
    counts = (
        F.expr(f"count_if(rating = {level}D) AS {quoted(name)}")
        for name, level in STAR_COLUMNS.items()
    )
    return filter_countable_ratings(ratings).groupBy("movie_id").agg(*counts)


def compute_star_statistics(ratings: DataFrame) -> DataFrame:
    """Compute the rating count, mean, exact median, standard deviation and mode per `movie_id`.

    All statistics are derived from the histogram, so a film's ratings are never collected or sorted.
    """
    levels_by_column = {
        quoted(name): f"{level}D" for name, level in STAR_COLUMNS.items()
    }
    total_count = " + ".join(levels_by_column)
    rating_sum = " + ".join(
        f"{column} * {level}" for column, level in levels_by_column.items()
    )
    sum_of_squares = " + ".join(
        f"{column} * pow({level} - mean_rating, 2)"
        for column, level in levels_by_column.items()
    )
    mode_candidates = ", ".join(
        f"struct({column} AS raters, {level} AS level)"
        for column, level in levels_by_column.items()
    )

    def rating_at_sql(position: str) -> str:
        running_counts = accumulate(
            levels_by_column, lambda acc, column: f"{acc} + {column}"
        )
        cases = (
            f"WHEN {count} >= {position} THEN {level}"
            for count, level in zip(running_counts, levels_by_column.values())
        )
        return f"CASE {' '.join(cases)} END"

    means = compute_star_histogram(ratings).selectExpr(
        "*",
        f"{total_count} AS rater_count",
        f"({rating_sum}) / ({total_count}) AS mean_rating",
    )
    return means.selectExpr(
        "movie_id",
        "rater_count",
        "mean_rating",
        f"({rating_at_sql('(rater_count + 1) DIV 2')} + {rating_at_sql('rater_count DIV 2 + 1')}) / 2 AS median_rating",
        f"sqrt(({sum_of_squares}) / rater_count) AS stddev_rating",
        f"greatest({mode_candidates}).level AS top_rating",
    )


def rating_histogram(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the `rating_histogram` table with one column per distinct rating value, and return it unpivoted."""
    ratings = read_table(spark, source, "ratings")
    counts = checkpoint_dataframe(
        count_by_key(ratings, ["movie_id", "rating"], "user_id", "rating_count")
    )
    columns = build_pivot_column_names(
        "rating_", collect_pivot_values(counts, "rating")
    )
    pivoted = pivot_counts(counts, "movie_id", "rating", "rating_count", columns)
    stored = Warehouse(spark, target).store("rating_histogram", pivoted)
    return unpivot_counts(stored, "movie_id", "rating", "rating_count", columns)
