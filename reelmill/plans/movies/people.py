"""Cast and crew reports built from film credits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.operators.centrality import comembership_rank
from reelmill.operators.dedup import deduplicate_keep_first
from reelmill.operators.ordering import with_preceding_aggregates
from reelmill.operators.skew import detect_skew
from reelmill.plans.movies.build import deduplicate_films, read_movies
from reelmill.runtime import checkpoint_dataframe

CREDIT_COLUMNS = (
    "director",
    "producers",
    "writers",
    "starring",
    "cinematography",
    "editors",
    "composers",
)


def explode_credits(
    movies: DataFrame, credit_columns: Sequence[str] = CREDIT_COLUMNS
) -> DataFrame:
    """Return one row per IMDb ID, credit and person, with the person's first position in the credit list."""
    credit_lists = deduplicate_keep_first(movies, ["imdb_id"], ["line_no"]).unpivot(
        "imdb_id", list(credit_columns), "credit", "people"
    )
    exploded = credit_lists.selectExpr(
        "imdb_id", "credit", "posexplode(people) AS (position, person)"
    )
    valid_credits = exploded.withColumn("person", F.trim("person")).filter(
        "person != ''"
    )
    return valid_credits.groupBy("imdb_id", "credit", "person").agg(
        F.expr("min(position) + 1 AS billing_no")
    )


def film_credits(spark: SparkSession, source: str) -> DataFrame:
    """Return the cast and crew credits for each film."""
    return explode_credits(read_movies(spark, source))


def costar_rank(spark: SparkSession, source: str) -> DataFrame:
    """Compute each actor's centrality in the co-star graph using 20 iterations of PageRank."""
    cast_members = explode_credits(read_movies(spark, source), ["starring"]).selectExpr(
        "imdb_id AS team", "person AS member"
    )
    return comembership_rank(cast_members, iterations=20, damping=0.85).toDF(
        "person", "costar_count", "score"
    )


def director_track_record(spark: SparkSession, source: str) -> DataFrame:
    """Number each director's films by release date, with days since the previous film and mean prior revenue."""
    return compute_track_records(
        deduplicate_films(read_movies(spark, source)), "director"
    )


def compute_track_records(films: DataFrame, credit_column: str) -> DataFrame:
    """Number the dated films of each person in `credit_column` and add aggregates over their earlier films."""
    person_sql = f"explode(array_distinct(transform({credit_column}, name -> trim(name)))) AS person"
    person_films = films.filter("release_date IS NOT NULL").selectExpr(
        person_sql, "kaggle_id", "release_date", "revenue"
    )
    person_films = checkpoint_dataframe(person_films.filter("person != ''"))
    aggregates = {
        "films": ("sum", "1L"),
        "last_date": ("max", "release_date"),
        "takings": ("sum", "IF(revenue > 0, revenue, NULL)"),
        "earners": ("sum", "bigint(revenue > 0)"),
    }
    # A placeholder name can be a hot key, with too many films for a single window partition.
    block_keys = [
        F.col("release_date"),
        F.shiftright("kaggle_id", 40),
        F.shiftright("kaggle_id", 20),
    ]
    history = with_preceding_aggregates(
        person_films,
        ["person"],
        ["release_date", "kaggle_id"],
        aggregates,
        block_keys if detect_skew(person_films, "person") else (),
    )
    return history.selectExpr(
        "person",
        "kaggle_id",
        "coalesce(films, 0) + 1 AS film_no",
        "release_date",
        "revenue",
        "datediff(release_date, last_date) AS days_since_previous",
        "try_divide(takings, earners) AS earlier_mean_revenue",
    )
