"""Build the film table from the cleaned wiki and catalog rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from reelmill.operators.dedup import deduplicate_keep_first
from reelmill.operators.reconcile import (
    dates_conflict,
    drop_rows_where,
    fill_nulls,
    fill_zero_from,
    join_with_suffixes,
    left_enrich,
)
from reelmill.operators.skew import SkewProfile, detect_skew
from reelmill.plans.catalog.cleaning import clean_catalog
from reelmill.plans.ratings.histogram import (
    SANITIZED_COLUMN_NAMES,
    STAR_COLUMNS,
    compute_star_histogram,
)
from reelmill.plans.wiki.cleaning import clean_films
from reelmill.plans.wiki.records import read_film_records
from reelmill.sinks.warehouse import Warehouse
from reelmill.sources.tables import read_table

# The columns of the film table, in order.
MOVIE_COLUMNS = (
    "imdb_id",
    "kaggle_id",
    "title",
    "original_title",
    "tagline",
    "belongs_to_collection",
    "wikipedia_url",
    "imdb_link",
    "runtime",
    "budget",
    "revenue",
    "release_date",
    "popularity",
    "vote_average",
    "vote_count",
    "genres",
    "original_language",
    "overview",
    "spoken_languages",
    "country",
    "production_companies",
    "production_countries",
    "distributor",
    "producers",
    "director",
    "starring",
    "cinematography",
    "editors",
    "writers",
    "composers",
    "based_on",
)

# Measures present in both sources, mapped to their (catalog, wiki) column names after the join.
RECONCILED_MEASURES = {
    "runtime": ("runtime", "running_time"),
    "budget": ("budget_kaggle", "budget_wiki"),
    "revenue": ("revenue", "box_office"),
}

COLUMN_RENAMES = {
    "id": "kaggle_id",
    "url": "wikipedia_url",
    "title_kaggle": "title",
    "release_date_kaggle": "release_date",
    "production_companies_kaggle": "production_companies",
}


def join_wiki_and_catalog(
    wiki: DataFrame, catalog: DataFrame, match_nulls: bool = False
) -> DataFrame:
    """Join the cleaned wiki and catalog rows on `imdb_id`."""
    return join_with_suffixes(
        wiki, catalog, "imdb_id", ("_wiki", "_kaggle"), "line_no", match_nulls
    )


def is_false_match() -> Column:
    """Flag matches where a recent film's wiki page links to an old film, as can happen with remakes."""
    return dates_conflict(
        "release_date_wiki", "1996-01-01", "release_date_kaggle", "1965-01-01"
    )


def reconcile_matches(matches: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Drop false matches and return `record_no`, `line_no`, the film columns and any columns in `also`.

    Catalog values take precedence; wiki values only fill measures that are 0 in the catalog.
    """
    measures = {
        name: fill_zero_from(*source_columns)
        for name, source_columns in RECONCILED_MEASURES.items()
    }
    films = (
        drop_rows_where(matches, is_false_match())
        .withColumns(measures)
        .withColumnsRenamed(COLUMN_RENAMES)
    )
    return films.selectExpr("record_no", "line_no", *MOVIE_COLUMNS, *also)


def drop_source_row_numbers(movies: DataFrame) -> DataFrame:
    """Drop the source row numbers, which are not part of the output schemas."""
    return movies.drop("record_no", "line_no")


def with_star_counts(
    movies: DataFrame, ratings: DataFrame, skew: SkewProfile | None = None
) -> DataFrame:
    """Add `rating_0.5` to `rating_5.0` to `reconcile_matches` output. Ratings are aggregated before the join."""
    enriched = left_enrich(
        movies,
        compute_star_histogram(ratings),
        "kaggle_id",
        "movie_id",
        "line_no",
        skew,
    )
    return fill_nulls(enriched, 0, list(STAR_COLUMNS))


def deduplicate_films(movies: DataFrame) -> DataFrame:
    """Deduplicate `reconcile_matches` output by non-null `kaggle_id`, keeping the first catalog line."""
    return deduplicate_keep_first(
        movies.filter("kaggle_id IS NOT NULL"), ["kaggle_id"], ["line_no"]
    )


def read_matches(spark: SparkSession, source: str) -> DataFrame:
    """Read, clean and join the wiki and catalog source tables."""
    return join_wiki_and_catalog(
        clean_films(read_film_records(spark, source)), clean_catalog(spark, source)
    )


def read_movies(spark: SparkSession, source: str) -> DataFrame:
    """Read the source tables and return the reconciled films."""
    return reconcile_matches(read_matches(spark, source))


def build_movies(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Clean and reconcile both film sources, and overwrite the `movies` table with the result."""
    return Warehouse(spark, target).store(
        "movies", drop_source_row_numbers(read_movies(spark, source))
    )


def movies_with_ratings(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the `movies_with_ratings` table with every film and its rating count per star level.

    Count columns are stored with names like `rating_0.5` and returned with names like `rating_0_5`.
    """
    skew = detect_skew(clean_catalog(spark, source), "id")
    enriched = with_star_counts(
        read_movies(spark, source), read_table(spark, source, "ratings"), skew
    )
    stored = Warehouse(spark, target).store(
        "movies_with_ratings", drop_source_row_numbers(enriched)
    )
    return stored.withColumnsRenamed(SANITIZED_COLUMN_NAMES)
